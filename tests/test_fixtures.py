"""Golden cases: small hand-built inputs with hand-derived expected rows."""

from rillet.plans import clicks, lines, orders, scores, sensors, watermarks
from rillet.streaming.keyed import keyed_process_top_urls
from tests.tables import write_tables

C = "click_log"


def _clicks(rows):
    # (user, url, event_ms) in arrival order; offsets and arrival times made up.
    return [(i + 1, u, url, t, 10_000_000 + i, None) for i, (u, url, t) in enumerate(rows)]


CLICKS = _clicks([("Mary", "./home", 1000), ("Bob", "./cart", 2000), ("Mary", "./home", 4000),
                  ("Alice", "./fav", 5000), ("Bob", "./cart", 7000), ("Bob", "./cart", 9999),
                  ("Mary", "./home", 10000)])


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_sliding_counts_and_top2(spark):
    base = write_tables(spark, {C: CLICKS})
    counts = _rows(clicks.url_views_sliding(spark, base), "window_start", "url", "views")
    assert counts == sorted([(-5000, "./home", 2), (-5000, "./cart", 1),
                             (0, "./cart", 3), (0, "./home", 2), (0, "./fav", 1),
                             (5000, "./cart", 2), (5000, "./fav", 1), (5000, "./home", 1),
                             (10000, "./home", 1)])
    top = _rows(clicks.top_urls_per_window(spark, base), "window_start", "rank", "url")
    assert top == [(-5000, 1, "./home"), (-5000, 2, "./cart"), (0, 1, "./cart"),
                   (0, 2, "./home"), (5000, 1, "./cart"), (5000, 2, "./fav"),
                   (10000, 1, "./home")]
    keyed = _rows(keyed_process_top_urls(spark, base), "window_start", "rank", "url")
    assert keyed == top


def test_tumbling_visitors_and_ticks(spark):
    base = write_tables(spark, {C: CLICKS})
    assert _rows(clicks.user_clicks_tumbling(spark, base), "window_start", "user_name",
                 "clicks") == [(0, "Bob", 1), (0, "Mary", 2), (5000, "Alice", 1),
                               (5000, "Bob", 2), (10000, "Mary", 1)]
    assert _rows(clicks.unique_visitors_per_window(spark, base), "window_start",
                 "visitors") == [(0, 3), (10000, 1)]
    vpv = {r.window_start: r.views_per_visitor
           for r in clicks.views_per_visitor_sliding(spark, base).collect()}
    assert vpv[0] == 2.0
    ticks = _rows(clicks.url_early_counts(spark, base).where("url = './cart'"),
                  "window_start", "tick_ms", "clicks")
    assert ticks == [(0, t, 1) for t in range(3000, 8000, 1000)] + \
        [(0, 8000, 2), (0, 9000, 2), (0, 10000, 3)]


def test_punctuated_watermark(spark):
    base = write_tables(spark, {C: CLICKS})
    wm = [r.wm for r in watermarks.watermark_punctuated_audit(spark, base, marker="Mary")
          .orderBy("offset_id").collect()]
    assert wm == [None, 999, 999, 3999, 3999, 3999, 3999]


def test_late_clicks(spark):
    # One url; 10 s windows, 2 s delay, 60 s lateness (made-up lines).
    times = [1000, 11999, 2000, 12000, 9000, 72000, 8000]
    feed = [(i + 1, "click", f"u ./a {t}", 0) for i, t in enumerate(times)]
    base = write_tables(spark, {"text_lines": feed})
    side = watermarks.late_click_side_output(spark, base).collect()
    assert [(r.line_id, r.wm) for r in side] == [(7, 69999)]
    counts = _rows(watermarks.late_click_counts(spark, base), "window_start", "clicks")
    assert counts == [(0, 3), (10000, 2), (70000, 1)]
    updates = _rows(watermarks.allowed_lateness_updates(spark, base), "window_start",
                    "emitted_after", "clicks")
    assert sorted(updates, key=lambda r: (r[0], r[1] is None, r[1] or 0)) == [
        (0, 4, 2), (0, 5, 3), (10000, 6, 2), (70000, None, 1)]
    audit = [r.wm for r in watermarks.watermark_bounded_audit(
        spark, write_tables(spark, {C: _clicks([("u", "./a", t) for t in times])}))
        .orderBy("offset_id").collect()]
    assert audit == [None, -1001, 9998, 9998, 9999, 9999, 69999]


def test_event_time_timers(spark):
    base = write_tables(spark, {C: _clicks([("marry", "./home", 1000), ("marry", "./home", 11000),
                                            ("alice", "./home", 11001)])})
    got = _rows(watermarks.click_event_timers(spark, base), "registered_offset", "timer_ms",
                "fired_after_offset")
    assert got == [(1, 11000, 3), (2, 21000, None), (3, 21001, None)]


def test_deadline_timer(spark):
    # Sensor readings (seq, id, ts seconds, vc, arrival) made up for the deadline rule.
    rows = [(1, "s1", 8, 1, 0), (2, "s1", 9, 1, 0)]
    base = write_tables(spark, {"sensor_readings": rows})
    got = watermarks.sensor_deadline_timer(spark, base, deadline_ms=5000).collect()
    assert [(r.id, r.first_seq, r.fired_after_seq) for r in got] == [("s1", 1, 2)]


ORDERS = [("user_1", "order_1", "create", 1000), ("user_2", "order_2", "create", 2000),
          ("user_2", "order_2", "pay", 960000), ("user_1", "order_1", "modify", 10000),
          ("user_1", "order_1", "pay", 60000), ("user_2", "order_3", "create", 600000),
          ("user_2", "order_3", "pay", 1200000),
          # edge cases: exact 15 minutes, two pays, two creates, pay without create
          ("u", "o4", "create", 0), ("u", "o4", "pay", 900000),
          ("u", "o5", "create", 0), ("u", "o5", "pay", 50), ("u", "o5", "pay", 10),
          ("u", "o6", "create", 0), ("u", "o6", "create", 5), ("u", "o6", "pay", 100),
          ("u", "o7", "pay", 100), ("u", "o7", "pay", 100)]


def test_order_timeouts(spark):
    base = write_tables(spark, {"order_events": ORDERS})
    got = _rows(orders.order_payment_timeouts(spark, base), "order_id", "create_ms", "status",
                "pay_ms", "timeout_ms")
    assert got == [("o4", 0, "timeout", None, 900000), ("o5", 0, "paid", 10, None),
                   ("o6", 0, "paid", 100, None), ("o6", 5, "paid", 100, None),
                   ("order_1", 1000, "paid", 60000, None),
                   ("order_2", 2000, "timeout", None, 902000),
                   ("order_3", 600000, "paid", 1200000, None)]


SENSORS = [(1, "s1", 1, 1, 0), (2, "s1", 2, 2, 0), (3, "s2", 2, 2, 0), (4, "s3", 3, 3, 0),
           (5, "s3", 4, 4, 0)]


def test_running_sum_and_changelog(spark):
    base = write_tables(spark, {"sensor_readings": SENSORS})
    assert [r.running_vc for r in sensors.sensor_running_sum(spark, base).orderBy("seq")
            .collect()] == [1, 3, 2, 3, 7]
    log = _rows(sensors.sensor_sum_changelog(spark, base), "seq", "kind", "sum_vc")
    assert log == [(1, "+I", 1), (2, "+U", 3), (2, "-U", 1), (3, "+I", 2), (4, "+I", 3),
                   (5, "+U", 7), (5, "-U", 3)]
    folded = _rows(sensors.fold_changelog(sensors.sensor_sum_changelog(spark, base)),
                   "id", "sum_vc")
    assert folded == [("s1", 3), ("s2", 2), ("s3", 7)]
    assert _rows(sensors.sensor_filter_roundtrip(spark, base), "seq") == [(4,), (5,)]


def test_arrival_windows(spark):
    rows = [(1, "s1", 9, 1, 1000), (2, "s1", 3, 2, 2000), (3, "s1", 4, 5, 10000)]
    base = write_tables(spark, {"sensor_readings": rows})
    sums = _rows(sensors.sensor_arrival_window_sum(spark, base), "window_start", "vc_sum")
    assert sums == [(0, "3"), (10000, "5")]
    contents = _rows(sensors.sensor_arrival_window_contents(spark, base), "window_start",
                     "row_count")
    assert contents == [(0, 2), (10000, 1)]


def test_scores(spark):
    base = write_tables(spark, {"score_sheet": [("zs", 80, 3), ("zs", 90, 4), ("zs", 70, 4),
                                                ("ls", 43, 4), ("ls", 65, 4), ("zero", 5, 0),
                                                (None, 10, 1), ("nul", None, 2)]})
    avg = {r.name: r.weighted_avg for r in scores.weighted_score_average(spark, base).collect()}
    assert avg["zs"] == 80.0 and avg["ls"] == 54.0 and avg["zero"] is None
    assert avg["nul"] is None and avg[None] == 10.0
    udaf = dict(tuple(r) for r in scores.aggregate_udf_weighted_avg(spark, base).collect())
    assert udaf["zs"] == 80.0 and udaf["ls"] == 54.0 and udaf[None] == 10.0
    nums = write_tables(spark, {"score_sheet": [("n", v, 1) for v in (3, 6, 12, 5, 8, 9, 4)]})
    assert _rows(scores.top_two_scores(spark, nums), "rank", "value") == [(1, 12), (2, 9)]
    assert _rows(scores.table_aggregate_udf_top2(spark, nums), "rank", "value") == \
        [(1, 12), (2, 9)]


def test_tokens(spark):
    feed = [(1, "words", "hello word", 0), (2, "words", "hello word hi", 0),
            (3, "words", "hello java", 0), (4, "words", " ", 0), (5, "words", "", 0)]
    base = write_tables(spark, {"text_lines": feed})
    cross = lines.tokenize_lines_cross_lateral(spark, base)
    left = lines.tokenize_lines_left_lateral(spark, base)
    udtf = lines.table_udf_split(spark, base)
    assert cross.count() == 8 and udtf.count() == 8 and left.count() == 9
    assert _rows(left.where("line_id = 4"), "pos", "word") == [(None, None)]
    counts = dict(tuple(r) for r in lines.socket_word_count(spark, base).collect())
    assert counts == {"hello": 3, "word": 2, "hi": 1, "java": 1, "": 1}
