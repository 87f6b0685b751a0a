"""Streams that keep their state in Spark's state store, over several micro-batches, a stop and a restart."""

import os
import time
from unittest.mock import Mock

import pandas as pd
import pytest

from rillet.plans import clicks, hub, sensors
from rillet.streaming import clicks as stream_clicks
from rillet.streaming import keyed, timers, totals
from rillet.streaming.changes import changes_since_start, hub_current_state_stream
from rillet.streaming.feeds import resumable_line_ingest
from rillet.streaming.orders import decide_orders, order_payment_timeouts_stream
from rillet.streaming.runner import stored_state
from rillet.sources.changes import decode_changes, quarantine
from rillet.sources.tables import SCHEMAS
from rillet.streaming.state import VersionedTable
from tests.frames import duckdb_rows, same_rows, spark_rows
from tests.tables import write_tables
from tests.test_streaming import _run_twice


def same(df, src, sql):
    ok, message = same_rows(spark_rows(df), duckdb_rows(src, sql, df.columns))
    assert ok, message


def append(spark, folder, name, schema, rows, number):
    """Land made-up rows as one more file of a table."""
    path = os.path.join(folder, f"{name}-{number}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


@pytest.mark.parametrize("job,name,order,sql", [
    (keyed.keyed_process_top_urls, "click_log", "offset_id", clicks.TOP_URLS_PER_WINDOW_SQL),
    (totals.sensor_totals_stream, "sensor_readings", "seq", totals.SENSOR_TOTALS_SQL),
    (totals.score_board_stream, "score_sheet", "score", totals.SCORE_BOARD_SQL),
    (stream_clicks.late_click_updates_stream, "text_lines", "line_id", stream_clicks.LATE_CLICK_UPDATES_SQL),
], ids=["top_urls", "totals", "board", "late_updates"])
def test_restart(spark, job, name, order, sql):
    df, src = _run_twice(spark, job, name, order)
    same(df, src, sql)


def test_a_function_sees_whole_windows_only(spark):
    """Counting urls can't be done in parts: the same url would count twice."""
    count = lambda end, views: [(end, len(list(views)))]
    run = lambda spark_, base, **options: keyed.keyed_process_top_urls(
        spark_, base, function=count, schema="window_end bigint, urls bigint", **options)
    df, src = _run_twice(spark, run, "click_log", "offset_id")
    same(df, src, """SELECT w + 10000 AS window_end, count(DISTINCT url) AS urls FROM (
        SELECT url, event_ms, unnest([event_ms - event_ms % 5000, event_ms - event_ms % 5000 - 5000]) AS w
        FROM click_log WHERE url IS NOT NULL AND event_ms IS NOT NULL) GROUP BY w""")


def test_state_of_complete_windows_is_cleared(spark, tmp_path):
    schema = "offset_id bigint, user_name string, url string, event_ms bigint, arrival_ms bigint, source_wm_ms bigint"
    run = lambda: keyed.keyed_process_top_urls(spark, str(tmp_path), folder=f"{tmp_path}/job", lateness_ms=1_000, slot_ms=10_000)
    hours = [3_600_000 * i for i in range(1, 6)]
    for number, at in enumerate(hours):
        append(spark, tmp_path, "click_log", schema, [(number, "u", "/a", at, at, None)], number)
        assert {r.window_start for r in run().collect()} == {t - d for t in hours[:number + 1] for d in (0, 5_000)}
        # Only the latest click's windows are still open.
        state = stored_state(spark, f"{tmp_path}/job", "counts")
        assert {end for r in state.collect() for end in r.list_element.window_end} == {at + 5_000, at + 10_000}


def test_changelog_only_grows(spark, tmp_path):
    job = lambda base, **options: totals.sensor_totals_stream(spark, base, **options)
    df, src = _run_twice(spark, lambda _, base, folder, **options: job(base, folder=f"{tmp_path}/job", **options),
                         "sensor_readings", "seq")
    changes = spark.read.schema(totals.CHANGES).parquet(f"{tmp_path}/job/changelog")
    same(changes, src, sensors.SENSOR_SUM_CHANGELOG_SQL)
    files = set(changes.inputFiles())
    append(spark, tmp_path, "sensor_readings", "seq bigint, id string, ts bigint, vc int, arrival_ms bigint",
           [(10**9, "s1", 1, 0, 0), (10**9 + 1, "new", 1, 5, 0), (10**9 + 2, "new", None, 3, 0)], 0)
    for _ in range(2):
        found = totals.sensor_totals_stream(spark, str(tmp_path), folder=f"{tmp_path}/other")
        assert [tuple(r) for r in found.where("id = 'new'").orderBy("seq").collect()] == \
            [(10**9 + 1, "new", 5, None, 5), (10**9 + 2, "new", 3, 5, 8)]
    assert files == set(spark.read.schema(totals.CHANGES).parquet(f"{tmp_path}/job/changelog").inputFiles())


def test_alarms_while_the_stream_runs(spark, tmp_path):
    schema = "seq bigint, id string, ts bigint, vc int, arrival_ms bigint"
    append(spark, tmp_path, "sensor_readings", schema, [(1, "quiet", 1, 1, 0), (2, "busy", 1, 1, 0)], 0)
    query = timers.watch_silence(spark, str(tmp_path), f"{tmp_path}/job", delay_ms=15_000)
    alarms = lambda: {r.id: r for r in spark.read.schema(timers._SILENCE).parquet(f"{tmp_path}/job/alarms").collect()} \
        if os.path.exists(f"{tmp_path}/job/alarms") else {}
    try:
        started = time.time()
        while not any(p.numInputRows for p in query.recentProgress) and time.time() < started + 60:
            time.sleep(0.2)
        append(spark, tmp_path, "sensor_readings", schema, [(3, "busy", 2, 1, 0)], 1)
        while not alarms() and time.time() < started + 120:
            time.sleep(0.5)
        assert query.isActive and (alarms()["quiet"].last_seq, alarms()["quiet"].readings) == (1, 1)
        while len(alarms()) < 2 and time.time() < started + 150:
            time.sleep(0.5)
        # The busy sensor's first timer was replaced: its one alarm covers both readings.
        assert (alarms()["busy"].last_seq, alarms()["busy"].readings) == (3, 2)
        assert alarms()["busy"].timer_ms > alarms()["quiet"].timer_ms
    finally:
        query.stop()


def record(pos, hub_id, db="fleet"):
    """A made-up change document."""
    return f'{{"before": null, "after": {{"hub_id": {hub_id}}}, "source": {{"db": "{db}", "table": "hub"}}, "op": "c", "ts_ms": {pos}}}'


def test_latest_position_is_pinned_at_the_first_start(spark, tmp_path):
    land = lambda number, *positions: append(spark, tmp_path, "change_log", "log_pos bigint, record string",
                                             [(p, record(p, p + 100)) for p in positions], number)
    land(0, 1, 2, 3)
    run = lambda: sorted(r.pos for r in changes_since_start(spark, str(tmp_path), f"{tmp_path}/job").collect())
    assert run() == []
    land(1, 3, 4, 5)
    assert run() == [4, 5]
    land(2, 5, 6)
    assert run() == run() == [4, 5, 6]
    base = write_tables(spark, {"change_log": [(1, record(1, 1))]})
    assert hub.cdc_startup_position(spark, base, mode="latest").count() == 0


def test_only_text_that_is_not_json_is_quarantined(spark):
    good = ['{"after": {"capacity": 12.5, "hub_id": 1}}', '{"after": {"capacity": "12", "hub_id": 2}}',
            '{"after": {"capacity": 99999999999, "hub_id": 3}}', " {} ", "[1]", "5", "null", '{"a": "}]"}']
    bad = [record(1, 1) + " xyz", record(1, 1) + "]", record(1, 1) + "}", record(1, 1) + ", " + record(2, 2), record(1, 1)[:-1],
           "{'after': {'hub_id': 1}}", "", '{"a": 1}, "b": 2', "{a: 1}", "x"]
    decoded = decode_changes(spark.createDataFrame([(i, r) for i, r in enumerate(good + bad)], "log_pos bigint, record string"))
    assert sorted(r.record for r in quarantine(decoded).collect()) == sorted(bad)
    found = decoded.select("doc.after.hub_id", "doc.after.capacity").where("hub_id is not null and parsed").orderBy("hub_id").collect()
    assert [tuple(r) for r in found] == [(1, None), (2, 12), (3, None)]


def test_landed_lines_keep_their_channels(spark, tmp_path):
    rows = [(i, channel, "line", 0) for i, channel in enumerate(["7", "007", "", "a/b", "2026-01-01", "null"])]
    base = write_tables(spark, {"text_lines": rows})
    landed = resumable_line_ingest(spark, base, folder=f"{tmp_path}/all")
    assert sorted(map(tuple, landed.collect())) == rows
    assert resumable_line_ingest(spark, base, channel="none", folder=f"{tmp_path}/none").collect() == []


def test_decided_orders_leave_the_state(spark, tmp_path):
    schema = "user_id string, order_id string, event_type string, event_ms bigint"
    minute, day = 60_000, 86_400_000
    rounds = [[("u", "a", "create", 0), ("u", "b", "create", 0), ("v", "c", "pay", 3 * minute)],
              [("u", "x", "create", 40 * minute), ("u", "a", "pay", 14 * minute), ("v", "c", "create", 2 * minute)],
              [("u", "y", "create", 80 * minute)], [("u", "z", "create", 160 * minute)]]
    found = []
    for number, rows in enumerate(rounds):
        append(spark, tmp_path, "order_events", schema, [(*row[:3], row[3] + day) for row in rows], number)
        df = order_payment_timeouts_stream(spark, str(tmp_path), lateness_ms=30 * minute, folder=f"{tmp_path}/job")
        found.append({r.order_id: (r.status, r.pay_ms and r.pay_ms - day, r.timeout_ms and r.timeout_ms - day) for r in df.collect()})
        assert len(found[-1]) == df.count()
    late = 15 * minute
    assert found[0] == {"a": ("timeout", None, late), "b": ("timeout", None, late)}
    # The payment and the create that landed after younger events still count.
    assert found[1]["a"] == ("paid", 14 * minute, None) and found[1]["c"] == ("paid", 3 * minute, None)
    assert found[3] == found[1] | {"x": ("timeout", None, 55 * minute), "y": ("timeout", None, 95 * minute),
                                   "z": ("timeout", None, 175 * minute)}
    assert {r.key.order_id for r in stored_state(spark, f"{tmp_path}/job").collect()} == {"z"}
    stored = lambda status: {r.order_id for r in spark.read.parquet(f"{tmp_path}/job/starts/status={status}").collect()}
    assert stored("paid") == {"a", "c"} and stored("timeout") == {"b", "x", "y"}


def test_orders_that_are_still_open_return_no_frame():
    """An empty frame for each order took most of the time."""
    state = Mock(exists=False, hasTimedOut=False, getCurrentWatermarkMs=lambda: 0)
    events = pd.DataFrame({"user_id": ["u", "u"], "event_type": ["create", "pay"], "event_ms": [10, 20]})
    assert list(decide_orders(100)(("a",), iter([events]), state)) == []
    state.update.assert_called_once_with((["u"], [10], [20]))


def test_replayed_changes_revive_nothing(spark, tmp_path):
    hub_row = lambda i, name: (i, name, "street", "city", 5, 0, 10)
    write_tables_into = lambda rows: spark.createDataFrame(rows, SCHEMAS["hub_snapshot"]).write.parquet(f"{tmp_path}/hub_snapshot.parquet")
    write_tables_into([hub_row(1, "one"), hub_row(2, "two"), hub_row(3, "three")])
    deleted = record(20, 1).replace('"before": null, "after"', '"after": null, "before"').replace('"c"', '"d"')
    land = lambda number, *rows: append(spark, tmp_path, "change_log", SCHEMAS["change_log"], list(rows), number)
    run = lambda: {r.hub_id: r.last_pos for r in hub_current_state_stream(spark, str(tmp_path), folder=f"{tmp_path}/job").collect()}
    land(0, (20, deleted), (9, record(9, 3)), (30, record(30, 2)), (31, "no json"))
    assert run() == {2: 30, 3: 10}
    land(1, (15, record(15, 1)), (20, deleted), (25, record(25, 2)), (40, record(40, 4)), (41, record(41, 5, "other")))
    assert run() == {2: 30, 3: 10, 4: 40}
    assert spark.read.parquet(f"{tmp_path}/job/quarantine").collect() == [(31, "no json")]
    assert stored_state(spark, f"{tmp_path}/job").count() == 3


def test_late_clicks_land_one_by_one_or_together(spark, tmp_path):
    """Made-up lines around one window: two in time, the one that passes it, and two late ones of which one is too late."""
    rows = [(i, "click", f"u /a {at}", 0) for i, at in enumerate([1_000, 2_000, 15_000, 3_000, 4_000, 90_000, 5_000])]
    rows += [(7, "click", "u /b 85000", 0), (8, "click", "bad", 0)]
    expected = None
    for size in (9, 3):
        base = tmp_path / str(size)
        base.mkdir()
        for number in range(0, len(rows), size):
            append(spark, base, "text_lines", SCHEMAS["text_lines"], rows[number:number + size], number)
            found = stream_clicks.late_click_updates_stream(spark, str(base), folder=f"{base}/job")
        found = sorted(map(tuple, found.collect()), key=str)
        assert expected in (None, found)
        expected = found
        side = VersionedTable(spark, f"{base}/job/too_late", "line_id bigint, user_name string, url string, event_ms bigint")
        bad = VersionedTable(spark, f"{base}/job/quarantine", "line_id bigint, line string")
        assert [r.line_id for r in side.read_all().collect()] == [6] and [r.line_id for r in bad.read_all().collect()] == [8]
    assert expected == sorted([
        ("/a", 0, 0, 2, 12_999), ("/a", 0, 1, 3, 12_999), ("/a", 0, 2, 4, 12_999), ("/a", 10_000, 0, 1, 87_999),
        ("/a", 90_000, 0, 1, None), ("/b", 80_000, 0, 1, None)], key=str)
