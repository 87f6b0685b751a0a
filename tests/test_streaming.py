"""Streaming jobs over landing folders: several micro-batches, a stop and a
restart from the checkpoint, and the same final rows as the batch definition."""

import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from rillet.plans import hub, lines, orders, watermarks
from rillet.streaming import changes, clicks, feeds, keyed, timers, totals
from rillet.streaming import orders as stream_orders
from tests.frames import data_dir, duckdb_rows, same_rows, spark_rows


def _land(src_dir: str, dest: str, name: str, order_col: str, parts: int, first: int, last: int):
    """Copy files ``first..last-1`` of ``name`` split by ``order_col`` into ``dest``."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order_col)
    size = math.ceil(table.num_rows / parts)
    for i in range(first, last):
        path = os.path.join(dest, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _run_twice(spark, job, name, order_col, extra_tables=()):
    src = data_dir("sf0.01")
    landing = tempfile.mkdtemp(prefix="rillet-landing-")
    for t in extra_tables:
        pq.write_table(pq.read_table(os.path.join(src, f"{t}.parquet")),
                       os.path.join(landing, f"{t}.parquet"))
    folder = tempfile.mkdtemp(prefix="rillet-job-")
    _land(src, landing, name, order_col, 4, 0, 2)
    job(spark, landing, folder=folder, max_files_per_trigger=1)
    _land(src, landing, name, order_col, 4, 2, 4)
    return job(spark, landing, folder=folder, max_files_per_trigger=1), src


@pytest.mark.parametrize("job,sql", [
    (clicks.stream_top_urls, watermarks.STREAM_TOP_URLS_SQL),
    (clicks.stream_unique_visitors, watermarks.STREAM_UNIQUE_VISITORS_SQL),
], ids=["top_urls", "unique_visitors"])
def test_click_streams_restart(spark, job, sql):
    df, src = _run_twice(spark, job, "click_log", "offset_id")
    ok, message = same_rows(spark_rows(df), duckdb_rows(src, sql, df.columns))
    assert ok, message


@pytest.mark.parametrize("job,sql", [
    (clicks.late_click_counts_stream, watermarks.LATE_CLICK_COUNTS_SQL),
    (feeds.socket_word_count_stream, lines.SOCKET_WORD_COUNT_SQL),
    (feeds.sensor_line_window_reduce_stream, lines.SENSOR_LINE_WINDOW_REDUCE_SQL),
], ids=["late_clicks", "word_count", "sensor_lines"])
def test_line_streams_restart(spark, job, sql):
    df, src = _run_twice(spark, job, "text_lines", "line_id")
    ok, message = same_rows(spark_rows(df), duckdb_rows(src, sql, df.columns))
    assert ok, message


def test_landing_is_exactly_once(spark):
    df, src = _run_twice(spark, feeds.resumable_line_ingest, "text_lines", "line_id")
    got = spark_rows(df)
    assert len(got) == len({r[0] for r in got})
    ok, message = same_rows(got, duckdb_rows(src, "SELECT * FROM text_lines", df.columns))
    assert ok, message


@pytest.mark.parametrize("job,sql,table,order_col", [
    (clicks.stream_url_early_counts, clicks.STREAM_URL_EARLY_COUNTS_SQL, "click_log", "offset_id"),
    (timers.click_timer_firings_stream, timers.CLICK_TIMER_FIRINGS_SQL, "click_log", "offset_id"),
    (timers.deadline_firings_stream, timers.DEADLINE_FIRINGS_SQL, "sensor_readings", "seq"),
    (timers.processing_time_timer_stream, timers.PROCESSING_TIME_TIMERS_SQL, "sensor_readings", "seq"),
], ids=["early_counts", "click_timers", "deadlines", "silence"])
def test_timer_streams_restart(spark, job, sql, table, order_col):
    df, src = _run_twice(spark, job, table, order_col)
    ok, message = same_rows(spark_rows(df), duckdb_rows(src, sql, df.columns))
    assert ok, message


def test_order_stream_restart(spark):
    df, src = _run_twice(spark, stream_orders.order_payment_timeouts_stream, "order_events",
                         "event_ms")
    ok, message = same_rows(spark_rows(df),
                            duckdb_rows(src, orders.ORDER_PAYMENT_TIMEOUTS_SQL, df.columns))
    assert ok, message


@pytest.mark.parametrize("job,batch_job", [
    (changes.hub_change_capture_stream, hub.hub_change_capture),
    (changes.hub_current_state_stream, hub.hub_current_state),
    (changes.hub_capture_json_stream, hub.hub_capture_json),
], ids=["capture", "current_state", "json"])
def test_hub_streams_restart(spark, job, batch_job):
    df, src = _run_twice(spark, job, "change_log", "log_pos", extra_tables=["hub_snapshot"])
    expected = spark_rows(batch_job(spark, src), df.columns)
    ok, message = same_rows(spark_rows(df), expected)
    assert ok, message


def test_capacity_changelog_restart(spark):
    df, src = _run_twice(spark, changes.city_capacity_changelog_stream, "change_log", "log_pos",
                         extra_tables=["hub_snapshot"])
    got = spark_rows(df)
    ok, message = same_rows(got, duckdb_rows(src, hub.CAPACITY_CHANGELOG_SQL, df.columns))
    assert ok, message
    last = {city: (kind, total) for city, _, kind, total in sorted(got, key=lambda r: (r[1], r[2] in ("+U", "+I")))}
    current: dict = {}
    for r in hub.hub_current_state(spark, src).collect():
        current[r.city] = current.get(r.city, 0) + (r.capacity or 0)
    assert {city: total for city, (kind, total) in last.items() if kind != "-D"} == current


def test_native_watermark_windows_are_final(spark):
    from rillet.plans.clicks import url_views_sliding
    from rillet.streaming.windows import url_window_counts_stream

    src = data_dir("sf0.01")
    landing = tempfile.mkdtemp(prefix="rillet-landing-")
    folder = tempfile.mkdtemp(prefix="rillet-job-")
    _land(src, landing, "click_log", "offset_id", 4, 0, 4)
    got = spark_rows(url_window_counts_stream(spark, landing, folder=folder,
                                              max_files_per_trigger=1))
    # Every emitted window is closed, so its count can only miss late clicks.
    full = {(r[0], r[1]): r[3] for r in spark_rows(url_views_sliding(spark, src))}
    assert got and all(views <= full[(url, start)] for url, start, _, views in got)
    assert len(got) < len(full)


def test_sensor_filter_stream_restart(spark):
    df, src = _run_twice(spark, _filter_stream, "sensor_readings", "seq")
    ok, message = same_rows(spark_rows(df),
                            duckdb_rows(src, "SELECT seq, id, ts, vc, arrival_ms FROM "
                                             "sensor_readings WHERE ts > 2", df.columns))
    assert ok, message


def _filter_stream(spark, base, folder, max_files_per_trigger):
    # The filter stream has no batch-size option: each run takes what has landed.
    del max_files_per_trigger
    return feeds.sensor_filter_roundtrip_stream(spark, base, folder=folder)


STREAMS = {
    "top_urls": (clicks.stream_top_urls, "click_log", ()),
    "unique_visitors": (clicks.stream_unique_visitors, "click_log", ()),
    "late_clicks": (clicks.late_click_counts_stream, "text_lines", ()),
    "keyed": (keyed.keyed_process_top_urls, "click_log", ()),
    "totals": (totals.sensor_totals_stream, "sensor_readings", ()),
    "board": (totals.score_board_stream, "score_sheet", ()),
    "filter": (feeds.sensor_filter_roundtrip_stream, "sensor_readings", ()),
    "words": (feeds.socket_word_count_stream, "text_lines", ()),
    "line_windows": (feeds.sensor_line_window_reduce_stream, "text_lines", ()),
    "ingest": (feeds.resumable_line_ingest, "text_lines", ()),
    "orders": (stream_orders.order_payment_timeouts_stream, "order_events", ()),
    "capture": (changes.hub_change_capture_stream, "change_log", ("hub_snapshot",)),
    "capture_json": (changes.hub_capture_json_stream, "change_log", ("hub_snapshot",)),
    "current": (changes.hub_current_state_stream, "change_log", ("hub_snapshot",)),
}


@pytest.mark.parametrize("job,name,others", STREAMS.values(), ids=STREAMS)
def test_streams_read_tables_stored_as_folders(spark, tmp_path, job, name, others):
    src = data_dir("sf0.001")
    for table in (name, *others):
        path = os.path.join(src, f"{table}.parquet")
        (tmp_path / "file").mkdir(exist_ok=True)
        pq.write_table(pq.read_table(path), tmp_path / "file" / f"{table}.parquet")
        spark.read.parquet(path).repartition(3).write.parquet(f"{tmp_path}/parts/{table}.parquet")
    pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")), tmp_path / "file" / f"{name}_old.parquet")
    found = [job(spark, f"{tmp_path}/{layout}", folder=f"{tmp_path}/job-{layout}") for layout in ("file", "parts")]
    assert found[0].count() == found[1].count() > 0


def test_order_outcomes_do_not_depend_on_arrival(spark, tmp_path):
    src = data_dir("sf0.01")
    events = pq.read_table(os.path.join(src, "order_events.parquet"))
    size = math.ceil(events.num_rows / 4)
    job = stream_orders.order_payment_timeouts_stream
    for half in ((0, 1), (2, 3)):
        for i in half:
            (tmp_path / "in").mkdir(exist_ok=True)
            pq.write_table(events.slice(i * size, size), tmp_path / "in" / f"order_events-{i}.parquet")
        found = job(spark, f"{tmp_path}/in", folder=f"{tmp_path}/job", max_files_per_trigger=1)
    ok, message = same_rows(spark_rows(found),
                            duckdb_rows(src, orders.ORDER_PAYMENT_TIMEOUTS_SQL, found.columns))
    assert ok, message
