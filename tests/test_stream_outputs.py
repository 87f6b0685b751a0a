"""What jobs leave in their folders beside the result they return: tables, side outputs, quarantines, text."""

import os
import re

from rillet.plans import hub, lines, watermarks
from rillet.sources.tables import SCHEMAS
from rillet.streaming import changes, clicks, feeds
from rillet.streaming.state import VersionedTable
from tests.frames import data_dir, duckdb_rows, same_rows, spark_rows


def land(spark, folder, name, number, *rows):
    """Land made-up rows as one more file of a table."""
    spark.createDataFrame(list(rows), SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}-{number}.parquet")


def change(pos, op, hub_id, city="a", capacity=0):
    """A made-up change of one hub with its position."""
    image = f'{{"hub_id": {hub_id}, "city": "{city}", "capacity": {capacity}}}'
    before, after = (image, "null") if op == "d" else ("null", image)
    return pos, f'{{"before": {before}, "after": {after}, "source": {{"db": "fleet", "table": "hub"}}, "op": "{op}", "ts_ms": 0}}'


def forget_last_commit(checkpoint):
    """Leave a job as if it had stopped after writing its last micro-batch and before noting so."""
    commits = f"{checkpoint}/commits"
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.rename(f"{commits}/{name}", f"{checkpoint}/forgotten-{name}")


def test_documents_are_delivered_as_text_once(spark, tmp_path):
    base, job = str(tmp_path), f"{tmp_path}/job"
    spark.createDataFrame([(1, "one", "street", "a", 5, 0, 10)], SCHEMAS["hub_snapshot"]).write.parquet(f"{base}/hub_snapshot.parquet")
    first = [change(9, "c", 9), change(20, "c", 2), change(21, "u", 1), (22, "{no json")]
    land(spark, base, "change_log", 0, *first, first[1])
    text = lambda: sorted(r.value for r in spark.read.text(f"{job}/text").collect())
    run = lambda: sorted(r.record for r in changes.hub_capture_json_stream(spark, base, folder=job).collect())
    assert run() == text() and len(text()) == 3
    land(spark, base, "change_log", 1, first[1], change(30, "d", 1))
    assert run() == text() and len(text()) == 4
    for checkpoint in ("checkpoint", "text-checkpoint"):
        forget_last_commit(f"{job}/{checkpoint}")
    assert run() == text() and len(text()) == 4
    assert [r.record for r in spark.read.parquet(f"{job}/log").where("output = 'quarantine'").collect()] == ["{no json"]


def test_capacity_changelog_appends_new_rows_and_takes_late_changes_in_order(spark, tmp_path):
    base, job = str(tmp_path), f"{tmp_path}/job"
    spark.createDataFrame([(1, "one", "street", "a", 5, 0, 10), (2, "two", "street", None, None, 0, 10)],
                          SCHEMAS["hub_snapshot"]).write.parquet(f"{base}/hub_snapshot.parquet")
    table = VersionedTable(spark, f"{job}/changelog", "city string, log_pos bigint, kind string, total_capacity bigint")

    def run():
        found = changes.city_capacity_changelog_stream(spark, base, folder=job)
        captured = changes.hub_change_capture_stream(spark, base, folder=job)
        ok, message = same_rows(spark_rows(found), spark_rows(hub.capacity_changelog(captured)))
        assert ok, message
        table._known = None
        return sorted(tuple(r) for r in table.read(table.latest_id()).collect())

    land(spark, base, "change_log", 0, change(20, "c", 3, "a", 7), change(40, "u", 1, "b", 6))
    run()
    land(spark, base, "change_log", 1, change(20, "c", 3, "a", 7), change(50, "d", 3))
    assert run() == [("a", 50, "-D", 7)]
    land(spark, base, "change_log", 2, change(50, "d", 3))
    assert run() == []
    land(spark, base, "change_log", 3, change(45, "u", 3, "b", 1), change(60, "c", 4, "a", 2))
    assert {row[1] for row in run()} == {45, 50, 60}
    land(spark, base, "change_log", 4, change(30, "u", 1, "a", 1))
    run()


def test_windows_closed_by_the_end_of_input_are_written(spark, tmp_path):
    land(spark, tmp_path, "click_log", 0, (1, "u", "/a", 1_000, 0, None), (2, "u", "/a", 31_000, 0, None))
    stored = VersionedTable(spark, f"{tmp_path}/job/at_end", "window_start bigint, window_end bigint, rank int, url string, views bigint")

    def run():
        found = clicks.stream_top_urls(spark, str(tmp_path), folder=f"{tmp_path}/job")
        stored._known = None
        return ({r.window_start: r.views for r in found.collect()},
                {r.window_start: r.views for r in stored.read(stored.latest_id()).collect()})

    assert run() == ({-5_000: 1, 0: 1, 25_000: 1, 30_000: 1}, {25_000: 1, 30_000: 1})
    land(spark, tmp_path, "click_log", 1, (3, "u", "/a", 32_000, 0, None), (4, "u", "/a", 60_000, 0, None))
    assert run() == ({-5_000: 1, 0: 1, 25_000: 2, 30_000: 2, 55_000: 1, 60_000: 1}, {55_000: 1, 60_000: 1})


def test_sensor_windows_are_stored_whole_and_bad_lines_apart(spark, tmp_path):
    base, job = str(tmp_path), f"{tmp_path}/job"
    land(spark, base, "text_lines", 0, (1, "sensor", "s,5,1", 100), (2, "sensor", "s,5", 100), (3, "click", "s,5,1", 100))
    feeds.sensor_line_window_reduce_stream(spark, base, folder=job)
    land(spark, base, "text_lines", 1, (4, "sensor", "s,4,2", 200))
    assert [tuple(r) for r in feeds.sensor_line_window_reduce_stream(spark, base, folder=job).collect()] == [("s", 0, 10_000, 4, 3)]
    windows = VersionedTable(spark, f"{job}/windows", "id string, window_start bigint, window_end bigint, ts bigint, vc_sum bigint")
    assert [tuple(r) for r in windows.read(windows.latest_id()).collect()] == [("s", 0, 10_000, 4, 3)]
    assert [tuple(r) for r in spark.read.parquet(f"{job}/quarantine").collect()] == [(2, "s,5")]


def test_malformed_lines_are_stored_beside_good_ones(spark, tmp_path):
    src = data_dir("sf0.001")
    for job, channel in ((lines.ingest_sensor_lines, "sensor"), (lines.ingest_click_lines, "click")):
        good = job(spark, src, sink=f"{tmp_path}/{channel}")
        landed = spark.read.parquet(f"{tmp_path}/{channel}")
        bad = {r.line_id: r.line for r in landed.where("tag = 'bad'").collect()}
        of_channel = dict(duckdb_rows(src, f"SELECT line_id, line FROM text_lines WHERE channel = '{channel}'", ["line_id", "line"]))
        kept = {r.line_id for r in good.collect()}
        assert bad and bad == {i: line for i, line in of_channel.items() if i not in kept}
    assert all(not re.fullmatch(r"[^,]*,[+-]?\d{1,9},[+-]?\d{1,9}", r.line)
               for r in spark.read.parquet(f"{tmp_path}/sensor").where("tag = 'bad'").collect())


def test_late_readings_are_stored_unchanged(spark, tmp_path):
    src = data_dir("sf0.001")
    counted = watermarks.sensor_late_readings(spark, src, side_output=f"{tmp_path}/late")
    late = spark.read.parquet(f"{tmp_path}/late")
    assert late.count() == counted.agg({"late": "sum"}).first()[0] > 0
    every = set(duckdb_rows(src, "SELECT seq, id, ts, vc, arrival_ms FROM sensor_readings", late.columns))
    assert set(spark_rows(late, late.columns)) <= every
