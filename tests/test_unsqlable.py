"""Jobs whose results SQL cannot state, checked against brute force or laws."""

import re

from rillet.functions.hashing import string_hash_py
from rillet.plans import clicks, hub, sensors
from tests.frames import data_dir
from tests.tables import write_tables


def test_sensor_id_hash_brute_force(spark):
    base = data_dir("odd")
    got = {r.id: r.id_hash for r in sensors.sensor_id_hash(spark, base).collect()}
    ids = {r.id for r in spark.read.parquet(f"{base}/sensor_readings.parquet")
           .select("id").distinct().collect()}
    assert set(got) == ids
    assert all(got[i] == string_hash_py(i) for i in ids)


def test_scalar_function_equals_native_hash(spark):
    base = data_dir("sf0.01")
    native = {r.id: r.id_hash for r in sensors.sensor_id_hash(spark, base).collect()}
    rows = sensors.scalar_udf_hash(spark, base).collect()
    assert len(rows) == spark.read.parquet(f"{base}/sensor_readings.parquet").count()
    assert all(r.id_hash == native[r.id] for r in rows)


def test_report_matches_ranking(spark):
    base = data_dir("odd")
    ranked = {}
    for r in clicks.top_urls_per_window(spark, base, sink=None).collect():
        ranked.setdefault(r.window_start, []).append((r.rank, r.url, r.views))
    report = clicks.top_url_report(spark, base).collect()
    assert len(report) == len(ranked)
    stamp = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$")
    for r in report:
        top = sorted(ranked[r.window_start])
        assert r.ranked == [u for _, u, _ in top]
        assert stamp.match(r.window_start_text) and stamp.match(r.window_end_text)
        positions = [r.message.find(f"{u} ({v} views)") for _, u, v in top]
        assert all(p >= 0 for p in positions) and positions == sorted(positions)


def test_startup_positions(spark):

    base = data_dir("sf0.01")
    every = hub.cdc_startup_position(spark, base, mode="earliest")
    positions = sorted(r.pos for r in every.collect())
    assert len(positions) == len(set(positions))
    middle = positions[len(positions) // 2]
    from_offset = sorted(r.pos for r in hub.cdc_startup_position(spark, base, mode="offset",
                                                                  value=middle).collect())
    assert from_offset == [p for p in positions if p >= middle]
    assert hub.cdc_startup_position(spark, base, mode="latest").count() == 0
    stamped = hub.cdc_startup_position(spark, base).collect()
    assert stamped and all(r.ts_ms >= hub.DEFAULT_START_MS for r in stamped)


def test_log_breaks(spark, tmp_path):
    """A made-up log that has lost a change of hub 1, and the create of hub 3."""
    def row(i, name):
        return f'{{"hub_id": {i}, "hub_name": "{name}", "city": null, "address": "a", "capacity": 1, "updated_ms": 5}}'

    def change(pos, op, before, after):
        return pos, f'{{"before": {before}, "after": {after}, "source": {{"db": "fleet", "table": "hub"}}, "op": "{op}", "ts_ms": 1}}'

    base = write_tables(spark, {
        "hub_snapshot": [(1, "one", None, "a", 1, 5, 10), (2, "two", None, "a", 1, 5, 10)],
        "change_log": [change(11, "u", row(1, "one"), row(1, "uno")), change(12, "u", row(1, "eins"), row(1, "un")),
                       change(13, "d", row(2, "two"), "null"), change(13, "d", row(2, "two"), "null"), change(14, "c", "null", row(2, "new")),
                       change(15, "u", row(3, "x"), row(3, "y")), change(16, "c", "null", row(1, "again")),
                       change(17, "u", row(3, "y").replace('"city": null, ', ""), row(3, "z")), (18, "no json")]})
    found = hub.hub_log_breaks(spark, base, f"{tmp_path}/bad").collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [
        (12, 1, "u", 11, ["hub_name"]), (15, 3, "u", None, None), (16, 1, "c", 12, None)]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/bad").collect()] == [(18, "no json")]
