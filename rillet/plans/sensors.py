"""Sensor-reading jobs: running totals and their changelog, de-duplication,
hourly statistics, processing-time windows and timers, the string hash, and
caller-written functions over the readings.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.hashing import string_hash, string_hash_py
from rillet.functions.timefmt import floor_to, seconds_to_ms
from rillet.functions.udfs import grouped_two_level, process_windows, reduce_rows, register_scalar
from rillet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Running, running
from rillet.sources.sinks import AUTO, resolve, write_table
from rillet.sources.tables import read_table


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def sensor_running_sum(spark: SparkSession, base_dir: str,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running 64-bit total of vc per sensor in arrival (seq) order, one row per reading."""
    r = _readings(spark, base_dir).where(F.col("vc").isNotNull()).select("seq", "id", "vc")
    out = running(r, "seq", [Running("running_vc", "sum", F.col("vc").cast("bigint"))],
                  partition_by=["id"], rows_per_bucket=rows_per_bucket)
    return out.select("seq", "id", "vc", "running_vc")


def sensor_sum_changelog(spark: SparkSession, base_dir: str, sink: str | None = AUTO,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Changelog of the per-sensor total: ``+I`` for a sensor's first reading, then
    ``-U`` (old total) and ``+U`` (new total) for every reading that changes it.

    The changelog only ever appends rows; with ``sink`` it is written in append
    mode with its explicit ``kind`` column.
    """
    r = _readings(spark, base_dir).where(F.col("vc").isNotNull()).select("seq", "id", "vc")
    vc = F.col("vc").cast("bigint")
    totals = running(r, "seq", [Running("total", "sum", vc), Running("nth", "count", F.lit(1))],
                     partition_by=["id"], rows_per_bucket=rows_per_bucket)
    change = F.when(F.col("nth") == 1,
                    F.array(F.struct(F.lit("+I").alias("kind"), F.col("total").alias("sum_vc"))))
    change = change.when(
        F.col("vc") != 0,
        F.array(F.struct(F.lit("-U").alias("kind"), (F.col("total") - vc).alias("sum_vc")),
                F.struct(F.lit("+U").alias("kind"), F.col("total").alias("sum_vc"))))
    out = (totals.where((F.col("nth") == 1) | (F.col("vc") != 0))
           .select("id", "seq", F.inline(change)).select("id", "seq", "kind", "sum_vc"))
    path = resolve(out, sink, "sensor_sum_changelog")
    return write_table(out, path, mode="append") if path else out


def fold_changelog(changes: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """Current value per key from an insert/update changelog: the last ``+I``/``+U`` row."""
    latest = (changes.where(F.col("kind").isin("+I", "+U"))
              .groupBy(key).agg(F.max_by("sum_vc", F.struct(order, "kind")).alias("sum_vc")))
    return latest


def sensor_reading_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the first delivery (smallest seq) of each (id, ts, vc), nulls equal to nulls."""
    r = _readings(spark, base_dir)
    first = r.groupBy("id", "ts", "vc").agg(F.min(F.struct("seq", "arrival_ms")).alias("f"))
    return first.select(F.col("f.seq").alias("seq"), "id", "ts", "vc",
                        F.col("f.arrival_ms").alias("arrival_ms"))


def sensor_hourly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and event-time hour: valid, faulty (-1) and missing reads, min/max/avg level."""
    r = _readings(spark, base_dir).where(F.col("ts").isNotNull())
    valid = F.when(F.col("vc") >= 0, F.col("vc"))
    return (r.select("id", floor_to(seconds_to_ms(F.col("ts")), 3_600_000).alias("hour_start"),
                     "vc", valid.alias("valid"))
            .groupBy("id", "hour_start").agg(
                F.count("valid").alias("readings"),
                F.count(F.when(F.col("vc") == -1, 1)).alias("faulty"),
                F.count(F.when(F.col("vc").isNull(), 1)).alias("missing"),
                F.min("valid").alias("min_vc"),
                F.max("valid").alias("max_vc"),
                F.avg("valid").cast("double").alias("avg_vc")))


def sensor_id_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 31-multiplier UTF-16 string hash of every distinct sensor id (native expression)."""
    ids = _readings(spark, base_dir).select("id").distinct()
    return ids.select("id", string_hash(F.col("id")).alias("id_hash"))


def scalar_udf_hash(spark: SparkSession, base_dir: str, name: str = "id_hash") -> DataFrame:
    """A caller's Python scalar function, registered under ``name`` and called from SQL.

    The function is the same string hash as :func:`sensor_id_hash`, written in
    plain Python; Spark runs it over Arrow batches of ids.
    """
    register_scalar(spark, name, string_hash_py, "int")
    _readings(spark, base_dir).select("seq", "id").createOrReplaceTempView("sensor_ids")
    return spark.sql(f"SELECT seq, id, {name}(id) AS id_hash FROM sensor_ids")


def sensor_arrival_window_sum(spark: SparkSession, base_dir: str,
                              size_ms: int = 10_000) -> DataFrame:
    """Sum of vc per sensor in 10 s processing-time (arrival) windows, as base-10 text."""
    r = _readings(spark, base_dir).where(F.col("vc").isNotNull())
    return (r.select("id", floor_to(F.col("arrival_ms"), size_ms).alias("window_start"),
                     F.col("vc").cast("bigint").alias("vc"))
            .groupBy("id", "window_start").agg(F.sum("vc").alias("total"))
            .select("id", "window_start",
                    (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                    F.col("total").cast("string").alias("vc_sum")))


def sensor_arrival_window_contents(spark: SparkSession, base_dir: str,
                                   size_ms: int = 10_000) -> DataFrame:
    """Per sensor and arrival window: the row count and every row, sorted by seq."""
    r = _readings(spark, base_dir)
    return (r.select("id", floor_to(F.col("arrival_ms"), size_ms).alias("window_start"),
                     F.struct("seq", "ts", "vc").alias("row"))
            .groupBy("id", "window_start").agg(
                F.count(F.lit(1)).alias("row_count"),
                F.sort_array(F.collect_list("row")).alias("rows"))
            .select("id", "window_start",
                    (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                    "row_count", "rows"))


def sensor_processing_timers(spark: SparkSession, base_dir: str,
                             delay_ms: int = 10_000) -> DataFrame:
    """Processing-time timers ``arrival + delay`` per sensor; repeated registrations fire once."""
    r = _readings(spark, base_dir)
    return (r.select("id", (F.col("arrival_ms") + F.lit(delay_ms)).alias("timer_ms"), "seq")
            .groupBy("id", "timer_ms").agg(F.count(F.lit(1)).alias("registrations"),
                                           F.min("seq").alias("first_seq")))


def sensor_filter_roundtrip(spark: SparkSession, base_dir: str, threshold: int = 2) -> DataFrame:
    """Register the readings as a view, keep ``ts > threshold`` in SQL, return an insert-only table."""
    _readings(spark, base_dir).createOrReplaceTempView("sensor_stream")
    return spark.sql(
        f"SELECT seq, id, ts, vc, arrival_ms FROM sensor_stream WHERE ts > {int(threshold)}")


def latest_reading_reduce(a: dict, b: dict) -> dict:
    """Example caller reduce: keep the later reading's ts (by seq), add the levels."""
    later = b if b["seq"] >= a["seq"] else a
    return {"seq": later["seq"], "ts": later["ts"], "vc": int(a["vc"]) + int(b["vc"])}


def window_udf_sensor_reduce(spark: SparkSession, base_dir: str, size_ms: int = 10_000,
                             reduce_fn=latest_reading_reduce,
                             rows_per_piece: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """A caller's reduce function per sensor over 10 s event-time tumbling windows.

    The reduce runs in Python over each (sensor, window) group in seq order,
    first on contiguous seq ranges, then over their partial results.
    """
    r = (_readings(spark, base_dir).where(F.col("ts").isNotNull() & F.col("vc").isNotNull())
         .select("id", floor_to(seconds_to_ms(F.col("ts")), size_ms).alias("window_start"),
                 "seq", "ts", F.col("vc").cast("bigint").alias("vc")))
    keys = ["id", "window_start"]
    fn = reduce_rows(reduce_fn, keys, ["seq", "ts", "vc"])
    reduced = grouped_two_level(
        r, keys, fn, "id string, window_start bigint, seq bigint, ts bigint, vc bigint",
        order_col="seq", rows_per_piece=rows_per_piece)
    return reduced.select("id", "window_start",
                          (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                          "ts", F.col("vc").alias("vc_sum"))


def longest_rise(sensor: str, start: int, end: int, readings: Iterator[tuple[int, int]]) -> Iterator[tuple]:
    """Example caller function: a window's longest run of readings each above the one before."""
    count = length = longest = 0
    before = first = longest_first = None
    for seq, level in readings:
        if before is None or level <= before:
            first, length = seq, 0
        count, length, before = count + 1, length + 1, level
        if length > longest:
            longest, longest_first = length, first
    yield sensor, start, end, count, longest, longest_first


def window_process_udf_longest_rise(spark: SparkSession, base_dir: str, size_ms: int = 86_400_000,
                                    process_fn=longest_rise) -> DataFrame:
    """A caller's function over each sensor's whole tumbling windows of arrival time, in delivery order."""
    start = floor_to(F.col("arrival_ms"), size_ms)
    readings = (_readings(spark, base_dir).where(F.col("vc").isNotNull())
                .select("id", start.alias("window_start"), (start + size_ms).alias("window_end"), "seq", "vc"))
    return process_windows(readings, ["id", "window_start", "window_end"], ["seq"], process_fn,
                           "id string, window_start bigint, window_end bigint, readings bigint, "
                           "rise_length bigint, rise_start_seq bigint")


# Reference SQL (DuckDB) over views named after the tables.

SENSOR_RUNNING_SUM_SQL = """
SELECT seq, id, vc, sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY seq
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
       AS running_vc
FROM sensor_readings WHERE vc IS NOT NULL
"""

SENSOR_SUM_CHANGELOG_SQL = """
WITH r AS (SELECT id, seq, vc,
                  sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY seq)::BIGINT AS total,
                  row_number() OVER (PARTITION BY id ORDER BY seq) AS nth
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, seq, '+I' AS kind, total AS sum_vc FROM r WHERE nth = 1
UNION ALL SELECT id, seq, '-U', total - vc FROM r WHERE nth > 1 AND vc <> 0
UNION ALL SELECT id, seq, '+U', total FROM r WHERE nth > 1 AND vc <> 0
"""

SENSOR_READING_DEDUP_SQL = """
SELECT seq, id, ts, vc, arrival_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts, vc ORDER BY seq) AS rn FROM sensor_readings)
WHERE rn = 1
"""

SENSOR_HOURLY_STATS_SQL = """
SELECT id, (floor(ts * 1000 / 3600000) * 3600000)::BIGINT AS hour_start,
       count(*) FILTER (WHERE vc >= 0) AS readings, count(*) FILTER (WHERE vc = -1) AS faulty,
       count(*) FILTER (WHERE vc IS NULL) AS missing,
       min(vc) FILTER (WHERE vc >= 0) AS min_vc, max(vc) FILTER (WHERE vc >= 0) AS max_vc,
       avg(vc) FILTER (WHERE vc >= 0)::DOUBLE AS avg_vc
FROM sensor_readings WHERE ts IS NOT NULL GROUP BY 1, 2
"""

SENSOR_ARRIVAL_WINDOW_SUM_SQL = """
SELECT id, (floor(arrival_ms / 10000) * 10000)::BIGINT AS window_start,
       (floor(arrival_ms / 10000) * 10000 + 10000)::BIGINT AS window_end,
       sum(vc::BIGINT)::BIGINT::VARCHAR AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY 1, 2, 3
"""

SENSOR_ARRIVAL_WINDOW_CONTENTS_SQL = """
SELECT id, (floor(arrival_ms / 10000) * 10000)::BIGINT AS window_start,
       (floor(arrival_ms / 10000) * 10000 + 10000)::BIGINT AS window_end,
       count(*)::BIGINT AS row_count,
       list({'seq': seq, 'ts': ts, 'vc': vc} ORDER BY seq) AS rows
FROM sensor_readings GROUP BY 1, 2, 3
"""

SENSOR_PROCESSING_TIMERS_SQL = """
SELECT id, arrival_ms + 10000 AS timer_ms, count(*)::BIGINT AS registrations,
       min(seq) AS first_seq
FROM sensor_readings GROUP BY 1, 2
"""

SENSOR_FILTER_ROUNDTRIP_SQL = """
SELECT seq, id, ts, vc, arrival_ms FROM sensor_readings WHERE ts > 2
"""

WINDOW_UDF_SENSOR_REDUCE_SQL = """
SELECT id, (floor(ts * 1000 / 10000) * 10000)::BIGINT AS window_start,
       (floor(ts * 1000 / 10000) * 10000 + 10000)::BIGINT AS window_end,
       arg_max(ts, seq) AS ts, sum(vc::BIGINT)::BIGINT AS vc_sum
FROM sensor_readings WHERE ts IS NOT NULL AND vc IS NOT NULL GROUP BY 1, 2, 3
"""

WINDOW_PROCESS_UDF_LONGEST_RISE_SQL = """
WITH r AS (SELECT id, seq, vc, arrival_ms - arrival_ms % 86400000 AS ws FROM sensor_readings WHERE vc IS NOT NULL),
f AS (SELECT *, CASE WHEN vc > lag(vc) OVER (PARTITION BY id, ws ORDER BY seq) THEN 0 ELSE 1 END AS begins FROM r),
g AS (SELECT *, sum(begins) OVER (PARTITION BY id, ws ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM f),
runs AS (SELECT id, ws, run, count(*) AS n, min(seq) AS first FROM g GROUP BY id, ws, run)
SELECT id, ws AS window_start, ws + 86400000 AS window_end, sum(n)::BIGINT AS readings,
       max(n)::BIGINT AS rise_length, (array_agg(first ORDER BY n DESC, first))[1] AS rise_start_seq
FROM runs GROUP BY id, ws
"""
