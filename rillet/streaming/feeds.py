"""Streaming jobs over landing folders of the line feed and the sensor readings.

Each job reads with the table's declared schema (no inference), keeps its read
position in a checkpoint under its own folder, and can be stopped and started
again without losing or repeating input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import split_fields
from rillet.functions.timefmt import floor_to
from rillet.session import job_dir, stable_key
from rillet.sources.lines import parse_sensor_lines
from rillet.sources.tables import SCHEMAS, stream_table
from rillet.streaming.runner import run_available, stateful_session, stored_state
from rillet.streaming.state import VersionedTable


def _folder(spark: SparkSession, job: str, base_dir: str, folder: str | None, *extra: str) -> str:
    return folder or job_dir(spark, job, stable_key(base_dir, *extra))


def resumable_line_ingest(spark: SparkSession, base_dir: str, channel: str | None = None,
                          folder: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the raw line feed in a table partitioned by channel, exactly once.

    Folders are named by ``feed``, a copy of the channel, so that the channel itself
    is read back from the files as the text it was.

    The file sink records every committed micro-batch in its own log, so a
    restarted job neither skips nor repeats files, and readers of the landed
    table only see committed files.
    """
    folder = _folder(spark, "resumable_line_ingest", base_dir, folder, channel or "")
    lines = stream_table(spark, base_dir, "text_lines", max_files_per_trigger)
    if channel:
        lines = lines.where(F.col("channel") == F.lit(channel))
    target = os.path.join(folder, "table")
    writer = (lines.withColumn("feed", F.col("channel")).writeStream.format("parquet").partitionBy("feed")
              .option("path", target))
    run_available(writer, os.path.join(folder, "checkpoint"))
    return spark.read.schema(SCHEMAS["text_lines"]).parquet(target).select("line_id", "channel", "line", "received_ms")


LANDED_LINES_SQL = "SELECT line_id, channel, line, received_ms FROM text_lines"


def socket_word_count_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word totals of the free-text feed.

    The state store holds one count per word; a micro-batch writes only the words
    that it brings, and the totals are read from there.
    """
    folder = _folder(spark, "socket_word_count", base_dir, folder)
    words = (stream_table(stateful_session(spark), base_dir, "text_lines", max_files_per_trigger)
             .where(F.col("channel") == F.lit("words"))
             .select(F.explode(split_fields(F.col("line"), " ")).alias("word")))
    run_available(words.groupBy("word").count().writeStream.format("noop").outputMode("update"),
                  os.path.join(folder, "checkpoint"))
    return stored_state(spark, folder).select("key.word", "value.*").toDF("word", "count")


def sensor_filter_roundtrip_stream(spark: SparkSession, base_dir: str, threshold: int = 2,
                                   folder: str | None = None) -> DataFrame:
    """Readings as a streaming view, filtered in SQL, appended to a table (insert only)."""
    folder = _folder(spark, "sensor_filter_roundtrip", base_dir, folder, str(threshold))
    stream_table(spark, base_dir, "sensor_readings").createOrReplaceTempView("sensor_stream")
    kept = spark.sql(
        f"SELECT seq, id, ts, vc, arrival_ms FROM sensor_stream WHERE ts > {int(threshold)}")
    target = os.path.join(folder, "table")
    writer = kept.writeStream.format("parquet").outputMode("append").option("path", target)
    run_available(writer, os.path.join(folder, "checkpoint"))
    return spark.read.schema(SCHEMAS["sensor_readings"]).parquet(target)


def sensor_line_window_reduce_stream(spark: SparkSession, base_dir: str, size_ms: int = 10_000,
                                     folder: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Sensor lines of the feed reduced per sensor and 10 s arrival window, as a stream.

    The state store keeps each window's last line and sum.  A micro-batch appends the
    windows that it changes, whole, to ``windows`` in the job's folder, where a window's
    newest row counts.  Bad lines are appended to ``quarantine``.
    """
    folder = _folder(spark, "sensor_line_window_reduce", base_dir, folder)
    windows = VersionedTable(spark, os.path.join(folder, "windows"),
                             "id string, window_start bigint, window_end bigint, ts bigint, vc_sum bigint")
    lines = (stream_table(stateful_session(spark), base_dir, "text_lines", max_files_per_trigger)
             .where(F.col("channel") == "sensor").transform(parse_sensor_lines))
    start = floor_to(F.col("received_ms"), size_ms).alias("window_start")
    reduced = (lines.where("ok").groupBy("id", start)
               .agg(F.max(F.struct("line_id", "ts")).alias("last"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum"))
               .select("id", "window_start", (F.col("window_start") + size_ms).alias("window_end"), "last.ts", "vc_sum"))
    run_available(reduced.writeStream.outputMode("update").foreachBatch(windows.write), os.path.join(folder, "checkpoint"))
    run_available(lines.where("not ok").select("line_id", "line").writeStream.format("parquet")
                  .option("path", os.path.join(folder, "quarantine")), os.path.join(folder, "quarantine-checkpoint"))
    return (windows.read_all().groupBy("id", "window_start", "window_end")
            .agg(F.max_by(F.struct("ts", "vc_sum"), "batch").alias("newest"))
            .select("id", "window_start", "window_end", "newest.*"))
