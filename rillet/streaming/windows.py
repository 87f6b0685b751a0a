"""Windowed counts on a stream with Spark's own event-time watermark.

``withWatermark`` lets Spark drop state for windows the watermark has passed
and, in append mode, emit each window once, when it closes.  Spark moves the
watermark once per micro-batch (the largest event time seen minus the delay),
which is coarser than a per-row watermark but needs no state of our own; the
jobs that need the per-row rule are in :mod:`rillet.streaming.clicks`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.timefmt import event_time
from rillet.session import job_dir, stable_key
from rillet.sources.tables import stream_table
from rillet.streaming.runner import run_available

OUTPUT_DDL = "url string, window_start bigint, window_end bigint, views bigint"


def url_window_counts_stream(spark: SparkSession, base_dir: str, size_ms: int = 10_000,
                             slide_ms: int = 5_000, delay_ms: int = 2_000,
                             folder: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Clicks per url and sliding window, each window appended once it closes.

    Windows still open when the available input ends stay in the state store
    and are emitted by a later run, once newer clicks move the watermark.
    """
    folder = folder or job_dir(spark, "url_window_counts_stream",
                               stable_key(base_dir, str(size_ms), str(slide_ms), str(delay_ms)))
    clicks = (stream_table(spark, base_dir, "click_log", max_files_per_trigger)
              .where(F.col("url").isNotNull() & F.col("event_ms").isNotNull())
              .withColumn("event_ts", event_time(F.col("event_ms")))
              .withWatermark("event_ts", f"{delay_ms} milliseconds"))
    counts = (clicks.groupBy(F.window("event_ts", f"{size_ms} milliseconds",
                                      f"{slide_ms} milliseconds"), "url")
              .agg(F.count(F.lit(1)).alias("views"))
              .select("url", F.unix_millis(F.col("window.start")).alias("window_start"),
                      F.unix_millis(F.col("window.end")).alias("window_end"), "views"))
    target = os.path.join(folder, "table")
    writer = counts.writeStream.format("parquet").outputMode("append").option("path", target)
    run_available(writer, os.path.join(folder, "checkpoint"))
    return spark.read.schema(OUTPUT_DDL).parquet(target)
