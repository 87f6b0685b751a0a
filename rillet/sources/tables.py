"""Declared schemas and readers for the event tables.

Schemas are fixed before a job starts and never inferred from data, so a
reader pushes the projection and filters of the job straight into the parquet
scan and a stream can be started on a folder that is still empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: Column declarations of every table the jobs read (Spark DDL strings).
SCHEMAS = {
    "click_log": "offset_id bigint, user_name string, url string, event_ms bigint, "
                 "arrival_ms bigint, source_wm_ms bigint",
    "sensor_readings": "seq bigint, id string, ts bigint, vc int, arrival_ms bigint",
    "order_events": "user_id string, order_id string, event_type string, event_ms bigint",
    "order_checkouts": "checkout_id bigint, order_id string, opened_ms bigint, channel string, "
                       "pay_method string, items int, cart_cents bigint, past_orders int",
    "score_sheet": "name string, score int, weight int",
    "text_lines": "line_id bigint, channel string, line string, received_ms bigint",
    "gauge_samples": "id int, ts bigint, vc int",
    "hub_snapshot": "hub_id bigint, hub_name string, city string, address string, "
                    "capacity int, updated_ms bigint, snap_pos bigint",
    "change_log": "log_pos bigint, record string",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def landing_path(base_dir: str, name: str) -> str:
    """All that lands as table ``name``: ``<name>.parquet`` and ``<name>-<anything>.parquet``, files or folders."""
    return os.path.join(base_dir, f"{name}{{,-*}}.parquet")


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of the files that land in ``base_dir``.

    A table may be one file, a folder of part files, or several of either that
    land as ``<name>-<anything>.parquet``; other tables may share ``base_dir``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names or list(SCHEMAS):
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text files landing in ``folder`` as an unbounded stream of lines (``value``).

    The file-based equivalent of a socket text feed: every line of every new
    file becomes one row, and the read position is kept by the query's
    checkpoint.
    """
    return spark.readStream.text(folder)
