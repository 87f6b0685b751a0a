"""SQL jobs over the generated gauge table: a filtered sum inserted into a
declared sink table, and a view queried again with a narrower filter."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rillet.session import job_dir
from rillet.sources.tables import SCHEMAS, table_path

FILTERED_SUM_QUERY = """
SELECT id, sum(CAST(vc AS BIGINT)) AS sum_vc
FROM gauge_source WHERE id > {min_id} GROUP BY id
"""


def _declare_source(spark: SparkSession, base_dir: str) -> None:
    spark.read.schema(SCHEMAS["gauge_samples"]).parquet(
        table_path(base_dir, "gauge_samples")).createOrReplaceTempView("gauge_source")


def gauge_filtered_sum_sink(spark: SparkSession, base_dir: str, min_id: int = 5,
                            sink_table: str | None = None,
                            location: str | None = None) -> DataFrame:
    """Sum vc per id above ``min_id`` and INSERT the result into a declared sink table.

    The sink is created (with its own schema) before the insert; without a
    ``location`` it gets a fresh folder under the shared checkpoint root, and
    without a name a new one.  A table that exists is refused, never replaced.
    """
    _declare_source(spark, base_dir)
    where = location or job_dir(spark, "gauge_sum_sink")
    sink_table = sink_table or f"gauge_sum_sink_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {sink_table} (id INT, sum_vc BIGINT) USING parquet "
              f"LOCATION '{where}'")
    spark.sql(f"INSERT INTO {sink_table} " + FILTERED_SUM_QUERY.format(min_id=int(min_id)))
    return spark.table(sink_table)


def gauge_view_over_sum(spark: SparkSession, base_dir: str, min_id: int = 5,
                        outer_min_id: int = 7) -> DataFrame:
    """Register the filtered per-id sum as a view and select ``id > outer_min_id`` from it.

    Catalyst inlines the view, so the outer filter reaches the parquet scan.
    """
    _declare_source(spark, base_dir)
    spark.sql(FILTERED_SUM_QUERY.format(min_id=int(min_id))) \
        .createOrReplaceTempView("gauge_sum_by_id")
    return spark.sql(f"SELECT id, sum_vc FROM gauge_sum_by_id WHERE id > {int(outer_min_id)}")


# Reference SQL (DuckDB) over views named after the tables.

GAUGE_FILTERED_SUM_SINK_SQL = """
SELECT id, sum(vc::BIGINT)::BIGINT AS sum_vc FROM gauge_samples WHERE id > 5 GROUP BY id
"""

GAUGE_VIEW_OVER_SUM_SQL = """
SELECT id, sum(vc::BIGINT)::BIGINT AS sum_vc FROM gauge_samples WHERE id > 7 GROUP BY id
"""
