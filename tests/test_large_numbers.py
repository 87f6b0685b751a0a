"""Times and names at the edges of what the tables may hold."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rillet.functions.timefmt import floor_to
from rillet.operators.timers import first_reaching
from rillet.operators.windows import tumbling_start
from rillet.plans import gauge
from tests.frames import data_dir


def test_window_starts_are_exact_beyond_the_precision_of_doubles(spark):
    times = [90071992547409999, -1, 0, 9_999, 10_000]
    rows = spark.createDataFrame([(t,) for t in times], "ms bigint").select(
        "ms", tumbling_start(F.col("ms"), 10_000), floor_to(F.col("ms"), 10_000)).collect()
    assert all(r[1] == r[2] == r[0] // 10_000 * 10_000 for r in rows)


def test_levels_may_be_any_bigint(spark):
    top = 9_000_000_000_000_000_000
    levels = spark.createDataFrame([(1, -top), (2, 5), (3, top)], "position bigint, level bigint")
    probes = spark.createDataFrame([(-top,), (5,), (6,), (top,), (top + 1,)], "probe bigint")
    found = first_reaching(levels, "position", "level", probes, "probe", "first")
    assert {r.probe: r.first for r in found.collect()} == {-top: 1, 5: 2, 6: 3, top: 3, top + 1: None}


def test_an_existing_table_is_not_replaced(spark):
    spark.sql("CREATE TABLE kept_numbers (id INT) USING parquet")
    spark.sql("INSERT INTO kept_numbers VALUES (1)")
    with pytest.raises(AnalysisException):
        gauge.gauge_filtered_sum_sink(spark, data_dir("sf0.001"), sink_table="kept_numbers")
    assert spark.table("kept_numbers").count() == 1
    spark.sql("DROP TABLE kept_numbers")
