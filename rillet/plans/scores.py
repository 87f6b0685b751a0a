"""Score-sheet jobs: weighted averages and top scores, natively and through
caller-written aggregate and table-aggregate functions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.udfs import Accumulator, grouped_two_level, register_aggregate
from rillet.operators.ranking import top_k
from rillet.sources.tables import read_table


def weighted_score_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per name: sum(score x weight) / sum(weight) over rows with both values.

    Both sums are exact 64-bit integers; a name whose weights sum to 0, or with
    no usable row, gets null.  Null names form one group.
    """
    s = read_table(spark, base_dir, "score_sheet")
    usable = F.col("score").isNotNull() & F.col("weight").isNotNull()
    agg = s.groupBy("name").agg(
        F.sum(F.when(usable, F.col("score").cast("bigint") * F.col("weight").cast("bigint")))
        .alias("sw"),
        F.sum(F.when(usable, F.col("weight").cast("bigint"))).alias("w"))
    return agg.select("name", F.when(F.col("w") != 0, F.col("sw") / F.col("w"))
                      .cast("double").alias("weighted_avg"))


def top_two_scores(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """The ``k`` largest non-null scores of the whole sheet with their rank."""
    return top_k(read_table(spark, base_dir, "score_sheet"), "score", k)


def _wavg_accumulate(score: pd.Series, weight: pd.Series) -> list:
    s = score.to_numpy(dtype="float64", na_value=np.nan)
    w = weight.to_numpy(dtype="float64", na_value=np.nan)
    usable = ~(np.isnan(s) | np.isnan(w))
    s, w = s[usable].astype(np.int64), w[usable].astype(np.int64)
    return [int(np.dot(s, w)), int(w.sum())]


def _wavg_merge(parts) -> list:
    return [int(parts[:, 0].sum()), int(parts[:, 1].sum())]


def _wavg_value(summary: list):
    return None if summary[1] == 0 else summary[0] / summary[1]


#: Example caller aggregate: (sum of score x weight, sum of weight) -> their quotient.
WEIGHTED_AVG = Accumulator(accumulate=_wavg_accumulate, merge=_wavg_merge, value=_wavg_value)


def aggregate_udf_weighted_avg(spark: SparkSession, base_dir: str, name: str = "weighted_avg",
                               rows_per_group: int = 1_000_000) -> DataFrame:
    """A caller's aggregate function registered by name and called from SQL GROUP BY.

    Spark gives a pandas aggregate its whole group at once, so the SQL runs it
    in two levels: names holding more than ``rows_per_group`` rows (at most
    n / rows_per_group of them, joined in by broadcast) are split by input
    partition and summarised per piece; every other name is one group.  The
    outer level merges the few summaries of each name.
    """
    partial, final = register_aggregate(spark, name, WEIGHTED_AVG, "double")
    sheet = read_table(spark, base_dir, "score_sheet")
    sheet.createOrReplaceTempView("score_sheet_v")
    hot = (sheet.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") > rows_per_group).select("name").collect())
    spark.createDataFrame(hot, "name string").createOrReplaceTempView("score_sheet_hot_names")
    return spark.sql(f"""
        SELECT name, {final}(acc) AS weighted_avg FROM (
          SELECT s.name, {partial}(s.score, s.weight) AS acc
          FROM score_sheet_v s
          LEFT JOIN (SELECT /*+ BROADCAST(h) */ name FROM score_sheet_hot_names h) h
            ON s.name <=> h.name
          GROUP BY s.name,
                   CASE WHEN h.name IS NOT NULL THEN spark_partition_id() ELSE -1 END)
        GROUP BY name""")


def best_two(frame: pd.DataFrame) -> pd.DataFrame:
    """Example caller table-aggregate: the two largest values of each name, ranked.

    It can be applied to its own output, which is what lets it run in two levels.
    """
    top = frame.sort_values("value", ascending=False, kind="stable")
    rank = top.groupby("name", dropna=False, sort=False).cumcount() + 1
    top = top.assign(rank=rank)
    top = top[top["rank"] <= 2]
    return pd.DataFrame({"name": top["name"].to_numpy(), "value": top["value"].to_numpy(),
                         "rank": top["rank"].to_numpy()})


def table_aggregate_udf_top2(spark: SparkSession, base_dir: str, fn=best_two) -> DataFrame:
    """A caller's many-in, many-out function per name: its two best scores."""
    s = (read_table(spark, base_dir, "score_sheet").where(F.col("score").isNotNull())
         .select("name", F.col("score").alias("value")))
    return grouped_two_level(s, ["name"], fn, "name string, value int, rank int")


# Reference SQL (DuckDB) over views named after the tables.

WEIGHTED_SCORE_AVERAGE_SQL = """
SELECT name,
       CASE WHEN sum(weight::BIGINT) FILTER (WHERE score IS NOT NULL AND weight IS NOT NULL) = 0
            THEN NULL
            ELSE (sum(score::BIGINT * weight::BIGINT)
                    FILTER (WHERE score IS NOT NULL AND weight IS NOT NULL))::DOUBLE
                 / sum(weight::BIGINT) FILTER (WHERE score IS NOT NULL AND weight IS NOT NULL)
       END AS weighted_avg
FROM score_sheet GROUP BY name
"""

AGGREGATE_UDF_WEIGHTED_AVG_SQL = WEIGHTED_SCORE_AVERAGE_SQL

TOP_TWO_SCORES_SQL = """
SELECT score AS value, rank::INTEGER AS rank FROM (
  SELECT score, row_number() OVER (ORDER BY score DESC) AS rank
  FROM score_sheet WHERE score IS NOT NULL) WHERE rank <= 2
"""

TABLE_AGGREGATE_UDF_TOP2_SQL = """
SELECT name, score AS value, rank::INTEGER AS rank FROM (
  SELECT name, score, row_number() OVER (PARTITION BY name ORDER BY score DESC) AS rank
  FROM score_sheet WHERE score IS NOT NULL) WHERE rank <= 2
"""
