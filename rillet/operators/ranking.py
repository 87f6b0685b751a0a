"""Top-N per group and top-k of a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of every group under ``order``, numbered from 1.

    ``order`` must be a total order within a group (add a tie-break column);
    then the result does not depend on partitioning.  Spark plans the filter
    on ``row_number`` as a per-partition group limit before the shuffle, so
    each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def top_k(df: DataFrame, value_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` largest non-null values of a column with their rank (1 = largest).

    Duplicates keep separate ranks.  ``orderBy().limit()`` is planned as a
    per-partition top-k followed by one merge of ``k`` rows per partition.
    """
    top = df.where(F.col(value_col).isNotNull()).select(value_col) \
        .orderBy(F.col(value_col).desc()).limit(k)
    return (top.withColumn(rank_col, F.row_number().over(
        Window.orderBy(F.col(value_col).desc())))
        .select(F.col(value_col).alias("value"), F.col(rank_col).cast("int")))
