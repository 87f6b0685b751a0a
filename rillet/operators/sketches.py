"""Mergeable frequency summaries for approximate heavy hitters.

Each input partition summarises its values with the Misra-Gries rule: keep
the ``k`` most frequent values with their counts lowered by the (k+1)-th
largest count, which undercounts any value by at most n_i / (k + 1).  The
summaries - at most ``k`` rows per partition instead of every distinct
value - are summed per value in one small shuffle, so a value's estimate is
below its true count by less than ``eps * N`` when ``k + 1 > 1 / eps``.
"""

from __future__ import annotations

import math
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summarise(col: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        total = 0
        for batch in batches:
            values = batch[col].dropna()
            total += len(values)
            vc = values.value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        if counts is None or total == 0:
            return
        counts = counts.sort_values(ascending=False, kind="stable")
        floor = int(counts.iloc[k]) if len(counts) > k else 0
        top = counts.iloc[:k] - floor
        top = top[top > 0]
        yield pd.DataFrame({"value": top.index.astype(object), "est": top.astype("int64").values,
                            "is_total": False})
        yield pd.DataFrame({"value": [None], "est": [total], "is_total": [True]})
    return summarise


def heavy_hitters(df: DataFrame, col: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Values of ``col`` holding at least ``phi`` of the non-null rows, with estimates.

    Every value with true count >= phi * N is reported; none below
    (phi - eps) * N is; each estimate is within eps * N below the true count.
    Returns ``value, est``.
    """
    k = math.floor(1.0 / eps)
    # N is a plain count in the JVM; the Python summaries are computed once.
    n = df.where(F.col(col).isNotNull()).count()
    summaries = df.select(col).mapInPandas(
        _summarise(col, k), f"value {df.schema[col].dataType.simpleString()}, est bigint, "
                            "is_total boolean")
    merged = (summaries.where(~F.col("is_total")).groupBy("value")
              .agg(F.sum("est").alias("est")))
    bar = (phi - eps) * n
    return merged.where(F.col("est") >= F.lit(bar)) \
        .select("value", F.col("est").cast("bigint").alias("est"))
