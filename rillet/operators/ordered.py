"""Running aggregates over an arrival order, computed without a single task.

Watermarks, running totals and "first later event" lookups all need, for each
row, an aggregate over every row that came before it.  A window ordered over
the whole table (or over one hot key) would send all those rows to one task.
Instead the order is cut into ranges of about ``rows_per_bucket`` rows:

1. range boundaries are quantiles of a random sample of the order column, some
   values per range, so the ranges hold similar row counts however the order
   values are spread;
2. each range is scanned on its own (``Window.partitionBy(keys, bucket)``);
3. the per-range totals, one row per (keys, bucket), are scanned in turn to
   give what every earlier range carries in;
4. the carry is joined back on (keys, bucket) and combined with the in-range
   result.

For a table smaller than one range the bucket is a constant and steps 3-4 are
skipped.  Only the sample (``SAMPLE_PER_BUCKET`` numbers per range) reaches the
driver; it decides where ranges are cut, never what a row's result is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows per ordered range.  A range is sorted inside one task, so this is the
#: largest group a single task handles; sorts of this size spill comfortably.
DEFAULT_ROWS_PER_BUCKET = 4_000_000

#: At most this many ranges: beyond it ranges grow past ``rows_per_bucket``
#: (sorts spill) so the boundary list in the plan stays a few hundred kB.
MAX_BUCKETS = 100_000

#: Order values sampled per range: ranges keep within about 30 % of their target
#: size, and the sample for ``MAX_BUCKETS`` ranges is about 40 MB.
SAMPLE_PER_BUCKET = 50

#: Above this many (key, range) rows the carry table is joined by shuffle.
MAX_BROADCAST_BUCKETS = 1_000_000

_BUCKET = "__rng_bucket"
_HOT = "__rng_hot"
_ORDER_DOUBLE = "__rng_order_d"

_AGGS = {
    "max": (F.max, F.max),
    "min": (F.min, F.min),
    "sum": (F.sum, F.sum),
    "count": (F.count, F.sum),
}


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``how`` of ``value`` written to ``name``."""

    name: str
    how: str
    value: Column


def _combine(how: str, carry: Column, inner: Column) -> Column:
    if how == "max":
        return F.greatest(carry, inner)
    if how == "min":
        return F.least(carry, inner)
    return (F.when(carry.isNull(), inner)
            .when(inner.isNull(), carry)
            .otherwise(carry + inner))


def range_buckets(df: DataFrame, order_col: str,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                  force: bool = False) -> tuple[DataFrame, int]:
    """Add a bucket column whose value rises with ``order_col``.

    Returns the frame and the number of buckets.  Equal order values always
    share a bucket, so ties are never split across ranges.  ``force`` cuts at
    least two ranges even when the table is small (used for hot keys).
    """
    n = df.select(order_col).count()
    nb = min(MAX_BUCKETS, max(1, math.ceil(n / max(1, rows_per_bucket))))
    if force:
        nb = max(nb, 2)
    if nb == 1:
        return df.withColumn(_BUCKET, F.lit(0)), 1
    sample = (df.select(F.col(order_col).cast("double").alias("v"))
              .where(F.col("v").isNotNull() & (F.rand(0) < SAMPLE_PER_BUCKET * nb / max(1, n)))
              .toArrow()["v"].to_numpy())
    if not len(sample):
        return df.withColumn(_BUCKET, F.lit(0)), 1
    cuts = np.unique(np.quantile(sample, np.arange(1, nb) / nb, method="lower")).tolist()
    splits = [-math.inf] + cuts + [math.inf]
    from pyspark.ml.feature import Bucketizer

    bucketizer = Bucketizer(splits=splits, inputCol=_ORDER_DOUBLE, outputCol=_BUCKET,
                            handleInvalid="keep")
    staged = df.withColumn(_ORDER_DOUBLE, F.col(order_col).cast("double"))
    out = (bucketizer.transform(staged)
           .withColumn(_BUCKET, F.col(_BUCKET).cast("int"))
           .drop(_ORDER_DOUBLE))
    return out, len(splits) - 1


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                    broadcast_right: bool) -> DataFrame:
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, on=cond, how="left")
    return joined.drop(*[f"__r_{k}" for k in keys])


def _hot_keys(df: DataFrame, keys: list[str], rows_per_bucket: int) -> list:
    """Keys holding more than ``rows_per_bucket`` rows (at most n / rows_per_bucket)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") > rows_per_bucket).select(*keys).collect())


def running(df: DataFrame, order_col: str, specs: list[Running],
            partition_by: list[str] | tuple[str, ...] = (),
            inclusive: bool = True, descending: bool = False,
            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add running aggregates over ``order_col`` (per ``partition_by`` key).

    ``inclusive`` includes the row itself in its frame; otherwise the frame is
    the strictly earlier rows.  ``descending`` runs the scan from the largest
    order value down, which turns "every later row" lookups into running ones.
    Nulls in a value are ignored, as in the ordinary aggregates; a frame with
    no value gives null (0 for ``count``).

    Without keys the whole order is cut into ranges.  With keys, ordinary keys
    are scanned whole inside one task; only keys holding more than
    ``rows_per_bucket`` rows (there can be at most ``n / rows_per_bucket`` of
    them) are cut into ranges and stitched back together.
    """
    keys = list(partition_by)
    spark = df.sparkSession
    if keys:
        hot = _hot_keys(df, keys, rows_per_bucket)
        if hot:
            bucketed, nb = range_buckets(df, order_col, rows_per_bucket, force=True)
            hot_df = spark.createDataFrame(hot, df.select(*keys).schema) \
                .withColumn(_HOT, F.lit(True))
            # The hot-key list is bounded by n / rows_per_bucket rows.
            bucketed = _null_safe_join(bucketed, hot_df, keys, broadcast_right=True)
            bucketed = (bucketed.withColumn(_HOT, F.coalesce(F.col(_HOT), F.lit(False)))
                        .withColumn(_BUCKET, F.when(F.col(_HOT), F.col(_BUCKET))
                                    .otherwise(F.lit(0))))
            carry_rows_bound = len(hot) * nb
        else:
            bucketed, nb = df.withColumn(_BUCKET, F.lit(0)), 1
            carry_rows_bound = 0
    else:
        bucketed, nb = range_buckets(df, order_col, rows_per_bucket)
        bucketed = bucketed.withColumn(_HOT, F.lit(True))
        carry_rows_bound = nb

    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    end = Window.currentRow if inclusive else -1
    if keys or nb > 1:
        w_in = Window.partitionBy(*keys, _BUCKET).orderBy(order)
    else:
        w_in = Window.orderBy(order)
    w_in = w_in.rowsBetween(Window.unboundedPreceding, end)

    inner_names = {s.name: f"__in_{s.name}" for s in specs}
    value_names = {s.name: f"__v_{s.name}" for s in specs}
    valued = bucketed
    for s in specs:
        valued = valued.withColumn(value_names[s.name], s.value)
    staged = valued
    for s in specs:
        agg, _ = _AGGS[s.how]
        staged = staged.withColumn(inner_names[s.name],
                                   agg(F.col(value_names[s.name])).over(w_in))

    if nb == 1:
        out = staged
        for s in specs:
            col = F.col(inner_names[s.name])
            if s.how == "count":
                col = F.coalesce(col, F.lit(0))
            out = out.withColumn(s.name, col)
    else:
        # Only ranges of cut keys carry anything in: at most (hot keys x ranges) rows.
        totals = valued.where(F.col(_HOT)).groupBy(*keys, _BUCKET).agg(
            *[_AGGS[s.how][0](F.col(value_names[s.name])).alias(value_names[s.name])
              for s in specs])
        bucket_order = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
        w_carry = (Window.partitionBy(*keys).orderBy(bucket_order) if keys
                   else Window.orderBy(bucket_order))
        w_carry = w_carry.rowsBetween(Window.unboundedPreceding, -1)
        carry_names = {s.name: f"__c_{s.name}" for s in specs}
        carry = totals.select(
            *keys, _BUCKET,
            *[_AGGS[s.how][1](F.col(value_names[s.name])).over(w_carry)
              .alias(carry_names[s.name]) for s in specs])
        # The carry table has at most one row per (hot key, range); broadcast
        # it only while that bound is small, else join by shuffle.
        small = carry_rows_bound <= MAX_BROADCAST_BUCKETS
        joined = _null_safe_join(staged, carry, keys + [_BUCKET], broadcast_right=small)
        out = joined
        for s in specs:
            col = _combine(s.how, F.col(carry_names[s.name]), F.col(inner_names[s.name]))
            if s.how == "count":
                col = F.coalesce(col, F.lit(0))
            out = out.withColumn(s.name, col)
        out = out.drop(*carry_names.values())

    return out.drop(_BUCKET, _HOT, *inner_names.values(), *value_names.values())
