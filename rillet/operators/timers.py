"""Event-time timers replayed over an arrival-ordered log.

A keyed event-time timer set for time ``T`` fires after the first row ``r``
(at or after the row that set it) on which the watermark rises and reaches
``T``.  Because the watermark never falls, that row is

* the first row whose watermark reaches ``T`` - call it ``q(T)`` - when the
  timer was set at or before ``q(T)``;
* otherwise the first row at or after the setting row on which the
  watermark rises (it is already past ``T``).

``q(T)`` is an as-of lookup of ``T`` into the rising watermark, and "next
rising row" is a running minimum scanned backwards; both are distributed
scans (:mod:`rillet.operators.ordered`).  A second registration of a timer
that is still pending is absorbed: registrations of one (key, time) that
would fire after the same row collapse into the first of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Running, running


def first_reaching(levels: DataFrame, order_col: str, level_col: str, probes: DataFrame,
                   probe_col: str, out_col: str,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For each distinct probe value ``v``: the smallest ``order_col`` whose level is >= ``v``.

    ``levels`` must be non-decreasing in ``order_col`` (a running maximum).
    Returns ``probe_col, out_col`` with null where no level reaches ``v``.
    The lookup is a backwards running minimum over the union of levels and
    probes, ordered by value with levels placed after equal probes.
    """
    lv = (levels.where(F.col(level_col).isNotNull())
          .groupBy(level_col).agg(F.min(order_col).alias("__pos"))
          .select((F.col(level_col).cast("decimal(20,0)") * 2 + 1).alias("__k"), F.col("__pos"),
                  F.lit(None).cast(probes.schema[probe_col].dataType).alias("__probe")))
    pr = (probes.where(F.col(probe_col).isNotNull()).select(probe_col).distinct()
          .select((F.col(probe_col).cast("decimal(20,0)") * 2 + 0).alias("__k"), F.lit(None).cast("bigint").alias("__pos"),
                  F.col(probe_col).alias("__probe")))
    scanned = running(lv.unionByName(pr), "__k", [Running("__first", "min", F.col("__pos"))],
                      inclusive=True, descending=True, rows_per_bucket=rows_per_bucket)
    return (scanned.where(F.col("__probe").isNotNull())
            .select(F.col("__probe").alias(probe_col), F.col("__first").alias(out_col)))


def with_watermark_steps(df: DataFrame, order_col: str, event_col: str, delay_ms: int,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``wm_before``, ``wm_after``, ``max_through`` and ``rises`` for a bounded watermark.

    ``rises`` marks rows on which the watermark moves up (the first row always).
    """
    ev = F.col(event_col)
    out = running(df, order_col, [Running("__maxb", "max", ev)], inclusive=False,
                  rows_per_bucket=rows_per_bucket)
    through = F.greatest(F.col("__maxb"), ev)
    return (out.withColumn("max_through", through)
            .withColumn("wm_before", F.col("__maxb") - F.lit(delay_ms + 1))
            .withColumn("wm_after", F.col("max_through") - F.lit(delay_ms + 1))
            .withColumn("rises", F.col("__maxb").isNull() | (ev > F.col("__maxb")))
            .drop("__maxb"))


def with_next_rise(steps: DataFrame, order_col: str,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``next_rise``: the first row at or after this one on which the watermark rises."""
    return running(steps, order_col,
                   [Running("next_rise", "min", F.when(F.col("rises"), F.col(order_col)))],
                   inclusive=True, descending=True, rows_per_bucket=rows_per_bucket)


def fire_after(steps: DataFrame, order_col: str, timer_col: str, delay_ms: int,
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``fires_after`` for rows that set a timer at ``timer_col`` (null: end of input).

    ``steps`` comes from :func:`with_watermark_steps` and :func:`with_next_rise`.
    """
    thresholds = steps.select((F.col(timer_col) + F.lit(delay_ms + 1)).alias("__thr"))
    reach = first_reaching(steps, order_col, "max_through", thresholds, "__thr", "__q",
                           rows_per_bucket=rows_per_bucket)
    joined = (steps.withColumn("__thr", F.col(timer_col) + F.lit(delay_ms + 1))
              .join(reach, on="__thr", how="left"))
    fires = (F.when(F.col("__q").isNull(), F.lit(None).cast("bigint"))
             .when(F.col(order_col) <= F.col("__q"), F.col("__q"))
             .otherwise(F.col("next_rise")))
    return joined.withColumn("fires_after", fires).drop("__thr", "__q")
