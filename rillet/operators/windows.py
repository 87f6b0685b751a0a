"""Event-time windows over epoch-millisecond columns.

Windows are half-open ``[start, start + size)`` and aligned to the epoch, as
in the dataflow model.  On tables the bounds are computed with integer
arithmetic on the millisecond column (no timestamp conversion); a row of a
sliding window is expanded into the ``ceil(size / slide)`` windows holding it.
Aggregations after the expansion are partial-then-final hash aggregates, so a
hot key or a busy window is combined on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tumbling_start(ts_ms: Column, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` holding ``ts_ms``."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms).cast("bigint"))


def assign_windows(df: DataFrame, ts_col: str, size_ms: int, slide_ms: int | None = None,
                   start_col: str = "window_start", end_col: str | None = "window_end") -> DataFrame:
    """One output row per (input row, window holding it), with the bounds as columns.

    Tumbling windows are one integer expression.  Sliding windows use Spark's
    ``window`` function, planned as an ``Expand`` of ``ceil(size / slide)``
    projections inside the same code-generated stage.
    """
    ts = F.col(ts_col)
    if slide_ms is None or slide_ms == size_ms:
        out = df.withColumn(start_col, tumbling_start(ts, size_ms))
    else:
        win = F.window(F.timestamp_millis(ts), f"{size_ms} milliseconds",
                       f"{slide_ms} milliseconds")
        out = (df.withColumn("__win", win)
               .withColumn(start_col, F.unix_millis(F.col("__win.start")))
               .drop("__win"))
    if end_col:
        out = out.withColumn(end_col, F.col(start_col) + F.lit(size_ms))
    return out


def windowed_count(df: DataFrame, ts_col: str, keys: list[str], size_ms: int,
                   slide_ms: int | None = None, count_col: str = "count") -> DataFrame:
    """Rows per key and window: ``keys, window_start, window_end, count``."""
    win = assign_windows(df.select(*keys, ts_col), ts_col, size_ms, slide_ms, end_col=None)
    return (win.groupBy(*keys, "window_start").agg(F.count(F.lit(1)).alias(count_col))
            .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
            .select(*keys, "window_start", "window_end", count_col))


def windowed_distinct(df: DataFrame, ts_col: str, distinct_col: str, size_ms: int,
                      slide_ms: int | None = None, keys: list[str] | tuple[str, ...] = (),
                      rows_col: str | None = None, distinct_name: str = "distinct") -> DataFrame:
    """Exact distinct values (and optionally rows) per key and window.

    Two aggregation levels: first one row per (window, value) with its row
    count, then a count of those rows per window.  No step holds a window's
    whole value set in one buffer, and a window with millions of values is
    spread over the shuffle like any other key.
    """
    keys = list(keys)
    win = assign_windows(df.select(*keys, ts_col, distinct_col), ts_col, size_ms, slide_ms,
                         end_col=None)
    per_value = win.groupBy(*keys, "window_start", distinct_col).agg(
        F.count(F.lit(1)).alias("__rows"))
    aggs = [F.count(F.col(distinct_col)).alias(distinct_name)]
    if rows_col:
        aggs.append(F.sum("__rows").alias(rows_col))
    return (per_value.groupBy(*keys, "window_start").agg(*aggs)
            .withColumn("window_end", F.col("window_start") + F.lit(size_ms)))


def cumulative_ticks(df: DataFrame, ts_col: str, keys: list[str], size_ms: int, step_ms: int,
                     count_col: str = "clicks") -> DataFrame:
    """Early results of a tumbling window, one per elapsed ``step_ms``.

    For every key, window and tick ``start + step, start + 2 step, ..., end``
    the count of rows with ``ts < tick``; ticks before the first row are
    omitted.  Rows are first counted per step slot, so at most ``size / step``
    slots per key and window are added up.
    """
    ts = F.col(ts_col)
    last = F.col("window_start") + F.lit(size_ms // step_ms * step_ms)
    slots = (df.select(*keys, tumbling_start(ts, size_ms).alias("window_start"), ts.alias("__ts"))
             .withColumn("__tick", F.col("__ts") - F.pmod(F.col("__ts") - F.col("window_start"), F.lit(step_ms)) + F.lit(step_ms))
             .where(F.col("__tick") <= last)
             .groupBy(*keys, "window_start", "__tick").agg(F.count(F.lit(1)).alias("__n")))
    return (counts_at_ticks(slots, keys, "__tick", "__n", last, step_ms, count_col)
            .select(*keys, "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"), "tick_ms", count_col))


def counts_at_ticks(slots: DataFrame, keys: list[str], first_tick: str, n: str, last_tick: Column, step_ms: int,
                    count_col: str = "clicks") -> DataFrame:
    """The total so far at every tick, from counts ``n`` by the first tick that includes them.

    ``slots`` has one row per key, ``window_start`` and ``first_tick``.  A total holds
    until the window's next slot, so ticks are only written out once they are
    final: what is shuffled and sorted is the slots.
    """
    in_order = Window.partitionBy(*keys, "window_start").orderBy(first_tick)
    until = F.coalesce(F.lead(first_tick).over(in_order) - F.lit(step_ms), last_tick)
    return (slots.withColumn(count_col, F.sum(n).over(in_order)).withColumn("__until", until)
            .withColumn("tick_ms", F.explode(F.sequence(F.col(first_tick), F.col("__until"), F.lit(step_ms).cast("bigint"))))
            .drop("__until"))
