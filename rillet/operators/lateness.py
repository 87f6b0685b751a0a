"""Watermarks as audit columns over an arrival-ordered log, and late-row routing.

A watermark is the event-time progress a stream has declared before a row
arrives.  Given the log in arrival order, each policy is a running maximum
over the strictly earlier rows (computed by :func:`rillet.operators.ordered.running`):

* bounded out-of-orderness ``d``: ``max(event) - d - 1``;
* punctuated: ``max(event - 1)`` over marker rows only;
* declared by the source: ``max(declared)``.

A row is late when its event time is at or below the watermark in force, and
too late for a window ``[s, s + size)`` with allowed lateness ``L`` when that
watermark is at or beyond ``s + size - 1 + L``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Running, running


def with_progress(df: DataFrame, order_col: str, progress: Column, before: str = "max_before",
                  through: str | None = None,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add the running maximum of ``progress`` over earlier rows (and, optionally, through this row)."""
    specs = [Running(before, "max", progress)]
    out = running(df, order_col, specs, inclusive=False, rows_per_bucket=rows_per_bucket)
    if through:
        out = out.withColumn(through, F.greatest(F.col(before), progress))
    return out


def bounded_watermark(df: DataFrame, order_col: str, event_col: str, delay_ms: int,
                      wm_col: str = "wm", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
                      ) -> DataFrame:
    """Watermark before each row under bounded out-of-orderness ``delay_ms``."""
    out = with_progress(df, order_col, F.col(event_col), "__maxb",
                        rows_per_bucket=rows_per_bucket)
    return out.withColumn(wm_col, F.col("__maxb") - F.lit(delay_ms + 1)).drop("__maxb")


def is_late(event: Column, wm: Column) -> Column:
    """``event <= wm``; null when either side is null."""
    return event <= wm


def too_late_for_window(wm: Column, window_start: Column, size_ms: int,
                        lateness_ms: int = 0) -> Column:
    """The window's allowed lateness had passed when the row arrived."""
    return F.coalesce(wm >= window_start + F.lit(size_ms - 1 + lateness_ms), F.lit(False))
