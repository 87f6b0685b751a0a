""""A followed by B" matching: each start event takes its first later follower.

Per key, every start looks for the follower with the smallest time strictly
greater than its own; other events may come between and several starts may
share one follower.  That is a forward as-of lookup, computed as a running
minimum of follower times scanned from the latest event backwards (frames of
preceding rows keep the scan linear).  The scan is split like every running
aggregate here, so a key with a third of all events is still cut into ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Running, running


def first_follower(events: DataFrame, keys: list[str], ts_col: str, is_start: Column,
                   is_follower: Column, out_col: str = "follower_ts",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Start rows of ``events`` with the time of their first strictly later follower.

    Events that are neither starts nor followers are ignored; a start without
    a follower gets null.
    """
    tagged = (events.withColumn("__start", is_start).withColumn("__follow", is_follower)
              .where(F.col("__start") | F.col("__follow")))
    # Order key: time * 2, plus 1 for starts, so a follower at the same time as
    # a start sorts below it and never counts as "later".
    order = (F.col(ts_col) * 2 + F.col("__start").cast("bigint")).alias("__ord")
    scanned = running(tagged.withColumn("__ord", order), "__ord",
                      [Running(out_col, "min", F.when(F.col("__follow"), F.col(ts_col)))],
                      partition_by=keys, inclusive=True, descending=True,
                      rows_per_bucket=rows_per_bucket)
    return scanned.where(F.col("__start")).drop("__start", "__follow", "__ord")


def classify_matches(starts: DataFrame, ts_col: str, follower_col: str, within_ms: int
                     ) -> DataFrame:
    """Add ``matched`` (follower within ``within_ms``, strictly) to first-follower rows."""
    gap = F.col(follower_col) - F.col(ts_col)
    return starts.withColumn("matched", F.coalesce(gap < F.lit(within_ms), F.lit(False)))
