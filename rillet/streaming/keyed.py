"""A caller's function over whole windows of a stream, with keyed state and timers.

The state of a window is the list of what it counts so far.  A timer calls the
function once the watermark has passed the window, and the window's state is
cleared.  Windows that are still open when the available input ends are read from
the state store and given to the function as they are; their state stays, so a
later run goes on counting.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from rillet.functions.timefmt import floor_to
from rillet.functions.udfs import process_windows
from rillet.operators.windows import assign_windows
from rillet.session import job_dir, stable_key
from rillet.sources.tables import stream_table
from rillet.streaming.runner import run_available, stateful_session, stored_state

#: Called with a window's end and its (item, count) pairs in the items' order; gives rows.
WindowFunction = Callable[[int, Iterable[tuple[str, int]]], Iterable[tuple]]

TOP_URLS = "window_start bigint, window_end bigint, rank int, url string, views bigint"


class CountedWindows(StatefulProcessor):
    """Counts items per window and calls ``function`` for every window that is complete.

    Neighbouring windows, those that end within one slot of ``slot_ms``, share a key
    and a timer, so short windows do not each cost a call from Spark.
    """

    def __init__(self, function: WindowFunction, slot_ms: int, columns: list[str]):
        self.function, self.slot_ms, self.columns = function, slot_ms, columns

    def init(self, handle) -> None:
        self.handle = handle
        self.counts = handle.getListState("counts", "window_end array<bigint>, item array<string>, n array<bigint>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        counted = pd.concat(rows).groupby(["window_end", "item"], sort=False).size().reset_index(name="n")
        self.counts.appendValue(tuple(counted[c].tolist() for c in ("window_end", "item", "n")))
        self.handle.registerTimer(key[0] + self.slot_ms)
        yield pd.DataFrame(columns=self.columns)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        windows: dict[int, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        for counted in self.counts.get():
            for end, item, n in zip(*counted):
                windows[end][item] += n
        self.counts.clear()
        given = [row for end, items in sorted(windows.items()) for row in self.function(end, sorted(items.items()))]
        yield pd.DataFrame(given, columns=self.columns)

    def close(self) -> None:
        pass


def process_counted_windows(events: DataFrame, function: WindowFunction, schema: str, folder: str,
                            lateness_ms: int, slot_ms: int) -> DataFrame:
    """``function`` over every window of the stream ``events`` (window_end, item, event_ms), as rows of ``schema``.

    A window is complete once an event more than ``lateness_ms`` after its slot has
    been read; events that are later than that are left out.  ``folder`` keeps the
    read position, the state and the rows of complete windows.
    """
    spark = events.sparkSession
    columns = [field.split()[0] for field in schema.split(", ")]
    keyed = (events.withColumn("slot", floor_to(F.col("window_end") - 1, slot_ms))
             .withColumn("event_time", F.timestamp_millis("event_ms"))
             .withWatermark("event_time", f"{lateness_ms} milliseconds"))
    complete = keyed.groupBy("slot").transformWithStateInPandas(
        CountedWindows(function, slot_ms, columns), schema, "Append", "EventTime")
    result = os.path.join(folder, "complete")
    run_available(complete.writeStream.format("parquet").option("path", result), os.path.join(folder, "checkpoint"))
    still_open = (stored_state(spark, folder, "counts").select("list_element.*")
                  .select(F.inline(F.arrays_zip("window_end", "item", "n")))
                  .groupBy("window_end", "item").agg(F.sum("n").alias("n")))
    return spark.read.schema(schema).parquet(result).unionByName(
        process_windows(still_open, ["window_end"], ["item"], function, schema))


def top_urls(n: int, size_ms: int) -> WindowFunction:
    """A caller's function: the ``n`` most viewed urls of a window, equals by code point."""

    def rank(window_end: int, views: Iterable[tuple[str, int]]) -> Iterator[tuple]:
        best = heapq.nsmallest(n, views, key=lambda pair: (-pair[1], pair[0]))
        for place, (url, count) in enumerate(best, 1):
            yield window_end - size_ms, window_end, place, url, count

    return rank


def keyed_process_top_urls(spark: SparkSession, base_dir: str, n: int = 2, function: WindowFunction | None = None,
                           schema: str = TOP_URLS, size_ms: int = 10_000, slide_ms: int = 5_000,
                           lateness_ms: int = 86_400_000, slot_ms: int = 3_600_000, folder: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``n`` most viewed urls of each sliding window of the click stream, by a caller's function.

    Pass another ``function`` with its ``schema`` to run it instead.  Clicks up to
    ``lateness_ms`` late still count.
    """
    key = None if function else stable_key(base_dir, *map(str, (n, size_ms, slide_ms, lateness_ms, slot_ms)))
    clicks = stream_table(stateful_session(spark), base_dir, "click_log", max_files_per_trigger)
    windows = assign_windows(clicks.where("url is not null and event_ms is not null"), "event_ms", size_ms, slide_ms)
    return process_counted_windows(
        windows.select("window_end", F.col("url").alias("item"), "event_ms"), function or top_urls(n, size_ms), schema,
        folder or job_dir(spark, "keyed_top_urls", key), lateness_ms, slot_ms)
