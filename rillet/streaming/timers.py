"""Timers over streams that stay pending over micro-batches and restarts.

What a live job would keep as timers per key is a table of pending timers
here: each micro-batch adds its rows to it, appends the timers that fired and
carries the others.  Watermarks move row by row, so the firings don't depend
on how many rows land together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from rillet.functions.timefmt import floor_to, seconds_to_ms
from rillet.operators.ordered import Running, running
from rillet.operators.timers import first_reaching
from rillet.session import ROWS_PER_TASK, job_dir, stable_key, tasks_for
from rillet.sources.tables import stream_table
from rillet.streaming.clicks import batch_max, with_row_watermark
from rillet.streaming.runner import run_batches, stateful_session
from rillet.streaming.state import VersionedTable

_SILENCE = "id string, timer_ms bigint, last_seq bigint, readings bigint"


def silence_timers(readings: DataFrame, delay_ms: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The timers that each id's readings leave, with ``fired`` false for the one still pending.

    ``readings`` has (id, arrival_ms, seq, readings), the last being how many
    readings a row stands for.  A reading replaces its id's pending timer by one at
    ``arrival_ms + delay_ms``, which fires if no other arrives before that.
    Readings within one slot of ``delay_ms`` always replace each other's timer.

    Few readings share a slot, so they are dealt out before they are grouped: each
    task sorts about ``rows_per_task`` of them, and of a busy id only its slots meet in one task.
    """
    tasks = tasks_for(readings.count(), rows_per_task)
    in_order = Window.partitionBy("id").orderBy("slot")
    slots = (readings.withColumn("slot", floor_to(F.col("arrival_ms"), delay_ms)).repartition(tasks, "id", "slot")
             .groupBy("id", "slot")
             .agg(F.min("arrival_ms").alias("first_ms"), F.max(F.struct("arrival_ms", "seq")).alias("last"),
                  F.sum("readings").alias("n"))
             .repartition(tasks, "id"))
    timer = F.col("last.arrival_ms") + delay_ms
    return (slots.withColumn("next_ms", F.lead("first_ms").over(in_order))
            .withColumn("through", F.sum("n").over(in_order))
            .where(F.col("next_ms").isNull() | (F.col("next_ms") >= timer))
            .select("id", timer.alias("timer_ms"), F.col("last.seq").alias("last_seq"),
                    (F.col("through") - F.coalesce(F.lag("through").over(in_order), F.lit(0))).alias("readings"),
                    F.col("next_ms").isNotNull().alias("fired")))


def processing_time_timer_stream(spark: SparkSession, base_dir: str, delay_ms: int = 10_000,
                                 folder: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alarms for sensors from which nothing arrived for ``delay_ms``, one row each.

    Columns: id, timer_ms (when it fired), last_seq (the reading before the
    silence) and readings (the sensor's readings since its previous alarm).
    Time is the readings' arrival time, in which they land.  At the end of the
    available input time runs on, so pending timers are returned as well; a
    later run goes on with them as they were.
    """
    folder = folder or job_dir(spark, "processing_time_timers", stable_key(base_dir, str(delay_ms)))
    fired = VersionedTable(spark, os.path.join(folder, "fired"), _SILENCE)
    pending = VersionedTable(spark, os.path.join(folder, "pending"), _SILENCE)

    def process(batch: DataFrame, batch_id: int) -> None:
        carried = pending.read_before(batch_id).select(
            "id", (F.col("timer_ms") - delay_ms).alias("arrival_ms"), F.col("last_seq").alias("seq"), "readings")
        rows = carried.unionByName(batch.select("id", "arrival_ms", "seq", F.lit(1).cast("bigint").alias("readings")))
        timers = silence_timers(rows, delay_ms).persist()
        fired.write(timers.where("fired"), batch_id)
        pending.write(timers.where("not fired"), batch_id)
        timers.unpersist()

    run_batches(stream_table(spark, base_dir, "sensor_readings", max_files_per_trigger), folder, process)
    return fired.read_all().drop("batch").unionByName(pending.read(pending.latest_id()))


class SilenceAlarm(StatefulProcessor):
    """Per sensor one timer, ``delay_ms`` after its latest reading by the clock of the machine that reads it."""

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.pending = handle.getValueState("pending", "timer_ms bigint, last_seq bigint, readings bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new, readings = pd.concat(rows)["seq"], 0
        if self.pending.exists():
            timer, _, readings = self.pending.get()
            self.handle.deleteTimer(timer)
        timer = timerValues.getCurrentProcessingTimeInMs() + self.delay_ms
        self.handle.registerTimer(timer)
        self.pending.update((timer, int(new.max()), readings + len(new)))
        yield pd.DataFrame(columns=["id", "timer_ms", "last_seq", "readings"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        timer, last_seq, readings = self.pending.get()
        self.pending.clear()
        yield pd.DataFrame({"id": [key[0]], "timer_ms": [timer], "last_seq": [last_seq], "readings": [readings]})

    def close(self) -> None:
        pass


def watch_silence(spark: SparkSession, base_dir: str, folder: str, delay_ms: int = 10_000,
                  every: str = "1 second") -> StreamingQuery:
    """Start raising an alarm for each sensor from which nothing lands for ``delay_ms``, until the query is stopped.

    Alarms have the columns of :func:`processing_time_timer_stream`, but time is the
    clock while the query runs.  They are appended to ``alarms`` in ``folder``, which also
    keeps pending timers for the next start.
    """
    readings = stream_table(stateful_session(spark), base_dir, "sensor_readings").select("id", "seq")
    alarms = readings.groupBy("id").transformWithStateInPandas(SilenceAlarm(delay_ms), _SILENCE, "Append", "ProcessingTime")
    return (alarms.writeStream.format("parquet").option("path", os.path.join(folder, "alarms"))
            .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(processingTime=every).start())


def with_rises(batch: DataFrame, order_col: str, carried: int | None, delay_ms: int) -> DataFrame:
    """Add ``rise``, the watermark where a row raises it, and ``next_rise``, the first one from that row on."""
    raised = F.col("event_ms") - (delay_ms + 1)
    marked = (with_row_watermark(batch, order_col, "event_ms", carried, delay_ms)
              .withColumn("rise", F.when(F.col("wm").isNull() | (raised > F.col("wm")), raised)).drop("wm"))
    return running(marked, order_col, [Running("next_rise", "min", F.col("rise"))], descending=True)


def deadline_firings_stream(spark: SparkSession, base_dir: str, deadline_ms: int = 1_772_344_800_000,
                            delay_ms: int = 3_000, folder: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The watermark at which each sensor's one deadline fires.

    A sensor's first reading sets its deadline.  All pending ones fire when a
    reading raises the watermark (the largest event time less ``delay_ms`` and
    1 ms) to ``deadline_ms`` or above it.  Columns: id, deadline_ms, first_seq
    and fired_wm_ms, null where only the end of the input fires it.  The job's
    state is this result, one row per sensor.
    """
    folder = folder or job_dir(spark, "deadline_firings", stable_key(base_dir, str(deadline_ms), str(delay_ms)))
    deadlines = VersionedTable(spark, os.path.join(folder, "deadlines"), "id string, first_seq bigint, fired_wm_ms bigint")

    def process(batch: DataFrame, batch_id: int) -> None:
        largest = deadlines.meta_before(batch_id)
        readings = batch.where("ts is not null").select("id", "seq", seconds_to_ms(F.col("ts")).alias("event_ms"))
        marked = with_rises(readings, "seq", largest, delay_ms).persist()
        reached = marked.where(F.col("rise") >= deadline_ms).agg(F.min("rise")).first()[0]
        # A deadline set before the batch, or before the watermark gets there, fires where it gets there.
        fires = F.greatest("next_rise", F.lit(reached).cast("bigint"))
        new = (marked.groupBy("id").agg(F.min(F.struct("seq", "next_rise")).alias("first"))
               .select("id", F.col("first.seq").alias("first_seq"), F.col("first.next_rise").alias("next_rise"))
               .select("id", "first_seq", F.when(F.col("next_rise").isNotNull() & F.lit(reached is not None), fires)
                       .alias("fired_wm_ms")))
        old = deadlines.read_before(batch_id).withColumn(
            "fired_wm_ms", F.coalesce("fired_wm_ms", F.lit(reached).cast("bigint")))
        deadlines.write(old.unionByName(new).groupBy("id").agg(F.min(F.struct("first_seq", "fired_wm_ms")).alias("first"))
                        .select("id", "first.*"), batch_id, meta=batch_max(marked, "event_ms", largest))
        marked.unpersist()

    run_batches(stream_table(spark, base_dir, "sensor_readings", max_files_per_trigger), folder, process)
    return deadlines.read(deadlines.latest_id()).select(
        "id", F.lit(deadline_ms).cast("bigint").alias("deadline_ms"), "first_seq", "fired_wm_ms")


_CLICK_TIMER = "user_name string, timer_ms bigint, registered_offset bigint, fired_wm_ms bigint"


def click_timer_firings_stream(spark: SparkSession, base_dir: str, after_ms: int = 10_000, folder: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The watermark at which each user's timers fire, set ``after_ms`` after every click.

    A click whose timer is pending sets no second one.  Pending timers fire when
    a click raises the watermark (the largest event time less 1 ms) to their
    time or above it.  Columns: user_name, timer_ms, registered_offset (the
    click that set it) and fired_wm_ms, null where only the end of the input fires it.
    """
    folder = folder or job_dir(spark, "click_timer_firings", stable_key(base_dir, str(after_ms)))
    fired = VersionedTable(spark, os.path.join(folder, "fired"), _CLICK_TIMER)
    pending = VersionedTable(spark, os.path.join(folder, "pending"), _CLICK_TIMER)

    def process(batch: DataFrame, batch_id: int) -> None:
        largest = pending.meta_before(batch_id)
        clicks = (batch.where("user_name is not null and event_ms is not null")
                  .select("user_name", "offset_id", "event_ms"))
        marked = with_rises(clicks, "offset_id", largest, 0).persist()
        rises = marked.where("rise is not null").select("rise", F.col("rise").alias("level"))
        first_rise = F.lit(rises.agg(F.min("rise")).first()[0]).cast("bigint")
        timers = (marked.select("user_name", (F.col("event_ms") + after_ms).alias("timer_ms"),
                                F.col("offset_id").alias("registered_offset"), "next_rise")
                  .unionByName(pending.read_before(batch_id).drop("fired_wm_ms").withColumn("next_rise", first_rise)))
        reached = first_reaching(rises, "rise", "level", timers, "timer_ms", "reached")
        # The watermark only rises, so of the two conditions the later one has the higher watermark.
        fires = F.when(F.col("next_rise").isNotNull() & F.col("reached").isNotNull(), F.greatest("next_rise", "reached"))
        decided = (timers.join(reached, "timer_ms").withColumn("fired_wm_ms", fires)
                   .groupBy("user_name", "timer_ms", "fired_wm_ms")
                   .agg(F.min("registered_offset").alias("registered_offset"))).persist()
        fired.write(decided.where("fired_wm_ms is not null"), batch_id)
        pending.write(decided.where("fired_wm_ms is null"), batch_id, meta=batch_max(marked, "event_ms", largest))
        decided.unpersist()
        marked.unpersist()

    run_batches(stream_table(spark, base_dir, "click_log", max_files_per_trigger), folder, process)
    return fired.read_all().drop("batch").unionByName(pending.read(pending.latest_id()))


PROCESSING_TIME_TIMERS_SQL = """
WITH r AS (SELECT id, seq, arrival_ms, lead(arrival_ms) OVER o AS next_ms, row_number() OVER o AS nth
           FROM sensor_readings WINDOW o AS (PARTITION BY id ORDER BY arrival_ms, seq))
SELECT id, arrival_ms + 10000 AS timer_ms, seq AS last_seq,
       (nth - coalesce(lag(nth) OVER (PARTITION BY id ORDER BY nth), 0))::BIGINT AS readings
FROM r WHERE next_ms IS NULL OR next_ms >= arrival_ms + 10000
"""

DEADLINE_FIRINGS_SQL = """
WITH r AS (SELECT id, seq, ts * 1000 AS e, max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                                                AND 1 PRECEDING) AS before
           FROM sensor_readings WHERE ts IS NOT NULL),
rises AS (SELECT seq, e - 3001 AS wm FROM r WHERE (before IS NULL OR e > before) AND e - 3001 >= 1772344800000),
firsts AS (SELECT id, min(seq) AS first_seq FROM r GROUP BY id)
SELECT id, 1772344800000 AS deadline_ms, first_seq, wm AS fired_wm_ms
FROM firsts ASOF LEFT JOIN rises ON first_seq <= seq
"""

CLICK_TIMER_FIRINGS_SQL = """
WITH r AS (SELECT user_name, offset_id, event_ms, max(event_ms) OVER (ORDER BY offset_id ROWS BETWEEN UNBOUNDED
                                                                      PRECEDING AND 1 PRECEDING) AS before
           FROM click_log WHERE user_name IS NOT NULL AND event_ms IS NOT NULL),
rises AS (SELECT offset_id AS rise_id, event_ms - 1 AS wm FROM r WHERE before IS NULL OR event_ms > before),
t AS (SELECT user_name, event_ms + 10000 AS timer_ms, offset_id, wm AS next_wm
      FROM r ASOF LEFT JOIN rises ON offset_id <= rise_id),
f AS (SELECT t.*, CASE WHEN next_wm IS NOT NULL AND wm IS NOT NULL THEN greatest(next_wm, wm) END AS fired_wm_ms
      FROM t ASOF LEFT JOIN rises ON timer_ms <= wm)
SELECT user_name, timer_ms, min(offset_id) AS registered_offset, fired_wm_ms FROM f GROUP BY ALL
"""
