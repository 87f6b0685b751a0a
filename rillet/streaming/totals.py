"""Totals and score boards that a stream keeps up to date in Spark's state store."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.functions.udfs import Accumulator
from rillet.operators.ordered import Running, running
from rillet.plans.scores import WEIGHTED_AVG
from rillet.session import job_dir, stable_key
from rillet.sources.tables import stream_table
from rillet.streaming.runner import run_available, stateful_session, stored_state

TOTALS = "seq bigint, id string, vc int, old_total bigint, new_total bigint"
CHANGES = "id string, seq bigint, kind string, sum_vc bigint"


def add_up(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The total before and after each of a sensor's new readings; ``state`` is the total so far."""
    rows = pd.concat(frames).sort_values("seq")
    total = state.get[0] if state.exists else None
    new = rows["vc"].astype("int64").cumsum() + (total or 0)
    old = new.shift(fill_value=total or 0).astype("Int64")
    if total is None:
        old.iloc[0] = pd.NA
    state.update((int(new.iloc[-1]),))
    yield pd.DataFrame({"seq": rows["seq"], "id": key[0], "vc": rows["vc"], "old_total": old, "new_total": new})


def sensor_totals_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each sensor's total before and after every reading, live, and a changelog of the totals.

    Files land in ``seq`` order.  ``totals`` in the job's folder gets one row per
    reading; a second stream reads it and appends to ``changelog`` a sensor's first
    total (+I) and the old and new one (-U, +U) of each reading that changes it.
    A task holds one sensor's readings of a micro-batch, so bound those by
    ``max_files_per_trigger`` where much has piled up.
    """
    folder = folder or job_dir(spark, "sensor_totals", stable_key(base_dir))
    session = stateful_session(spark)
    readings = stream_table(session, base_dir, "sensor_readings", max_files_per_trigger).where("vc is not null")
    totals = readings.select("id", "seq", "vc").groupBy("id").applyInPandasWithState(
        add_up, TOTALS, "total bigint", "append", GroupStateTimeout.NoTimeout)
    path = os.path.join(folder, "totals")
    run_available(totals.writeStream.format("parquet").option("path", path), os.path.join(folder, "checkpoint"))

    change = lambda kind, total: F.struct(F.lit(kind).alias("kind"), F.col(total).alias("sum_vc"))
    changes = (session.readStream.schema(TOTALS).parquet(path)
               .where("old_total is null or old_total <> new_total")
               .select("id", "seq", F.inline(F.when(F.col("old_total").isNull(), F.array(change("+I", "new_total")))
                                             .otherwise(F.array(change("-U", "old_total"), change("+U", "new_total"))))))
    run_available(changes.writeStream.format("parquet").option("path", os.path.join(folder, "changelog")),
                  os.path.join(folder, "changelog-checkpoint"))
    return spark.read.schema(TOTALS).parquet(path)


def score_board_stream(spark: SparkSession, base_dir: str, aggregate: Accumulator = WEIGHTED_AVG, folder: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A caller's aggregate of each person's scores, their two best scores and their place, live.

    Columns: name, weighted_avg (what ``aggregate`` gives), best, second and place, 1 for
    the highest; equals share a place.  The state holds a summary and two scores per
    person, and the board is read from it.  Scores are summarised per task before
    they are shuffled, so a person with very many costs no more than others.
    """
    folder = folder or job_dir(spark, "score_board", stable_key(base_dir) if aggregate is WEIGHTED_AVG else None)
    kept = f"summary array<{aggregate.summary_type}>, best array<int>"

    def two_best(scores) -> list[int]:
        return sorted(scores, reverse=True)[:2]

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([(name if isinstance(name, str) else None, list(aggregate.accumulate(own["score"], own["weight"])),
                                 two_best(own["score"].dropna().astype(int).tolist()))
                                for name, own in frame.groupby("name", dropna=False)], columns=["name", "summary", "best"])

    def merge(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        summaries, best = ([state.get[0]], list(state.get[1])) if state.exists else ([], [])
        for frame in frames:
            summaries = [aggregate.merge(np.stack([*summaries, *frame["summary"]]))]
            best = two_best([*best, *(score for own in frame["best"] for score in own)])
        state.update((list(summaries[0]), [int(b) for b in best]))
        yield pd.DataFrame({"name": []}, dtype=str)

    scores = stream_table(stateful_session(spark), base_dir, "score_sheet", max_files_per_trigger)
    updates = (scores.mapInPandas(summarise, f"name string, {kept}").groupBy("name")
               .applyInPandasWithState(merge, "name string", kept, "update", GroupStateTimeout.NoTimeout))
    run_available(updates.writeStream.format("noop").outputMode("update"), os.path.join(folder, "checkpoint"))

    value = F.udf(lambda summary: aggregate.value(summary), "double")
    state = F.col("value.groupState")
    board = stored_state(spark, folder).select(
        F.col("key.name").alias("name"), value(state["summary"]).alias("weighted_avg"),
        F.get(state["best"], 0).alias("best"), F.get(state["best"], 1).alias("second"))
    sizes = board.where("weighted_avg is not null").groupBy(F.col("weighted_avg").alias("value")).agg(F.count("*").alias("n"))
    places = running(sizes, "value", [Running("above", "sum", F.col("n"))], inclusive=False, descending=True)
    return (board.join(places, F.col("weighted_avg") == F.col("value"), "left")
            .withColumn("place", F.when(F.col("weighted_avg").isNotNull(), F.coalesce("above", F.lit(0)) + 1))
            .select("name", "weighted_avg", "best", "second", "place"))


SENSOR_TOTALS_SQL = """
SELECT seq, id, vc, (new_total - vc)::BIGINT AS old_total, new_total FROM (
  SELECT seq, id, vc, sum(vc) OVER (PARTITION BY id ORDER BY seq)::BIGINT AS new_total,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS nth
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE nth > 1
UNION ALL
SELECT seq, id, vc, NULL, vc FROM sensor_readings WHERE vc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
"""

SCORE_BOARD_SQL = """
WITH sums AS (SELECT name, sum(score * weight) AS total, sum(weight) FILTER (WHERE score IS NOT NULL) AS weights,
                     max(score, 2) AS top
              FROM score_sheet GROUP BY name),
board AS (SELECT name, CASE WHEN weights <> 0 THEN total::DOUBLE / weights::DOUBLE END AS weighted_avg,
                 top[1] AS best, top[2] AS second FROM sums)
SELECT *, CASE WHEN weighted_avg IS NOT NULL THEN rank() OVER (ORDER BY weighted_avg DESC NULLS LAST) END AS place FROM board
"""
