"""Streaming capture of the hub table from its landed change log.

The capture job validates every change document, quarantines the ones that
do not parse (with their log position), keeps ``fleet.hub`` changes past the
snapshot and appends them to the change table; the materialization job
upserts them into a current-state table keyed by ``hub_id``.  Both resume
from their checkpoint: the change log's read position is the stream's offset.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.hub import DB, TABLE, _snapshot_changes, capacity_changelog, snapshot_position
from rillet.session import job_dir, stable_key
from rillet.sources.changes import (HUB_COLUMNS, HUB_IMAGE, change_key, decode_changes,
                                    image_type, is_table_change, quarantine, table_changes)
from rillet.sources.tables import SCHEMAS, landing_path, read_table, stream_table
from rillet.streaming.runner import run_available, run_batches, stateful_session, stored_state
from rillet.streaming.state import VersionedTable, exists

_CHANGE_DDL = (f"pos bigint, hub_id bigint, op string, ts_ms bigint, "
               f"before {image_type(HUB_IMAGE)}, after {image_type(HUB_IMAGE)}, record string")


def _decoded_batch(batch: DataFrame, after_pos: int | None) -> tuple[DataFrame, DataFrame]:
    decoded = decode_changes(batch, HUB_IMAGE)
    changes = table_changes(decoded, DB, TABLE)
    if after_pos is not None:
        changes = changes.where(F.col("log_pos") > F.lit(after_pos))
    good = changes.select(F.col("log_pos").alias("pos"), change_key("hub_id").alias("hub_id"),
                          F.col("doc.op").alias("op"), F.col("doc.ts_ms").alias("ts_ms"),
                          F.col("doc.before").alias("before"), F.col("doc.after").alias("after"),
                          "record")
    return good, quarantine(decoded)


def hub_change_capture_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Snapshot rows, then every later hub change decoded from the streamed log, once each.

    Redeliveries inside one batch are removed there; one position delivered in
    two batches is removed when the change table is read (one row per
    position, a partial aggregate).
    """
    folder = folder or job_dir(spark, "hub_change_capture", stable_key(base_dir))
    snapshot = read_table(spark, base_dir, "hub_snapshot")
    snap_pos = snapshot_position(snapshot)
    changes = VersionedTable(spark, os.path.join(folder, "changes"), _CHANGE_DDL)
    bad = VersionedTable(spark, os.path.join(folder, "quarantine"), "log_pos bigint, record string")
    snap_out = os.path.join(folder, "snapshot")
    if not exists(spark, snap_out):
        _snapshot_changes(snapshot).write.parquet(snap_out)

    def process(batch: DataFrame, batch_id: int) -> None:
        good, broken = _decoded_batch(batch, snap_pos)
        changes.write(good, batch_id)
        bad.write(broken, batch_id)

    run_batches(stream_table(spark, base_dir, "change_log", max_files_per_trigger),
                folder, process)
    logged = changes.read_all().drop("batch").dropDuplicates(["pos"])
    snap = spark.read.schema(changes.schema).parquet(snap_out)
    return snap.unionByName(logged).select("pos", "hub_id", "op", "ts_ms", "before", "after")


def changes_since_start(spark: SparkSession, base_dir: str, folder: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Hub changes that landed after the first run, whose last log position is the start of all later ones.

    Columns: pos, hub_id, op, ts_ms.  The start is written down before anything is read,
    so a run that fails does not move it.
    """
    folder = folder or job_dir(spark, "hub_changes_since_start", stable_key(base_dir))
    start, target = os.path.join(folder, "start"), os.path.join(folder, "changes")
    if not exists(spark, start):
        landed = spark.read.schema(SCHEMAS["change_log"]).parquet(landing_path(base_dir, "change_log"))
        landed.agg(F.max("log_pos").alias("pos")).write.parquet(start)
    pos = spark.read.schema("pos bigint").parquet(start).first()["pos"]
    later = stream_table(spark, base_dir, "change_log", max_files_per_trigger)
    if pos is not None:
        later = later.where(F.col("log_pos") > pos)
    good = later.transform(decode_changes).where(is_table_change(DB, TABLE)).select(
        F.col("log_pos").alias("pos"), change_key("hub_id").alias("hub_id"), "doc.op", "doc.ts_ms")
    run_available(good.writeStream.format("parquet").option("path", target), os.path.join(folder, "checkpoint"))
    return spark.read.schema("pos bigint, hub_id bigint, op string, ts_ms bigint").parquet(target).dropDuplicates(["pos"])


def city_capacity_changelog_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The total hub capacity per city as a changelog, kept up to date from the streamed log.

    Changes are captured once each and unparseable records are quarantined, as in
    :func:`hub_change_capture_stream`.  A run appends to ``changelog`` what its new
    changes give.  If one of them is older than changes already there, the new rows
    start at its position and stand for the earlier ones from there on.
    """
    folder = folder or job_dir(spark, "city_capacity_changelog", stable_key(base_dir))
    captured = hub_change_capture_stream(spark, base_dir, folder, max_files_per_trigger)
    totals = VersionedTable(spark, os.path.join(folder, "changelog"),
                            "city string, log_pos bigint, kind string, total_capacity bigint")
    changes = VersionedTable(spark, os.path.join(folder, "changes"), _CHANGE_DDL)
    latest, done = changes.latest_id(), totals.latest_id()
    if latest is None:
        return capacity_changelog(captured)
    if done is None:
        totals.write(capacity_changelog(captured), latest)
    elif latest != done:
        landed = changes.read_all().select("pos", "batch")
        first = (landed.where(F.col("batch") > done).join(landed.where(F.col("batch") <= done), "pos", "left_anti")
                 .agg(F.min("pos")).first()[0])
        totals.write(totals.read(None) if first is None else _changelog_from(captured, first), latest, meta=first)
    # A version holds until the first position of any later one.
    until, bounds = None, []
    for version, first in sorted(totals.metas().items(), reverse=True):
        bounds.append((version, until))
        until = min((pos for pos in (until, first) if pos is not None), default=None)
    valid = spark.createDataFrame(bounds, "batch bigint, until bigint")
    return (totals.read_all().join(F.broadcast(valid), "batch").where("until is null or log_pos < until")
            .drop("batch", "until"))


def _changelog_from(captured: DataFrame, first: int) -> DataFrame:
    """The rows of :func:`capacity_changelog` from position ``first`` on, following each hub's last image before it."""
    changes = captured.select("pos", "hub_id", "op", "after")
    before = (changes.where(F.col("pos") < first).groupBy("hub_id").agg(F.max_by(F.struct("pos", "op", "after"), "pos").alias("last"))
              .select("last.pos", "hub_id", "last.op", "last.after"))
    return capacity_changelog(before.unionByName(changes.where(F.col("pos") >= first))).where(F.col("log_pos") >= first)


def hub_capture_json_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The capture delivered as JSON change documents to a text sink, from the streamed log.

    Snapshot rows are encoded once, and later ``fleet.hub`` changes keep their landed
    text; ``text`` in the job's folder has both, one document per line.  Records that
    are not JSON go to the ``quarantine`` part of ``log`` there.  Spark's file sinks and the state store, which knows
    the positions delivered so far, give each document once, also when a position is
    delivered again or a micro-batch is replayed.
    """
    folder = folder or job_dir(spark, "hub_capture_json", stable_key(base_dir))
    snapshot = read_table(spark, base_dir, "hub_snapshot")
    snap_pos = snapshot_position(snapshot)
    doc_ddl = "pos bigint, hub_id bigint, op string, record string"
    snap_out, log_out = os.path.join(folder, "snapshot"), os.path.join(folder, "log")
    if not exists(spark, snap_out):
        _snapshot_changes(snapshot).select("pos", "hub_id", "op", "record").write.parquet(snap_out)

    wanted = is_table_change(DB, TABLE) & (F.lit(True) if snap_pos is None else F.col("log_pos") > snap_pos)
    log = (stream_table(stateful_session(spark), base_dir, "change_log", max_files_per_trigger).transform(decode_changes)
           .withColumn("output", F.when(~F.col("parsed"), "quarantine").when(wanted, "documents"))
           .where("output is not null")
           .select(F.col("log_pos").alias("pos"), change_key("hub_id").alias("hub_id"), "doc.op", "record", "output")
           .dropDuplicates(["pos", "output"]))
    run_available(log.writeStream.format("parquet").partitionBy("output").option("path", log_out),
                  os.path.join(folder, "checkpoint"))

    def documents(reader) -> DataFrame:
        logged = reader.schema(doc_ddl + ", output string").parquet(log_out).where("output = 'documents'").drop("output")
        return reader.schema(doc_ddl).parquet(snap_out).unionByName(logged)

    run_available(documents(spark.readStream).select("record").writeStream.format("text")
                  .option("path", os.path.join(folder, "text")), os.path.join(folder, "text-checkpoint"))
    return documents(spark.read)


def hub_current_state_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Current hub table: the snapshot with the latest change of each hub from the streamed log in its place.

    The state store is the table of latest changes, one per hub however long the log.
    A delete stays there as a tombstone, so an older change that is replayed or lands
    late can neither revive a hub nor overwrite a newer image.  Records that are not
    JSON are appended to ``quarantine`` in the job's folder.
    """
    folder = folder or job_dir(spark, "hub_current_state", stable_key(base_dir))
    snapshot = read_table(spark, base_dir, "hub_snapshot")
    snap_pos = snapshot_position(snapshot)
    log = stream_table(stateful_session(spark), base_dir, "change_log", max_files_per_trigger).transform(decode_changes)
    changes = log.where(is_table_change(DB, TABLE))
    if snap_pos is not None:
        changes = changes.where(F.col("log_pos") > snap_pos)
    latest = (changes.select(change_key("hub_id").alias("hub_id"), F.struct("log_pos", "doc.op", "doc.after").alias("change"))
              .groupBy("hub_id").agg(F.max("change")))
    run_available(latest.writeStream.format("noop").outputMode("update"), os.path.join(folder, "checkpoint"))
    run_available(quarantine(log).writeStream.format("parquet").option("path", os.path.join(folder, "quarantine")),
                  os.path.join(folder, "quarantine-checkpoint"))
    changed = stored_state(spark, folder).select("key.hub_id", "value.*").toDF("hub_id", "last")
    names = HUB_COLUMNS[1:]
    return (snapshot.join(changed, "hub_id", "left_anti").select("hub_id", *names, F.col("snap_pos").alias("last_pos"))
            .unionByName(changed.where("last.op <> 'd'").select(
                "hub_id", *[F.col("last.after")[name].alias(name) for name in names], F.col("last.log_pos").alias("last_pos"))))
