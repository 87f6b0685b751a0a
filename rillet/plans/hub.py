"""Capture of the ``fleet.hub`` table: snapshot plus change log, decoded,
encoded, folded into the current table, counted and classified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.timefmt import utc_day
from rillet.operators.ordered import Running, running
from rillet.sources.changes import (HUB_COLUMNS, HUB_IMAGE, change_key, decode_changes,
                                    encode_snapshot_rows, image_struct, image_type,
                                    quarantine, startup_filter, table_changes)
from rillet.sources.sinks import AUTO, resolve, write_table
from rillet.sources.tables import read_table

DB, TABLE = "fleet", "hub"
DEFAULT_START_MS = 1_773_532_800_000  # 2026-03-15 00:00 UTC


def snapshot_position(snapshot: DataFrame) -> int | None:
    """The log position the snapshot was read at (one value for the whole snapshot)."""
    return snapshot.agg(F.max("snap_pos").alias("p")).first()["p"]


def hub_log_changes(spark: SparkSession, base_dir: str, after_pos: int | None,
                    quarantine_path: str | None = None) -> DataFrame:
    """Parsed ``fleet.hub`` changes past ``after_pos``, one per log position.

    Columns: pos, hub_id, op, ts_ms, before, after, record.
    """
    decoded = decode_changes(read_table(spark, base_dir, "change_log"), HUB_IMAGE)
    if quarantine_path:
        write_table(quarantine(decoded), quarantine_path)
    changes = table_changes(decoded, DB, TABLE)
    if after_pos is not None:
        changes = changes.where(F.col("log_pos") > F.lit(after_pos))
    return changes.select(F.col("log_pos").alias("pos"), change_key("hub_id").alias("hub_id"),
                          F.col("doc.op").alias("op"), F.col("doc.ts_ms").alias("ts_ms"),
                          F.col("doc.before").alias("before"), F.col("doc.after").alias("after"),
                          "record")


def _snapshot_changes(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        F.col("snap_pos").alias("pos"), "hub_id", F.lit("r").alias("op"),
        F.lit(None).cast("bigint").alias("ts_ms"),
        F.lit(None).cast(image_type(HUB_IMAGE)).alias("before"),
        image_struct(HUB_COLUMNS).alias("after"),
        encode_snapshot_rows(snapshot, DB, TABLE, HUB_COLUMNS).alias("record"))


def all_hub_changes(spark: SparkSession, base_dir: str,
                    quarantine_path: str | None = None) -> DataFrame:
    """Snapshot rows as ``op = 'r'`` followed by the later logged changes."""
    snapshot = read_table(spark, base_dir, "hub_snapshot")
    log = hub_log_changes(spark, base_dir, snapshot_position(snapshot), quarantine_path)
    return _snapshot_changes(snapshot).unionByName(log)


def hub_change_capture(spark: SparkSession, base_dir: str, sink: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Every snapshot row, then every later ``fleet.hub`` change, decoded, once each."""
    out = all_hub_changes(spark, base_dir, quarantine_path).select(
        "pos", "hub_id", "op", "ts_ms", "before", "after")
    return write_table(out, sink) if sink else out


def hub_capture_json(spark: SparkSession, base_dir: str, sink: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """The capture as JSON change documents: snapshot rows encoded, log records as landed.

    With ``sink`` the documents are also delivered as text files, one per line.
    """
    out = all_hub_changes(spark, base_dir, quarantine_path).select(
        "pos", "hub_id", "op", "record")
    if sink:
        out.select("record").write.mode("errorifexists").text(sink)
    return out


def hub_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current hub rows: per hub the change at the largest position, deletes removed.

    ``max_by`` is a partial aggregate, so replays and any order of the changes
    give the same rows.
    """
    changes = all_hub_changes(spark, base_dir)
    latest = changes.groupBy("hub_id").agg(
        F.max_by(F.struct("op", "after"), "pos").alias("last"), F.max("pos").alias("last_pos"))
    return (latest.where(F.col("last.op") != F.lit("d"))
            .select("hub_id", *[F.col(f"last.after.{c}").alias(c) for c in HUB_COLUMNS[1:]],
                    "last_pos"))


def hub_history(spark: SparkSession, base_dir: str, quarantine_path: str | None = AUTO) -> DataFrame:
    """Every version of every hub with the log positions that started and ended it.

    A hub's next change of any kind ends a version; the current one has no end.
    Records that do not parse go to the quarantine with their position.
    """
    log = read_table(spark, base_dir, "change_log")
    changes = all_hub_changes(spark, base_dir, resolve(log, quarantine_path, "hub_history_quarantine"))
    ended = running(changes.select("pos", "hub_id", "op", "after"), "pos",
                    [Running("valid_to", "min", F.col("pos"))], partition_by=["hub_id"],
                    inclusive=False, descending=True)
    return ended.where(F.col("op") != F.lit("d")).select(
        "hub_id", F.col("pos").alias("valid_from"), "valid_to",
        *[f"after.{c}" for c in ("hub_name", "city", "address", "capacity", "updated_ms")])


def capacity_changelog(changes: DataFrame) -> DataFrame:
    """Every change of the total capacity per city, from hub changes (pos, hub_id, op, after).

    ``+I`` is a city's first total, ``-U`` and ``+U`` are an old and a new one,
    and ``-D`` is the last total of a city that has no hub left.  A null
    capacity counts 0, and hubs without a city have a total of their own.
    Columns: city, log_pos, kind, total_capacity.
    """
    image = F.struct(F.col("after.city").alias("city"), F.coalesce("after.capacity", F.lit(0)).cast("bigint").alias("capacity"),
                     F.when(F.col("op") == "d", 0).otherwise(1).cast("bigint").alias("hubs"))
    followed = running(changes.select("pos", "hub_id", image.alias("now")), "pos",
                       [Running("last", "max", F.struct("pos", "now"))], partition_by=["hub_id"], inclusive=False)
    # A change takes the hub's last image out of its city and puts the new one into its own.
    steps = (followed.select("pos", F.explode(F.array(
        F.struct(F.col("last.now").alias("image"), F.lit(-1).alias("sign")),
        F.struct(F.col("now").alias("image"), F.lit(1).alias("sign")))).alias("step"))
        .where(F.col("step.image.hubs") > 0)
        .groupBy(F.col("step.image.city").alias("city"), "pos")
        .agg(F.sum(F.col("step.sign") * F.col("step.image.capacity")).alias("more"),
             F.sum(F.col("step.sign") * F.col("step.image.hubs")).alias("more_hubs")))
    totals = running(steps, "pos", [Running("total", "sum", F.col("more")), Running("hubs", "sum", F.col("more_hubs"))],
                     partition_by=["city"])
    old, had = F.col("total") - F.col("more"), F.col("hubs") - F.col("more_hubs")

    def row(kind: str, total: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), total.alias("total_capacity"))

    rows = (F.when((had == 0) & (F.col("hubs") > 0), F.array(row("+I", F.col("total"))))
            .when((had > 0) & (F.col("hubs") == 0), F.array(row("-D", old)))
            .when(F.col("more") != 0, F.array(row("-U", old), row("+U", F.col("total")))))
    return totals.select("city", F.col("pos").alias("log_pos"), F.explode(rows).alias("row")).select(
        "city", "log_pos", "row.*")


def cdc_startup_position(spark: SparkSession, base_dir: str, mode: str = "timestamp",
                         value: int | None = DEFAULT_START_MS) -> DataFrame:
    """Read the hub change log without a snapshot from a chosen start position.

    ``mode`` is ``earliest``, ``offset`` or ``timestamp`` (from ``value`` on), or
    ``latest``: only what lands after the first call with it, which returns nothing.
    """
    if mode == "latest":
        from rillet.streaming.changes import changes_since_start

        return changes_since_start(spark, base_dir)
    decoded = decode_changes(read_table(spark, base_dir, "change_log"), HUB_IMAGE)
    changes = table_changes(decoded, DB, TABLE).where(startup_filter(mode, value))
    return changes.select(F.col("log_pos").alias("pos"), change_key("hub_id").alias("hub_id"),
                          F.col("doc.op").alias("op"), F.col("doc.ts_ms").alias("ts_ms"))


def cdc_json_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each snapshot row as one JSON change document (``op = 'r'``)."""
    snapshot = read_table(spark, base_dir, "hub_snapshot")
    return snapshot.select("hub_id",
                           encode_snapshot_rows(snapshot, DB, TABLE, HUB_COLUMNS).alias("record"))


def hub_change_counts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of the change and op: changes and distinct hubs, after the snapshot."""
    snapshot = read_table(spark, base_dir, "hub_snapshot")
    log = hub_log_changes(spark, base_dir, snapshot_position(snapshot))
    per_hub = (log.select(utc_day(F.col("ts_ms")).alias("day"), "op", "hub_id")
               .groupBy("day", "op", "hub_id").agg(F.count(F.lit(1)).alias("n")))
    return per_hub.groupBy("day", "op").agg(F.sum("n").cast("bigint").alias("changes"),
                                            F.count("hub_id").alias("hubs"))


def hub_snapshot_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """What happened to each hub after the snapshot: unchanged, updated, deleted or created."""
    snapshot = read_table(spark, base_dir, "hub_snapshot")
    log = hub_log_changes(spark, base_dir, snapshot_position(snapshot))
    per_hub = log.groupBy("hub_id").agg(F.count(F.lit(1)).alias("changes"),
                                        F.max_by("op", "pos").alias("last_op"))
    ids = snapshot.select("hub_id", F.lit(True).alias("in_snapshot"))
    joined = ids.join(per_hub, on="hub_id", how="full_outer")
    in_snap = F.coalesce(F.col("in_snapshot"), F.lit(False))
    changes = F.coalesce(F.col("changes"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("last_op") == "d", "deleted")
              .when(~in_snap, "created")
              .when(changes > 0, "updated")
              .otherwise("unchanged"))
    return joined.select("hub_id", in_snap.alias("in_snapshot"), changes.alias("changes"),
                         status.alias("status"))


# Reference SQL (DuckDB) over views named after the tables.

_HUB_LOG = """
WITH snap AS (SELECT max(snap_pos) AS p FROM hub_snapshot),
j AS (SELECT log_pos, record, TRY_CAST(record AS JSON) AS doc FROM change_log),
g AS (SELECT DISTINCT ON (log_pos) log_pos, record, doc FROM j
      WHERE doc IS NOT NULL AND doc->>'$.source.db' = 'fleet'
        AND doc->>'$.source.table' = 'hub' AND doc->>'$.op' IN ('c', 'u', 'd')),
lg AS (SELECT log_pos AS pos,
              coalesce((doc->>'$.after.hub_id')::BIGINT, (doc->>'$.before.hub_id')::BIGINT)
                AS hub_id,
              doc->>'$.op' AS op, (doc->>'$.ts_ms')::BIGINT AS ts_ms, record
       FROM g WHERE log_pos > (SELECT p FROM snap))
"""

_IMAGE_JSON = ('{"hub_id":"BIGINT","hub_name":"VARCHAR","city":"VARCHAR","address":"VARCHAR",'
               '"capacity":"INTEGER","updated_ms":"BIGINT"}')

HUB_CHANGE_CAPTURE_SQL = _HUB_LOG + f"""
SELECT snap_pos AS pos, hub_id, 'r' AS op, NULL::BIGINT AS ts_ms, NULL AS before,
       {{'hub_id': hub_id, 'hub_name': hub_name, 'city': city, 'address': address,
        'capacity': capacity, 'updated_ms': updated_ms}} AS after
FROM hub_snapshot
UNION ALL
SELECT lg.pos, lg.hub_id, lg.op, lg.ts_ms,
       json_transform(g.doc->'$.before', '{_IMAGE_JSON}'),
       json_transform(g.doc->'$.after', '{_IMAGE_JSON}')
FROM lg JOIN g ON g.log_pos = lg.pos
"""

HUB_CHANGE_COUNTS_DAILY_SQL = _HUB_LOG + """
SELECT strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS day, op,
       count(*)::BIGINT AS changes, count(DISTINCT hub_id)::BIGINT AS hubs
FROM lg GROUP BY 1, 2
"""

HUB_SNAPSHOT_DRIFT_SQL = _HUB_LOG + """,
per AS (SELECT hub_id, count(*) AS changes, arg_max(op, pos) AS last_op FROM lg GROUP BY hub_id),
ids AS (SELECT hub_id FROM hub_snapshot)
SELECT coalesce(ids.hub_id, per.hub_id) AS hub_id, ids.hub_id IS NOT NULL AS in_snapshot,
       coalesce(per.changes, 0)::BIGINT AS changes,
       CASE WHEN per.last_op = 'd' THEN 'deleted' WHEN ids.hub_id IS NULL THEN 'created'
            WHEN coalesce(per.changes, 0) > 0 THEN 'updated' ELSE 'unchanged' END AS status
FROM ids FULL OUTER JOIN per ON ids.hub_id = per.hub_id
"""

CDC_STARTUP_POSITION_SQL = """
WITH j AS (SELECT log_pos, TRY_CAST(record AS JSON) AS doc FROM change_log),
g AS (SELECT DISTINCT ON (log_pos) log_pos, doc FROM j
      WHERE doc IS NOT NULL AND doc->>'$.source.db' = 'fleet'
        AND doc->>'$.source.table' = 'hub' AND doc->>'$.op' IN ('c', 'u', 'd'))
SELECT log_pos AS pos,
       coalesce((doc->>'$.after.hub_id')::BIGINT, (doc->>'$.before.hub_id')::BIGINT) AS hub_id,
       doc->>'$.op' AS op, (doc->>'$.ts_ms')::BIGINT AS ts_ms
FROM g WHERE (doc->>'$.ts_ms')::BIGINT >= 1773532800000
"""

HUB_CURRENT_STATE_SQL = _HUB_LOG + """,
allc AS (
  SELECT snap_pos AS pos, hub_id, 'r' AS op, hub_name, city, address, capacity, updated_ms
  FROM hub_snapshot
  UNION ALL
  SELECT lg.pos, lg.hub_id, lg.op,
         doc->>'$.after.hub_name', doc->>'$.after.city', doc->>'$.after.address',
         (doc->>'$.after.capacity')::INTEGER, (doc->>'$.after.updated_ms')::BIGINT
  FROM lg JOIN g ON g.log_pos = lg.pos),
last AS (SELECT *, row_number() OVER (PARTITION BY hub_id ORDER BY pos DESC) AS rn FROM allc)
SELECT hub_id, hub_name, city, address, capacity, updated_ms, pos AS last_pos
FROM last WHERE rn = 1 AND op <> 'd'
"""

HUB_HISTORY_SQL = HUB_CURRENT_STATE_SQL[:HUB_CURRENT_STATE_SQL.index("last AS")].rstrip().rstrip(",") + """,
v AS (SELECT *, lead(pos) OVER (PARTITION BY hub_id ORDER BY pos) AS valid_to FROM allc)
SELECT hub_id, pos AS valid_from, valid_to, hub_name, city, address, capacity, updated_ms
FROM v WHERE op <> 'd'
"""

CAPACITY_CHANGELOG_SQL = HUB_CURRENT_STATE_SQL[:HUB_CURRENT_STATE_SQL.index("last AS")].rstrip().rstrip(",") + """,
v AS (SELECT city, coalesce(capacity, 0) AS capacity, op, pos,
             lead(pos) OVER (PARTITION BY hub_id ORDER BY pos) AS gone FROM allc),
d AS (SELECT city, pos, capacity AS more, 1 AS hubs FROM v WHERE op <> 'd'
      UNION ALL SELECT city, gone, -capacity, -1 FROM v WHERE op <> 'd' AND gone IS NOT NULL),
s AS (SELECT city, pos, sum(more) AS more, sum(hubs) AS more_hubs FROM d GROUP BY city, pos),
t AS (SELECT *, sum(more) OVER w AS total, sum(more_hubs) OVER w AS hubs FROM s
      WINDOW w AS (PARTITION BY city ORDER BY pos))
SELECT city, pos AS log_pos, '+I' AS kind, total::BIGINT AS total_capacity FROM t WHERE hubs = more_hubs AND hubs > 0
UNION ALL SELECT city, pos, '-D', (total - more)::BIGINT FROM t WHERE hubs = 0 AND more_hubs < 0
UNION ALL SELECT city, pos, unnest(['-U', '+U']), unnest([total - more, total])::BIGINT
FROM t WHERE hubs > 0 AND hubs <> more_hubs AND more <> 0
"""


def hub_log_breaks(spark: SparkSession, base_dir: str, quarantine_sink: str | None = AUTO) -> DataFrame:
    """Changes whose image of the row before isn't what the log had left, so that changes in between are lost.

    Columns: log_pos, hub_id, op, prev_pos (the hub's previous change, or the snapshot)
    and differs, the columns that differ, or null if only one of the images exists.
    Records that are not JSON go to the quarantine.
    """
    snapshot = read_table(spark, base_dir, "hub_snapshot")
    path = resolve(snapshot, quarantine_sink, "hub_log_breaks_quarantine")
    log = hub_log_changes(spark, base_dir, snapshot_position(snapshot), path)
    names = ["hub_name", "city", "address", "capacity", "updated_ms"]
    image = lambda row: F.when(row.isNotNull(), F.struct(*[row[name].alias(name) for name in names]))
    changes = log.select("pos", "hub_id", "op", image(F.col("before")).alias("before"), F.struct(
        "pos", F.when(F.col("op") != "d", image(F.col("after"))).alias("image")).alias("left"))
    start = snapshot.select("hub_id", F.struct(F.col("snap_pos").alias("pos"), F.struct(*names).alias("image")).alias("start"))
    expected = (changes.withColumn("previous", F.lag("left").over(Window.partitionBy("hub_id").orderBy("pos")))
                .join(start, "hub_id", "left").withColumn("previous", F.coalesce("previous", "start")))
    before, left = F.col("before"), F.col("previous.image")
    differs = F.array_compact(F.array(*[F.when(~before[name].eqNullSafe(left[name]), F.lit(name)) for name in names]))
    return (expected.where(~before.eqNullSafe(left))
            .select(F.col("pos").alias("log_pos"), "hub_id", "op", F.col("previous.pos").alias("prev_pos"),
                    F.when(before.isNotNull() & left.isNotNull(), differs).alias("differs")))
