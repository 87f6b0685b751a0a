"""Versioned tables for micro-batch jobs that carry their own state.

A stateful ``foreachBatch`` job writes its outputs and its carried state under
the id of the batch that produced them.  Every write goes to a new folder
``batch=<id>/attempt=<uuid>`` and is then recorded as committed; nothing is
ever overwritten or deleted.  When Spark replays a batch after a failure (same
id, same input) the replay writes a second, identical attempt; readers pick
one committed attempt per batch (the greatest attempt id), so results are
exactly once however often a batch is replayed.  A half-written attempt has no
commit record and is never read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH = "batch"
ATTEMPT = "attempt"
_COMMITS = "_committed"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a parquet dataset has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


class VersionedTable:
    """A table written once per batch id; readers see one version or all of them."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        # batch id -> (chosen attempt, meta); listed from storage once, then
        # kept up to date by this process's own commits (one driver runs the query).
        self._known: dict[int, tuple[str, int | None]] | None = None

    def _path(self, batch_id: int, attempt: str) -> str:
        return os.path.join(self.root, f"{BATCH}={int(batch_id)}", f"{ATTEMPT}={attempt}")

    def write(self, df: DataFrame, batch_id: int, meta: int | None = None) -> None:
        """Write a new attempt of the version of ``batch_id``, then record it as committed.

        ``meta`` is one number kept in the commit record (for example the
        largest event time seen so far), read back with :meth:`meta_before`.
        """
        known = self._committed_map()
        attempt = uuid.uuid4().hex
        df.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists") \
            .parquet(self._path(batch_id, attempt))
        self.spark.createDataFrame([(int(batch_id), attempt, meta)],
                                   "id bigint, chosen string, meta bigint") \
            .coalesce(1).write.mode("errorifexists").parquet(
                os.path.join(self.root, _COMMITS, f"{BATCH}={int(batch_id)}",
                             f"{ATTEMPT}={attempt}"))
        if int(batch_id) not in known or attempt > known[int(batch_id)][0]:
            known[int(batch_id)] = (attempt, meta)

    def _committed_map(self) -> dict[int, tuple[str, int | None]]:
        if self._known is None:
            known: dict[int, tuple[str, int | None]] = {}
            rows = self._commit_rows()
            for r in ([] if rows is None else rows.collect()):
                batch, attempt = int(r[BATCH]), r[ATTEMPT]
                if batch not in known or attempt > known[batch][0]:
                    known[batch] = (attempt, r["meta"])
            self._known = known
        return self._known

    def meta_before(self, batch_id: int) -> int | None:
        """The ``meta`` of the latest committed version below ``batch_id``."""
        latest = self.latest_id(before=batch_id)
        return None if latest is None else self._committed_map()[latest][1]

    def _with_ids(self) -> StructType:
        return StructType(list(self.schema.fields) + [StructField(BATCH, LongType()),
                                                      StructField(ATTEMPT, StringType())])

    def _commit_rows(self) -> DataFrame | None:
        """Every commit record: one small row per written attempt."""
        commits = os.path.join(self.root, _COMMITS)
        try:
            return (self.spark.read
                    .schema("id bigint, chosen string, meta bigint, batch bigint, attempt string")
                    .option("basePath", commits).parquet(commits)
                    .select(BATCH, ATTEMPT, "meta"))
        except AnalysisException:
            return None

    def metas(self) -> dict[int, int | None]:
        """The ``meta`` of every committed version."""
        return {batch: meta for batch, (_, meta) in self._committed_map().items()}

    def latest_id(self, before: int | None = None) -> int | None:
        """Highest committed batch id (below ``before`` when given)."""
        ids = [b for b in self._committed_map() if before is None or b < before]
        return max(ids) if ids else None

    def read(self, batch_id: int | None) -> DataFrame:
        """One committed version; an empty frame when ``batch_id`` is None."""
        if batch_id is None:
            return self.spark.createDataFrame([], self.schema)
        attempt = self._committed_map()[int(batch_id)][0]
        return self.spark.read.schema(self.schema).parquet(self._path(batch_id, attempt))

    def read_before(self, batch_id: int) -> DataFrame:
        """The carried state a batch starts from: the latest version below it."""
        return self.read(self.latest_id(before=batch_id))

    def read_all(self) -> DataFrame:
        """Every committed version together, with the batch id as a column."""
        empty = self.spark.createDataFrame([], self._with_ids()).drop(ATTEMPT)
        known = self._committed_map()
        if not known:
            return empty
        chosen = self.spark.createDataFrame(sorted((b, a) for b, (a, _) in known.items()),
                                            "batch bigint, attempt string")
        try:
            every = (self.spark.read.schema(self._with_ids())
                     .option("basePath", self.root).parquet(self.root))
        except AnalysisException:
            return empty
        # One small row per batch; by shuffle, all rows of a batch would be sorted in one task.
        return every.join(F.broadcast(chosen), on=[BATCH, ATTEMPT], how="left_semi").drop(ATTEMPT)
