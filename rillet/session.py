"""Session construction and the shared folder jobs write into."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job in this library assumes: UTC times, adaptive execution
#: (runtime coalescing and skew-join splitting) and the RocksDB state store that
#: the keyed streaming processors need.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

#: Rows for one task where a job chooses its number of tasks by its input.
ROWS_PER_TASK = 250_000


def tasks_for(rows: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks share ``rows``, so that what one of them holds doesn't grow with the input."""
    return max(1, math.ceil(rows / rows_per_task))


def build_session(master: str | None = None, app_name: str = "rillet",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`DEFAULT_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present (it names storage every executor
    can reach).  Only a local-mode session without the setting gets a fresh
    folder of its own, which is then recorded in the session and the context.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder all executors share")
        root = tempfile.mkdtemp(prefix="rillet-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder under the shared root for one job.

    With ``key`` the folder is stable, so a restarted streaming job finds its
    checkpoint and output again; without it every call gets a new folder.
    Stable folders include the library version, because the layout of the
    state a job keeps there belongs to that version.
    """
    from rillet import __version__

    leaf = f"v{__version__}-{key}" if key is not None else uuid.uuid4().hex
    return os.path.join(checkpoint_root(spark), "rillet", job, leaf)


def stable_key(*parts: str) -> str:
    """A short name derived from input locations, for :func:`job_dir`."""
    import hashlib

    digest = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()
    return digest[:16]


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    Used between the stages of multi-scan pipelines: every later stage (its
    row count, range boundaries and scan) reads the stored rows instead of
    recomputing the earlier window scans, and a lost executor costs a re-read.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
