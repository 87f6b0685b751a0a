"""Starting a streaming query over the files available now and waiting for it.

Every streaming job in this package keeps its read position in a checkpoint
folder, so calling it again - after a stop, a crash or new files - resumes
where the last committed micro-batch ended.  ``availableNow`` processes what
has landed (in as many micro-batches as the source options ask for) and then
stops; a live deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

#: State on the executors' disks, without space set aside in advance by each of its many small stores.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def stateful_session(spark: SparkSession) -> SparkSession:
    """A session for queries with state of their own, whose settings leave ``spark`` as it is."""
    session = spark.newSession()
    for key, value in STATE_STORE.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    return session


def stored_state(spark: SparkSession, folder: str, variable: str | None = None) -> DataFrame:
    """What a query of :func:`run_available` or :func:`run_batches` in ``folder`` remembers after its last micro-batch.

    One row per key, or per entry of the list ``variable`` of a stateful processor.
    """
    reader = spark.read.format("statestore")
    if variable:
        reader = reader.option("stateVarName", variable)
    return reader.load(os.path.join(folder, "checkpoint"))


def run_available(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
                  timeout_s: float | None = None) -> None:
    """Start ``writer`` with its checkpoint and block until the available input is done."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    try:
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
        if timeout_s and not finished:
            query.stop()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def run_batches(stream: DataFrame, folder: str, process: Callable[[DataFrame, int], None],
                trigger: dict | None = None) -> None:
    """Run ``process(batch, batch_id)`` for every micro-batch of ``stream``."""
    writer = stream.writeStream.foreachBatch(process)
    run_available(writer, os.path.join(folder, "checkpoint"), trigger)
