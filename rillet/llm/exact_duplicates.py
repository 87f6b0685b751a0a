"""Exact duplicates of a growing corpus, through keyed state that never expires.

Each document is reduced to a digest of its text without white space.  A stream
over these digests keeps, per digest, the number of documents and the one that
stays: its id, which also locates its text.  The state lies on the executors'
disks (RocksDB) and in the stream's checkpoint, so documents that arrive years
apart still meet.  Equal digests are only a hit: the full texts are compared,
and texts that differ under one digest are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.corpus import SPACES, stored, table
from rillet.session import job_dir

#: State on the executors' disks, without space set aside in advance by each of its many small stores.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
STATE = "digest binary, group_size bigint, best struct<n_chars: int, order: bigint>"


def content(text: Column) -> Column:
    """A text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _best() -> list[Column]:
    """Size of a group and its longest text's id, the smallest of several."""
    return [F.count("*").alias("group_size"),
            F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"))).alias("best")]


def digest_groups(spark: SparkSession, landing: str, schema, state_dir: str) -> DataFrame:
    """Bring the groups up to date with the digests that landed since the last call, and return them all.

    ``state_dir`` holds the stream's checkpoint and its output; the same folder
    continues with the same state.  A micro-batch that runs again writes the
    same folder again.
    """
    session = spark.newSession()  # its state store settings stay its own
    for key, value in STATE_STORE.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    updates = session.readStream.schema(schema).parquet(landing).groupBy("digest").agg(*_best())
    (updates.writeStream.outputMode("update").trigger(availableNow=True)
     .option("checkpointLocation", f"{state_dir}/checkpoint")
     .foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(f"{state_dir}/groups/batch={number}"))
     .start().awaitTermination())
    return (spark.read.schema(f"{STATE}, batch bigint").parquet(f"{state_dir}/groups")
            .groupBy("digest").agg(F.max_by(F.struct("group_size", "best"), "batch").alias("last"))
            .select("digest", "last.*"))


def exact_duplicates(docs: DataFrame, digest=sha256, state_dir: str | None = None) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the document that stays of its group.

    Texts are equal if they are without white space.  The row with the most
    code points stays, of several the one with the smallest id; ``kept`` marks
    it.  Null texts are empty and equal.  A row repeated under its own id
    counts each time in ``group_size`` and is marked like its twin; a null id
    stays only where no other row is as long.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                        content(F.col("text")).alias("content")).withColumn("digest", digest(F.col("content")))
    keys = texts.select("doc_id", "n_chars", "digest")
    state_dir = state_dir or job_dir(spark, "exact-duplicates")
    landing = f"{state_dir}/landing"
    keys.write.mode("append").parquet(landing)
    groups = digest_groups(spark, landing, keys.schema, state_dir)

    differing = stored(texts.groupBy("digest").agg(F.min("content").alias("low"), F.max("content").alias("high"))
                       .where("low <> high").select("digest"), "digest-collisions")
    result = keys.join(groups, "digest")
    if not differing.isEmpty():
        collided = texts.join(differing, "digest", "left_semi")
        result = (result.join(differing, "digest", "left_anti")
                  .unionByName(collided.join(collided.groupBy("content").agg(*_best()), "content").drop("content")))
    keep_id = -F.col("best.order")
    return result.select("doc_id", keep_id.alias("keep_id"), "group_size",
                         (F.col("doc_id").eqNullSafe(keep_id) & (F.col("n_chars") == F.col("best.n_chars")))
                         .alias("kept"), "digest", "n_chars")


def document_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`exact_duplicates` of the whole table of documents, with the SHA-256 in hexadecimal digits."""
    return exact_duplicates(table(spark, base_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
