"""A corpus from raw documents to training sequences, stage by stage.

Each stage takes the documents that the one before it kept; all but the last
return them with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.corpus import stored, table
from rillet.llm.decontamination import contaminated
from rillet.llm.exact_duplicates import content, exact_duplicates, sha256
from rillet.llm.near_duplicates import near_duplicates
from rillet.llm.packing import packed_pieces
from rillet.llm.quality import learn_quality, quality_score


def without(docs: DataFrame, key: Column, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in the one column of ``gone``.

    Ids alone don't tell rows apart, as they may be null or shared, so keys are
    64-bit hashes of a row's id and text: small to join on, and among 10 billion
    rows of which a tenth go, less than one other is expected to share a key.
    """
    gone = gone.toDF("key").distinct()
    return docs.join(gone, key == gone["key"], "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = learn_quality(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model, docs["text"]) >= 0.3)


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside; of repeated rows one stays."""
    row = lambda digest, n_chars: F.xxhash64(F.col("doc_id").cast("long"), n_chars, digest)
    found = stored(exact_duplicates(docs).select(row(F.col("digest"), F.col("n_chars")).alias("row"), "digest", "kept"), "copies")
    digest = sha256(content(F.col("text")))
    kept = without(docs, row(digest, F.char_length(F.coalesce("text", F.lit("")))), found.where("not kept").select("row"))
    # Rows of one text that are equally long and share an id, or have none, are all marked as the one that stays.
    if found.where("kept").groupBy("digest").count().where("count > 1").isEmpty():
        return kept
    name = "digest" + "_" * max(map(len, docs.columns))
    return kept.withColumn(name, digest).dropDuplicates([name]).drop(name)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; one without an id only if none has one."""
    row = F.xxhash64("doc_id", "text")
    found = near_duplicates(docs.select(row.alias("doc_id"), "text"))
    grouped = found.where("doc_id <> component_id").select("component_id").distinct()
    order = docs.select(row.alias("row"), F.struct(F.col("doc_id").isNull(), "doc_id", row).alias("order"))
    members = stored(found.join(grouped.hint("merge"), "component_id").select(F.col("doc_id").alias("row"), "component_id")
                     .join(order.hint("merge"), "row"), "near-copies")  # hashes look small enough to broadcast, but aren't
    stay = members.groupBy("component_id").agg(F.min_by("row", "order").alias("row")).select("row")
    return without(docs, row, members.select("row").join(stay, "row", "left_anti"))


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    key = F.xxhash64("doc_id", "text")
    found = contaminated(docs.select(key.alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    return without(docs, key, found.select("doc_id"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents in sequences of 1,024 tokens."""
    return packed_pieces(docs)


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", one_of_each_text),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", no_benchmark_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, each written as Parquet before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
