"""Token counts of documents through a cache keyed by content and tokenizer version.

Counting is joined, not repeated: each text is reduced to the SHA-256 of its
normalised content, digests already counted with the same tokenizer are read
from the cache table, and only the distinct remaining texts are encoded and
appended to it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrow_text import chunks
from rillet.llm.corpus import table
from rillet.llm.tokenizing import loaded_tokenizer, read_tokenizer
from rillet.session import job_dir

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def content_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of ASCII white space as one space.

    Case stays: in lower case a text could turn into one of the tokenizer's
    special strings.
    """
    return F.unhex(F.sha2(F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", " ").cast("binary"), 256))


def token_counter(definition, version: str):
    """A column function that counts the tokens of texts by a tokenizer of :func:`read_tokenizer`."""

    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = loaded_tokenizer(definition, version)
        for column in columns:
            counts = [np.diff(tokenizer.encode(part)[1]) for _, part in chunks(column)]
            yield pa.array(np.concatenate(counts) if counts else [], pa.int64())

    return F.arrow_udf(count, "bigint")


def read_cache(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """Counts stored for one tokenizer version, one row per digest; empty before the first append."""
    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    return cache.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with n_bytes and n_tokens.

    A null text counts as an empty one: 0 bytes and 0 tokens.  Repeated rows and
    ids each get their own result row; other columns are ignored.  The
    tokenizer must treat every run of white space like a single space.  Two
    jobs that append the same digest at once store the same count twice, which
    reads as one.
    """
    spark = docs.sparkSession
    definition, version = read_tokenizer(spark, tokenizer_path)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.withColumn("digest", content_digest(F.col("text")))
    misses = (keyed.select("digest", "text")
              .join(read_cache(spark, cache_path, version), "digest", "left_anti")
              .dropDuplicates(["digest"]))
    (misses.select(F.lit(version).alias("tokenizer"), "digest", token_counter(definition, version)("text").alias("n_tokens"))
     .write.mode("append").parquet(cache_path))
    return (keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
            .join(read_cache(spark, cache_path, version), "digest")
            .select("doc_id", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None,
                          cache_path: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a model's context length.

    Without ``cache_path`` the counts go to a new cache; pass the same path
    again to encode only texts that no earlier run has seen.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(table(spark, base_dir, "documents"), path,
                          cache_path or job_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
