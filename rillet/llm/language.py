"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors over hashed runs of one to three characters.  A
multinomial logistic regression is trained on them with the
follow-the-regularised-leader rule, whose elastic-net penalty leaves most
weights at exactly zero, and one temperature, fitted on rows that the training
did not see, makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrow_text import chunks
from rillet.llm.corpus import fold, table

#: Hash buckets of the n-grams.
BUCKETS = 1 << 13
MIX = [np.uint32(m) for m in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)]


def ngram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Bucket counts of the texts' n-grams in lower case, some texts at a time, as rows."""
    for _, part in chunks(column, 1 << 20):
        for at in range(0, len(part), 512):
            yield np.array([_counts(t or "") for t in part.slice(at, 512).to_pylist()]).reshape(-1, BUCKETS)


def _counts(text: str) -> np.ndarray:
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    keys, run = [], np.zeros(len(points), dtype=np.uint32)
    for n, mix in enumerate(MIX):
        run = (run[:len(points) - n] + points[n:] + np.uint32(1)) * mix
        run ^= run >> np.uint32(15)
        keys.append(run >> np.uint32(19))
    return np.bincount(np.concatenate(keys), minlength=BUCKETS).astype(np.float32)


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1, with the square root of each count."""
    x = np.sqrt(counts) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return softmax(x @ self.weights / self.temperature)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def follow_the_leader(x: np.ndarray, y: np.ndarray, classes: int, epochs: int = 4, batch: int = 16,
                      alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights (features x classes) after passes over the rows in small batches."""
    z = np.zeros((x.shape[1], classes), dtype=np.float32)
    squares = np.zeros_like(z)
    weights = np.zeros_like(z)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        rows = order.permutation(len(x))
        for at in range(0, len(rows), batch):
            some = rows[at:at + batch]
            error = softmax(x[some] @ weights)
            error[np.arange(len(some)), y[some]] -= 1
            gradient = x[some].T @ error
            more = squares + gradient * gradient
            z += gradient - (np.sqrt(more) - np.sqrt(squares)) / alpha * weights
            squares = more
            weights = np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(squares)) / alpha + l2))
    return weights


def temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits, from 0.05 to 20, under which held-back rows are likeliest."""
    if not len(y):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    likely = [np.log(softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmax(likely))])


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """IDF of each bucket over all texts of ``docs``; each task sends one count per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for counts in ngram_counts(batch.column("text")):
                seen += (counts > 0).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(rows, seen))],
                                         ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).toArrow()
    n = np.zeros(BUCKETS + 1, dtype=np.int64)
    n[found.column(0).to_numpy() + 1] = found.column(1).to_numpy()
    return np.log((1 + n[0]) / (1 + n[1:])).astype(np.float32) + 1


def learn_languages(docs: DataFrame, rows: int = 3_000) -> LanguageModel | None:
    """Learn from ``docs`` (doc_id, text, lang); None if none has a text and a language.

    Document frequencies cover all rows.  The regression is fitted on about
    ``rows`` whole texts drawn by a hash of their ids, as many of each language
    as far as it has them, a fifth of them for the temperature.
    """
    docs = docs.where("text is not null and lang is not null")
    totals = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not totals:
        return None
    languages = sorted(totals)
    idf = inverse_frequencies(docs)
    each, space = rows / len(languages), 1 << 30
    limit = F.element_at(F.create_map(*[F.lit(v) for lang in languages
                                        for v in (lang, int(space * min(1.0, each / totals[lang])))]), F.col("lang"))
    vectors = F.arrow_udf(lambda text: pa.array(
        [row.tobytes() for counts in ngram_counts(text) for row in weigh(counts, idf).astype(np.float16)],
        pa.binary()), "binary")
    sample = (docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(space)) < limit)
              .select("lang", vectors("text").alias("x")).toArrow())
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), dtype=np.float16).reshape(-1, BUCKETS).astype(np.float32)
    y = np.array([languages.index(lang) for lang in sample["lang"].to_pylist()], dtype=np.int64)
    held_back = np.arange(len(y)) % 5 == 4
    weights = follow_the_leader(x[~held_back], y[~held_back], len(languages))
    return LanguageModel(languages, idf, weights, temperature(x[held_back] @ weights, y[held_back]))


def predict_language(model: LanguageModel | None, text: str | Column) -> Column:
    """Struct of the likeliest language and its probability; ``und`` with 0 for a text without letters."""

    def predict(column: pa.Array) -> pa.Array:
        best, score = [], []
        for counts in ngram_counts(column):
            p = model.probabilities(weigh(counts, model.idf))
            best += [model.languages[i] for i in p.argmax(1)]
            score += p.max(1).tolist()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score, pa.float64())],
                                          ["lang", "score"])

    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    found = F.arrow_udf(predict, "lang string, score double")(text)
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), found).otherwise(unknown)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside fold 0 of 5.

    Null texts and texts without any letter are ``und``.
    """
    docs = table(spark, base_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predict_language(model, "text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
