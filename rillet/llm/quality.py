"""Text quality by positive-unlabelled learning.

Only trusted good documents are labelled; the rest of the web text is a mixture
of good and bad.  With an estimate of the good share in that mixture, the risk
of calling bad texts good can be written without any bad label.  Where that
estimate of the risk falls below zero the model is overfitting, and it is
trained back up to zero (non-negative risk).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrow_text import Texts, chunks, sum_by_text
from rillet.llm.corpus import fold, hash_sample, table

#: Byte classes whose shares of a text are features.
CLASSES = {"symbols": b"#$%&*+<=>@[\\]^_`{|}~", "digits": b"0123456789", "upper": bytes(range(65, 91)),
           "stops": b".,;:!?", "lines": b"\n"}
#: Shares are compared on a logarithmic scale that starts to bend at one byte in this many.
BEND = 200.0


def features(column: pa.Array) -> np.ndarray:
    """One row per text: logarithmic shares of the byte classes and of repeated words, word length, words."""
    parts = []
    for _, part in chunks(column, 1 << 20):
        texts = Texts(part)
        sizes = np.maximum(np.diff(texts.offsets), 1)
        histogram = np.array([np.bincount(texts.data[a:b], minlength=256)
                              for a, b in zip(texts.offsets[:-1], texts.offsets[1:])]).reshape(len(texts), 256)
        words = texts.words()
        n = np.maximum(np.diff(words.of_text), 1)
        same = np.zeros(len(words), dtype=np.int64)
        if len(words) > 1:
            _, which = words.distinct()
            same[1:] = which[1:] == which[:-1]
        shares = [histogram[:, list(of)].sum(1) / sizes for of in CLASSES.values()]
        parts.append(np.column_stack([
            *(np.log1p(BEND * s) for s in [*shares, sum_by_text(same, words.of_text) / n]),
            np.log1p(sum_by_text(np.diff(words.offsets), words.of_text) / n), np.log1p(n)]))
    return np.concatenate(parts) if parts else np.zeros((0, len(CLASSES) + 3))


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-(z @ self.weights[1:] + self.weights[0])))


def positive_share(positive: np.ndarray, unlabelled: np.ndarray, least: float = 0.5) -> float:
    """The share of positives in a mixture, from scores of positives and of the mixture.

    Above any threshold the mixture holds at least that share of the
    positives' part, so the smallest ratio over all thresholds bounds it.
    Thresholds that leave less than ``least`` of the positives are too noisy.
    """
    thresholds = np.quantile(positive, np.linspace(0, 1 - least, 101))
    above = [(unlabelled >= t).mean() / (positive >= t).mean() for t in thresholds]
    return float(np.clip(min(above), 0.01, 0.99))


def _train(p: np.ndarray, u: np.ndarray, gradient, steps: int, rate: float = 0.05) -> np.ndarray:
    """Adam over all rows at once from zero weights."""
    w, m, v = (np.zeros(p.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        g = gradient(w, p, u) + 1e-4 * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def fit(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 600) -> QualityModel:
    """Fit a linear model on features of trusted positives and of unlabelled texts.

    Without any positive or unlabelled row nothing can be learned, and every
    text scores 0.5.
    """
    width = len(CLASSES) + 3
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.5)
    mean, scale = positive.mean(0), np.maximum(positive.std(0), 0.05)
    p, u = (np.column_stack([np.ones(len(x)), np.clip((x - mean) / scale, -8, 8)]) for x in (positive, unlabelled))

    def separate(w, p, u):
        """Logistic loss of telling positives from the mixture."""
        sp, su = 1 / (1 + np.exp(p @ w)), 1 / (1 + np.exp(-(u @ w)))
        return -(sp @ p) / len(p) + su @ u / len(u)

    first = _train(p, u, separate, steps)
    prior = positive_share(p @ first, u @ first)

    def risk(w, p, u):
        """Logistic loss with the negatives' risk as that of the mixture less that of its positives."""
        zp, zu = p @ w, u @ w
        as_negative_p, as_negative_u = np.logaddexp(0, zp).mean(), np.logaddexp(0, zu).mean()
        gp = (1 / (1 + np.exp(-zp))) @ p / len(p)
        gu = (1 / (1 + np.exp(-zu))) @ u / len(u)
        if as_negative_u - prior * as_negative_p < 0:
            return prior * gp - gu
        return -prior * (1 / (1 + np.exp(zp))) @ p / len(p) + gu - prior * gp

    return QualityModel(mean, scale, _train(p, u, risk, steps), prior)


def _feature_rows(docs: DataFrame) -> np.ndarray:
    rows = F.arrow_udf(lambda text: pa.array(list(features(text)), pa.list_(pa.float64())), "array<double>")
    found = docs.select(rows("text").alias("x")).toArrow()["x"].combine_chunks()
    return found.flatten().to_numpy().reshape(len(found), -1) if len(found) else np.zeros((0, len(CLASSES) + 3))


def learn_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
                  rows: int = 10_000) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality) of ``docs`` (doc_id, text) outside one fold.

    At most about ``rows`` trusted positives and twice as many unlabelled texts
    are read for the fit, drawn by a hash of their ids; their few features are
    all that reaches the driver.
    """
    good = (labels.where((F.col("quality") == 1) & (fold("doc_id", folds) != held_out))
            .select("doc_id").distinct())
    good = hash_sample(good, "doc_id", rows, good.count())
    others = docs.where(fold("doc_id", folds) != held_out)
    others = hash_sample(others, "doc_id", 2 * rows, docs.count(), seed=1)
    return fit(_feature_rows(docs.join(F.broadcast(good), "doc_id", "left_semi")), _feature_rows(others))


def quality_score(model: QualityModel, text: str | Column) -> Column:
    """Score of a text from 0 to 1; null counts as empty, and both have a score too."""
    return F.arrow_udf(lambda column: pa.array(model.score(features(column)), pa.float64()), "double")(text)


def document_quality(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from the labels outside fold 0 of 5."""
    docs = table(spark, base_dir, "documents")
    model = learn_quality(docs, table(spark, base_dir, "labels"))
    return (docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_score(model, "text").alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0)))
