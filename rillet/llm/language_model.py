"""Scores of texts under a log-bilinear language model, with a unigram baseline.

Every training word is counted.  The model predicts a symbol from the two
before it: a frequent word is a symbol of its own, all other words share one by
their last two bytes, within which they are as likely as they are frequent.
The symbols' vectors are trained on all texts by noise-contrastive estimation,
which needs no normalisation; afterwards matrix products over all pairs of preceding
symbols give the exact normaliser of each, so the probabilities sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrow_text import Texts, chunks, sum_by_text
from rillet.llm.corpus import fold, stored, table

#: The end of a text as a token; no word holds white space.
END = b"\n"


@dataclass(frozen=True)
class Vocabulary:
    """Counts of all training tokens in sum, of frequent words one by one, and the model's symbols."""

    tokens: int
    types: int
    words: dict[bytes, int]  # place in the two arrays below
    counts: np.ndarray
    symbols: np.ndarray
    endings: dict[bytes, int]  # symbol of words with these last bytes
    other: int
    mass: np.ndarray  # by symbol: sum of count + 1 over its words and one unseen word; 1 for a single word

    def end(self) -> int:
        return int(self.symbols[self.words[END]])


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every word of ``docs`` and of the end of text, each task's added up beforehand."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in chunks(batch.column("text"), 16 << 20):
                coded = Texts(part).lower_ascii().words().array().dictionary_encode()
                n = np.bincount(coded.indices.to_numpy(zero_copy_only=False), minlength=len(coded.dictionary))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([coded.dictionary.cast(pa.binary()), pa.array([END], pa.binary())]),
                     pa.array(np.append(n, len(part)))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def read_vocabulary(counts: DataFrame, frequent: int = 100_000, own_symbol: int = 500,
                    endings: int = 250) -> Vocabulary:
    """Sums over all counts, and at most ``frequent`` words and ``endings`` classes, for the driver."""
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    words, n = top["word"].to_pylist(), top["n"].to_numpy()
    if END not in words[:own_symbol]:
        held = dict(zip(words, n.tolist()))
        ends = held.pop(END, None)
        if ends is None:
            ends = counts.where(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        words, n = [END, *held], np.array([ends, *held.values()], dtype=np.int64)
    single = min(own_symbol, len(words))
    tail = (counts.join(F.broadcast(counts.sparkSession.createDataFrame(
                pa.table({"word": pa.array(words[:single], pa.binary())}))), "word", "left_anti")
            .groupBy(F.substring("word", -2, 2).alias("ending")).agg(F.sum(F.col("n") + 1).alias("mass")))
    total = tail.agg(F.coalesce(F.sum("mass"), F.lit(0))).first()[0]
    classes = tail.orderBy(F.desc("mass"), "ending").limit(endings).collect()
    of = {bytes(r.ending): single + i for i, r in enumerate(classes)}
    other = single + len(of)
    mass = np.array([1.0] * single + [r.mass + 1.0 for r in classes] + [total - sum(r.mass for r in classes) + 1.0])
    symbols = np.array([i if i < single else of.get(w[-2:], other) for i, w in enumerate(words)])
    return Vocabulary(tokens, types, {w: i for i, w in enumerate(words)}, n, symbols, of, other, mass)


def encode(texts: Texts, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Symbol and count of every token (-1: not among the frequent words), first token of each text, words."""
    words = texts.lower_ascii().words()
    distinct, which = words.distinct()
    places = np.array([vocabulary.words.get(w, -1) for w in distinct], dtype=np.int64)
    symbols = np.array([vocabulary.endings.get(w[-2:], vocabulary.other) for w in distinct], dtype=np.int64)
    known = places >= 0
    symbols[known] = vocabulary.symbols[places[known]]
    counts = np.where(known, vocabulary.counts[places], -1)
    ends = words.of_text[1:]
    end = vocabulary.words[END]
    return (np.insert(symbols[which], ends, vocabulary.end()), np.insert(counts[which], ends, vocabulary.counts[end]),
            words.of_text + np.arange(len(texts) + 1), distinct)


def before(symbols: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two places before each token; before a text stands its neighbour's end."""
    one = np.concatenate([[end], symbols[:-1]])
    two = np.concatenate([[end], one[:-1]])
    two[starts[:-1]] = end
    return one, two


@dataclass(frozen=True)
class BilinearModel:
    """log P(next | one, two) = by_one[one, next] + by_two[two, next] - normaliser[one, two]."""

    by_one: np.ndarray
    by_two: np.ndarray
    normaliser: np.ndarray

    def log_probability(self, one: np.ndarray, two: np.ndarray, following: np.ndarray) -> np.ndarray:
        return self.by_one[one, following] + self.by_two[two, following] - self.normaliser[one, two]


def untrained(share: np.ndarray, width: int = 24) -> np.ndarray:
    """By symbol: its vectors as first and second symbol before another and as the next, its bias, then their squares.

    ``share`` is the unigram distribution; the squares are those of past gradients in sum.
    """
    state = np.empty((len(share), 2 * (3 * width + 1)), dtype=np.float32)
    state[:, :3 * width] = np.random.default_rng(0).normal(0, 0.1, (len(share), 3 * width))
    state[:, 3 * width] = np.log(share)
    state[:, 3 * width + 1:] = 1e-2
    return state


def distinct_triples(one: np.ndarray, two: np.ndarray, following: np.ndarray, symbols: int,
                     most: int = 3) -> tuple[np.ndarray, ...]:
    """Each triple of two symbols and the next one, once for up to ``most`` times that it occurs, and how many these are."""
    keys, times = np.unique((two * symbols + one) * symbols + following, return_counts=True)
    steps = -(-times // most)
    keys, times = np.repeat(keys, steps), np.repeat((times / steps).astype(np.float32), steps)
    return keys // symbols % symbols, keys // symbols // symbols, keys % symbols, times


def descend(state: np.ndarray, share: np.ndarray, one: np.ndarray, two: np.ndarray, following: np.ndarray, times: np.ndarray,
            random: np.random.Generator, noise: int = 128, batch: int = 512, rate: float = 0.15) -> np.ndarray:
    """One pass of noise-contrastive estimation: tell each real next symbol from draws of the unigram distribution.

    A triple that stands for several ``times`` weighs as much in its one step.
    """
    half = state.shape[1] // 2
    width = half // 3
    log_noise = np.log(noise * share).astype(np.float32)
    cuts = [slice(0, width), slice(width, 2 * width), slice(2 * width, half)]  # the bias follows the last vector
    parameters = [state[:, c].copy() for c in cuts]
    squares = [state[:, half:][:, c].copy() for c in cuts]
    first, second, out = parameters
    order = random.permutation(len(following))
    every = random.choice(len(share), (-(-len(order) // batch), noise), p=share)
    room = np.empty((batch, noise), dtype=np.float32)  # new arrays of this size would cost more than what fills them

    def update(which: int, rows: np.ndarray, gradient: np.ndarray) -> None:
        places = rows[:, None] * gradient.shape[1] + np.arange(gradient.shape[1])
        total = np.bincount(places.ravel(), gradient.ravel(), parameters[which].size).astype(np.float32)
        total = total.reshape(parameters[which].shape)
        squares[which] += total * total
        parameters[which] -= rate * total / np.sqrt(squares[which])

    for at, drawn in zip(range(0, len(order), batch), every):
        some = order[at:at + batch]
        a, b, real = one[some], two[some], following[some]
        context = np.ones((len(some), width + 1), dtype=np.float32)
        context[:, :width] = first[a] + second[b]
        weight = times[some]
        real_error = weight * (1 / (1 + np.exp(log_noise[real] - (context * out[real]).sum(1))) - 1)
        drawn_error = np.matmul(context, out[drawn].T, out=room[:len(some)])
        np.subtract(log_noise[drawn], drawn_error, out=drawn_error)
        np.exp(drawn_error, out=drawn_error)
        drawn_error += 1
        np.divide(weight[:, None], drawn_error, out=drawn_error)
        to_context = ((real_error[:, None] * out[real] + drawn_error @ out[drawn]) / batch)[:, :width]
        to_out = np.concatenate([real_error[:, None] * context, drawn_error.T @ context]) / batch
        update(0, a, to_context)
        update(1, b, to_context)
        update(2, np.concatenate([real, drawn]), to_out)
    return np.concatenate(parameters + squares, axis=1)


def model_of(state: np.ndarray) -> BilinearModel:
    half = state.shape[1] // 2
    first, second, out, bias = np.split(state[:, :half], [half // 3, 2 * (half // 3), half - 1], axis=1)
    return normalised(first @ out.T + bias[:, 0], second @ out.T)


def train(one: np.ndarray, two: np.ndarray, following: np.ndarray, symbols: int, epochs: int = 3) -> BilinearModel:
    """Fit the model to tokens in memory."""
    random = np.random.default_rng(0)
    share = np.bincount(following, minlength=symbols) + 1.0
    share /= share.sum()
    state = untrained(share)
    for _ in range(epochs):
        state = descend(state, share, *distinct_triples(one, two, following, symbols), random)
    return model_of(state)


def normalised(by_one: np.ndarray, by_two: np.ndarray) -> BilinearModel:
    """The model with the logarithm of the sum over all next symbols, for every pair before them."""
    top_one, top_two = by_one.max(1), by_two.max(1)
    sums = np.exp(by_one - top_one[:, None]) @ np.exp(by_two - top_two[:, None]).T
    return BilinearModel(by_one, by_two, np.log(sums) + top_one[:, None] + top_two[None, :])


def learn(docs: DataFrame, vocabulary: Vocabulary, passes: int = 3) -> BilinearModel:
    """Fit the model on all texts.

    In each pass every task starts from the same parameters and improves them
    on its texts; the next pass starts from their mean, in which a symbol's
    parameters weigh as much as the task has seen of it.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    end = vocabulary.end()
    single = vocabulary.other - len(vocabulary.endings)
    share = np.concatenate([vocabulary.counts[:single] + 1.0, vocabulary.mass[single:]])
    share /= share.sum()

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in chunks(batch.column("text"), 12 << 20):
                found = encode(Texts(part), shared.value)[0]
                yield pa.RecordBatch.from_arrays([pa.array([found.astype("<u2").tobytes()], pa.binary())], ["symbols"])

    texts = stored(docs.select("text").mapInArrow(symbols, "symbols binary"), "text-symbols")
    state = untrained(share)
    for number in range(passes):
        start = spark.sparkContext.broadcast(state)

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen, random = start.value, np.zeros(len(share)), np.random.default_rng(number)
            for batch in batches:
                for coded in batch.column("symbols"):
                    found = np.frombuffer(coded.as_py(), dtype="<u2").astype(np.int64)
                    one, two = before(found, np.append(0, np.flatnonzero(found == end) + 1), end)
                    own = descend(own, share, *distinct_triples(one, two, found, len(share)), random)
                    seen += np.bincount(found, minlength=len(share))
            if seen.any():
                yield _rows(np.arange(len(share)), seen + 1e-3, own * (seen + 1e-3)[:, None])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, total = np.zeros(len(share)), np.zeros(state.shape)
            for batch in batches:
                rows = batch.column("symbol").to_numpy()
                np.add.at(weights, rows, batch.column("weight").to_numpy())
                np.add.at(total, rows, batch.column("state").flatten().to_numpy().reshape(len(rows), -1))
            some = np.flatnonzero(weights)
            yield _rows(some, weights[some], total[some])

        found = (texts.mapInArrow(improve, STATES).repartition("symbol").mapInArrow(add, STATES)).toArrow()
        if not len(found):
            break
        mean = found["state"].combine_chunks().flatten().to_numpy().reshape(len(found), -1)
        state = np.empty_like(state)
        state[found["symbol"].to_numpy()] = mean / found["weight"].to_numpy()[:, None]
    return model_of(state)


STATES = "symbol bigint, weight double, state array<double>"


def _rows(symbols: np.ndarray, weights: np.ndarray, state: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(np.arange(len(symbols) + 1) * state.shape[1], pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(symbols, pa.int64()), pa.array(weights), pa.ListArray.from_arrays(offsets, pa.array(state.ravel(), pa.float64()))],
        ["symbol", "weight", "state"])


SCORED = "n_tokens bigint, n_known bigint, base double, score double, rare array<binary>"


def _scorer(vocabulary, model):
    """What the frequent words of each text add to its scores, and its other words."""

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, bilinear = vocabulary.value, model.value
        log_mass = np.log10(words.mass)
        single = words.mass == 1.0
        for column in columns:
            parts = []
            for _, part in chunks(column):
                texts = Texts(part)
                symbols, counts, starts, _ = encode(texts, words)
                one, two = before(symbols, starts, words.end())
                within = np.where(counts >= 0, np.log10(np.maximum(counts, 0) + 1.0), 0.0)
                likely = bilinear.log_probability(one, two, symbols) / np.log(10)
                spoken = texts.words()
                is_word = np.ones(len(symbols), dtype=bool)
                is_word[starts[1:] - 1] = False
                rare = counts[is_word] < 0
                sums = np.concatenate([[0], np.cumsum(rare)])[spoken.of_text]
                listed = pa.ListArray.from_arrays(pa.array(sums, pa.int32()), spoken.array().filter(pa.array(rare))
                                                  .cast(pa.binary()))
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(starts)), pa.array(sum_by_text((counts > 0).astype(np.int64), starts)),
                     pa.array(sum_by_text(within, starts)),
                     pa.array(sum_by_text(likely + np.where(single[symbols], 0.0, within - log_mass[symbols]), starts)),
                     listed], ["n_tokens", "n_known", "base", "score", "rare"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
                [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()),
                 ("rare", pa.list_(pa.binary()))]))

    return F.arrow_udf(score, SCORED)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its log10 probability under a model of ``training``.

    ``base_score`` is that of the unigram distribution with one added to every
    count.  Null texts are empty: their only token is the end.  Without any
    training text all words are unseen, and both scores still exist.  Repeated
    rows each get a result, and other columns are ignored.

    Counts of frequent words travel to every task in a table of bounded size,
    so that only the rare ones, none of which can be hot, are joined.
    """
    spark = docs.sparkSession
    counts = stored(word_counts(training), "word-counts")
    vocabulary = read_vocabulary(counts)
    scorer = _scorer(*(spark.sparkContext.broadcast(x) for x in (vocabulary, learn(training, vocabulary))))
    scored = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), scorer("text").alias("of"))
                    .select("doc_id", "row", "of.*"), "scored-texts")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more"),
                                F.count("n").alias("known")))
    more = F.coalesce("more", F.lit(0.0))
    return (scored.drop("rare").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
                    F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + more - F.col("n_tokens") * float(np.log10(vocabulary.tokens + vocabulary.types + 1)))
                    .alias("base_score"), (F.col("score") + more).alias("score")))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`score_texts` of every document, learned from the documents outside fold 2 of 7."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    return score_texts(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                            "train_tokens", "base_score", "score")
