"""Near-duplicate documents by SimHash fingerprints, found with a Golay code.

A 64-bit fingerprint is cut into three segments (22, 21 and 21 bits).  Where two
fingerprints differ in at most three bits, either one segment is equal and
another differs in at most one bit, or each segment differs in exactly one.

A segment that may differ in one bit is compared through the binary Golay code
[23,12]: every 23-bit word lies within three bits of exactly one codeword.
Words one bit apart decode to the same codeword or to neighbouring ones, so one
side is filed under its own codeword and the other under that of each word one
bit away, which are six at most.  Equal keys give candidates; the bit distance
decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrow_text import Texts, chunks
from rillet.llm.components import components
from rillet.llm.corpus import stored, table

#: Lowest bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: An equal segment with another that may differ in one bit: all ordered pairs of segments.
EQUAL_AND_CLOSE = ((0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1))
#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def fingerprints(shingle: int):
    """A column function: SimHash of texts over runs of ``shingle`` words, as a signed 64-bit number."""

    def of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [_simhash(Texts(part).lower_ascii(), shingle) for _, part in chunks(column, 1 << 19)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return F.arrow_udf(of, "bigint")


def _simhash(texts: Texts, shingle: int) -> np.ndarray:
    words = texts.words()
    joined, starts, ends = words.spaced()
    n = np.diff(words.of_text)
    runs = np.where(n >= shingle, n - shingle + 1, np.minimum(n, 1))
    total = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(total[-1]) + np.repeat(words.of_text[:-1] - total[:-1], runs)
    last = first + np.repeat(np.minimum(n, shingle) - 1, runs)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[first].tolist(), ends[last].tolist())),
                         dtype=np.uint64, count=len(first))
    out = np.zeros(len(texts), dtype=np.uint64)
    some = np.flatnonzero(runs)
    if len(some):
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit) & np.uint64(1)).astype(np.int64), total[some])
            out[some] |= (2 * ones > runs[some]).astype(np.uint64) << np.uint64(bit)
    return out.view(np.int64)


@cache
def golay_neighbours() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error to the nearest codeword, and to those of all words one bit away (-1: none)."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    nearest = np.zeros(2048, dtype=np.int64)
    nearest[syndrome(errors)] = errors
    near = np.full((2048, 6), -1, dtype=np.int64)
    for s, error in enumerate(nearest.tolist()):
        word = np.append(0, 1 << np.arange(23))
        found = np.unique(word ^ nearest[s ^ syndrome(word)])
        near[s, :len(found)] = found
    return nearest, near


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words on division by the generator."""
    rest = np.array(words, dtype=np.int64)
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (GENERATOR << (bit - 11))
    return rest


def candidate_keys(prints: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which fingerprints are filed (side 0) or sought (side 1), and each key's row.

    Of two fingerprints at most three bits apart, either one's filed keys
    include one of the other's sought keys.  The top bits of a key name the way
    it was made.
    """
    nearest, near = golay_neighbours()
    bits = prints.view(np.uint64)
    parts = [(bits >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    checks = [syndrome(p) for p in parts]
    own = [((p ^ nearest[c]) >> 11)[:, None] for p, c in zip(parts, checks)]
    around = [np.where(near[c] < 0, -1, (p[:, None] ^ near[c]) >> 11) for p, c in zip(parts, checks)]
    made = [(way, parts[a][:, None] << 12, (around if side else own)[b]) for way, (a, b) in enumerate(EQUAL_AND_CLOSE)]
    if side:
        pairs = around[0][:, :, None] << 12 | around[2][:, None, :]
        made.append((6, own[1] << 24, np.where(pairs < 0, -1, pairs).reshape(len(prints), 36)))
    else:
        made.append((6, own[0] << 12 | own[2], np.where(around[1] < 0, -1, around[1] << 24)))
    rows, keys = [], []
    for way, base, rest in made:
        row, column = np.nonzero(rest >= 0)
        rows.append(row)
        keys.append(base[row, 0] | rest[row, column] | way << 40)
    return np.concatenate(keys), np.concatenate(rows)


def _keyed(side: int):
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                prints = batch.column("fingerprint").slice(at, 20_000).to_numpy()
                keys, rows = candidate_keys(prints, side)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], ["key", "fingerprint"])

    return key


def _way(distance: list[Column]) -> Column:
    """The first way of :func:`candidate_keys` by which two fingerprints with these segment distances meet."""
    way = F.lit(6)
    for number, (a, b) in reversed(list(enumerate(EQUAL_AND_CLOSE))):
        way = F.when((distance[a] == 0) & (distance[b] <= 1), number).otherwise(way)
    return way


def links(prints: DataFrame, most_bits: int) -> DataFrame:
    """All pairs (low, high) of distinct ``fingerprint`` values that differ in at most ``most_bits`` bits."""
    if not 0 <= most_bits <= 3:
        raise ValueError("the segments cover distances of up to 3 bits")
    filed, sought = (prints.mapInArrow(_keyed(side), "key bigint, fingerprint bigint")
                     .select("key", F.col("fingerprint").alias(name)) for side, name in ((0, "low"), (1, "high")))
    differing = F.col("low").bitwiseXOR(F.col("high"))
    segments = [F.bit_count(differing.bitwiseAND(F.lit(((1 << width) - 1 << low) - (1 << 64 if low + width == 64 else 0))))
                for low, width in SEGMENTS]
    return (filed.alias("f").join(
        sought.alias("s").hint("merge"), (F.col("f.key") == F.col("s.key")) & (F.col("low") < F.col("high"))
        & (F.bit_count(differing) <= most_bits) & (F.shiftright("f.key", 40) == _way(segments)))
        .select("low", "high"))


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its fingerprint and component_id.

    A component holds all documents reachable over fingerprints that differ in
    at most ``most_bits`` bits; its id is its smallest doc_id.  Texts without
    words (null texts too) have fingerprint 0 and are linked like any other.  A
    repeated row appears as often as in ``docs``; a null id joins its group but
    never names one that has another id.  Other columns are ignored.

    Copies are reduced to distinct fingerprints before anything is compared.  Keys and
    fingerprints look small to Spark once compressed; the joins ask for a merge, so
    that none of them is broadcast through the driver.
    """
    printed = stored(docs.select("doc_id", fingerprints(shingle)("text").alias("fingerprint")), "fingerprints")
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = components(links(distinct.select("fingerprint"), most_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of = named.join(least.hint("merge"), "component").select(F.col("fingerprint").alias("of"), "component_id")
    return (printed.join(of.hint("merge"), F.col("fingerprint") == F.col("of"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`near_duplicates` of the whole table of documents, over three words and three bits."""
    return near_duplicates(table(spark, base_dir, "documents"))
