"""Removal of passages that repeat across documents, word by word.

A window is a run of 13 words.  Each window has a minimiser: the least hash of
two neighbouring words in it.  Consecutive windows with the same minimiser
travel together, as one packed string with the words of all of them, to the
bucket of that minimiser.  Equal windows meet there; sorting a bucket by
document lets every window be compared, in full, with all earlier documents.

Packed strings overlap, so each task compresses those that go to the same
partition together before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrow_text import SPACE, Texts, chunks
from rillet.llm.corpus import table

BLOCKS = "partition int, runs int, block binary"
PACKED = "bucket bigint, id bigint, text_hash bigint, first bigint, packed binary"
SPANS = "id bigint, text_hash bigint, start int, stop int"
#: Stands for a null id among the ids, below every other.
NO_ID = -(1 << 63)


def _pack(window: int, partitions: int):
    """Packed runs of windows of every text, compressed together by the partition of their minimiser."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for at, part in chunks(batch.column("text")):
                found = _runs(Texts(part), window)
                if found is None:
                    continue
                of, minimiser, first, packed = found
                ids, hashes = (batch.column(name).slice(at, len(part)).to_numpy()[of] for name in ("id", "text_hash"))
                partition = (minimiser.view(np.uint64) % np.uint64(partitions)).astype(np.int64)
                order = np.argsort(partition, kind="stable")
                wide = ids[order].view(np.uint8).reshape(-1, 8)
                short = np.column_stack([minimiser.view(np.uint64) >> np.uint64(32), hashes & 0xFFFFFFFF, first])
                short = short.astype(np.uint32)[order]
                cuts = np.flatnonzero(np.append(True, np.diff(partition[order]) != 0))
                ends = np.append(cuts[1:], len(order))
                packed = [packed[i] for i in order.tolist()]
                blocks = [compress(wide[a:b].T.tobytes() + short[a:b].T.tobytes() + b"\n".join(packed[a:b]))
                          for a, b in zip(cuts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(partition[order][cuts], pa.int32()), pa.array(ends - cuts, pa.int32()),
                     pa.array(blocks, pa.binary())], ["partition", "runs", "block"])

    return pack


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of compressed blocks, one row each."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for runs, block in zip(batch.column("runs").to_pylist(), batch.column("block")):
            data = decompress(block.as_py())
            ids = np.frombuffer(data, dtype=np.uint8, count=8 * runs).reshape(8, runs).T.copy().view(np.int64)[:, 0]
            short = np.frombuffer(data, dtype=np.uint32, count=3 * runs, offset=8 * runs).reshape(3, runs)
            bucket, text_hash, first = short.astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (bucket, ids, text_hash, first)), pa.array(data[20 * runs:].split(b"\n"), pa.binary())],
                ["bucket", "id", "text_hash", "first", "packed"])


def _runs(texts: Texts, window: int):
    """Text, minimiser, first word and packed words of each run of windows that share a minimiser."""
    words = texts.words()
    n = len(words)
    if n < window:
        return None
    distinct, which = words.distinct()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct], dtype=np.uint64)[which]
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    pairs ^= pairs >> np.uint64(32)
    least = pairs[:n - window + 1].copy()
    for place in range(1, window - 1):
        np.minimum(least, pairs[place:place + len(least)], out=least)
    of = np.searchsorted(words.of_text, np.arange(len(least)), side="right") - 1
    inside = np.arange(len(least)) + window <= words.of_text[of + 1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (least[1:] != least[:-1]) | (of[1:] != of[:-1])
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | (least[1:] != least[:-1]) | (of[1:] != of[:-1])
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    if not len(first):
        return None
    joined, starts, stops = words.spaced()
    packed = [joined[a:b] for a, b in zip(starts[first].tolist(), stops[last + window - 1].tolist())]
    return of[first], least[first].view(np.int64), first - words.of_text[of[first]], packed


class _Bucket:
    """The windows of one bucket so far, each with the first document it occurs in."""

    def __init__(self, window: int):
        self.window, self.seen = window, {}

    def repeated(self, doc_id: int, first: int, packed: bytes) -> list[tuple[int, int]]:
        """Word spans covered by windows of earlier documents; the others become known."""
        ends = [*np.flatnonzero(SPACE[np.frombuffer(packed, dtype=np.uint8)]).tolist(), len(packed)]
        start, spans = 0, []
        for i in range(len(ends) - self.window + 1):
            words = packed[start:ends[i + self.window - 1]]
            start = ends[i] + 1
            if self.seen.setdefault(words, doc_id) != doc_id:
                if spans and spans[-1][1] >= first + i:
                    spans[-1] = (spans[-1][0], first + i + self.window)
                else:
                    spans.append((first + i, first + i + self.window))
        return spans


def _repeats(window: int):
    """Spans that repeat, from packed runs sorted by bucket and document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, at = None, None
        for batch in batches:
            keys = batch.column("bucket").to_numpy()
            if not len(keys):
                continue
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            stops = np.append(starts[1:], len(keys))
            # A bucket of one run repeats nothing; only the first and last may go on in other batches.
            several = stops - starts > 1
            several[[0, -1]] = True
            doc_ids, hashes, firsts, packed = (batch.column(name) for name in
                                               ("id", "text_hash", "first", "packed"))
            out = []
            for start, stop in zip(starts[several].tolist(), stops[several].tolist()):
                if bucket is None or keys[start] != at:
                    bucket, at = _Bucket(window), keys[start]
                ids = doc_ids.slice(start, stop - start).to_pylist()
                for row, doc_id, words in zip(range(start, stop), ids, packed.slice(start, stop - start).to_pylist()):
                    for a, b in bucket.repeated(doc_id, firsts[row].as_py(), words):
                        out.append((doc_id, hashes[row].as_py(), a, b))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                    ["id", "text_hash", "start", "stop"])

    return find


def _keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The words outside the spans joined by spaces, the number of words, and how many went."""
    kept, counts, removed = [], [], []
    for text, of in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        words = (text or b"").split()
        stays = np.ones(len(words), dtype=bool)
        for span in of or ():
            stays[span["start"]:span["stop"]] = False
        counts.append(len(words))
        removed.append(len(words) - int(stays.sum()))
        kept.append(b" ".join(words if not of else [w for w, s in zip(words, stays.tolist()) if s]).decode("utf-8"))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64()),
                                       pa.array(removed, pa.int64())], ["kept", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the passages that a smaller doc_id has too.

    A word goes if any window that covers it also starts in a document with a
    smaller id; windows are judged on the texts as given.  ``kept`` holds the
    remaining words joined by single spaces.  Null and short texts have no
    window and lose nothing.  A null id counts as smaller than any other, rows
    that share an id never remove each other's words, and other columns are
    ignored.
    """
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(NO_ID)).alias("id"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_hash", F.crc32(F.col("text").cast("binary")))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = (texts.select("id", "text_hash", "text").mapInArrow(_pack(window, partitions), BLOCKS)
             .repartitionById(partitions, F.col("partition")).mapInArrow(_unpack, PACKED)
             .sortWithinPartitions("bucket", "id").mapInArrow(_repeats(window), SPANS)
             .groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    keep = F.arrow_udf(_keep, "kept string, n_words bigint, n_removed bigint")
    return (texts.join(spans.hint("shuffle_hash"), ["id", "text_hash"], "left")
            .select("doc_id", keep("text", "spans").alias("result")).select("doc_id", "result.*"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`remove_repeats` of the whole table of documents, with the SHA-256 of what stays."""
    return remove_repeats(table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
