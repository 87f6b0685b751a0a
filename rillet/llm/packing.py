"""Packing of tokenized documents into training sequences of equal attention cost.

The cost of a piece of n tokens is linear in n (feed-forward layers) plus
quadratic in n (attention within the piece).  Documents are cut into full
sequences; what remains of each is placed in descending order of cost, always
into the cheapest sequence with room left, and cut where that room ends.  The
last tokens of a batch fill sequences whose lengths are powers of two, so no
sequence needs padding.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrow_text import chunks
from rillet.llm.corpus import table
from rillet.llm.tokenizing import loaded_tokenizer, read_tokenizer

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def place(lengths: np.ndarray, capacity: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of ``lengths`` (each under ``capacity``) as (piece, start, length, sequence, offset).

    Sequences of ``capacity`` tokens and one for each binary digit of the rest
    together hold exactly all tokens.
    """
    full, rest = divmod(int(lengths.sum()), capacity)
    rooms = [capacity] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    left = rooms.copy()
    # The short last sequences come after all others whatever their cost, for the smallest pieces.
    cheapest = [(s >= full, 0.0, s) for s in range(len(rooms))]
    out = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        start, n = 0, int(lengths[piece])
        while start < n:
            short, cost, s = heapq.heappop(cheapest)
            take = min(n - start, left[s])
            out.append((piece, start, take, s, rooms[s] - left[s]))
            left[s] -= take
            start += take
            if left[s]:
                heapq.heappush(cheapest, (short, cost + take + quadratic * take * take, s))
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0,
                   quadratic: float = 1 / 1024, batch_tokens: int = 2_000_000) -> DataFrame:
    """Cut and pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``ids`` are its token ids as little-endian
    32-bit numbers, ``start`` the ids of its document before it.  Each document
    ends with ``end_id``; a null text is an empty one, which is that id alone.
    Repeated rows and null ids are packed like any other row, other columns are
    ignored, and an empty table gives no pieces.

    Every task packs the rows it reads, about ``batch_tokens`` at a time, so no
    row is shuffled and a lost task repeats its own sequences with the same ids.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    definition, version = read_tokenizer(docs.sparkSession, tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded_tokenizer(definition, version)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[int | None, np.ndarray]] = []
        tokens = 0
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                ids, offsets = tokenizer.encode(texts)
                doc_ids = batch.column("doc_id").slice(at, len(texts)).to_pylist()
                for i, doc_id in enumerate(doc_ids):
                    held.append((doc_id, np.append(ids[offsets[i]:offsets[i + 1]], np.uint32(end_id))))
                    tokens += len(held[-1][1])
                    if tokens >= batch_tokens:
                        packed, sequence = sequences(held, sequence)
                        yield packed
                        held, tokens = [], 0
        if held:
            yield sequences(held, sequence)[0]

    def sequences(held: list, sequence: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(ids) for _, ids in held])
        whole = lengths // capacity
        rows = [(d, k * capacity, capacity, sequence + int(before) + k, 0)
                for d, (n, before) in enumerate(zip(whole.tolist(), np.cumsum(whole) - whole)) for k in range(n)]
        sequence += int(whole.sum())
        placed = place(lengths - whole * capacity, capacity, quadratic)
        rows += [(d, int(whole[d]) * capacity + start, n, sequence + s, offset) for d, start, n, s, offset in placed]
        sequence += max((p[3] + 1 for p in placed), default=0)
        doc, start, length, of, offset = zip(*rows)
        columns = [pa.array([held[d][0] for d in doc], pa.int64()), pa.array(start, pa.int64()),
                   pa.array(length, pa.int64()),
                   pa.array([held[d][1][a:a + n].astype("<u4").tobytes() for d, a, n in zip(doc, start, length)],
                            pa.binary()),
                   pa.array(lengths[list(doc)], pa.int64()), pa.array(of, pa.int64()), pa.array(offset, pa.int64())]
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays(columns, names), sequence

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(pack, PIECES)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of ``docs`` in sequences of 1,024 tokens, each with the CRC-32 of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_packing(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """:func:`packed_pieces` of the whole table of documents."""
    return packed_pieces(table(spark, base_dir, "documents"), tokenizer_dir)
