"""How the filters of a corpus overlap, and what each costs in any order.

A text is read once by a table-driven transducer over its UTF-8 bytes: the state
says whether the byte before belonged to a word, and a table gives for each
state and byte what begins there.  The words found go into a hash table that
compares their bytes, so words with equal hashes stay apart.  The audit then
needs only the number of documents for each combination of failed filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.arrow_text import SPACE, Texts, binary_array, chunks
from rillet.llm.corpus import stored, table

WORD, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8

#: State after each byte: 1 inside a word, 0 outside.
NEXT = (~SPACE).astype(np.uint8)


def transitions() -> np.ndarray:
    """What starts at a byte, by ``state * 256 + byte``, as the sum of the constants above."""
    out = np.zeros((2, 256), dtype=np.uint8)
    out[0] += NEXT * np.uint8(WORD)
    out[:, ord("A"):ord("Z") + 1] += CAPITAL
    out[:, [b for b in range(256) if b & 0xC0 != 0x80]] += CODE_POINT
    out[:, list(b"#$%&*|")] += SYMBOL
    return out.ravel()


OUTPUT = transitions()
MEASURES = ["n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols"]


def measure(column: pa.Array) -> list[np.ndarray]:
    """The :data:`MEASURES` of each text of an Arrow column."""
    texts = Texts(column)
    after = NEXT[texts.data]
    state = np.zeros(len(after), dtype=np.uint16)
    state[1:] = after[:-1]
    starts = texts.offsets[:-1]
    state[starts[starts < len(after)]] = 0
    state <<= 8
    state |= texts.data
    found = OUTPUT[state]
    at = {kind: np.flatnonzero(found & kind) for kind in (WORD, CAPITAL, CODE_POINT, SYMBOL)}
    counts = {kind: np.diff(np.searchsorted(places, texts.offsets)) for kind, places in at.items()}

    inside = after.astype(bool)
    packed = np.cumsum(inside)[at[WORD]] - 1
    words = binary_array(texts.data[inside], np.append(packed, int(inside.sum()))).dictionary_encode()
    of_text = np.repeat(np.arange(len(texts)), counts[WORD])
    size = max(1, len(words.dictionary))
    pairs = np.sort(of_text * size + words.indices.to_numpy(zero_copy_only=False))
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    distinct = np.bincount(pairs[first] // size, minlength=len(texts))
    return [counts[WORD], distinct, counts[CAPITAL], counts[CODE_POINT], counts[SYMBOL]]


def text_measures(text: Column) -> Column:
    """Words, distinct words, capitals, code points and symbols of a text, as a struct; zeros for a null text."""

    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [measure(part) for _, part in chunks(column)]
            columns_ = [np.concatenate(values) for values in zip(*parts)] if parts else [[]] * len(MEASURES)
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns_], MEASURES)

    return F.arrow_udf(count, ", ".join(f"{name} bigint" for name in MEASURES))(text)


def default_filters(measures: str = "measures") -> dict[str, Column]:
    """When a document fails: few words, few different words, many capitals, symbols of markup or code."""
    m = F.col(measures)
    return {"A": m["n_words"] < 200, "B": 100 * m["n_distinct"] < 50 * m["n_words"],
            "C": 100 * m["n_capitals"] > 3 * m["n_chars"], "D": m["n_symbols"] > 0}


def failure_counts(docs: DataFrame, labels: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Documents of each part by failed filters: part, failed (one bit per filter, in order), n, good, toxic.

    ``docs`` has doc_id, text, lang and the ``measures`` that ``filters`` read.  A last
    filter is added to them, which fails for every document whose text one with a
    smaller id has too.  Of rows that share both id and text one counts as the first;
    a null id comes before all others.
    """
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), bits.alias("failed"),
                        F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))
            .join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]))
    rows = stored(rows, "filter-failures")
    kind = ["part", "failed", "good", "toxic"]
    firsts = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *kind)).alias("first")).select("first.*")
    copy = 1 << len(filters)
    # All documents count as copies, then the first of each text is moved back.
    counted = (rows.groupBy(*kind).agg(F.count("*").alias("n")).withColumn("failed", F.col("failed") + copy)
               .unionByName(firsts.groupBy(*kind).agg(F.count("*").alias("n")))
               .unionByName(firsts.groupBy(*kind).agg((-F.count("*")).alias("n")).withColumn("failed", F.col("failed") + copy)))
    return counted.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def order_effects(counts: DataFrame, letters: str) -> DataFrame:
    """Every order of the filters, step by step, from the :func:`failure_counts` of each part.

    One row per part, filter_order and step: what the step keeps and removes, how
    many fail its filter but were gone before (redundant) or fail no other
    (unique_fails), the good and toxic documents it removes, and in ``shapley`` what
    its filter removes over all orders.
    """
    bit = lambda letter: F.element_at(F.create_map(*[x for i, c in enumerate(letters) for x in (F.lit(c), F.lit(1 << i))]), letter)
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = (counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("groups"))
             .withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
             .withColumn("own", bit(F.expr("substr(filter_order, step, 1)")))
             .withColumn("before", F.aggregate(F.expr("sequence(1, step)"), F.lit(0),
                                               lambda found, i: found + bit(F.substring("filter_order", i, F.lit(1))))
                         - F.col("own")))

    def total(value: str, holds) -> Column:
        return F.aggregate("groups", F.lit(0).cast("bigint"),
                           lambda found, g: found + F.when(holds(g["failed"]), g[value]).otherwise(0))

    own, before = F.col("own"), F.col("before")
    fails, gone = lambda m: m.bitwiseAND(own) != 0, lambda m: m.bitwiseAND(before) != 0
    removed = lambda m: fails(m) & ~gone(m)
    return steps.select(
        "part", "filter_order", "step", total("n", lambda m: ~fails(m) & ~gone(m)).alias("kept"),
        total("n", removed).alias("removed"), total("n", lambda m: fails(m) & gone(m)).alias("redundant"),
        total("n", lambda m: m == own).alias("unique_fails"), total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"), "own",
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five common filters over the table of documents, in all 120 orders, for each language.

    A null text counts as an empty one and a null language as "".  Copies and repeated
    rows each count, other columns are ignored, and an empty table gives no rows.
    """
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "lang", text_measures(F.col("text")).alias("measures"))
    filters = default_filters()
    counts = failure_counts(docs, table(spark, base_dir, "labels"), filters)
    return order_effects(counts, "".join(filters) + "E")
