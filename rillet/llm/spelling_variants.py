"""Words one letter apart, and the common spelling that a rare one stands for.

The words form a trie, stored as a table of edges.  A frontier of (word,
position, node, edits) states is joined with it level by level: a state follows
the edge of its next letter, or spends its one edit on another letter or on
leaving one out.  States that reach a word with one edit are its neighbours.

An edit lies in the second half of a word or of its mirror image, so both are
walked from the middle on, where few words share a node.  Words of different
lengths have tries of their own: an edge of one with a single word below ends
the walk there.  Words over ``most`` letters, which would need many levels, meet
on hashes of themselves with one letter left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.corpus import stored, table

LETTERS = "A-Za-zÀ-ÿ"
NODE = ["mirrored", "length", "node"]
PAIR = ["word", "n", "near", "near_n"]


def one_edit_apart(a: str, b: str) -> Column:
    return F.levenshtein(a, b, 1) == 1


def mirrored(words: DataFrame) -> DataFrame:
    """Each word as it is and mirrored, with its number of letters as ``size``."""
    both = F.explode(F.array(F.struct(F.lit(False).alias("mirrored"), F.col("word").alias("spelled")),
                             F.struct(F.lit(True).alias("mirrored"), F.reverse("word").alias("spelled"))))
    return words.select("n", F.char_length("word").alias("size"), both.alias("side")).select("n", "size", "side.*")


def trie_edges(words: DataFrame) -> DataFrame:
    """Edges of the tries below the middle of each word: node, letter, words below, and one of them.

    A node is the letters on the way to it; ``level`` counts them from half the length on.
    """
    level = F.explode(F.expr("sequence(0, size - size div 2 - 1)")).alias("level")
    return (mirrored(words).select("*", level).withColumn("depth", F.expr("size div 2 + level"))
            .groupBy("mirrored", F.col("size").alias("length"), F.expr("left(spelled, depth)").alias("node"),
                     F.expr("substr(spelled, depth + 1, 1)").alias("letter"), "level")
            .agg(F.count("*").alias("below"), F.max(F.struct("spelled", "n")).alias("leaf")))


def neighbours_by_trie(words: DataFrame, most: int) -> DataFrame:
    """Pairs of ``words`` (word, n) of at most ``most`` letters that are one edit apart, each once or more."""
    words = words.where(F.char_length("word") <= most)
    edges = stored(trie_edges(words), "trie-edges")
    # A replaced letter leads to a word of the same length, one left out to a shorter one.
    frontier = (mirrored(words).withColumn("length", F.explode(F.array("size", F.col("size") - 1)))
                .select("*", F.expr("length div 2").alias("position"), F.expr("left(spelled, length div 2)").alias("node"),
                        F.lit(0).alias("edits")))
    own, following = F.expr("substr(spelled, position + 1, 1)"), F.expr("substr(spelled, position + 2, 1)")
    left_out = (F.col("length") < F.col("size")) & (F.col("letter") == following)
    # Of two words with different letters in one place, the one with the smaller letter finds the other.
    replaced = (F.col("length") == F.col("size")) & (F.col("letter") > own)
    edits = (F.when(F.col("letter") == own, F.col("edits"))
             .when((F.col("edits") == 0) & (left_out | replaced), F.lit(1)))
    found = None
    for level in range(most - most // 2):
        step = (frontier.join(edges.where(F.col("level") == level).drop("level"), NODE)
                .withColumn("after", edits).where("after is not null")
                .where((F.col("below") > 1) | one_edit_apart("spelled", "leaf.spelled")))
        step = stored(step.select(
            "mirrored", "length", "spelled", "n", "size",
            (F.col("position") + F.when((F.col("letter") == own), 1).when(left_out, 2).otherwise(1)).alias("position"),
            F.concat("node", "letter").alias("node"), F.col("after").alias("edits"),
            F.when(F.col("below") == 1, F.col("leaf")).alias("leaf")), "trie-frontier")
        ended = step.where("leaf is not null").select(
            *[F.when(F.col("mirrored"), F.reverse(c)).otherwise(F.col(c)).alias(to) if to in ("word", "near") else F.col(c).alias(to)
              for c, to in zip(("spelled", "n", "leaf.spelled", "leaf.n"), PAIR)])
        found = ended if found is None else found.unionByName(ended)
        frontier = step.where("leaf is null").drop("leaf")
        if frontier.isEmpty():
            break
    return found


def shortened(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Per word a hash of its letters, then one for each letter left out."""
    for column in columns:
        rows = []
        for word in column.to_pylist():
            letters = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
            power = np.full(len(letters) + 1, 0x9E3779B97F4A7C15, dtype=np.uint64)
            power[0] = 1
            power = np.cumprod(power)
            # Letters after the one left out move up by one place.
            before = np.concatenate([[np.uint64(0)], np.cumsum(letters * power[:-1])])
            moved = np.concatenate([[np.uint64(0)], np.cumsum(letters[1:] * power[:-2])])
            rows.append(np.concatenate([before[-1:], before[:-1] + moved[-1] - moved]).view(np.int64))
        yield pa.array(rows, pa.list_(pa.int64()))


def neighbours_by_hash(words: DataFrame, most: int) -> DataFrame:
    """Pairs of ``words`` (word, n) one edit apart of which the longer has over ``most`` letters, each once or more."""
    keyed = stored(words.where(F.char_length("word") >= most).select(
        "word", "n", F.char_length("word").alias("size"), F.arrow_udf(shortened, "array<bigint>")("word").alias("hashes")),
        "long-words")
    spelled = keyed.where(F.col("size") > most).select(F.struct("word", "n").alias("a"), "size", F.posexplode("hashes").alias("place", "hash"))
    whole = keyed.select(F.struct("word", "n").alias("b"), (F.col("size") + 1).alias("size"), F.col("hashes")[0].alias("hash"))
    left_out = spelled.where("place > 0").join(whole, ["size", "hash"])
    other = spelled.where("place > 0").withColumnRenamed("a", "b")
    replaced = spelled.where("place > 0").join(other, ["size", "place", "hash"]).where("a.word < b.word")
    return (left_out.select("a", "b").unionByName(replaced.select("a", "b")).where(one_edit_apart("a.word", "b.word"))
            .select("a.*", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")))


def spelling_variants(words: DataFrame, ratio: int = 10, most: int = 64) -> DataFrame:
    """Every word of ``words`` (word, n; each word once) with the common spelling it stands for.

    Two words are near if one letter is added, left out or replaced.  ``form`` is the
    near word of largest n, first by code point among equals, if it is at least
    ``ratio`` times as frequent, and ``root`` where following forms ends.  ``n_near``
    counts near words.
    """
    pairs = neighbours_by_trie(words, most).unionByName(neighbours_by_hash(words, most)).dropDuplicates(["word", "near"])
    both = pairs.unionByName(pairs.select(*[F.col(c).alias(to) for c, to in zip(("near", "near_n", "word", "n"), PAIR)]))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.order") >= ratio * F.col("n")
    out = stored(words.select("word", "n").join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.order")).alias("form_n")), "spelling-forms")
    return out.join(roots(out), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(forms: DataFrame) -> DataFrame:
    """The last form of each word that has one.  Forms get ever more frequent, so the way doubles in few rounds."""
    reached = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = stored(reached.join(on, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        if reached.where("moved").isEmpty():
            return reached.drop("moved")
        reached = reached.drop("moved")


def word_runs(docs: DataFrame, letters: int = 7) -> DataFrame:
    """Every word of at least ``letters`` letters in ``docs`` (doc_id, text), with A-Z in lower case, as (doc_id, word).

    A null text has no words; repeated rows give their words again, other columns are ignored.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{letters},}}+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", upper, upper.lower())).otherwise(F.col("word")))


def frequent_words(runs: DataFrame, least: int = 2) -> DataFrame:
    """The words of ``runs`` that occur ``least`` times, as (word, n), written once for the steps that read them."""
    return stored(runs.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), "words")


def document_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the longer words of all documents."""
    return spelling_variants(frequent_words(word_runs(table(spark, base_dir, "documents"))))
