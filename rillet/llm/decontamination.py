"""Documents that contain benchmark passages, found through spaced seeds.

A mask selects some of several neighbouring words and ignores the rest, so a
hash over the selected words survives substitutions at the ignored places.  Of
every 13 words in which up to two are replaced, at least one seed under one of
the two masks stays intact.  Shorter items have two masks of their own, of fewer
words.  Documents and benchmark items are joined on these hashes, and each hit is
verified word by word around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.corpus import table

#: Word positions that each seed selects, for items of 13 words or more.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
#: The same for shorter ones: of 10 to 12 words two may be replaced, of 9 words one.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4))
#: Words that must agree at least, unless the whole item has fewer: "what is the capital of ..." is no evidence.
LEAST_AGREEING = 8
#: Scripts that put no spaces between words, so that each of their characters counts as one.
UNSPACED = r"[\x{E00}-\x{10FFFF}&&[%s]]" % "".join(  # the range spares most letters the search for their script
    rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
#: Benchmark seeds that may be broadcast (about 24 bytes each); more are joined by shuffle.
MOST_BROADCAST = 1_000_000


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case, so punctuation and case don't hide a passage.

    Of scripts without spaces every character is a word.
    """
    text = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def _seed(mask: tuple[int, ...], at: Column) -> Column:
    return F.xxhash64(F.lit(str(mask)), *[F.get("words", at + place) for place in mask])


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.8,
                 least_words: int = 5) -> DataFrame:
    """Pairs of documents and benchmark items that overlap, one row each.

    They overlap where ``window`` consecutive words of the item, or all if it has
    fewer, face the document's words at one alignment and at least ``share`` of them
    agree (``matched`` of ``item_words``; ``first_word`` is where in the document the
    item begins, below 0 if its start is missing).  At least ``LEAST_AGREEING`` words
    must agree, so an item of up to so many must occur whole.  One of fewer than
    ``least_words`` words could stand in any text and counts only where it is all
    that the document says.  Null texts are empty and match nothing, repeated rows
    give one pair, null ids stay null, and other columns are ignored.
    """
    items = (benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
             .select("item_id", "words", F.xxhash64("words").alias("item"), F.size("words").alias("n")).distinct())
    n, at, place = F.col("n"), F.col("at"), F.col("place")
    kind = F.when(n < least_words, "tiny").when(n < window, "short").otherwise("long")
    kinds = {row.kind for row in items.select(kind.alias("kind")).distinct().collect()}
    masks = {mask: of for of, group in (("long", MASKS), ("short", SHORT_MASKS)) if of in kinds for mask in group}
    whole = F.xxhash64(F.lit("whole"), "words")
    # ``before`` is the seed one word earlier, under the same mask.
    made = lambda number, seed, before=None: F.struct(F.lit(number).alias("mask"), seed.alias("seed"), (
        F.lit(None).cast("bigint") if before is None else before).alias("before"))
    item_seeds = [made(number, F.when((kind == of) & (at + mask[-1] < n), _seed(mask, at)), F.when(at > 0, _seed(mask, at - 1)))
                  for number, (mask, of) in enumerate(masks.items())]
    item_seeds.append(made(len(masks), F.when((kind == "tiny") & (at == 0), whole)))
    seeds = (items.withColumn("at", F.explode(F.sequence(F.lit(0), n - 1)))
             .select("item", "at", "n", F.inline(F.array(*item_seeds))).where("seed is not null").distinct())
    few = seeds.count() <= MOST_BROADCAST  # bounds the words of the items too: each place has a seed or two

    texts = (docs.select("doc_id", words(F.col("text")).alias("words"))
             .where(F.size("words") >= (1 if "tiny" in kinds else least_words)))
    text_seeds = [_seed(mask, place) for mask in masks]
    if "tiny" in kinds:
        text_seeds.append(F.when((place == 0) & (F.size("words") < least_words), whole))
    hashed = (texts.select("doc_id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("place"))
              .select("doc_id", "words", "place", F.explode(F.array(*text_seeds) if text_seeds else F.lit(None).cast("array<bigint>"))
                      .alias("seed")))
    begins = (place - at).alias("first_word")
    if few:  # where the seed before hits too, it has found the same alignment: only the first of such a run counts
        earlier = F.coalesce(*[F.when(F.col("mask") == number, _seed(mask, place - 1)) for number, mask in enumerate(masks)],
                             F.lit(0))
        hits = (hashed.join(F.broadcast(seeds), "seed").where(F.col("before").isNull() | (place == 0) | (F.col("before") != earlier))
                .select("doc_id", "words", "item", "n", begins))
    else:  # shuffled places carry no texts; only those that hit meet their document again
        found = (hashed.drop("words").join(seeds, "seed")
                 .select(F.col("doc_id").alias("found_id"), "item", "n", begins).distinct())
        hits = found.join(texts, F.col("found_id").eqNullSafe(F.col("doc_id")))
    items = items.select("item", "item_id", F.col("words").alias("item_words"))
    # Of a hit's text only the words that face the item go on: a long text with many hits would be copied for each.
    first = F.greatest(F.col("first_word"), F.lit(0))
    faced = F.slice("words", first + 1, F.least(F.col("first_word") + n, F.size("words")) - first)
    facing = (hits.select("doc_id", "item", "n", "first_word", faced.alias("facing"))
              .distinct().join(F.broadcast(items) if few else items, "item"))
    missing = F.least(F.col("first_word"), F.lit(0))
    agree = F.transform("item_words", lambda word, i: F.when(word == F.get("facing", i + missing), 1).otherwise(0))
    run = F.least(F.lit(window), n)
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), n - run + 1),
        lambda start: F.aggregate(F.slice("agree", start, run), F.lit(0), lambda total, one: total + one)))
    needed = F.greatest(F.ceil(F.lit(share) * run), F.least(F.lit(LEAST_AGREEING), run))
    return (facing.withColumn("agree", agree).where(best >= needed)
            .withColumn("matched", F.aggregate("agree", F.lit(0), lambda total, one: total + one))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("matched", -F.col("first_word"), "n")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.matched",
                    F.col("best.n").alias("item_words")))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`contaminated` of all documents against all benchmark items."""
    return contaminated(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
