"""Small tables of documents that the tests build, with the odd rows every operator must take."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, score double, digest string, words int"


def documents(spark, texts, first=0):
    """A table of documents from texts or (id, text) pairs, with extra columns whose names operators use too."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(
        [(i, t, "en", "made up", len(t or ""), 0.5, "x", 1) for i, t in rows], SCHEMA).repartition(3)


def words(seed, n, vocabulary=400):
    """Made-up prose of ``n`` words."""
    random_ = random.Random(seed)
    return [f"w{random_.randrange(vocabulary)}" for _ in range(n)]


def prose(seed, n, vocabulary=400):
    return " ".join(words(seed, n, vocabulary))


#: Null, empty and blank texts, one word, repeated rows, a null id, white space and letters outside ASCII, a long text.
ODD = [(100, None), (101, ""), (102, " \t\n"), (103, "word"), (104, "Same  row"), (104, "Same  row"), (None, "no id"),
       (105, "É ß 日本 😀 <|endoftext|> it's 12,5."), (106, "again " * 30_000), (107, "!!! ... 123")]
