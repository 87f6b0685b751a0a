import re
from itertools import permutations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rillet.llm.filter_audit import MEASURES, default_filters, failure_counts, measure, order_effects, text_measures
from tests.llm.rows import ODD, documents, prose

LETTERS = "ABCDE"


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(text or ""),
            len(re.findall("[#$%&*|]", text or ""))]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=30), st.text("aA é日|\n#", max_size=60)), max_size=6))
def test_measures_equal_regular_expressions(texts):
    found = measure(pa.array(texts, pa.string()))
    assert len(found) == len(MEASURES)
    assert [list(row) for row in zip(*found)] == [counted(t) for t in texts]


def fails(rows, at):
    i, text = rows[at]
    words, distinct, capitals, chars, symbols = counted(text)
    return {c for c, fail in zip(LETTERS, (
        words < 200, 100 * distinct < 50 * words, 100 * capitals > 3 * chars, symbols > 0,
        any((t or "") == (text or "") and j < i for j, t in rows))) if fail}


def test_every_order_equals_brute_force(spark):
    rows = [*((i, prose(i % 9, 260, 90 + 80 * (i % 3)) + (" |" if i % 5 == 0 else "") + (" ABC" * 9 if i % 4 == 0 else ""))
              for i in range(24)), *((i, t) for i, t in dict(ODD).items() if i is not None)]
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i, _ in rows[::2]], "doc_id bigint, quality int, toxic int")
    good, toxic = {i for i, _ in rows[::2] if i % 2}, {i for i, _ in rows[::2] if i % 3 == 0}
    docs = documents(spark, rows).select("doc_id", "text", "lang", text_measures("text").alias("measures"))
    found = order_effects(failure_counts(docs, labels, default_filters()), LETTERS).collect()
    assert len(found) == 600 and {r.part for r in found} == {"en"}
    failed = {i: fails(rows, at) for at, (i, _) in enumerate(rows)}
    expected, removals = {}, dict.fromkeys(LETTERS, 0)
    for order in map("".join, permutations(LETTERS)):
        left = set(failed)
        for step, letter in enumerate(order, 1):
            gone = {i for i in left if letter in failed[i]}
            expected[order, step] = [len(left - gone), len(gone), sum(letter in f for i, f in failed.items() if i not in left),
                                     sum(f == {letter} for f in failed.values()), len(gone & good), len(gone & toxic)]
            removals[letter] += len(gone)
            left -= gone
    for r in found:
        assert list(r)[3:9] == expected[r.filter_order, r.step]
        assert r.shapley == removals[r.filter_order[r.step - 1]]


def test_repeated_rows_null_ids_and_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    one = lambda rows: {r.filter_order: r for r in order_effects(failure_counts(
        documents(spark, rows).select("doc_id", "text", "lang", text_measures("text").alias("measures")), labels,
        default_filters()), LETTERS).where("step = 1").collect()}
    assert one([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c")])["EABCD"].removed == 2
    assert one([]) == {}
