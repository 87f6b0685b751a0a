import random
from collections import Counter
from itertools import combinations
import re

import pytest

from rillet.llm.spelling_variants import frequent_words, spelling_variants, word_runs
from tests.llm.rows import ODD, documents


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped(counts):
    links = {w: set() for w in counts}
    for a, b in combinations(counts, 2):
        if near(a, b):
            links[a].add(b)
            links[b].add(a)
    best = {w: min(own, key=lambda o: (-counts[o], o)) for w, own in links.items() if own}
    form = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(links[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("most", [64, 8, 5])
def test_variants_equal_brute_force(spark, most):
    random_ = random.Random(most)
    counts = {}
    for length in (1, 2, 5, 6, 7, 8, 9, 12, 13):
        for _ in range(12):
            word = [random_.choice("abéÿ") for _ in range(length)]
            counts["".join(word)] = 10 ** random_.randrange(6)
            for _ in range(4):
                at = random_.randrange(len(word) + 1)
                word[at:at + random_.randrange(2)] = random_.choices("abé", k=random_.randrange(2))
                if word:
                    counts["".join(word)] = random_.choice([1, 10, 100, 1000])
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert {tuple(r) for r in spelling_variants(words, most=most).collect()} == grouped(counts)


def test_very_long_words(spark):
    counts = {"ab" * 500: 50, "ab" * 499 + "a": 5, "ab" * 499 + "ac": 1, "b" * 64: 9, "b" * 65: 90, "b" * 66: 900, "x" * 3_000: 2}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert {tuple(r) for r in spelling_variants(words).collect()} == grouped(counts)


def test_words_of_documents(spark):
    rows = [*enumerate(["Ünïted STATES' element1element, çaçaçaça ÷÷÷÷÷÷÷÷", "elements Element ELEMENT"]), *ODD]
    expected = Counter()
    for _, text in rows:
        expected.update("".join(c.lower() if "A" <= c <= "Z" else c for c in run)
                        for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(run) >= 7)
    found = dict(map(tuple, frequent_words(word_runs(documents(spark, rows)), 1).collect()))
    assert found == expected and found["element"] == 4


def test_no_words(spark):
    assert spelling_variants(frequent_words(word_runs(documents(spark, [None, ""])))).collect() == []
