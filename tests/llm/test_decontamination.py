import random
from itertools import combinations

import pytest

from rillet.llm import decontamination
from rillet.llm.decontamination import MASKS, SHORT_MASKS, contaminated
from tests.llm.rows import ODD, documents, prose, words


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string, words int")


def test_masks_survive_any_two_substitutions_in_thirteen_words():
    for replaced in combinations(range(13), 2):
        assert any(not {at + place for place in mask} & set(replaced)
                   for mask in MASKS for at in range(13 - mask[-1]))


@pytest.mark.parametrize("n,most_replaced", [(9, 1), (10, 2), (11, 2), (12, 2)])
def test_short_masks_survive_the_substitutions_allowed(n, most_replaced):
    for replaced in combinations(range(n), most_replaced):
        assert any(not {at + place for place in mask} & set(replaced)
                   for mask in SHORT_MASKS for at in range(n - mask[-1]))


def plain_matches(doc, item):
    """Whether a text holds an item, by trying every alignment."""
    size = min(13, len(item))
    needed = max(-(-size * 8 // 10), min(8, size))
    if len(item) < 5:
        return doc == item
    return any(sum(0 <= first + i < len(doc) and doc[first + i] == item[i] for i in range(start, start + size)) >= needed
               for first in range(-len(item), len(doc)) for start in range(len(item) - size + 1))


def test_every_alignment_of_items_of_all_lengths(spark):
    random_ = random.Random(5)
    bench = [words(n, n) for n in range(1, 31)]
    docs = [words(500 + i, 40) for i in range(20)] + [list(item) for item in bench]
    for item in bench * 4:
        passage = [word if random_.random() > 0.15 else "other" for word in item]
        own = words(random_.random(), 20)
        docs.append(own[:7] + passage[random_.choice([0, 0, 2]):] + own[7:])
    found = contaminated(documents(spark, [" ".join(doc) for doc in docs]),
                         items(spark, [(i, " ".join(item), 0) for i, item in enumerate(bench)]))
    expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(bench) if plain_matches(doc, item)}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) > 80


def test_items_in_scripts_without_spaces(spark):
    bench = items(spark, [(1, "水在标准大气压下的沸点是多少度？", 0), (2, "世界で一番高い山は何ですか", 0)])
    docs = documents(spark, ["问：水在标准大气压下的沸点为多少度？答：一百度。", "世界で、一番高い山は何ですか?", "今天的天气很好，我们去公园散步吧。", "水の沸点"])
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, bench).collect()} == {(0, 1), (1, 2)}


@pytest.mark.parametrize("most_broadcast", [decontamination.MOST_BROADCAST, 0])
def test_passages_are_found_with_substitutions_and_clean_documents_are_not(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(decontamination, "MOST_BROADCAST", most_broadcast)
    rows = [(i, prose(1000 + i, 20 + i)) for i in range(10)]
    bench = items(spark, [(i, t, 1) for i, t in rows] + [(50, "one two three four five six", 1), (51, "the", 1),
                                                         (52, None, 1), (None, prose(1000, 20), 1)])
    random_ = random.Random(3)
    docs, expected = [], set()
    for i, text in rows:
        passage = text.split()
        for at in range(3, len(passage), 8):
            passage[at] = "other"
        cut = random_.randrange(100)
        own = words(i, 100)
        docs.append((i, " ".join(own[:cut] + passage + own[cut:])))
        expected.add((i, i))
    docs += [(20, prose(7, 300)), (21, "So: one, TWO three four\nfive six!"), (22, "one two three other five six the"),
             (23, " ".join(rows[9][1].split()[:9])), (24, " ".join(rows[9][1].split()[4:20])), *ODD]
    expected |= {(21, 50), (24, 9), (0, None)}
    found = contaminated(documents(spark, docs), bench).collect()
    assert sorted(((r.doc_id, r.item_id) for r in found), key=str) == sorted(expected, key=str)
    assert {r.first_word for r in found if r.doc_id == 24} == {-4}


def test_a_long_text_full_of_passages_is_not_copied_for_each_hit(spark):
    """Its 60,000 words would otherwise take a megabyte for each of some 100,000 hits."""
    bench = [prose(i, 40) for i in range(30)]
    found = contaminated(documents(spark, [(1, " ".join(bench * 50)), (2, prose(99, 50))]),
                         items(spark, [(i, text, 40) for i, text in enumerate(bench)]))
    assert sorted((r.doc_id, r.item_id, r.matched) for r in found.collect()) == [(1, i, 40) for i in range(30)]


def test_empty_tables(spark):
    bench = items(spark, [(1, prose(1, 20), 1)])
    assert contaminated(documents(spark, []), bench).collect() == []
    assert contaminated(documents(spark, [prose(1, 20)]), bench.limit(0)).collect() == []
