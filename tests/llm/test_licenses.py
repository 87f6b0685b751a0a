import random
import re

import pytest

from rillet.llm.licenses import NOTICES, PHRASES, SuffixAutomaton, license_notices
from tests.llm.rows import ODD, documents, prose


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_statistics_are_the_longest_common_runs():
    random_ = random.Random(3)
    for _ in range(60):
        sequences = [[random_.randrange(3) for _ in range(random_.randrange(1, 12))] for _ in range(4)]
        runs = {tuple(s[a:b]) for s in sequences for a in range(len(s)) for b in range(a, len(s) + 1)}
        automaton = SuffixAutomaton(sequences)
        text = [random_.randrange(4) for _ in range(30)]
        for at, (state, length) in enumerate(automaton.statistics(text)):
            longest = max(n for n in range(at + 2) if tuple(text[at + 1 - n:at + 1]) in runs)
            assert length == longest
            ends = {(n, e) for n, s in enumerate(sequences) for e in range(length - 1, len(s))
                    if length and s[e - length + 1:e + 1] == text[at + 1 - length:at + 1]}
            assert automaton.states[state].ends == ends


def test_phrases_equal_brute_force(spark):
    parts = ["cc", "by", "general", "public", "license", "all rights", "reserved", "x", "nc", "-", "All Rights Reserved!", "CC BY"]
    random_ = random.Random(1)
    rows = [*((i, " ".join(random_.choices(parts, k=40))) for i in range(40)), *ODD]
    found = license_notices(documents(spark, rows)).collect()
    expected = []
    for i, text in rows:
        own = words(text)
        places = [(at, label) for label, phrase in PHRASES for at in range(len(own))
                  if own[at:at + len(phrase.split())] == phrase.split()]
        expected.append((i, len(own), sorted(places)))
    assert sorted([(r.doc_id, r.n_words, sorted((p.word, p.label) for p in r.phrases)) for r in found], key=str) == sorted(expected, key=str)


def test_changed_notices_are_found_and_their_words_elsewhere_are_not(spark):
    rows = []
    for i, (_, notice) in enumerate(NOTICES):
        own = words(notice)
        changed = list(own)
        if len(own) > 10:
            changed[len(own) // 2] = "altered"
        rows += [(3 * i, f"{prose(i, 50)} {' '.join(changed).upper()} {prose(i + 1, 50)}"),
                 (3 * i + 1, " ".join(sorted(own))), (3 * i + 2, prose(i, 200))]
    found = {r.doc_id: r for r in license_notices(documents(spark, rows)).collect()}
    for i, (label, notice) in enumerate(NOTICES):
        [span] = [s for s in found[3 * i].spans if s.label == label]
        assert (span.first, span.last) == (50, 49 + len(words(notice))) and 0.8 <= span.covered <= 1
        assert found[3 * i + 1].spans == found[3 * i + 2].spans == []


def test_every_copy_of_a_notice_has_its_span(spark):
    [row] = license_notices(documents(spark, ["Released under the MIT License. " * 500])).collect()
    assert [(s.first, s.last) for s in row.spans] == [(5 * i, 5 * i + 4) for i in range(500)]


def test_short_notices_are_refused_and_empty_tables_give_nothing(spark):
    assert license_notices(documents(spark, [])).collect() == []
    with pytest.raises(Exception, match="two words"):
        license_notices(documents(spark, ["a"]), phrases=[("x", "one")]).collect()
