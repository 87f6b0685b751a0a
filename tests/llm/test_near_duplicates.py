import re
from itertools import combinations

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from rillet.llm.components import components
from rillet.llm.near_duplicates import candidate_keys, golay_neighbours, links, near_duplicates, syndrome
from tests.llm.rows import ODD, documents, prose, words


def simhash(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, pairs):
    """Least reachable node of each, by repeated passes over the links."""
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return least


def test_every_word_is_near_one_codeword_and_neighbours_stay_within_six():
    nearest, near = golay_neighbours()
    assert sorted(np.bitwise_count(nearest)) == sorted([0] + [1] * 23 + [2] * 253 + [3] * 1771)
    assert (syndrome(nearest) == np.arange(2048)).all()
    assert ((near >= 0).sum(1) >= 1).all()


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=3))
def test_fingerprints_up_to_three_bits_apart_share_a_key(bits, flips):
    other = bits
    for flip in flips:
        other ^= 1 << flip
    filed, sought = (set(candidate_keys(np.array([x], dtype=np.uint64).view(np.int64), side)[0].tolist())
                     for side, x in enumerate((bits, other)))
    assert filed & sought


def test_links_equal_all_pairs(spark):
    random = np.random.default_rng(5)
    centres = random.integers(-2**63, 2**63 - 1, 12)
    prints = {0, -1, *centres.tolist()}
    for centre in centres.tolist():
        for _ in range(15):
            bits = centre & (2**64 - 1)
            for flip in random.integers(0, 64, random.integers(1, 5)).tolist():
                bits ^= 1 << flip
            prints.add(bits - 2**64 if bits >> 63 else bits)
    for most in (0, 1, 3):
        expected = {(a, b) for a, b in combinations(sorted(prints), 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= most}
        table = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
        found = [tuple(r) for r in links(table, most).collect()]
        assert sorted(found) == sorted(expected)


def test_components_of_chains_stars_and_rings(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (200, 202)]
    found = {r.node: r.component for r in components(spark.createDataFrame(pairs, "low bigint, high bigint")).collect()}
    assert found == {n: least for n, least in groups({n for p in pairs for n in p}, pairs).items() if n != least}


def test_near_duplicates_equal_brute_force(spark):
    texts = []
    for seed in range(12):
        base = words(seed, 250)
        for change in range(4):
            copy = list(base)
            copy[change * 7] = f"new{change}"
            texts.append(" ".join(copy))
    rows = [*enumerate(texts), *ODD]
    found = near_duplicates(documents(spark, rows)).collect()
    prints = {i: simhash(t) for i, t in rows}
    pairs = [(a, b) for a, b in combinations([i for i in prints if i is not None], 2)
             if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = groups([i for i in prints if i is not None], pairs)
    assert len(found) == len(rows)
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert sum(r.doc_id != r.component_id for r in found) > 8


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_links_and_fingerprints_are_never_broadcast(spark, monkeypatch, capsys):
    steps = []
    monkeypatch.setattr("rillet.llm.components.materialize", lambda df: steps.append(df) or df.checkpoint())
    found = near_duplicates(documents(spark, ["one two three four"] * 2 + [f"{prose(7, 200)} {i}" for i in range(20)]))
    found.collect()
    assert len(steps) > 1
    for step in [*steps, found]:
        step.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
