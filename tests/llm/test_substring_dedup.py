import re

from rillet.llm.substring_dedup import remove_repeats
from tests.llm.rows import ODD, documents, words


def expected(rows, n=13):
    first = {}
    found = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    def order(i):
        return -1 if i is None else i

    for i, w in found:
        for k in range(len(w) - n + 1):
            key = tuple(w[k:k + n])
            first[key] = min(first.get(key, 1 << 60), order(i))
    out = []
    for i, w in found:
        gone = set()
        for k in range(len(w) - n + 1):
            if first[tuple(w[k:k + n])] < order(i):
                gone.update(range(k, k + n))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    shared, other = words(900, 60), words(901, 13)
    rows = []
    for i in range(60):
        own = words(i, 80, vocabulary=30 if i % 2 else 400)
        if i % 3 == 0:
            own[20:20] = shared[i // 3:i // 3 + 30]
        if i % 4 == 0:
            own += other
        rows.append((i * 7 % 60, "  ".join(own)))
    rows += [(500 + i, "\n".join(shared)) for i in range(150)] + ODD + [(700, "again " * 50)]
    found = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in remove_repeats(documents(spark, rows)).collect()),
                   key=str)
    assert found == expected(rows)
    assert sum(r[2] for r in found) > 5_000


def test_no_documents(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
