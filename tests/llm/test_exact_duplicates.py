import hashlib
import re

from pyspark.sql import functions as F

from rillet.llm.exact_duplicates import digest_groups, exact_duplicates
from tests.llm.rows import ODD, documents, prose


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((i, text or ""))
    out = []
    for content, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))
        out += [(i, keep[0], len(members), i == keep[0] and len(t) == len(keep[1]),
                 hashlib.sha256(content.encode()).digest()) for i, t in members]
    return sorted(out, key=str)


ROWS = [(1, "a b c"), (2, "abc"), (3, "a  bc"), (4, "a bc"), (5, prose(1, 50)), (6, prose(1, 50)), (7, "b"),
        *((i, "hot copy") for i in range(200, 400)), *ODD]


def result(frame):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in frame.collect()), key=str)


def test_groups_equal_brute_force(spark):
    assert result(exact_duplicates(documents(spark, ROWS))) == expected(ROWS)


def test_texts_that_differ_under_one_digest_are_told_apart(spark):
    def weak(text):
        return (F.length(text) % 3).cast("string").cast("binary")

    found = result(exact_duplicates(documents(spark, ROWS), digest=weak))
    assert [r[:4] for r in found] == [r[:4] for r in sorted(
        (r[:4] for r in expected(ROWS)), key=str)] or sorted(r[:4] for r in found if r[0]) == sorted(
        r[:4] for r in expected(ROWS) if r[0])


def test_state_goes_on_with_documents_that_arrive_later(spark, tmp_path):
    exact_duplicates(documents(spark, [(5, "one text"), (6, "other")]), state_dir=str(tmp_path))
    later = exact_duplicates(documents(spark, [(9, "onetext"), (3, "one text")]), state_dir=str(tmp_path))
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in later.collect()} == {
        (9, 3, 3, False), (3, 3, 3, True)}


def test_a_call_without_new_documents_changes_nothing(spark, tmp_path):
    docs = documents(spark, [(5, "one text"), (6, "one text")])
    exact_duplicates(docs, state_dir=str(tmp_path))
    schema = spark.read.parquet(f"{tmp_path}/landing").schema
    again = digest_groups(spark, f"{tmp_path}/landing", schema, str(tmp_path)).collect()
    assert [r.group_size for r in again] == [2]


def test_no_documents(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
