import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rillet.llm.packing import pack_documents, place
from rillet.llm.token_counts import count_tokens
from rillet.llm.tokenizing import PieceTokenizer
from tests.llm.rows import ODD, documents, prose


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def definition(name):
    with open(path(name), encoding="utf-8") as file:
        return file.read()


NAMES = ("byte_bpe_50k.json", "word_bpe_49k.json")
LOADED = {name: (PieceTokenizer(definition(name)), Tokenizer.from_file(path(name))) for name in NAMES}
PARTS = ["a", "The", "the", " ", "  ", "\n", "\t", "\r\n", " ", " ", "'s", "'", "12", ".", ",", "é", "é",
         "<|endoftext|>", "<|startoftext|>", "!!", "\x1c", "\x85", "日本", "😀", "\x00"]


@pytest.mark.parametrize("name", NAMES)
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.one_of(st.lists(st.sampled_from(PARTS), max_size=12).map("".join),
                                st.text(max_size=20)), max_size=8))
def test_ids_by_piece_equal_ids_of_whole_texts(name, texts):
    pieces, whole = LOADED[name]
    ids, offsets = pieces.encode(pa.array([*texts, None], pa.string()))
    found = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    assert found == [whole.encode(t, add_special_tokens=False).ids for t in texts] + [[]]


def test_counts_and_the_cache(spark, tmp_path):
    rows = [*enumerate([prose(1, 300), prose(1, 300), prose(2, 5).upper()]), *ODD]
    tokenizer = LOADED[NAMES[1]][1]
    expected = sorted(((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
                       for i, t in rows), key=str)
    cache = str(tmp_path / "cache")
    distinct = len({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows})
    for _ in range(2):
        found = count_tokens(documents(spark, rows), path(NAMES[1]), cache).collect()
        assert sorted(map(tuple, found), key=str) == expected
        # The second run finds every text in the cache and appends nothing.
        assert spark.read.parquet(cache).count() == distinct
    count_tokens(documents(spark, rows), path(NAMES[0]), cache).collect()
    assert spark.read.parquet(cache).select("tokenizer").distinct().count() == 2
    assert count_tokens(documents(spark, []), path(NAMES[1]), cache).collect() == []


def test_pieces_rebuild_every_document_without_padding(spark):
    rows = [*((i, prose(i, 1 + i * 37 % 900)) for i in range(80)), *ODD]
    pieces = pack_documents(documents(spark, rows), path(NAMES[0]), batch_tokens=20_000).collect()
    whole = LOADED[NAMES[0]][1]
    docs, sequences = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        docs.setdefault((p.doc_id, p.doc_tokens), []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    for i, text in dict(rows).items():
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4").tobytes()
        own = sorted(docs[i, len(ids) // 4], key=lambda p: p.start)
        copies = [r[0] for r in rows].count(i)
        assert b"".join(bytes(p.ids) for p in own[::copies]) == ids
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024 and at & (at - 1) == 0


def test_sequences_have_even_cost():
    lengths = np.random.default_rng(0).integers(1, 300, 3_000)
    placed = place(lengths, 1024, 1 / 1024)
    cost = np.zeros(max(p[3] for p in placed) + 1)
    for _, _, n, sequence, _ in placed:
        cost[sequence] += n + n * n / 1024
    full = cost[:int(lengths.sum()) // 1024]
    assert full.std() < 0.03 * full.mean()
    assert len(placed) < len(lengths) + len(cost)


def test_nothing_to_pack(spark):
    assert pack_documents(documents(spark, []), path(NAMES[0])).collect() == []
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), path(NAMES[0]), capacity=1000)
