"""Exact tokenization of many texts through their distinct word pieces.

A tokenizer splits a text into pieces before it merges characters, and never
merges across white space.  Equal pieces therefore always give equal ids, and
only the distinct pieces of a batch have to be encoded.  A text that holds one
of the tokenizer's special strings, or white space outside ASCII, may split
elsewhere and is encoded whole.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from rillet.llm.arrow_text import SPACE, Texts, binary_array

#: White space and separators outside ASCII, and the four ASCII separators that some patterns count as white space.
UNUSUAL_SPACE = "[\x1c-\x1f\x85\xa0 ᠎ -​    　﻿]"

#: Where a letter or digit stands before a stop, every split pattern starts a new piece.
STOP, ALNUM = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
STOP[list(b".,")] = True
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True

#: Distinct pieces whose ids one Python worker keeps.
MOST_PIECES = 1_000_000


def read_tokenizer(spark: SparkSession, path: str):
    """The tokenizer file as a broadcast text (a few MB by its format), and its SHA-256."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    return spark.sparkContext.broadcast(text), hashlib.sha256(text.encode("utf-8")).hexdigest()


_LOADED: dict[str, PieceTokenizer] = {}


def loaded_tokenizer(definition, version: str) -> PieceTokenizer:
    """The tokenizer of :func:`read_tokenizer`, which a Python worker keeps with its pieces from task to task."""
    if version not in _LOADED:
        _LOADED.clear()
        _LOADED[version] = PieceTokenizer(definition.value)
    return _LOADED[version]


class PieceTokenizer:
    """Ids of texts by a ``tokenizers`` file, without special tokens at the ends."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()
                   if t.special and not (t.lstrip or t.rstrip or t.normalized or t.single_word)}
        every = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([UNUSUAL_SPACE, *map(re.escape, every)])
        self.between, self.between_id = next(iter(special.items()), (None, None))
        self.known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.uint32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as packed 32-bit numbers.

        Many pieces go into one call: no merge crosses a special string between them.
        """
        if self.between is None or not pieces:
            return [ids.tobytes() for ids in self._encode([p.decode("utf-8") for p in pieces])]
        out: list[bytes] = []
        between = self.between.encode("utf-8")
        for at in range(0, len(pieces), 2_000):
            [ids] = self._encode([between.join(pieces[at:at + 2_000]).decode("utf-8")])
            cuts = np.flatnonzero(ids == self.between_id) * 4
            packed = ids.tobytes()
            out.extend(packed[a:b] for a, b in zip([0, *(cuts + 4).tolist()], [*cuts.tolist(), len(packed)]))
        return out

    def _piece_ids(self, pieces: list[bytes]) -> list[bytes]:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > MOST_PIECES:
            self.known.clear()
            new = pieces
        self.known.update(zip(new, self._encode_pieces(new)))
        return [self.known[p] for p in pieces]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the offset at which each text's ids start."""
        whole = np.flatnonzero(pc.match_substring_regex(column.fill_null(""), self.whole)
                               .to_numpy(zero_copy_only=False))
        by_piece = column
        if len(whole):
            hidden = np.zeros(len(column), dtype=bool)
            hidden[whole] = True
            by_piece = pc.if_else(pa.array(hidden), "", column)
        ids, offsets = self._by_piece(Texts(by_piece))
        if len(whole):
            parts = [ids[offsets[i]:offsets[i + 1]] for i in range(len(column))]
            for i, own in zip(whole, self._encode(column.take(pa.array(whole)).to_pylist())):
                parts[i] = own
            ids = np.concatenate(parts)
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, offsets

    def _pieces(self, texts: Texts) -> tuple[list[bytes], pa.Array, np.ndarray]:
        """The distinct pieces, the piece at each place, and the first place of each text.

        A piece is a run of white space with the word after it; a full stop or
        comma after an ASCII letter or digit starts another piece.
        """
        data = texts.data
        space = SPACE[data]
        first = np.zeros(len(data), dtype=bool)
        first[1:] = (space[1:] & ~space[:-1]) | (STOP[data[1:]] & ALNUM[data[:-1]])
        first[texts.offsets[:-1][texts.offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(first)
        coded = binary_array(data, np.append(starts, len(data))).dictionary_encode()
        return coded.dictionary.to_pylist(), coded.indices, np.searchsorted(starts, texts.offsets)

    def _by_piece(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        pieces, which, of_text = self._pieces(texts)
        if not pieces:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        ids = self._piece_ids(pieces)
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
        lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()),
                                              pa.array(np.frombuffer(b"".join(ids), dtype=np.uint32)))
        taken = lists.take(which)
        return taken.values.to_numpy(), taken.offsets.to_numpy()[of_text]
