"""Licence notices in texts, also where words of a notice were changed or left out.

All notices to look for go into one generalised suffix automaton over words.
Reading a text through it gives, after every word, the longest run of words that
some notice has too (its matching statistics).  Long runs that follow each other
in the text and in one notice are chained; a chain that covers most of the
notice marks a span of the text as that notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrow_text import Texts, Words, chunks
from rillet.llm.corpus import table

#: Phrases that name a licence wherever they stand.
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]

#: Openings of common licences and the notices by which works refer to them.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
            "by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

#: ASCII that separates the words of notices: all but digits and letters.
BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

FOUND = ("n_words bigint, phrases array<struct<label:string,word:bigint>>, "
         "spans array<struct<label:string,first:bigint,last:bigint,covered:double>>")


@dataclass
class State:
    """Runs of words that end at the same places of the notices; ``longest`` is the length of the longest one."""

    longest: int
    link: int = -1
    steps: dict[int, int] = field(default_factory=dict)
    ends: set[tuple[int, int]] = field(default_factory=set)


class SuffixAutomaton:
    """All runs of consecutive words of several sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [State(0)]
        for number, sequence in enumerate(sequences):
            last, path = 0, []
            for word in sequence:
                last = self._extend(last, word)
                path.append(last)
            for end, state in enumerate(path):
                while state > 0:
                    self.states[state].ends.add((number, end))
                    state = self.states[state].link

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].steps:
            return self._exactly(last, word)
        new = len(states)
        states.append(State(states[last].longest + 1))
        while last >= 0 and word not in states[last].steps:
            states[last].steps[word] = new
            last = states[last].link
        states[new].link = 0 if last < 0 else self._exactly(last, word)
        return new

    def _exactly(self, at: int, word: int) -> int:
        """The state after ``word`` whose longest run is that of ``at`` and ``word``, split off if need be."""
        states = self.states
        after = states[at].steps[word]
        if states[after].longest == states[at].longest + 1:
            return after
        split = len(states)
        states.append(State(states[at].longest + 1, states[after].link, dict(states[after].steps),
                            set(states[after].ends)))
        states[after].link = split
        while at >= 0 and states[at].steps.get(word) == after:
            states[at].steps[word] = split
            at = states[at].link
        return split

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the longest run ending there that a sequence has too, as (state, length)."""
        state = length = 0
        for word in words:
            while state and word not in self.states[state].steps:
                state = self.states[state].link
                length = self.states[state].longest
            if word in self.states[state].steps:
                state, length = self.states[state].steps[word], length + 1
            yield state, length


def split_words(column: pa.Array) -> Words:
    return Texts(column).lower_ascii().words(BETWEEN)


class Finder:
    """Finds ``phrases`` word by word, and ``notices`` of which chained runs of ``least`` words cover a share.

    Two runs of one chain are at most ``gap`` words apart in the text.
    """

    def __init__(self, phrases: list[tuple[str, str]], notices: list[tuple[str, str]], share: float, least: int, gap: int):
        self.labels = [label for label, _ in [*phrases, *notices]]
        self.n_phrases, self.share, self.least, self.gap = len(phrases), share, least, gap
        words = split_words(pa.array([text for _, text in [*phrases, *notices]]))
        names, codes = words.distinct()
        self.vocabulary = pa.array(names, pa.large_binary())
        self.sequences = [codes[a:b].tolist() for a, b in zip(words.of_text[:-1], words.of_text[1:])]
        if min(map(len, self.sequences), default=2) < 2:
            raise ValueError("phrases and notices need two words")
        self.automaton = SuffixAutomaton(self.sequences)
        self.follows = np.zeros((len(names) + 1, len(names) + 1), dtype=bool)
        for sequence in self.sequences:
            self.follows[sequence[:-1], sequence[1:]] = True
        self.known: dict[bytes, tuple[list, list]] = {}

    def _read(self, run: np.ndarray) -> tuple[list, list]:
        """Phrases as (number, first word) and longest common runs as (notice, first word, last word, last of notice)."""
        key = run.tobytes()
        if key not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            words, phrases, common = run.tolist(), [], []
            for at, (state, length) in enumerate(self.automaton.statistics(words)):
                for (n, end), size in self._ends(state, length).items():
                    if n < self.n_phrases:
                        if size == end + 1 == len(self.sequences[n]):
                            phrases.append((n, at - end))
                    elif size >= self.least and words[at + 1:at + 2] != (self.sequences[n][end + 1:end + 2] or [None]):
                        common.append((n, at - size + 1, at, end))
            self.known[key] = sorted(phrases, key=lambda p: p[1]), common
        return self.known[key]

    def _ends(self, state: int, length: int) -> dict[tuple[int, int], int]:
        """Where a run of ``length`` words, or the longest end of it, stands: (sequence, last word) and words in common."""
        found: dict[tuple[int, int], int] = {}
        while state > 0:
            for place in self.automaton.states[state].ends:
                found.setdefault(place, length)
            state = self.automaton.states[state].link
            length = self.automaton.states[state].longest
        return found

    def _chain(self, common: list[tuple[int, int, int, int]]) -> list[tuple[str, int, int, float]]:
        """The best chain ending with each run, reduced to the best ones that do not overlap."""
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        for notice, first, last, end in sorted(common, key=lambda c: (c[2], c[1])):
            own = chains.setdefault(notice, [])
            covered, begins = last - first + 1, first
            for before in reversed(own):
                if before[1] < first - self.gap - len(self.sequences[notice]):
                    break
                # Runs may overlap in the text or the notice; the shared words count once.
                shared = max(0, before[1] - first + 1, before[2] - (end - last + first) + 1)
                if before[1] < last and before[2] < end and first - before[1] <= self.gap and \
                        before[3] + last - first + 1 - shared > covered:
                    covered, begins = before[3] + last - first + 1 - shared, before[0]
            own.append((begins, last, end, covered))
        spans = [(covered / len(self.sequences[n]), begins, last, self.labels[n])
                 for n, own in chains.items() for begins, last, _, covered in own]
        kept: list[tuple[str, int, int, float]] = []
        taken: dict[str, int] = {}
        for share, begins, last, label in sorted(spans, key=lambda s: (s[1], -s[0], s[2])):
            if share >= self.share and taken.get(label, -1) < begins:
                kept.append((label, begins, last, share))
                taken[label] = last
        return kept

    def find(self, column: pa.Array) -> Iterator[dict]:
        words = split_words(column)
        distinct = words.array().dictionary_encode()
        places = pc.index_in(distinct.dictionary, self.vocabulary).fill_null(len(self.vocabulary))
        codes = places.to_numpy(zero_copy_only=False)[distinct.indices.to_numpy(zero_copy_only=False)]
        joined = self.follows[codes[:-1], codes[1:]] if len(codes) else np.zeros(0, dtype=bool)
        cuts = words.of_text[(words.of_text > 0) & (words.of_text < len(codes))]
        joined[cuts - 1] = False
        # Only words that some notice has side by side can be part of a common run.
        edges = np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8))
        begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + 1
        of_text = np.searchsorted(begins, words.of_text)
        for i, (first, after) in enumerate(zip(words.of_text[:-1].tolist(), words.of_text[1:].tolist())):
            phrases, common = [], []
            for k in range(of_text[i], of_text[i + 1]):
                at = int(begins[k]) - first
                named, runs = self._read(codes[begins[k]:ends[k]])
                phrases += [{"label": self.labels[n], "word": at + w} for n, w in named]
                common += [(n, at + a, at + b, end) for n, a, b, end in runs]
            yield {"n_words": after - first, "phrases": phrases,
                   "spans": [dict(zip(("label", "first", "last", "covered"), s)) for s in self._chain(common)]}


def license_notices(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                    share: float = 0.8, least: int = 3, gap: int = 8) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the licence notices in it.

    ``phrases`` lists each place where a phrase's words stand side by side (label and
    word number, from 0); ``spans`` has the text's words from ``first`` to ``last`` that
    hold ``covered`` (``share`` or more) of a notice.  Case and punctuation don't matter.  A
    null text counts as an empty one, repeated rows each get a result, other columns
    are ignored, and an empty table gives no rows.
    """

    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = Finder(phrases, notices, share, least, gap)
        kind = None
        for column in columns:
            rows = [row for _, part in chunks(column) for row in finder.find(part)]
            kind = kind or pa.struct([
                ("n_words", pa.int64()), ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                ("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                                              ("covered", pa.float64())])))])
            yield pa.array(rows, kind)

    return docs.select("doc_id", F.arrow_udf(find, FOUND)("text").alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of their phrases.

    ``score`` is 1 with a phrase in the text, else the largest covered share of a
    notice, else 0.
    """
    found = license_notices(table(spark, base_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "spans.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"))
