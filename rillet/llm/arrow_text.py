"""Words and word pieces of whole Arrow text columns as numpy offsets.

The operators that need Python work on the UTF-8 bytes of many texts at once:
white space is the six ASCII characters ``[\\x20\\x09-\\x0D]``, and a null text
counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of text handled at once, which bounds a Python worker's memory.
CHUNK_BYTES = 8 << 20


class Texts:
    """The bytes of the texts of one Arrow array, and where each text starts."""

    def __init__(self, column: pa.Array):
        column = column.fill_null("").cast(pa.large_string())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = raw[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def lower_ascii(self) -> Texts:
        """The same texts with A-Z in lower case and all else unchanged."""
        upper = (self.data >= 65) & (self.data <= 90)
        self.data = self.data + upper.astype(np.uint8) * np.uint8(32)
        return self

    def words(self, between: np.ndarray = SPACE) -> Words:
        return Words(self, between)


class Words:
    """All words of :class:`Texts`, packed without the bytes ``between`` them (white space).

    ``offsets`` bounds each word in ``data``; ``of_text[i]:of_text[i + 1]`` are
    the words of text ``i``.
    """

    def __init__(self, texts: Texts, between: np.ndarray = SPACE):
        inside = ~between[texts.data]
        first = np.empty_like(inside)
        if len(inside):
            first[0] = True
            first[1:] = ~inside[:-1]
            starts = texts.offsets[:-1]
            first[starts[starts < len(inside)]] = True
            first &= inside
        self.data = texts.data[inside]
        packed = np.concatenate([[0], np.cumsum(inside)])
        starts = np.flatnonzero(first)
        self.offsets = np.append(packed[starts], len(self.data))
        self.of_text = np.searchsorted(starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def array(self) -> pa.Array:
        return binary_array(self.data, self.offsets)

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """The distinct words, and for each word its index among them."""
        coded = self.array().dictionary_encode()
        return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)

    def spaced(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """All words joined by single spaces, with each word's start and end there."""
        n = len(self)
        starts = self.offsets[:-1] + np.arange(n)
        ends = self.offsets[1:] + np.arange(n)
        joined = np.full(len(self.data) + n, 0x20, dtype=np.uint8)
        is_word = np.ones(len(joined), dtype=bool)
        is_word[ends] = False
        joined[is_word] = self.data
        return joined.tobytes(), starts, ends


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow array of the byte strings ``data[offsets[i]:offsets[i + 1]]``."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def sum_by_text(values: np.ndarray, of_text: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over the items of each text; 0 for a text without any."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[of_text[1:]] - total[of_text[:-1]]


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of whole texts of about ``most`` bytes, with each run's first row."""
    sizes = Texts(column).offsets if len(column) else np.zeros(1, np.int64)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + most, side="right")) - 1)
        yield at, column.slice(at, end - at)
        at = end
