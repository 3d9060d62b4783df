"""Vectorised words, word hashes and word n-grams of Arrow text columns.

A word is a maximal run of bytes other than space, tab, LF, VT, FF and CR.
All hashes are 64-bit, the same in every process, and depend only on the bytes
of the words (with ``lower``, after lower-casing A-Z).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Odd multipliers of the two polynomial hashes (over bytes and over words).
BYTE_STEP, WORD_STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
#: Text handled at once, unless a single text is longer.
SLICE_BYTES = 2 << 20
#: Values whose hashes are summed up at once, unless a single range is longer.
SPAN = 1 << 17

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


class Words(NamedTuple):
    """Words of several texts, in order; ``start``/``end`` are byte offsets into ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # of each text, the index of its first word; one entry more than texts
    hash: np.ndarray

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]
_powers: dict[int, np.ndarray] = {}


def powers(step: int, n: int) -> np.ndarray:
    """``step`` to the powers 0..n-1, modulo 2**64."""
    have = _powers.get(step)
    if have is None or len(have) < n:
        size = 1 << max(16, (n - 1).bit_length())
        have = np.full(size, step, np.uint64)
        have[0] = 1
        have = _powers[step] = np.cumprod(have)
    return have[:n]


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z."""
    return data + ((data >= 65) & (data <= 90)) * np.uint8(32)


def window_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray, step: int, table: np.ndarray | None = None) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for many ranges in ascending order, whatever their position.

    With ``table``, the values are looked up there. Ranges are handled in groups
    that lie within SPAN values of each other, so the memory stays small.
    """
    sums = np.empty(len(start), np.uint64)
    cuts = np.flatnonzero(np.diff(start // SPAN)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(start)], strict=True) if len(start) else ():
        low = start[a]
        near = values[low : end[b - 1]]
        near = near if table is None else table[near]
        total = np.zeros(len(near) + 1, np.uint64)
        np.cumsum(near * powers(step, len(near)), out=total[1:])
        back = powers(pow(step, -1, 1 << 64), len(near) + 1)
        sums[a:b] = (total[end[a:b] - low] - total[start[a:b] - low]) * back[start[a:b] - low]
    return sums


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[at[0] : at[-1]] if raw is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _IS_SPACE[data]
    inner = at[(at > 0) & (at < len(data))]
    begins = ~space[1:-1] & space[:-2]
    begins[inner] = ~space[1:-1][inner]
    ends = ~space[1:-1] & space[2:]
    ends[inner - 1] = ~space[1:-1][inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = window_sums(data, start, end, BYTE_STEP, _LOWER_VALUE if lower else _BYTE_VALUE)
    return Words(data, start, end, np.searchsorted(start, at), mixed(hashes))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the word each starts at."""
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hash))
    start = np.flatnonzero(left >= n)
    return mixed(window_sums(words.hash, start, start + n, WORD_STEP)), start


def slices(batch: pa.RecordBatch, text: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about SLICE_BYTES of text, or one longer text."""
    if not batch.num_rows:
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(size // SLICE_BYTES)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def unicode_spaces(pattern: str) -> str:
    """Let ``\\s`` mean Unicode white space only, as tokenizer files do; Python adds four control signs."""
    return pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
