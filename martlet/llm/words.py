"""Vectorised word and byte features of Arrow text columns.

Texts stay in their UTF-8 buffer: words are found with table lookups over all
bytes of a slice at once, and every word, or run of consecutive words, gets a
64-bit hash from prefix sums. No Python object is made for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
SLICE_BYTES = 1 << 20  # text handled at once; about 60 times as many bytes of arrays

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**64, 256, dtype=U64)
_CHECK_CODES = np.random.default_rng(20240502).integers(1, 2**64, 256, dtype=U64)
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest array so far is kept."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, U64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=U64)
    return known[:n]


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each span, from one prefix sum of a polynomial."""
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * _power(base, len(values)), out=total[1:])
    back = _power(pow(base, -1, 2**64), len(values) + 1)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(U64))


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of some texts, as arrays.

    data: bytes of all texts; text_at: where each text begins, and the end;
    starts, ends: each word's byte span; text: the index of each word's text;
    first: index of each text's first word, and the number of words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.text_at, self.data = text_bytes(texts)
        if lower:
            self.data = _LOWER[self.data]
        inside = ~_SPACE[self.data]
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        n = len(self.data)
        edges = self.text_at[(self.text_at > 0) & (self.text_at < n)]
        begin[edges] = inside[edges]
        end[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.starts, self.text_at)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def letters(self) -> np.ndarray:
        """The bytes of all words, one word after another."""
        return self.data[~_SPACE[self.data]]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return _spans(_BYTE_CODES[self.data], self.starts, self.ends, _BYTE_BASE)

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        """A hash of each word's first ``n_bytes`` bytes (all of a shorter word)."""
        return _spans(_BYTE_CODES[self.data], self.starts, np.minimum(self.ends, self.starts + n_bytes), _BYTE_BASE)


class Lines:
    """The lines of some texts, split at ``\\n``, as arrays.

    Each text has at least one line. A line's key is the line without white
    space at its ends, lower-cased from A to Z; starts, ends: each key's byte
    span; text: the index of each line's text; first: index of each text's
    first line, and the number of lines.
    """

    def __init__(self, texts: pa.Array):
        text_at, data = text_bytes(texts)
        self.data = _LOWER[data]
        breaks = np.flatnonzero(data == 0x0A)
        self.first = np.concatenate([[0], np.cumsum(
            1 + np.bincount(np.searchsorted(text_at, breaks, side="right") - 1, minlength=len(texts))[:len(texts)])])
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        starts, ends = np.empty(len(self.text), np.int64), np.empty(len(self.text), np.int64)
        opens, closes = np.zeros(len(self.text), bool), np.zeros(len(self.text), bool)
        opens[self.first[:-1]] = closes[self.first[1:] - 1] = True
        starts[opens], starts[~opens] = text_at[:-1], breaks + 1
        ends[closes], ends[~closes] = text_at[1:], breaks
        solid = np.append(np.flatnonzero(~_SPACE[data]), len(data))
        low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
        self.starts = np.where(low < high, solid[low], starts)
        self.ends = np.where(low < high, solid[high - 1] + 1, starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each line's key."""
        return _spans(_BYTE_CODES[self.data], self.starts, self.ends, _BYTE_BASE)

    def checks(self) -> np.ndarray:
        """A second, independent 32-bit hash of each line's key."""
        return (_spans(_CHECK_CODES[self.data], self.starts, self.ends, _WORD_BASE) >> U64(32)).astype(np.uint32)

    def characters(self) -> np.ndarray:
        """The number of code points of each line's key."""
        begun = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        return begun[self.ends] - begun[self.starts]


def run_hashes(word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of consecutive words, given as spans of word indexes."""
    return _spans(word_hashes, starts, ends, _WORD_BASE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, UTF-8 bytes) of a text column; nulls count as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(1, np.int64), np.empty(0, np.uint8)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return at - at[0], body


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``limit`` bytes of text, or of one longer text."""
    at, _ = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last
