"""Words of whole Arrow batches of texts as numpy arrays, without a Python loop per word.

Words are runs of "word bytes" of the UTF-8 text. Every byte of a character
beyond ASCII has its high bit set, so a class that treats all of them alike can
be decided byte by byte. A word's 64-bit hash depends on its (folded) bytes
alone, so equal words hash alike in every task and every run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed in one go; longer texts are cut between words.
SEGMENT = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15
_GRAM_FACTORS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                          0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F,
                          0xEB44ACCAB455D165, 0x9FB21C651E98DF25], dtype=np.uint64)


def _byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for low, high in excluded:
        table[low:high + 1] = False
    return table


# Everything but space and the ASCII controls tab to carriage return.
SPACED_WORDS = _byte_class([(0x20, 0x20), (0x09, 0x0D)])
# Digits, a-z and everything beyond ASCII (texts are folded to lower case first).
ALNUM_WORDS = _byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])

KEEP_CASE = np.arange(256, dtype=np.uint8)
LOWER_ASCII = KEEP_CASE.copy()
LOWER_ASCII[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, at least ``n`` of each."""
    if n <= SEGMENT + 1:
        n = SEGMENT + 1
        if n not in _TABLES:
            _TABLES[n] = (_powers(_MULTIPLIER, n), _powers(pow(_MULTIPLIER, -1, 1 << 64), n))
        return _TABLES[n]
    return _powers(_MULTIPLIER, n), _powers(pow(_MULTIPLIER, -1, 1 << 64), n)


@dataclass
class Words:
    """All words of a batch in text order.

    ``start``/``end`` are byte offsets into ``data``; row ``r`` owns the words
    ``bounds[r]:bounds[r + 1]`` and the bytes ``offsets[r]:offsets[r + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def scan_words(texts: pa.Array, word_bytes: np.ndarray = SPACED_WORDS,
               fold: np.ndarray = LOWER_ASCII) -> Words:
    """Find and hash the words of every text; ``fold`` maps bytes before they are classed."""
    data, offsets = text_bytes(texts)
    n = len(data)
    folded = fold[data]
    inside = np.empty(n + 1, dtype=bool)
    inside[:n] = word_bytes[folded]
    inside[n] = False
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty(n + 1, dtype=bool)
    before[0] = False
    before[1:] = inside[:n]
    start = np.flatnonzero(inside & (~before | edge))
    end = np.flatnonzero(before & (~inside | edge))
    hashes = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        base = start[at]
        upto = max(int(np.searchsorted(end, base + SEGMENT, side="right")), at + 1)
        size = int(end[upto - 1] - base)
        power, inverse = _tables(size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((folded[base:base + size].astype(np.uint64) + np.uint64(1)) * power[:size],
                  out=sums[1:])
        s, e = start[at:upto] - base, end[at:upto] - base
        hashes[at:upto] = (sums[e] - sums[s]) * inverse[s]
        at = upto
    return Words(data, offsets, start, end, mix(hashes), np.searchsorted(start, offsets))


def word_hash(word: str) -> np.uint64:
    """The hash ``scan_words`` gives to a single (already folded) word."""
    return scan_words(pa.array([word]), np.ones(256, dtype=bool), KEEP_CASE).hash[0]


def gram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, with the index of each one's first word."""
    total = len(words.hash) - n + 1
    if total <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    h = words.hash[:total] * _GRAM_FACTORS[0]
    for k in range(1, n):
        h = h + words.hash[k:k + total] * _GRAM_FACTORS[k]
    last = np.repeat(words.bounds[1:], words.counts)[:total]
    first = np.flatnonzero(np.arange(total) + n <= last)
    return mix(h[first]), first
