"""Words and word shingles of whole texts as 64-bit hashes, by array arithmetic.

A word is a run of characters other than the ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return).  Texts are read as the UTF-8
bytes that Arrow already holds, so no Python string is made: a word's hash is
the polynomial of its (randomly re-coded) bytes, taken as the difference of two
running sums, then mixed.  Equal words have equal hashes in every task, and two
different words share one with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
SHINGLE_WORDS = 5

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _fold(codes: np.ndarray) -> np.ndarray:
    """The same codes, with those of A-Z replaced by those of a-z."""
    folded = codes.copy()
    folded[65:91] = codes[97:123]
    return folded


_CODES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _fold(_CODES)
_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, CHUNK_BYTES + 1024)
        known = np.full(size, base % 2**64, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers after which every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Some whole texts: ``data`` holds their bytes, text i from ``at[i]`` to ``at[i+1]``."""

    rows: slice
    data: np.ndarray
    at: np.ndarray


@dataclass
class Words:
    """Hashes and byte ranges of all words; those of text i from ``first[i]`` to ``first[i+1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a column, null as empty, in runs of about ``most`` bytes.
    A longer text is a run of its own; none is cut."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield Texts(slice(row, end), data[at[row]:at[end]], at[row:end + 1] - at[row])
        row = end


def split_words(texts: Texts, fold_case: bool = False, breaks: np.ndarray = _BLANK) -> Words:
    """All words of some texts.  ``fold_case``: A-Z count as a-z; ``breaks``: which of the 256 bytes part words."""
    data, at = texts.data, texts.at
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(at), np.int64))
    word = ~breaks[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    first[edges] = word[edges]
    last = word.copy()
    last[:-1] &= ~word[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(span_hashes(data, starts, ends, fold_case), starts, ends, np.searchsorted(starts, at))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """The hash of each span of bytes, the same wherever it stands."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _CODES)[data] * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])


def shingles(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's begin.
    A text with fewer words has one run, all of them; one without words has none."""
    h, first = words.hashes, words.first
    counts = np.diff(first)
    total = np.zeros(len(h), np.uint64)
    for j in range(width):
        total[:max(0, len(h) - j)] += h[j:] * _MULTIPLIER ** np.uint64(j + 1)
    whole = np.where(counts >= width, counts - width + 1, 0)
    keep = np.arange(len(h)) - np.repeat(first[:-1], counts) < np.repeat(whole, counts)
    short = np.flatnonzero((counts > 0) & (counts < width))
    total[first[short]] = counts[short].astype(np.uint64)
    for j in range(width - 1):
        a = first[short[counts[short] > j]]
        total[a] += h[a + j] * _MULTIPLIER ** np.uint64(j + 1)
    keep[first[short]] = True
    out_counts = whole + ((counts > 0) & (counts < width))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(out_counts)])


def hashes_of(text: str, fold_case: bool = False) -> np.ndarray:
    """The word hashes of one text."""
    return split_words(next(chunks(pa.array([text]))), fold_case).hashes
