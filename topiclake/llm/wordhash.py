"""Words and word n-grams of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_LETTER = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWER = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))
_BLOCK = 1 << 20

# Bytes that separate words: white space only, or everything in ASCII but letters and digits.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_spans(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and the index of each row's first word.

    ``bounds`` are the rows' positions in ``data``; no word crosses them.
    """
    inside = ~separators[data]
    cuts = bounds[:-1][bounds[:-1] < bounds[1:]]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = WHITE_SPACE
                ) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, letters A-Z folded to lower case, and each row's bounds in them."""
    starts, ends, rows = word_spans(data, bounds, separators)
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, side="right")))
        lengths = ends[at:stop] - starts[at:stop]
        offsets = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
        letters = _FOLD[data[place + np.repeat(starts[at:stop], lengths)]]
        terms = _LETTER[letters] * _POWER[place & 0xFFFF]
        out[at:stop] = mix(np.add.reduceat(terms, offsets) + lengths.astype(np.uint64))
        at = stop
    return out, rows


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words; all words as one run if there are fewer."""
    if len(words) == 0:
        return words
    size = min(n, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total += words[k: len(words) - size + 1 + k] * _STEP[k]
    return mix(total)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, n: int) -> list[np.ndarray]:
    """Each row's sorted distinct word n-grams."""
    words, rows = word_hashes(data, bounds)
    return [np.unique(ngram_hashes(words[a:b], n)) for a, b in zip(rows[:-1], rows[1:])]
