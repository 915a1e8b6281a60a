"""Hashing the words of many texts at once, without making a string for each word.

A word's hash is a polynomial over its bytes modulo 2^64.  Running sums of
``code(byte) * base^position`` give every word's polynomial by one subtraction.
"""

from __future__ import annotations

import numpy as np

SPACES = b" \t\n\r\x0b\x0c"
#: ASCII other than letters and digits; bytes of non-ASCII characters count as part of a word.
NON_WORD = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_EXACT_CODES = _CODES.copy()
_CODES[65:91] = _CODES[97:123]  # A-Z hash like a-z
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def _position_powers(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end; a text's border always ends a word."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = inside[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    before[borders], after[borders - 1] = False, False
    return np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every range of ``codes``; equal ranges have equal hashes wherever they lie."""
    powers, inverses = _position_powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; unlike in ``word_hashes``, upper and lower case differ."""
    return range_hashes(_EXACT_CODES[data], starts, ends)


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (A-Z lower-cased), and where each text's words start in that array."""
    starts, ends = word_spans(data, offsets, separators)
    return range_hashes(_CODES[data], starts, ends), np.searchsorted(starts, offsets)


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row that each element belongs to, for rows that start at ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
