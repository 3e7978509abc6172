"""Hashes of words and word n-grams, computed for many texts at once on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_NGRAM_KEYS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

ASCII_SPACES = np.zeros(256, bool)
ASCII_SPACES[[0x20, *range(0x09, 0x0E)]] = True

# Byte values with A-Z read as a-z.
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray | None = None,
                lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin (one entry more than texts).

    Without `classes`, words are runs of bytes other than ASCII white space.
    With it (a class number per byte value, 0 for separators), a word is a run
    of bytes of one class.  `lower` reads A-Z as a-z.
    """
    kind = (~ASCII_SPACES).astype(np.uint8)[data] if classes is None else classes[data]
    border = np.ones(len(data) + 1, bool)
    border[1:-1] = kind[1:] != kind[:-1]
    border[offsets] = True
    edges = np.flatnonzero(border)
    starts, ends = edges[:-1], edges[1:]
    is_word = kind[starts] > 0 if len(starts) else np.empty(0, bool)
    starts, ends = starts[is_word], ends[is_word]
    # A word's hash is its share of a running polynomial sum, moved back to power 0.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, offsets: np.ndarray, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of n words within a text, and where each text's runs begin.

    With `short`, a text of 1 to n-1 words has one n-gram: all its words.
    """
    if len(words) < n and not short:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    counts = np.diff(offsets)
    runs = np.maximum(counts - n + 1, 0)
    total = max(0, len(words) - n + 1)
    value = np.zeros(len(words), np.uint64)
    for k in range(n):
        value[:total] += words[k:k + total] * _NGRAM_KEYS[k]
    keep = np.arange(len(words)) < np.repeat(offsets[1:] - n + 1, counts)
    if short:
        few = np.flatnonzero((counts > 0) & (counts < n))
        runs[few] = 1
        keep[offsets[few]] = True
        for size in range(1, n):
            at = offsets[few[counts[few] == size]]
            value[at] = sum((words[at + k] * _NGRAM_KEYS[k] for k in range(size)), np.uint64(size))
    return mix(value[keep]), np.concatenate([[0], np.cumsum(runs)])
