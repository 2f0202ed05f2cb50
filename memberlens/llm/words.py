"""Hashes of a text's words and of runs of words, with numpy."""

from __future__ import annotations

import numpy as np

#: Code points that part words: space and tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: The same, and all ASCII characters that are neither letters nor digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)

_random = np.random.default_rng(20240229)
BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                        for b in (BASE, pow(BASE, -1, 1 << 64)))
    return _powers


def word_hashes(text: str, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """A 64-bit hash of each word of the text, with A-Z as a-z."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = np.concatenate([[False], ~separators[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * up[:len(data)])])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def run_hashes(words: np.ndarray, offsets: range | tuple[int, ...]) -> np.ndarray:
    """For each place where the run fits, a hash of the words at these offsets from it."""
    n = len(words) - offsets[-1]
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for place, i in enumerate(offsets):
        out += words[i:i + n] * PLACES[place]
    return mixed(out)


def shingles(text: str, size: int = 5) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of `size` words; all its words as one run where they are fewer."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, range(min(size, len(words)))) if len(words) else words)
