"""Words, hashes and sketches of whole texts, computed with numpy inside tasks."""

from __future__ import annotations

import numpy as np

#: ASCII white space; every other byte belongs to a word.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 2 * len(_powers), 256), _BASE)
        grown[0] = 1
        _powers = np.cumprod(grown, dtype=np.uint64)
    return _powers


def run_hashes(raw: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of bytes; the runs, none empty, make up ``raw`` in order."""
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(raw)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(raw.astype(np.uint64) * _powers_up_to(int(lengths.max()))[place], first) + lengths.astype(np.uint64))


def placed_words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash and the first byte of every word in order, and the bytes; A-Z count as a-z."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = ~SPACE[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.empty(0, np.uint64), edges, raw
    return run_hashes(raw[inside], edges[1::2] - edges[::2]), edges[::2], raw


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of every word in order; None has no words."""
    return placed_words(text)[0]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct runs of ``size`` words as sorted hashes; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(min(size, len(words))):
        runs = runs * _BASE + words[i : i + n]
    return np.unique(mix(runs + np.uint64(min(size, len(words)))))
