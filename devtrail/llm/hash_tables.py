"""Counts by 64-bit hash in small files that workers map into memory.

A file's hashes are sorted and dealt into buckets by their first bits, so it
keeps only the next 24 bits of each: of a million absent hashes, about one is
taken for a present one.  Most entries have one of few counts, so
these are listed once and an entry takes a byte that says which one it has.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from .sorted_arrays import mapped_columns, write_columns
from .text import mix

#: The code of entries whose counts are stored one by one.
RARE = 255
#: A bucket has 8 to 16 entries on average.
BUCKET_BITS = 4


def _padded(array: np.ndarray) -> np.ndarray:
    """The bytes of an array as 64-bit numbers."""
    data = np.ascontiguousarray(array).view(np.uint8).ravel()
    return np.r_[data, np.zeros(-len(data) % 8, np.uint8)].view("<u8")


def write_table(folder: str, name: str, hashes: np.ndarray, columns: list[np.ndarray]) -> None:
    """Write sorted, evenly spread hashes and their counts; a repeated task replaces the file whole."""
    counts = np.stack(columns, axis=1).astype("<i8")
    tags = np.zeros(len(hashes), np.uint64)
    for column in counts.T:
        tags = mix(tags + column.astype(np.uint64)) + np.uint64(1)
    _, first, of, n = np.unique(tags, return_index=True, return_inverse=True, return_counts=True)
    common = np.argsort(-n, kind="stable")[:RARE]
    codes = np.full(len(n), RARE, np.uint8)
    codes[common] = np.arange(len(common))
    codes = codes[of]
    rare = np.flatnonzero(codes == RARE)

    bits = min(40, max(1, len(hashes).bit_length() - BUCKET_BITS))
    sizes = np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    starts = np.r_[0, np.cumsum(sizes)]
    rests = hashes >> np.uint64(40 - bits)
    head = np.array([bits, sizes.max(), len(hashes), len(columns), len(common), len(rare)], "<u8")
    arrays = [starts.astype("<u4"), (rests >> np.uint64(8)).astype("<u2"), rests.astype("u1"), codes, counts[first[common]], rare.astype("<u4"), counts[rare]]
    write_columns(folder, name, [np.concatenate([head, *map(_padded, arrays)])])


@dataclass(frozen=True)
class HashTable:
    """The arrays of one file."""

    bits: int
    longest: int
    starts: np.ndarray
    rests: np.ndarray
    last_bytes: np.ndarray
    codes: np.ndarray
    common: np.ndarray
    rare: np.ndarray
    rare_counts: np.ndarray

    def _rest(self, at: np.ndarray) -> np.ndarray:
        return self.rests[at].astype(np.int64) << 8 | self.last_bytes[at]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """A row for each column, with the counts of the hashes; 0 for those that the table lacks."""
        bucket = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        rest = (hashes >> np.uint64(40 - self.bits)).astype(np.int64) & 0xFFFFFF
        low, end, last = self.starts[bucket].astype(np.int64), self.starts[bucket + 1].astype(np.int64), len(self.rests) - 1
        high = end
        for _ in range(self.longest.bit_length()):
            middle = (low + high) >> 1
            less = (low < high) & (self._rest(np.minimum(middle, last)) < rest)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        at = np.minimum(low, last)
        there = (low < end) & (self._rest(at) == rest)
        codes = self.codes[at]
        counts = self.common[np.minimum(codes, len(self.common) - 1)]
        alone = np.flatnonzero(there & (codes == RARE))
        counts[alone] = self.rare_counts[np.searchsorted(self.rare, at[alone])]
        counts[~there] = 0
        return counts.T


#: Files stay open for all tasks of a Python process, so one in a remote store is copied to it once.
@lru_cache(maxsize=4096)
def opened_table(folder: str, name: str) -> HashTable | None:
    columns = mapped_columns(folder, name)
    if columns is None:
        return None
    data = columns[0]
    bits, longest, n, width, common, rare = (int(x) for x in data[:6])
    at, arrays = 48, []
    for size, kind in ((1 << bits) + 1, "<u4"), (n, "<u2"), (n, "u1"), (n, "u1"), (common * width, "<i8"), (rare, "<u4"), (rare * width, "<i8"):
        taken = size * np.dtype(kind).itemsize
        arrays.append(data.view(np.uint8)[at : at + taken].view(kind))
        at += -(-taken // 8) * 8
    starts, rests, last_bytes, codes, listed, places, alone = arrays
    return HashTable(bits, longest, starts, rests, last_bytes, codes, listed.reshape(-1, width), places, alone.reshape(-1, width))
