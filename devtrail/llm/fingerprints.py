"""Order-independent fingerprints of texts as sums of paragraph hashes.

A fingerprint is a wide vector.  Every paragraph adds a vector hashed from it,
each lane modulo a power of two, so a paragraph can be added or taken away
later without the rest of the text, and the order of paragraphs doesn't matter.
The first lanes hold hashes of whole paragraphs and tell different texts apart;
the others count signed word pairs and tell how alike two texts are.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import mix, placed_words, run_hashes

#: Lanes modulo 2**64 and lanes modulo 2**32.
WHOLE, PAIRS = 4, 256
_STEPS = mix(np.arange(1, WHOLE + 1, dtype=np.uint64))


def fingerprint(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Both groups of lanes; null counts as the empty text.  Paragraphs end at line feeds."""
    text = text or ""
    words, starts, _ = placed_words(text)
    raw = np.frombuffer((text + "\n").encode("utf-8", "surrogatepass"), np.uint8)
    ends = np.flatnonzero(raw == 10)
    hashes = run_hashes(raw, np.diff(ends, prepend=-1))
    whole = mix(hashes[:, None] * (_STEPS | np.uint64(1)) + _STEPS).sum(0, dtype=np.uint64)

    line = np.searchsorted(ends, starts)
    joined = line[1:] == line[:-1]
    alone = ~(np.r_[False, joined] | np.r_[joined, False])[: len(words)]
    found = mix(np.r_[(words[:-1] * _STEPS[0] + words[1:])[joined], words[alone]])
    lanes, signs = (found & np.uint64(PAIRS - 1)).astype(np.int64), (found >> np.uint64(63)).astype(np.int64)
    return whole, np.bincount(lanes, 1.0 - 2.0 * signs, PAIRS).astype(np.int64).astype(np.uint32)


def combine(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], sign: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint after the paragraphs of ``b`` join ``a``, or leave it with sign -1."""
    return tuple(x + y if sign > 0 else x - y for x, y in zip(a, b))


def encode(lanes: tuple[np.ndarray, np.ndarray]) -> str:
    return base64.b64encode(lanes[0].astype("<u8").tobytes() + lanes[1].astype("<u4").tobytes()).decode()


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Estimated share of word pairs in common, from 0 to 1; equal fingerprints give 1."""
    if all((x == y).all() for x, y in zip(a, b)):
        return 1.0
    x, y = (v[1].astype(np.int32).astype(float) for v in (a, b))
    size = max(x @ x, y @ y)
    return float(np.clip(x @ y / size, 0, 1)) if size else 0.0


@F.arrow_udf(T.StructType([T.StructField(n, t) for n, t in (("fingerprint", T.StringType()), ("other_fingerprint", T.StringType()), ("near_other", T.DoubleType()), ("near_third", T.DoubleType()))]))
def compared_fingerprints(texts: pa.Array, others: pa.Array, thirds: pa.Array) -> pa.Array:
    """Fingerprints of a text and another one, and the text's likeness to that one and to a third."""
    rows = []
    for group in zip(texts, others, thirds):
        own, other, third = (fingerprint(t.as_py()) for t in group)
        rows.append((encode(own), encode(other), likeness(own, other), likeness(own, third)))
    columns = list(zip(*rows)) or [()] * 4
    kinds = (pa.string(), pa.string(), pa.float64(), pa.float64())
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["fingerprint", "other_fingerprint", "near_other", "near_third"])
