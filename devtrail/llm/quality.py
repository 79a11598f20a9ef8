"""A quality classifier: a factorisation machine over words, structure and metadata.

Every feature has a weight and a short vector; a pair of features adds the
product of their vectors.  All pairs together cost linear time, since they are
half of (sum of vectors) squared less the sum of squared vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import in_small_batches
from .text import SPACE, word_hashes

WORD_BITS = 14
BINS = 16
RANK = 8
#: Labelled documents used for fitting, chosen by a hash of their id.
TRAINING_DOCS = 12_000
EPOCHS = 8
#: Small training sets are passed through more often, up to this many batches in all.
LEAST_BATCHES = 1000
BATCH = 64

_LINE = 10


def _share(x: int, of: int) -> int:
    """The bin of a share from 0 to 1; small shares get finer bins."""
    return min(BINS - 1, int(BINS * (x / of) ** 0.5)) if of else 0


def _log(x: float) -> int:
    return min(BINS - 1, int(np.log2(1 + x)))


def structure(text: str, words: np.ndarray) -> list[int]:
    """Bins of shares and sizes that describe how a text is built rather than what it says."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    n, distinct = len(raw), len(np.unique(words))
    kinds = np.bincount(raw, minlength=256)
    upper, lower, digits, other = int(kinds[65:91].sum()), int(kinds[97:123].sum()), int(kinds[48:58].sum()), int(kinds[128:].sum())
    spaces = int(kinds[SPACE].sum())
    signs = n - upper - lower - digits - other - spaces
    plain = int(kinds[[44, 46]].sum())
    again = int((words[1:] == words[:-1]).sum())
    lines = text.split("\n")
    return [
        _share(upper, upper + lower), _share(digits, n), _share(signs, n), _share(signs - plain, n), _share(plain, n),
        _share(distinct, len(words)), _share(again, len(words)), _share(len(set(lines)), len(lines)),
        _log(len(words)), _log(4 * (n - spaces) / max(1, len(words))), _log(len(lines)), _log(len(words) / len(lines)),
    ]


STRUCTURE = 12


@dataclass(frozen=True)
class Features:
    """Positions and values of a text's features: bins first, hashed words behind them."""

    metadata: int = 0

    @property
    def size(self) -> int:
        return (STRUCTURE + self.metadata) * BINS + (1 << WORD_BITS)

    def of(self, text: str | None, metadata: list[float | None]) -> tuple[np.ndarray, np.ndarray]:
        text = text or ""
        words = word_hashes(text)
        bins = structure(text, words) + [0 if x is None else 1 + min(BINS - 2, _log(abs(x))) for x in metadata]
        known = np.unique(words >> np.uint64(64 - WORD_BITS)).astype(np.int64) + len(bins) * BINS
        at = np.concatenate([np.arange(len(bins)) * BINS + bins, known])
        values = np.concatenate([np.full(len(bins), 0.5), np.full(len(known), 1 / max(1.0, len(known)) ** 0.5)])
        return at, values


@dataclass(frozen=True)
class FactorisationMachine:
    """Bias, weight of each feature and vector of each feature."""

    features: Features
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, text: str | None, metadata: list[float | None]) -> float:
        at, x = self.features.of(text, metadata)
        v = self.vectors[at] * x[:, None]
        total = self.bias + self.weights[at] @ x + 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, features: Features) -> FactorisationMachine:
    """Logistic loss by AdaGrad over small batches in a fixed random order."""
    rng = np.random.default_rng(0)
    w, v, bias = np.zeros(features.size), rng.normal(0, 0.02, (features.size, RANK)), 0.0
    w_seen, v_seen, rate, decay = np.full(features.size, 1e-2), np.full((features.size, RANK), 1e-2), 0.1, 1e-4
    batches = max(1, len(rows) // BATCH)
    for _ in range(max(EPOCHS, LEAST_BATCHES // batches)):
        for batch in np.array_split(rng.permutation(len(rows)), batches):
            at, x = (np.concatenate([rows[i][k] for i in batch]) for k in (0, 1))
            sizes = np.array([len(rows[i][0]) for i in batch])
            first, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(batch)), sizes)
            vx = v[at] * x[:, None]
            sums = np.add.reduceat(vx, first)
            total = bias + np.add.reduceat(w[at] * x, first) + 0.5 * (sums**2 - np.add.reduceat(vx**2, first)).sum(1)
            error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[batch]) / len(batch)
            bias -= rate * error.sum()
            used, where = np.unique(at, return_inverse=True)
            by_row = error[owner] * x
            gw = np.bincount(where, by_row, len(used)) + decay * w[used]
            gv = np.stack([np.bincount(where, by_row * (sums[owner, k] - vx[:, k]), len(used)) for k in range(RANK)], 1) + decay * v[used]
            w_seen[used] += gw**2
            v_seen[used] += gv**2
            w[used] -= rate * gw / w_seen[used] ** 0.5
            v[used] -= rate * gv / v_seen[used] ** 0.5
    return FactorisationMachine(features, float(bias), w.astype(np.float32), v.astype(np.float32))


def train_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ()) -> FactorisationMachine:
    """Fit on up to ``TRAINING_DOCS`` documents of ``docs`` that ``labels`` (doc_id, quality) marks 0 or 1.

    One task fits the model; its size doesn't depend on the data.  Without any
    labelled document every score is 0.5.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("__label"))
    chosen = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    features = Features(len(metadata))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, text, *more = batch.columns
            rows = [features.of(t.as_py(), [m[i].as_py() for m in more]) for i, t in enumerate(text)]
            yield pa.RecordBatch.from_arrays([label, pa.array([r[0].astype(np.int32) for r in rows], pa.list_(pa.int32())), pa.array([r[1].astype(np.float32) for r in rows], pa.list_(pa.float32()))], ["label", "at", "x"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            rows += [(a.values.to_numpy().astype(np.int64), x.values.to_numpy().astype(float)) for a, x in zip(batch.column("at"), batch.column("x"))]
            labels += batch.column("label").to_pylist()
        if rows:
            m = fit(rows, np.array(labels, float), features)
            yield pa.RecordBatch.from_pydict({"bias": [m.bias], "weights": [m.weights.tobytes()], "vectors": [m.vectors.tobytes()]})

    encoded = in_small_batches(docs).join(chosen, "doc_id").select("__label", F.col("text").cast("string"), *(F.col(m).cast("double") for m in metadata)).mapInArrow(encode, "label int, at array<int>, x array<float>")
    found = encoded.repartition(1).mapInArrow(learn, "bias double, weights binary, vectors binary").collect()
    if not found:
        return FactorisationMachine(features, 0.0, np.zeros(features.size, np.float32), np.zeros((features.size, RANK), np.float32))
    return FactorisationMachine(features, found[0].bias, np.frombuffer(found[0].weights, np.float32), np.frombuffer(found[0].vectors, np.float32).reshape(-1, RANK))


def quality_score(model: FactorisationMachine, text: str = "text", metadata: tuple[str, ...] = ()) -> Column:
    """Probability from 0 to 1 that the text is of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array, *more: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py(), [m[i].as_py() for m in more]) for i, t in enumerate(texts)], pa.float64())

    return score(F.col(text).cast("string"), *(F.col(m).cast("double") for m in metadata))
