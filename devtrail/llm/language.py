"""Language identification by prediction by partial matching (PPM).

Every language has a context tree over bytes, up to ``ORDER`` bytes deep.  A
byte costs as many bits as its longest known context gives it; where a context
hasn't seen the byte, an escape is paid and the next shorter context asked.  The
statistics are frozen after training, so the cost of a byte depends only on the
``ORDER`` bytes before it, and a text is scored from the counts of its byte
sequences.  The language that would code the text in the fewest bits wins.

Trees are counted in Spark and kept whole, in sorted arrays that tasks map into memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sorted_arrays import SortedTable, sorted_table
from .storage import in_small_batches

ORDER = 3
UNKNOWN = "und"
#: A node's key: its language, its depth, whether it stands for a context, and up to four bytes.
_LANGUAGE, _DEPTH, _CONTEXT = 1 << 40, 1 << 33, 1 << 32
#: Characters whose sequences are looked up at once.
CHARS = 1_000_000


def sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ORDER + 1 bytes and their counts; A-Z count as a-z, and line feeds precede the text."""
    raw = np.frombuffer(b"\n" * ORDER + text.encode("utf-8", "surrogatepass").lower(), np.uint8).astype(np.uint32)
    runs = np.zeros(len(raw) - ORDER, np.uint32)
    for i in range(ORDER + 1):
        runs = (runs << np.uint32(8)) | raw[i : i + len(runs)]
    runs.sort()
    first = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]]) if len(runs) else np.empty(0, int)
    return runs[first], np.diff(np.r_[first, len(runs)])


def _suffix(runs: np.ndarray, size: int) -> np.ndarray:
    return runs & np.uint32((1 << (8 * size)) - 1)


@dataclass(frozen=True)
class ContextTrees:
    """Sequences with how often they occur, and contexts with how often and before how many bytes they do."""

    languages: list[str]
    nodes: SortedTable

    def cost(self, wanted: np.ndarray) -> np.ndarray:
        """Bits of the last byte of distinct sequences behind the bytes before it, one column a language."""
        runs = wanted.astype(np.int64)
        levels = []
        for d in range(ORDER + 1):
            levels += [_DEPTH * d + _suffix(wanted, d + 1).astype(np.int64), _DEPTH * d + _CONTEXT + (_suffix(wanted, d + 1) >> np.uint32(8)).astype(np.int64)]
        keys, of = np.unique(np.concatenate(levels), return_inverse=True)
        of = of.reshape(ORDER + 1, 2, len(runs))
        out = np.empty((len(runs), len(self.languages)))
        for k in range(len(self.languages)):
            count, distinct = self.nodes.find(keys + _LANGUAGE * k)
            bits = np.full(len(runs), 8.0)
            for node, context in of:
                seen, total, others = count[node], count[context], distinct[context]
                # Escapes weigh as much as the distinct bytes that a context has seen; an unknown context costs nothing.
                bits = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / np.maximum(total + others, 1)), bits - np.log2(np.where(total > 0, others, 1) / np.maximum(total + others, 1)))
            out[:, k] = bits
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of every text and its share of the probability; without letters: unknown, 0."""
        known = [i for i, t in enumerate(texts) if t and self.languages and any(map(str.isalpha, t))]
        found, out = [sequences(texts[i]) for i in known], [(UNKNOWN, 0.0)] * len(texts)
        if not found:
            return out
        runs, at = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
        cost = self.cost(runs)
        for i, (_, counts), own in zip(known, found, np.split(at, np.cumsum([len(r) for r, _ in found])[:-1])):
            bits = counts @ cost[own]
            best = int(bits.argmin())
            out[i] = self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())
        return out


def _sum(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    runs, at = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
    return runs, np.bincount(at, np.concatenate([c for _, c in found]), len(runs)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a whole task; the texts of a batch are summed up before the next one comes."""
    total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        texts: dict[str, list] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            texts.setdefault(lang, []).append(sequences(text.as_py()))
        for lang, found in texts.items():
            total[lang] = _sum([*found, *([total[lang]] if lang in total else [])])
    for lang, (runs, counts) in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs.astype(np.int64)), pa.array(counts)], ["lang", "run", "n"])


def train_languages(docs: DataFrame) -> ContextTrees:
    """Context trees of all values of ``lang``, from every text of ``docs`` that has one; only the names of the languages reach the driver."""
    texts = in_small_batches(docs).where("lang is not null and text is not null").select("lang", "text")
    languages = sorted(r.lang for r in texts.select("lang").distinct().collect())
    place = F.array_position(F.array(*map(F.lit, languages)).cast("array<string>"), F.col("lang")) - 1
    counted = texts.mapInArrow(_count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    depths = F.explode(F.array(*(F.struct(F.lit(d).alias("depth"), F.col("run").bitwiseAND(F.lit((1 << (8 * d + 8)) - 1)).alias("run")) for d in range(ORDER + 1))))
    nodes = counted.select("n", place.alias("lang"), depths.alias("s")).groupBy("lang", "s.depth", "s.run").agg(F.sum("n").alias("n"))
    tree = F.col("lang") * F.lit(_LANGUAGE) + F.col("depth") * F.lit(_DEPTH)
    contexts = nodes.groupBy((tree + F.lit(_CONTEXT) + F.shiftright("run", 8)).alias("key")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct"))
    return ContextTrees(languages, sorted_table(nodes.select((tree + F.col("run")).alias("key"), "n", F.lit(0).cast("long").alias("distinct")).union(contexts), "context-trees"))


def predicted_language(trees: ContextTrees, text: str = "text") -> Column:
    """Struct of lang and score (0 to 1); null texts and texts without a letter are ``und`` with 0."""

    @F.arrow_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(texts: pa.Array) -> pa.Array:
        found, held, size = [], [], 0
        for text in texts.to_pylist():
            held.append(text)
            size += len(text or "")
            if size >= CHARS:
                found += trees.predict(held)
                held, size = [], 0
        found += trees.predict(held)
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return predict(F.col(text))
