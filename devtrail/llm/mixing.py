"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A source is repeated this often at most.
MOST_REPEATS = 3.0
#: Independent draws tried for each source; the one whose words come nearest to the target is used.
DRAWS = 64
_WORD = r"[^\x20\x09-\x0D]+"


def text_size(text: str = "text") -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...]) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes by them.  None gets more than ``MOST_REPEATS`` times
    its size; what it can't take goes to the others by their weights.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, out = float(sum(sizes.values())), set(names), {}
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > MOST_REPEATS * sizes[s]}
        if not full:
            return out | {s: weight[s] * share for s in free}
        out |= {s: MOST_REPEATS * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        free -= full
    return out


def _draw(seed: int | Column) -> Column:
    """A number from 0 to 1 that depends on the document and the seed alone."""
    return F.xxhash64("doc_id", F.xxhash64("text"), F.lit(seed) if isinstance(seed, int) else seed).bitwiseAND(F.lit(2**52 - 1)) / F.lit(float(2**52))


def mixing_plan(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """One row a source: a struct ``__plan`` of source, source_size, target, rate and the seed of its draws.

    The plan has as many rows as there are sources and passes through the driver.
    """
    spark, kind = docs.sparkSession, docs.schema["source"].dataType
    sized = docs.select("source", text_size().alias("size"), *(_draw(i).cast("float").alias(f"d{i}") for i in range(DRAWS)))
    totals = {r.source: r.size for r in docs.groupBy("source").agg(F.sum(text_size()).alias("size")).collect()}
    rates = {s: (t, t / totals[s] if totals[s] else 0.0) for s, t in targets(totals, weights).items()}
    fields = T.StructType([T.StructField("of", kind), T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType()), T.StructField("rate", T.DoubleType())])
    # What has been on the driver as a few numbers a source is small enough for every executor.
    plan = F.broadcast(spark.createDataFrame([(s, totals[s], *r) for s, r in rates.items()], fields))
    part = F.col("rate") - F.floor("rate")
    added = [F.sum(F.when(F.col(f"d{i}") < part, F.col("size")).otherwise(0)).alias(f"d{i}") for i in range(DRAWS)]
    missed = F.array(*(F.struct(F.abs(F.col(f"d{i}") - part * F.col("source_size")).alias("by"), F.lit(i).alias("seed")) for i in range(DRAWS)))
    seeded = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("of", "source_size", "target", "rate").agg(*added)
        .select(F.struct("of", "source_size", "target", "rate", F.array_min(missed)["seed"].alias("seed")).alias("__plan"))
    )
    return F.broadcast(spark.createDataFrame(seeded.collect(), seeded.schema))


def _copies() -> Column:
    rate = F.col("__plan.rate")
    return (F.floor(rate) + F.when(_draw(F.col("__plan.seed")) < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def mixed_copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """How often the mix takes every document.

    ``docs`` needs doc_id, text and source; other columns are ignored.  A
    source's rate is its target over its size.  A document comes floor(rate)
    times, and once more with the probability of the fraction, drawn from a
    hash of the document and a seed.  Of ``DRAWS`` seeds each source uses the
    one that comes nearest to its target, so reruns agree and a few very long
    documents don't tip a source.

    Returns for every row doc_id, source, size (words), source_size, target and
    copies.  Equal rows are drawn alike.  Sources without words take nothing.
    """
    docs = docs.select("doc_id", "text", "source")
    return docs.join(mixing_plan(docs, weights), F.col("source").eqNullSafe(F.col("__plan.of"))).select(
        "doc_id", "source", text_size().alias("size"), "__plan.source_size", "__plan.target", _copies().alias("copies")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """The mix itself: every document with all its columns, as often as :func:`mixed_copies` says."""
    plan = mixing_plan(docs.select("doc_id", "text", "source"), weights)
    return docs.join(plan, F.col("source").eqNullSafe(F.col("__plan.of"))).select(*docs.columns, F.explode(F.array_repeat(F.lit(0), _copies())).alias("__copy")).drop("__copy")
