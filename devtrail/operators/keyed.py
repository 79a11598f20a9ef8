"""Keyed-table operators: first/last row per key, upserts and merges.

All of them are one shuffle on the key.  "First" and "last" are decided by
explicit order columns carried as data, never by partition order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence[Column | str], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if descending:
        return [c.desc_nulls_last() for c in cols]
    return [c.asc_nulls_last() for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row per key by ``order`` (ascending)."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, False))
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The last row per key by ``order`` (the greatest wins)."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, True))
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], last: bool = False) -> DataFrame:
    """The first (or last) row per key by ``order``, as an aggregate.

    Unlike ``keep_first`` this combines rows map-side before the shuffle, so
    a key that most rows share (a status, a release, a link phrase) never
    brings all of them to one task.  Use it where keys repeat heavily.
    """
    values = [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    agg = pick(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order])).alias("__row")
    return df.groupBy(*keys).agg(agg).select(*keys, "__row.*")


def upsert(base: DataFrame, patch: DataFrame, keys: Sequence[str], insert: bool = True) -> DataFrame:
    """Overwrite only the patch's columns of matching rows; keys never change.

    A NULL in the patch overwrites too.  Unmatched patch rows are inserted
    with the other columns NULL (or dropped when ``insert`` is false).
    """
    patch_cols = [c for c in patch.columns if c not in keys]
    p = patch.select(*keys, *[F.col(c).alias(f"__p_{c}") for c in patch_cols]).withColumn("__p", F.lit(True))
    how = "full" if insert else "left"
    joined = base.join(p, list(keys), how)
    matched = F.col("__p").isNotNull()
    out = []
    for c in base.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in patch_cols:
            out.append(F.when(matched, F.col(f"__p_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def merge_with_previous(new: DataFrame, old: DataFrame, keys: Sequence[str] | None) -> DataFrame:
    """Combine a run with stored output.

    Keyed: the whole new row wins and old rows survive only when their key is
    absent from the new batch.  Unkeyed (``keys`` None): both are kept.
    """
    if not keys:
        return new.unionByName(old, allowMissingColumns=True)
    return new.unionByName(old.join(new.select(*keys).distinct(), list(keys), "left_anti"), allowMissingColumns=True)


def insert_if_absent(registry: DataFrame, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add only unseen keys; the stored row wins."""
    return registry.unionByName(candidates.join(registry.select(*keys), list(keys), "left_anti"))


def match_rows(df: DataFrame, probes: DataFrame, keys: Sequence[str] | None = None, how: str = "semi") -> DataFrame:
    """Rows of ``df`` that match ``probes`` by ``keys`` (or by the whole probe row), NULL equal to NULL.

    ``how`` is ``semi`` (matching rows), ``anti`` (rows without a match) or
    ``left`` (every row with the probe's other columns).
    """
    on = list(keys) if keys else list(probes.columns)
    renamed = probes.select(*[F.col(c).alias(f"__m_{c}") for c in probes.columns])
    cond = None
    for k in on:
        c = df[k].eqNullSafe(renamed[f"__m_{k}"])
        cond = c if cond is None else cond & c
    kind = {"semi": "left_semi", "anti": "left_anti", "left": "left"}[how]
    out = df.join(renamed, cond, kind)
    if how == "left":
        out = out.drop(*[f"__m_{k}" for k in on])
    return out


def union_repositories(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of same-named tables from several repositories or dialects; missing optional columns are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
