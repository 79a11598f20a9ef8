"""Picking a few documents by id without moving the texts of all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes of ids are told apart up to this number, which bounds what every executor gets.
SLOTS = 1 << 20


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` whose doc_id may be in ``ids`` (doc_id), and those whose isn't.

    Only the slots that the ids hash to are sent to the executors.  The first
    part also holds documents that share a slot, so an exact join follows; it is
    small as long as ``ids`` are few against ``SLOTS``.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    taken = F.broadcast(ids.select(slot.alias("__slot")).distinct())
    near = slot == F.col("__slot")
    return docs.join(taken, near, "left_semi"), docs.join(taken, near, "left_anti")


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``ids``."""
    return split_by_ids(docs, ids)[0].join(ids.select(F.col("doc_id").alias("__id")), F.col("doc_id") == F.col("__id"), "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in ``ids``; rows without one stay."""
    near, others = split_by_ids(docs, ids)
    return others.union(near.join(ids.select(F.col("doc_id").alias("__id")), F.col("doc_id") == F.col("__id"), "left_anti"))
