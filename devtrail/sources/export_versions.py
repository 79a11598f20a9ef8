"""Stored exports of several schema versions, read back as one typed table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.privacy import pseudonym
from ..operators.keyed import keep_last
from .export import decode_missing, read_export


@dataclass(frozen=True)
class StoredExport:
    """An export as some version of the exporter wrote it.

    ``columns`` names what it holds.  All-text exports are JSON lines that write a missing
    value as "0"; typed ones are Parquet.  ``clear`` are columns of people not hashed yet.
    """

    number: int
    path: str
    columns: Sequence[str]
    text: bool = True
    clear: Sequence[str] = ()


def read_stored(spark: SparkSession, export: StoredExport, types: dict[str, str], salt: str, pepper: str) -> DataFrame:
    """One export with the columns and types of ``types``; those it lacks are NULL, and people are hashed once."""
    if export.text:
        rows = decode_missing(read_export(spark, export.path, export.columns), {c: types[c] for c in export.columns})
    else:
        rows = spark.read.parquet(export.path)
    rows = rows.withColumns({c: pseudonym(F.col(c), salt, pepper) for c in export.clear})
    typed = [(F.col(c) if c in export.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
    return rows.select(F.lit(export.number).alias("export"), *typed)


def merge_exports(spark: SparkSession, exports: Sequence[StoredExport], types: dict[str, str], keys: Sequence[str], secrets: tuple[str, str],
                  only: DataFrame | None = None) -> DataFrame:
    """Rows of all exports by ``keys``, each whole from the export with the highest number that holds it.

    ``only`` keeps rows that match it in all of its columns, such as the names of some repositories.
    """
    rows = reduce(DataFrame.unionByName, (read_stored(spark, e, types, *secrets) for e in exports))
    if only is not None:
        rows = rows.join(only.distinct(), only.columns, "left_semi")
    return keep_last(rows, keys, ["export"])
