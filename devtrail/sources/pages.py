"""Landed API pages: JSON documents holding an array of items.

Pages land as JSON Lines, one page per line, with the item array under a key
such as ``value``, ``values`` or ``items``.  Items are read with an explicit
schema and numbered by page and position, so first-wins and last-wins rules
downstream follow the order the service delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_pages(spark: SparkSession, path: str, item_schema: str, items_key: str = "value",
               page_key: str = "page") -> DataFrame:
    """Items of all pages under ``path`` with ``page`` and ``pos`` columns."""
    schema = f"`{page_key}` BIGINT, `{items_key}` ARRAY<STRUCT<{item_schema}>>"
    pages = spark.read.schema(schema).json(path)
    return pages.select(F.col(page_key).alias("page"), F.posexplode(items_key).alias("pos", "item")).select(
        "page", "pos", "item.*")
