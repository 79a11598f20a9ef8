"""Folders that a stream writes, one for each micro-batch (``batch=<id>``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def folders(spark: SparkSession, root: str, column: str, finished: bool = False) -> list[str]:
    """Values of ``column`` in the names of the folders under ``root`` (``column=value``), optionally only of those written to the end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [st.getPath() for st in fs.listStatus(path) if st.getPath().getName().startswith(f"{column}=")]
    return [p.getName().split("=", 1)[1] for p in found if not finished or fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]


def finished_batches(spark: SparkSession, root: str, before: int | None = None) -> list[int]:
    """Ids of the batches under ``root`` that were written to the end, in order, optionally only those before an id."""
    ids = map(int, folders(spark, root, "batch", finished=True))
    return sorted(i for i in ids if before is None or i < before)


def read_batches(spark: SparkSession, root: str, ids: Sequence[int]) -> DataFrame:
    """The rows of these batches, with their id as ``batch``."""
    return spark.read.option("basePath", root).parquet(*[f"{root}/batch={i}" for i in ids])
