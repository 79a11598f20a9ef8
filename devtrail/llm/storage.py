"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import run_folder


#: Texts can be long, so Python tasks get fewer of them at once than Spark's default of 10,000 rows.
BATCH_TEXTS = 500


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs`` as they are, after telling the session to hand rows to Python in small batches from now on."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_TEXTS))
    return docs


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, which cuts its lineage.

    Lost executors then cost a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
