"""Shared pieces of the jobs: secrets and table loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import use_utc
from ..sources.tables import read_table

# Secrets of the bundled sample data; real deployments set both settings.
SAMPLE_SALT = "s4lt"
SAMPLE_PEPPER = "p3pp3r"


def secrets(spark: SparkSession) -> tuple[str, str]:
    """Salt and pepper for pseudonyms, from ``devtrail.salt`` / ``devtrail.pepper``."""
    return (
        spark.conf.get("devtrail.salt", SAMPLE_SALT),
        spark.conf.get("devtrail.pepper", SAMPLE_PEPPER),
    )


def load(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]
