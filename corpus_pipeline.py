"""A training corpus from raw documents, in stages that are each stored before the next one reads them.

Every stage takes the session, the documents that the stage before kept and the
folder of the landed tables, and returns documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devtrail.llm.decontamination import without_benchmark_passages
from devtrail.llm.mixing import mix_sources
from devtrail.llm.near_duplicates import without_near_duplicates
from devtrail.llm.quality import quality_score, train_quality
from devtrail.llm.queries import table
from devtrail.llm.secrets import redact_secrets
from devtrail.llm.storage import stored

LEAST_QUALITY = 0.7


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, fitted on the labelled ones, scores 0.7 or more."""
    model = train_quality(docs, table(spark, sf_dir, "labels"), ("n_chars",))
    return docs.where(quality_score(model, metadata=("n_chars",)) >= LEAST_QUALITY)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares 80 % of its five-word shingles."""
    return without_near_duplicates(docs)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return without_benchmark_passages(docs, table(spark, sf_dir, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return redact_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: documents repeated or left out so that every source has its share of words."""
    return mix_sources(docs)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", no_near_duplicates),
    ("benchmark passages", no_benchmark_passages),
    ("secrets", no_secrets),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
