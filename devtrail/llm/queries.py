"""Jobs over a folder of landed tables: every operator applied to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import benchmark_passages
from .alignment import aligned_tokens, pair_counts, with_pair_counts
from .infilling import fill_in_middle, restored_text
from .language import predicted_language, train_languages
from .language_model import text_scores, train_language_model
from .mixing import mixed_copies
from .near_duplicates import near_duplicates
from .quality import quality_score, train_quality
from .secrets import KINDS, listed, scan_secrets
from .storage import stored
from .token_counts import token_counts


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """The part of a document, by a checksum of its id; 0 without one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by the weights 5, 2, 1 takes from every document."""
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed_copies(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=2)


def secret_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document by kind, with a digest of the spans in known formats."""
    known = F.filter("secrets", lambda s: s["kind"] != "guess")
    counts = [F.expr(f"size(filter(secrets, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS]
    return scan_secrets(table(spark, data_dir, "documents")).select(
        "doc_id", *counts[:3], F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), counts[3]
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents of three of four parts."""
    docs, held_out = table(spark, data_dir, "documents"), fold(4) == 2
    model = train_quality(docs.where(~held_out), table(spark, data_dir, "labels"), ("n_chars",))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, metadata=("n_chars",)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents of three of four parts."""
    docs, held_out = table(spark, data_dir, "documents"), fold(4) == 2
    trees = train_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(trees).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of four of five parts."""
    docs, held_out = table(spark, data_dir, "documents"), fold(5) == 1
    model = train_language_model(docs.where(~held_out))
    return text_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where two tokenizers cut every document alike, and how usual the pairs of tokens are that end there."""
    found = aligned_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = stored(found.select("*", digest).drop("groups"), "alignments")
    return with_pair_counts(found, pair_counts(found)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096."""
    counts = token_counts(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.select("*", (F.col("n_tokens") > 4096).alias("over_limit"))


def infilling_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut for infilling, with digests of the training text and of the text read back from it."""
    restored = F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return fill_in_middle(table(spark, data_dir, "documents")).select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), restored)
