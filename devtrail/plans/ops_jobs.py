"""Operations jobs: host health, project registry, export checks and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import health as H
from ..operators.issues import current_issues
from ..operators.keyed import insert_if_absent
from ..session import run_folder
from ..sources import export as X
from .common import load


def import_health(lines: DataFrame, warehouse: str, quarantine: str) -> DataFrame:
    """Flatten health lines and append them to a warehouse table; bad lines go to quarantine."""
    parsed = H.parse_health_lines(lines).cache()
    H.quarantined(parsed).write.mode("append").parquet(quarantine)
    rows = H.health_rows(parsed)
    rows.write.mode("append").parquet(warehouse)
    parsed.unpersist()
    return rows


def host_health_import(spark: SparkSession, data_dir: str) -> DataFrame:
    (lines,) = load(spark, data_dir, "health_lines")
    out = run_folder(spark, "host_health")
    import_health(lines, f"{out}/host_status", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/host_status")


def host_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    (lines,) = load(spark, data_dir, "health_lines")
    return H.hourly(H.health_rows(H.parse_health_lines(lines)))


def project_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry of board projects plus unseen project keys of the other tables."""
    board, issues, commits, settings, health = load(
        spark, data_dir, "sprint_board", "tracker_issues", "vcs_commits", "metric_settings", "health_lines")
    registry = board.select("project_key", F.lit("board").alias("source")).distinct()
    ranked = (
        issues.select("project_key", F.lit(1).alias("r"), F.lit("tracker_issues").alias("source"))
        .unionByName(commits.select("project_key", F.lit(2).alias("r"), F.lit("vcs_commits").alias("source")))
        .unionByName(settings.select("project_key", F.lit(3).alias("r"), F.lit("metric_settings").alias("source")))
        .unionByName(health.select("project_key", F.lit(4).alias("r"), F.lit("health_lines").alias("source")))
    ).filter(F.col("project_key").isNotNull()).groupBy("project_key").agg(F.min(F.struct("r", "source")).alias("m"))
    candidates = ranked.select("project_key", F.col("m.source").alias("source"))
    return insert_if_absent(registry, candidates, ["project_key"])


def issue_rules() -> list:
    """Rules of the issue export: (column, rule, expression true when the row passes)."""
    return [
        ("issue_key", "pattern", F.col("issue_key").rlike(r"^[A-Z][A-Z0-9]*-[0-9]+$")),
        ("created", "pattern", F.col("created").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}")),
        ("updated", "pattern", F.col("updated").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}")),
        ("story_points", "decimal", F.col("story_points").isNull() | F.col("story_points").rlike(r"^-?[0-9]+(\.[0-9]+)?$")),
        ("summary", "required", F.col("summary").isNotNull()),
        ("summary", "max_length", F.col("summary").isNull() | (F.length("summary") <= 250)),
        ("status_category", "enum", F.col("status_category").isin("new", "indeterminate", "done")),
    ]


def validate_issue_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the issue export rules by column and rule; bad rows go to a quarantine table."""
    (issues,) = load(spark, data_dir, "tracker_issues")
    current = current_issues(issues)
    violations, bad = X.validate(current, issue_rules(), ["issue_id"])
    bad.write.mode("overwrite").parquet(f"{run_folder(spark, 'issue_validation')}/quarantine")
    return violations


def sprint_export_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sprint table in the all-text export encoding, written per project and read back."""
    (board,) = load(spark, data_dir, "sprint_board")
    table = board.select(
        F.col("sprint_id").alias("id"), "project_key", "name", "start_date", "end_date", "complete_date", "board_id")
    encoded = X.encode_text(table)
    out = f"{run_folder(spark, 'sprint_export')}/sprint"
    X.write_export(encoded, out, "project_key")
    return X.read_export(spark, out, encoded.columns)
