"""Streaming jobs over the landed tables, each drained with an available-now trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder, use_utc
from ..streaming.health_stream import stream_host_health as run_health_stream
from ..streaming.issue_stream import stream_issue_versions as run_issue_stream
from ..sources.tables import read_table
from ..streaming.review_stream import stream_review_activity as run_review_stream
from ..streaming.target_stream import stream_target_changes as run_target_stream
from .common import secrets


def stream_issue_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue pages read as a stream and merged into the issue history by issue and version."""
    use_utc(spark)
    out = run_folder(spark, "issue_stream")
    hist = run_issue_stream(spark, data_dir, f"{out}/issue", f"{out}/checkpoint",
                            file_glob="tracker_issues.parquet")
    return hist.select("issue_id", "changelog_id", "status", "updated")


def stream_host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health lines read as a stream, flattened and appended once each."""
    use_utc(spark)
    out = run_folder(spark, "health_stream")
    rows = run_health_stream(spark, data_dir, f"{out}/host_status", f"{out}/quarantine",
                             f"{out}/checkpoint", file_glob="health_lines.parquet")
    return rows.select("line_id", "name", "checked_time", "ok", "value")


def stream_target_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshots read as a stream and replayed into target rows, state held between batches."""
    use_utc(spark)
    out = run_folder(spark, "target_stream")
    types = read_table(spark, data_dir, "metric_types")
    rows = run_target_stream(spark, data_dir, types, f"{out}/quality", f"{out}/checkpoint",
                             file_glob="metric_settings.parquet")
    return rows.select("report_uuid", "version_time", "metric_uuid", "target")


def stream_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes and pushes as streams: automated accounts dropped, authors hashed, late rows dropped."""
    use_utc(spark)
    salt, pepper = secrets(spark)
    out = run_folder(spark, "review_stream")
    return run_review_stream(spark, data_dir, f"{out}/activity", f"{out}/checkpoint", salt, pepper)
