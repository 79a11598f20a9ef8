"""Landed tables and their explicit schemas.

Every reader states the schema it expects instead of inferring it, so a
changed export fails loudly and Parquet scans prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY_ITEM = "STRUCT<field: STRING, from_id: STRING, from_text: STRING, to_id: STRING, to_text: STRING>"
HISTORY = f"STRUCT<history_id: BIGINT, created: STRING, author: STRING, items: ARRAY<{HISTORY_ITEM}>>"

SCHEMAS: dict[str, str] = {
    "tracker_issues": (
        "issue_id BIGINT, project_key STRING, issue_key STRING, fetched_at TIMESTAMP, page_no INT, item_no INT, "
        "issuetype STRING, issuetype_name STRING, status STRING, status_name STRING, status_category STRING, "
        "priority STRING, resolution STRING, summary STRING, description STRING, reporter STRING, "
        "assignee STRING, creator STRING, created STRING, updated STRING, story_points STRING, "
        "labels ARRAY<STRING>, sprints ARRAY<STRING>, "
        "fix_versions ARRAY<STRUCT<id: STRING, name: STRING, released: BOOLEAN>>, "
        "components ARRAY<STRUCT<id: STRING, name: STRING>>, "
        "links ARRAY<STRUCT<link_type: STRING, inward: STRING, outward: STRING, direction: STRING, other_key: STRING>>, "
        f"parent_key STRING, attachments INT, flagged ARRAY<STRING>, histories ARRAY<{HISTORY}>"
    ),
    "sprint_board": (
        "sprint_id BIGINT, project_key STRING, board_id BIGINT, name STRING, state STRING, "
        "start_date TIMESTAMP, end_date TIMESTAMP, complete_date TIMESTAMP, goal STRING"
    ),
    "vcs_commits": (
        "version_id STRING, repo_name STRING, project_key STRING, parents ARRAY<STRING>, author_name STRING, "
        "author_email STRING, message STRING, commit_date TIMESTAMP, author_date TIMESTAMP, size BIGINT"
    ),
    "file_changes": (
        "repo_name STRING, version_id STRING, parent_id STRING, old_path STRING, new_path STRING, "
        "numstat_path STRING, change_type STRING, insertions BIGINT, deletions BIGINT, blob_size BIGINT"
    ),
    "review_requests": (
        "request_id BIGINT, dialect STRING, repo_name STRING, number BIGINT, title STRING, description STRING, "
        "state STRING, merged BOOLEAN, source_branch STRING, target_branch STRING, author_login STRING, "
        "author_type STRING, assignee_login STRING, created_at STRING, updated_at STRING, closed_at STRING, "
        "upvotes INT, downvotes INT, reviews ARRAY<STRUCT<reviewer: STRING, reviewer_type: STRING, state: STRING, "
        "vote: INT, submitted_at: STRING>>, fetched_at TIMESTAMP"
    ),
    "review_notes": (
        "note_id BIGINT, request_id BIGINT, dialect STRING, thread_id BIGINT, parent_id BIGINT, "
        "author_login STRING, author_display STRING, author_type STRING, body STRING, created_at TIMESTAMP, "
        "updated_at TIMESTAMP, file_path STRING, line INT, diff_hunk STRING, thread_deleted BOOLEAN, "
        "comment_deleted BOOLEAN, landed_at TIMESTAMP"
    ),
    "push_events": (
        "event_id BIGINT, repo_name STRING, dialect STRING, pushed_at TIMESTAMP, landed_at TIMESTAMP, "
        "pusher_name STRING, pusher_login STRING, ref_name STRING, old_sha STRING, new_sha STRING, "
        "commit_count INT"
    ),
    "metric_types": (
        "metric_type STRING, name STRING, default_scale STRING, direction STRING, target STRING, "
        "near_target STRING, scales ARRAY<STRING>"
    ),
    "metric_settings": (
        "setting_id BIGINT, project_key STRING, report_uuid STRING, report_title STRING, snapshot_at TIMESTAMP, "
        "subject_name STRING, metric_uuid STRING, metric_type STRING, metric_name STRING, scale STRING, "
        "direction STRING, target STRING, near_target STRING, debt_target STRING, comment STRING, "
        "source_count INT"
    ),
    "metric_changelog": "change_id BIGINT, metric_uuid STRING, changed_at STRING, email STRING, delta STRING",
    "quality_measurements": (
        "measurement_id BIGINT, project_key STRING, metric_uuid STRING, start TIMESTAMP, `end` TIMESTAMP, "
        "scale STRING, count_value STRING, count_status STRING, percentage_value STRING, "
        "percentage_status STRING"
    ),
    "health_lines": "line_id BIGINT, project_key STRING, received_at TIMESTAMP, payload STRING",
    "landed_texts": (
        "text_id BIGINT, kind STRING, project_key STRING, source STRING, url STRING, query_id BIGINT, "
        "issue_id BIGINT, number BIGINT, fetched_at TIMESTAMP, body STRING"
    ),
    "config_entries": (
        "name STRING, project_key STRING, "
        "project STRUCT<tracker_name: STRING, main_project: STRING, quality_name: STRING, group_name: STRING>, "
        "secrets STRUCT<salt: STRING, pepper: STRING, "
        "username_rules: ARRAY<STRUCT<prefix: STRING, pattern: STRING, replacement: STRING, mutate: STRING>>>, "
        "source STRUCT<source_type: STRING, name: STRING, url: STRING>, "
        "host STRUCT<new_host: STRING, protocol: STRING, strip: STRING, group_name: STRING>, "
        "field STRUCT<primary_name: STRING, field: STRING, property: STRING, casts: ARRAY<STRING>>, "
        "metric STRUCT<value_type: STRING, direction: INT, qualitative: BOOLEAN, hidden: BOOLEAN>, "
        "gate STRUCT<is_default: BOOLEAN, conditions: ARRAY<STRUCT<metric: STRING, error: STRING>>>, "
        "component STRUCT<gate: STRING>, "
        "account STRUCT<login: STRING, display_name: STRING, mail: STRING>"
    ),
    "ci_jobs": (
        "job_id BIGINT, server STRING, project_key STRING, parent_name STRING, name STRING, "
        "builds ARRAY<STRUCT<number: BIGINT, branch: STRING, result: STRING, building: BOOLEAN, "
        "started_ms: BIGINT, duration_ms: BIGINT>>"
    ),
    "analysis_measures": (
        "measure_id BIGINT, component STRING, metric STRING, measured_at TIMESTAMP, value STRING"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, name: str, source: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One landed table as a stream of the files in ``source``.

    ``file_glob`` picks files by name, or folders that hold the files of a table.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Without the braces, a name that has no wildcard could only be a folder.
    return reader.parquet(f"{source.rstrip('/')}/{{{file_glob}}}" if file_glob else source)


def settings(entries: DataFrame, kind: str) -> DataFrame:
    """Settings of one kind: ``key`` (the name behind ``kind/``), project_key and the kind's own columns."""
    named = entries.where(F.col("name").startswith(f"{kind}/"))
    return named.select(F.expr(f"substring(name, {len(kind) + 2})").alias("key"), "project_key", f"{kind}.*")
