"""Jobs over landed texts, settings, build jobs and code analysis.

Jobs that report more than one table write the others to a fresh folder under
the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.privacy import pseudonym
from ..operators import ci, components, declared_fields, delivery, health, identities, meetings, sources
from ..operators.issues import current_issues
from ..operators.vcs import commit_type, distinct_commits
from ..session import run_folder
from ..sources import archives, landed_pages
from ..sources.export import encode_text, write_export
from ..sources.export_versions import StoredExport, merge_exports
from ..sources.tables import settings
from .common import load, secrets


def archived_history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """One commit table with line statistics for all archived repositories."""
    return archives.archived_commits(*load(spark, data_dir, "landed_texts")).select(
        "repo_name", "version_id", "type", "author", "message", "commit_date", "files", "insertions", "deletions"
    )


def ci_recovery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long branches of build jobs stayed broken, and which builds broke and fixed them."""
    return ci.broken_stretches(*load(spark, data_dir, "ci_jobs"))


def component_quality_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of analysed components against their targets; also writes the targets themselves."""
    measures, entries = load(spark, data_dir, "analysis_measures", "config_entries")
    components.targets_by_component(entries).write.parquet(f"{run_folder(spark, 'component-quality')}/targets")
    return components.classify_components(measures, entries)


def declared_field_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the declared fields of all issue documents; also writes the ready statuses by id, and fields with unknown casts."""
    texts, entries = load(spark, data_dir, "landed_texts", "config_entries")
    folder = run_folder(spark, "declared-fields")
    declared_fields.ready_statuses(texts, entries).write.parquet(f"{folder}/ready_status")
    declared_fields.unknown_casts(entries).write.parquet(f"{folder}/unknown_casts")
    return declared_fields.declared_fields(texts, entries)


def issue_delivery_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and merge requests that name each issue."""
    issues, commits, requests = load(spark, data_dir, "tracker_issues", "vcs_commits", "review_requests")
    return delivery.delivery_trace(current_issues(issues), commits, requests)


def landed_page_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of all paged services; also writes broken pages, missing pages and incomplete queries."""
    pages = landed_pages.parsed_pages(*load(spark, data_dir, "landed_texts"))
    current, folder = landed_pages.current_pages(pages), run_folder(spark, "landed-pages")
    landed_pages.broken_pages(pages).write.parquet(f"{folder}/broken_pages")
    landed_pages.missing_pages(current).write.parquet(f"{folder}/missing_pages")
    landed_pages.short_queries(current).write.parquet(f"{folder}/short_queries")
    return landed_pages.page_items(current)


def project_identity_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """People of each project and what they did, under the project's own pseudonyms."""
    return identities.project_people(*load(spark, data_dir, "config_entries", "vcs_commits", "review_requests", "review_notes", "push_events"))


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources of each project under one address for all spellings."""
    return sources.source_inventory(*load(spark, data_dir, "config_entries"))


def sprint_scope_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each sprint began with, gained, lost and finished."""
    issues, board = load(spark, data_dir, "tracker_issues", "sprint_board")
    return delivery.sprint_scope(current_issues(issues), board)


def person_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the pseudonymised exports of all projects hold about every person of the directory."""
    entries, commits, *acts = load(spark, data_dir, "config_entries", "vcs_commits", "review_requests", "review_notes", "push_events")
    folder, stored = run_folder(spark, "project-exports"), []
    for name, rows in ("commits", identities.hashed_authors(commits, entries)), ("people", identities.project_people(entries, commits, *acts)):
        rows.write.partitionBy("project_key").parquet(f"{folder}/{name}")
        # With its schema named, a folder's project key stays text.
        stored.append(spark.read.schema(rows.schema).parquet(f"{folder}/{name}"))
    return identities.find_people(entries, *stored)


def archived_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits from three generations of stored exports, for the repositories still pushed to."""
    commits, pushes = load(spark, data_dir, "vcs_commits", "push_events")
    salt, pepper = secrets(spark)
    rows = distinct_commits(commits).select("repo_name", "version_id", "commit_date", F.col("author_name").alias("developer"), "size", commit_type(F.col("parents")).alias("type"))
    hashed, folder = rows.withColumn("developer", pseudonym(F.col("developer"), salt, pepper)), run_folder(spark, "commit-exports")
    first = ["repo_name", "version_id", "commit_date", "developer"]
    write_export(encode_text(rows.where("commit_date < timestamp'2024-01-01'").select(first)), f"{folder}/1")
    write_export(encode_text(hashed.where("commit_date >= timestamp'2023-07-01' and commit_date < timestamp'2024-07-01'").select(*first, "size")), f"{folder}/2")
    hashed.where("commit_date >= timestamp'2024-04-01'").write.parquet(f"{folder}/3")
    exports = [StoredExport(1, f"{folder}/1", first, clear=["developer"]), StoredExport(2, f"{folder}/2", [*first, "size"]), StoredExport(3, f"{folder}/3", rows.columns, text=False)]
    types = {"repo_name": "string", "version_id": "string", "type": "string", "size": "bigint", "developer": "string", "commit_date": "timestamp"}
    merged = merge_exports(spark, exports, types, ["repo_name", "version_id"], (salt, pepper), pushes.select("repo_name"))
    return merged.select("repo_name", "version_id", "export", "type", "size", "developer", F.date_trunc("second", "commit_date").alias("commit_date"))


def meeting_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits of each project against its reserved meeting hours, by calendar day in Berlin."""
    texts, commits = load(spark, data_dir, "landed_texts", "vcs_commits")
    return meetings.meeting_load(texts, distinct_commits(commits), "Europe/Berlin")


def host_outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outage of a host check, from spooled dumps; also writes the lines left out."""
    lines, entries = load(spark, data_dir, "health_lines", "config_entries")
    folder = run_folder(spark, "host-outages")
    health.spool_health_lines(lines, f"{folder}/spool")
    parsed = health.parse_health_lines(health.read_status_lines(spark, f"{folder}/spool"))
    known = settings(entries, "project").select(F.col("key").alias("project_key"))
    unknown = parsed.join(known, "project_key", "left_anti").where("checks is not null").drop("checks")
    health.quarantined(parsed).unionByName(unknown).write.parquet(f"{folder}/quarantine")
    return health.outages(health.health_rows(parsed.join(known, "project_key", "left_semi")))
