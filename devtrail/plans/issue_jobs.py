"""Issue history jobs over landed tracker pages.

Each ``job(spark, data_dir)`` reads the landed tables under ``data_dir`` and
returns its result; jobs whose product is a stored table also write it (see
``export_issue_history``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import issues as I
from ..operators import custom_fields as C
from ..operators.keyed import merge_with_previous
from ..session import run_folder, use_utc
from ..sources.tables import read_table


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return I.current_issues(read_table(spark, data_dir, "tracker_issues"))


def issue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past version of every issue (no side effects)."""
    return I.history_table(I.issue_versions(_current(spark, data_dir)))


def export_issue_history(issues: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild the issue history, write it per project, then the cursors.

    The table is written partitioned by ``project_key``; the new cursor per
    project (the greatest change time kept) is written only after the data,
    so a failed run never advances a cursor past unwritten versions.
    """
    versions = I.issue_versions(I.current_issues(issues))
    history = I.history_table(versions)
    table_dir = f"{out_dir}/issue"
    history.write.mode("overwrite").partitionBy("project_key").parquet(table_dir)
    written = issues.sparkSession.read.schema(history.schema).parquet(table_dir)
    cursors = versions.groupBy("project_key").agg(F.max("changed_at").alias("cursor"))
    cursors.write.mode("overwrite").parquet(f"{out_dir}/issue_cursor")
    return written.select(*history.columns)


def issue_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue history table, written per project with its cursors."""
    use_utc(spark)
    return export_issue_history(read_table(spark, data_dir, "tracker_issues"), run_folder(spark, "issue_history"))


def incremental_issue_history(stored: DataFrame, issues: DataFrame, cursors: DataFrame, out_dir: str) -> DataFrame:
    """Add versions changed after per-project cursors to a stored history.

    The run rebuilds the issues it is given, keeps versions k > 0 changed
    strictly after the project's cursor (and version 0 when the issue was
    created after it), and merges them into ``stored`` by (issue_id,
    changelog_id), the new row winning.  The merged table goes to a new
    folder, never the one being read, and the advanced cursors after it.
    """
    versions = I.issue_versions(I.current_issues(issues))
    emitted = I.versions_since(versions, cursors)
    new_rows = I.history_table(emitted)
    merged = merge_with_previous(new_rows, stored.select(*new_rows.columns), ["issue_id", "changelog_id"])
    merged.write.mode("overwrite").partitionBy("project_key").parquet(f"{out_dir}/issue")
    advanced = (
        emitted.groupBy("project_key").agg(F.max("changed_at").alias("kept"))
        .join(cursors, "project_key", "full")
        .select("project_key", F.greatest("cursor", "kept").alias("cursor"))
    )
    advanced.write.mode("overwrite").parquet(f"{out_dir}/issue_cursor")
    return issues.sparkSession.read.schema(merged.schema).parquet(f"{out_dir}/issue").select(*new_rows.columns)


def issue_history_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history of an earlier run plus a run after a mid-2024 cursor."""
    use_utc(spark)
    issues = read_table(spark, data_dir, "tracker_issues")
    out = run_folder(spark, "issue_history_incremental")
    earlier = issues.filter(F.col("fetched_at") < F.lit("2025-01-02 00:00:00").cast("timestamp"))
    cutoff = F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    stored = I.history_table(I.issue_versions(I.current_issues(earlier))).filter(F.col("updated") < cutoff)
    stored.write.mode("overwrite").parquet(f"{out}/stored")
    stored = spark.read.parquet(f"{out}/stored")
    projects = issues.select("project_key").distinct()
    cursors = projects.select("project_key", cutoff.alias("cursor"))
    merged = incremental_issue_history(stored, issues, cursors, out)
    return merged.select("issue_id", "changelog_id", "status", "assignee", "story_points", "sprint_id", "updated")


def issue_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.issue_dimensions(_current(spark, data_dir))


def sprint_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return I.sprint_dimension(read_table(spark, data_dir, "tracker_issues"), read_table(spark, data_dir, "sprint_board"))


def release_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.release_dimension(_current(spark, data_dir))


def issue_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return I.issue_developers(read_table(spark, data_dir, "tracker_issues"))


def changelog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.changelog_items(_current(spark, data_dir))


COLLAPSED_FIELDS = [("status", "status"), ("priority", "priority"), ("assignee", "assignee"),
                    ("points", "Story Points"), ("sprint", "Sprint")]


def collapsed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One diff per issue and change second with touched flags and old values."""
    fields = [I.TrackedField(name, item, F.lit(None).cast("string")) for name, item in COLLAPSED_FIELDS]
    tracked = I.issue_events(_current(spark, data_dir), fields).filter((F.col("kind") == "item") & F.col("field").isin(I.CHANGELOG_FIELDS))
    diffs = I.collapse_changes(tracked, fields)
    cols = ["issue_id", "changed_at", "author"]
    for name, _ in COLLAPSED_FIELDS:
        cols += [F.col(f"d_{name}").isNotNull().alias(f"{name}_touched"), F.col(f"d_{name}.v").alias(f"{name}_old")]
    return diffs.select(*cols)


def attachment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.issue_versions(_current(spark, data_dir)).select("issue_id", "changelog_id", "attachments")


def version_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.issue_versions(_current(spark, data_dir)).select("issue_id", "changelog_id", "changed_at", "author", "rank_change")


def component_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.component_intervals(_current(spark, data_dir))


def link_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.link_intervals(_current(spark, data_dir))


def issue_subtasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.issue_subtasks(_current(spark, data_dir))


def issue_flags_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.issue_flags_and_labels(_current(spark, data_dir))


def issue_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and month of first done status: issues and lower-median hours."""
    return I.issue_lead_times(_current(spark, data_dir))


def sprint_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project, sprint and status at the issues' last change: counts, points, contributors.

    Versions are already partitioned by issue, so one aggregation per issue
    takes its last version and its set of authors without a shuffle.  The
    per-issue author sets are exploded and counted distinct per group in the
    same aggregation that counts issues and sums points (the first exploded
    row of an issue carries its count and points).
    """
    use_utc(spark)
    versions = I.issue_versions(_current(spark, data_dir))
    per_issue = versions.groupBy("issue_id").agg(
        F.max_by(F.struct("project_key", "sprint_id", "status", "story_points"), "changelog_id").alias("last"),
        F.collect_set("updated_by").alias("people"),
    )
    rows = per_issue.select("last.*", F.posexplode_outer("people").alias("pos", "person"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    counts = rows.groupBy("project_key", "sprint_id", "status").agg(
        F.count_if(first).alias("issues"),
        F.sum(F.when(first, F.col("story_points"))).alias("story_points"),
        F.count_distinct("person").alias("contributors"),
    )
    board = read_table(spark, data_dir, "sprint_board").select("sprint_id", F.col("name").alias("sprint_name"))
    return counts.join(board, "sprint_id", "left").select(
        "project_key", "sprint_id", "sprint_name", "status", "issues", "story_points", "contributors")


def sample_custom_fields() -> list:
    """Fields a tracker team typically declares beyond the built-in ones."""
    return [
        C.CustomField("label_count", "labels", [C.list_count], changelog="labels", old_casts=[C.word_count]),
        C.CustomField("flagged", "flagged", [C.any_nonempty], changelog="Flagged", old_casts=[C.flag]),
        C.CustomField("description_length", "description", [C.text_length], changelog="description"),
        C.CustomField("resolution", "resolution"),
        C.CustomField("points_whole", "story_points", [C.as_int]),
    ]


def issue_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue versions with user-declared fields: rewound label count, flag and description length."""
    versions = C.custom_field_history(_current(spark, data_dir), sample_custom_fields())
    return versions.select("issue_id", "changelog_id", "label_count", "flagged", "description_length", "resolution",
                           "points_whole")


def issue_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A child table from a user extractor: each current issue's distinct labels, first position wins."""
    def labels(issues: DataFrame) -> DataFrame:
        return issues.select("issue_id", F.posexplode("labels").alias("position", "label")).filter(F.col("label").isNotNull())

    return C.with_child_table(_current(spark, data_dir), labels, ["issue_id", "label"], ["position"]).select(
        "issue_id", "label", F.col("position").cast("int").alias("position"))


def external_project_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issue and referring field, the other project it points to (NULL for its own project or unknown issues)."""
    return I.external_projects(_current(spark, data_dir))
