"""Version-control jobs: commit table, statistics, sprints, paths, tags and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.privacy import pseudonym, pseudonymize
from ..operators import graph as G
from ..operators import sprints as S
from ..operators import vcs as V
from ..operators.incremental import stale_repositories as stale
from ..operators.keyed import keep_last, merge_with_previous
from ..session import run_folder
from .common import load, secrets

# Web address of repositories in the sample data.
SAMPLE_WEB_BASE = "https://code.example.test/"


def sprint_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    commits, board = load(spark, data_dir, "vcs_commits", "sprint_board")
    c = V.distinct_commits(commits).select("repo_name", "version_id", "project_key", "commit_date")
    return S.assign_sprint(c, board, "commit_date").select("repo_name", "version_id", "sprint_id")


def allowed_sprint_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sprint of each commit, skipping sprints of another team ('Team B' in the name)."""
    commits, board = load(spark, data_dir, "vcs_commits", "sprint_board")
    c = V.distinct_commits(commits).select("repo_name", "version_id", "project_key", "commit_date")
    allowed = ~F.coalesce(F.col("name").contains("Team B"), F.lit(False))
    return S.assign_allowed_sprint(c, board, "commit_date", allowed, ["repo_name", "version_id"]).select(
        "repo_name", "version_id", "sprint_id")


def commit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    commits, changes = load(spark, data_dir, "vcs_commits", "file_changes")
    return V.commit_stats(V.distinct_commits(commits), changes)


def file_change_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    (changes,) = load(spark, data_dir, "file_changes")
    return V.file_change_paths(changes)


def commit_table(commits: DataFrame, changes: DataFrame, board: DataFrame, salt: str, pepper: str) -> DataFrame:
    """Commit table with type, sprint, line statistics, origin branch and pseudonymised developer.

    Each step adds its columns to the commits.  Statistics and branches both
    join by commit, so the commits are shuffled for them once; the sprint comes
    last, as it joins by project and day.
    """
    c = V.distinct_commits(commits).where("repo_name is not null")
    stats = V.commit_stats(c, changes, ["parents", "author_email", "author_name", "commit_date", "author_date", "project_key"])
    table = stats.join(G.origin_branch(c), ["repo_name", "version_id"], "left").where("version_id is not null")
    table = table.withColumn("type", V.commit_type(F.col("parents"))).drop("parents")
    return S.assign_sprint(table, board, "commit_date").select(
        "repo_name", "version_id", "type", "sprint_id",
        "insertions", "deletions", F.col("files").alias("number_of_files"), F.col("lines").alias("number_of_lines"),
        "branch", pseudonym(F.col("author_email"), salt, pepper).alias("developer"),
        pseudonym(F.col("author_name"), salt, pepper).alias("developer_name"),
        "commit_date", "author_date", "size", "project_key", "author_email",
    )


COMMIT_COLUMNS = ["repo_name", "version_id", "type", "sprint_id", "insertions", "deletions", "number_of_files",
                  "number_of_lines", "branch", "developer", "developer_name", "commit_date", "author_date", "size"]


def export_commit_history(commits: DataFrame, changes: DataFrame, board: DataFrame, out_dir: str,
                          salt: str, pepper: str) -> DataFrame:
    """Write the commit table per project, then the newest commit per repository as its cursor."""
    table = commit_table(commits, changes, board, salt, pepper)
    table.select(*COMMIT_COLUMNS, "project_key").write.mode("overwrite").partitionBy("project_key").parquet(f"{out_dir}/vcs_versions")
    written = commits.sparkSession.read.parquet(f"{out_dir}/vcs_versions")
    cursor = keep_last(written.select("repo_name", "version_id", "commit_date"), ["repo_name"], ["commit_date", "version_id"])
    cursor.write.mode("overwrite").parquet(f"{out_dir}/vcs_cursor")
    return written


def commit_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    commits, changes, board = load(spark, data_dir, "vcs_commits", "file_changes", "sprint_board")
    salt, pepper = secrets(spark)
    return export_commit_history(commits, changes, board, run_folder(spark, "commit_history"), salt, pepper).select(*COMMIT_COLUMNS)


def churn_per_sprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and sprint: commits, merges, distinct authors and changed lines."""
    commits, changes, board = load(spark, data_dir, "vcs_commits", "file_changes", "sprint_board")
    salt, pepper = secrets(spark)
    t = commit_table(commits, changes, board, salt, pepper)
    return t.groupBy("project_key", "sprint_id").agg(
        F.count(F.lit(1)).alias("commits"), F.count_if(F.col("type") == "merge").alias("merges"),
        F.count_distinct(F.lower("author_email")).alias("authors"),
        F.sum("insertions").alias("insertions"), F.sum("deletions").alias("deletions"))


def hot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    (changes,) = load(spark, data_dir, "file_changes")
    return V.hot_files(changes, 10)


def commit_log_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest ten commits per repository touching a path under ``src/``."""
    commits, changes = load(spark, data_dir, "vcs_commits", "file_changes")
    return V.commit_log(commits, changes, "src/", 10).select("repo_name", "version_id", "rank", "commit_date")


def commit_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    pushes, commits = load(spark, data_dir, "push_events", "vcs_commits")
    return V.commit_at_time(pushes, V.distinct_commits(commits), "pushed_at").select("repo_name", "probe_time", "version_id")


def repository_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    (pushes,) = load(spark, data_dir, "push_events")
    return V.repository_tags(pushes)


def push_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    (pushes,) = load(spark, data_dir, "push_events")
    return V.push_event_rows(pushes)


def web_links(spark: SparkSession, data_dir: str) -> DataFrame:
    (changes,) = load(spark, data_dir, "file_changes")
    base = F.concat(F.lit(SAMPLE_WEB_BASE), F.col("repo_name"))
    return V.web_links(changes, base)


def commit_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a newer commit batch into stored output by key, the new row winning."""
    (commits,) = load(spark, data_dir, "vcs_commits")
    cols = ["repo_name", "version_id", "commit_date", "message"]
    old = commits.filter(F.col("commit_date") < F.lit("2024-07-01 00:00:00").cast("timestamp")).select(*cols).distinct()
    new = commits.filter(F.col("commit_date") >= F.lit("2024-06-01 00:00:00").cast("timestamp")).select(*cols).distinct()
    return merge_with_previous(new, old, ["repo_name", "version_id"])


def drop_denylisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits without automated messages: drops merges of remote-tracking branches and reverts."""
    (commits,) = load(spark, data_dir, "vcs_commits")
    patterns = [r"Merge remote-tracking branch", r"Revert "]
    return V.drop_denylisted(V.distinct_commits(commits), "message", patterns).select(
        "repo_name", "version_id", "message")


def pseudonymize_people(spark: SparkSession, data_dir: str) -> DataFrame:
    (commits,) = load(spark, data_dir, "vcs_commits")
    salt, pepper = secrets(spark)
    c = V.distinct_commits(commits).select("repo_name", "version_id", "author_name", "author_email")
    return pseudonymize(c, ["author_name", "author_email"], salt, pepper)


def stale_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories needing a run, judged against cursors taken at 2024-10-01."""
    commits, pushes = load(spark, data_dir, "vcs_commits", "push_events")
    cut = F.lit("2024-10-01 00:00:00").cast("timestamp")
    c = V.distinct_commits(commits)
    heads_then = keep_last(c.filter(F.col("commit_date") < cut), ["repo_name"], ["commit_date", "version_id"]).select(
        "repo_name", F.col("version_id").alias("head"), cut.alias("cursor"))
    return stale(c, pushes, heads_then)


def origin_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    (commits,) = load(spark, data_dir, "vcs_commits")
    return G.origin_branch(V.distinct_commits(commits))


def origin_branch_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches of origin from two runs: the second reads the commits since July 2024 and stores only what they add or change."""
    (commits,) = load(spark, data_dir, "vcs_commits")
    commits, folder = V.distinct_commits(commits), run_folder(spark, "oldest_merges")
    new = F.col("commit_date") >= F.lit("2024-07-01 00:00:00").cast("timestamp")
    G.stored_merges(commits.where(~new)).write.parquet(f"{folder}/run=1")
    G.changed_merges(spark.read.parquet(f"{folder}/run=1"), commits.where(new)).write.parquet(f"{folder}/run=2")
    return G.with_branches(keep_last(spark.read.parquet(folder), ["repo_name", "version_id"], ["run"]), commits)


def commit_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    (commits,) = load(spark, data_dir, "vcs_commits")
    return G.commit_depth(V.distinct_commits(commits))


def revision_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits in from...to per repository: to is the newest commit, from the newest before 2024."""
    (commits,) = load(spark, data_dir, "vcs_commits")
    c = V.distinct_commits(commits)
    to = G.latest_commit(c).withColumnRenamed("version_id", "to_id")
    frm = G.latest_commit(c, F.lit("2024-01-01 00:00:00").cast("timestamp")).withColumnRenamed("version_id", "from_id")
    return G.revision_range(c, to.join(frm, "repo_name", "left"))
