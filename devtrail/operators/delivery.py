"""How issues are delivered: the commits and requests that name them, and the sprints they were in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .issues import issue_versions
from .reviews import latest_requests

#: An issue key that no letter or digit touches.
ISSUE_KEY = r"(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9]*-[0-9]+(?![A-Za-z0-9])"
DONE = ("5", "6")


def named_issues(*texts: str) -> Column:
    """Distinct keys that the texts name; null texts name none."""
    return F.array_distinct(F.regexp_extract_all(F.concat_ws("\n", *texts), F.lit(ISSUE_KEY), F.lit(0)))


def delivery_trace(current: DataFrame, commits: DataFrame, requests: DataFrame) -> DataFrame:
    """For every issue its commits, their repositories, developers and times, and its requests.

    Texts are joined on the keys taken out of them, so every text meets only the issues it names.
    """
    made = (
        commits.select(F.explode(named_issues("message")).alias("issue_key"), "repo_name", "version_id", F.lower("author_email").alias("email"), "commit_date")
        .groupBy("issue_key").agg(
            F.count_distinct(F.struct("repo_name", "version_id")).alias("commits"), F.count_distinct("repo_name").alias("repositories"),
            F.count_distinct("email").alias("developers"), F.min("commit_date").alias("first_commit"), F.max("commit_date").alias("last_commit"),
        )
    )
    merged = F.when(F.col("dialect") == "github", F.col("merged")).when(F.col("dialect") == "gitlab", F.col("state") == "merged").when(F.col("dialect") == "tfs", F.col("state") == "completed")
    asked = (
        latest_requests(requests).select(F.explode(named_issues("title", "source_branch")).alias("issue_key"), merged.alias("merged"))
        .groupBy("issue_key").agg(F.count(F.lit(1)).alias("requests"), F.count_if("merged").alias("merged"))
    )
    traced = current.select("issue_id", "issue_key").join(made, "issue_key", "left").join(asked, "issue_key", "left")
    return traced.fillna(0, ["commits", "repositories", "developers", "requests", "merged"]).select(
        "issue_id", "issue_key", "commits", "repositories", "developers", "first_commit", "last_commit", "requests", "merged"
    )


def sprint_scope(current: DataFrame, board: DataFrame) -> DataFrame:
    """Issues and points of every dated sprint at its start and end, and what came and went between.

    An issue's state at a time is its last version from before or at it.
    Versions meet sprints on the sprint that they are in.
    """
    later = Window.partitionBy("issue_id").orderBy("changelog_id").rowsBetween(1, Window.unboundedFollowing)
    versions = issue_versions(current).withColumn("until", F.min("changed_at").over(later)).where("sprint_id is not null")
    versions = versions.select("issue_id", F.col("sprint_id").cast("bigint").alias("sprint_id"), F.col("status").cast("string").alias("status"), F.coalesce("story_points", F.lit(0.0)).alias("points"), "changed_at", "until")
    sprints = board.where("start_date is not null and end_date is not null").select("sprint_id", "project_key", "start_date", "end_date").distinct()

    def holds(time: str) -> Column:
        return (F.col("changed_at") <= F.col(time)) & (F.col("until").isNull() | (F.col("until") > F.col(time)))

    done = holds("end_date") & F.col("status").isin(*DONE)
    issues = (
        versions.join(sprints.drop("project_key"), "sprint_id").where(holds("start_date") | holds("end_date"))
        .groupBy("sprint_id", "issue_id").agg(
            F.coalesce(F.bool_or(holds("start_date")), F.lit(False)).alias("began"), F.coalesce(F.bool_or(holds("end_date")), F.lit(False)).alias("ended"), F.coalesce(F.bool_or(done), F.lit(False)).alias("done"),
            F.sum(F.when(holds("start_date"), F.col("points"))).alias("began_points"), F.sum(F.when(done, F.col("points"))).alias("done_points"),
        )
    )
    scope = issues.groupBy("sprint_id").agg(
        F.count_if("began").alias("committed"), F.count_if(F.expr("ended and not began")).alias("added"), F.count_if(F.expr("began and not ended")).alias("removed"),
        F.count_if("done").alias("done"), F.sum("began_points").alias("committed_points"), F.sum("done_points").alias("done_points"),
    )
    numbers = ["committed", "added", "removed", "done", "committed_points", "done_points"]
    return sprints.join(scope, "sprint_id", "left").fillna(0, numbers).select("sprint_id", "project_key", *numbers)
