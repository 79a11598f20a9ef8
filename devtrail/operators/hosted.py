"""Hosted repository pages: repository metadata and hosted issues with their notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc_text

GITHUB_REPO = ("repo_name STRING, id BIGINT, description STRING, created_at STRING, private BOOLEAN, fork BOOLEAN, "
               "stargazers_count BIGINT, watchers_count BIGINT")
GITLAB_REPO = ("repo_name STRING, id BIGINT, description STRING, created_at STRING, archived BOOLEAN, avatar_url STRING, "
               "star_count BIGINT")
ISSUE = ("repo_name STRING, number BIGINT, title STRING, body STRING, state STRING, user STRUCT<login: STRING>, "
         "assignee STRUCT<login: STRING>, created_at STRING, updated_at STRING, closed_at STRING, "
         "closed_by STRUCT<login: STRING>, labels ARRAY<STRUCT<name: STRING>>, pull_request STRUCT<url: STRING>")
COMMENT = "repo_name STRING, issue_number BIGINT, id BIGINT, user STRUCT<login: STRING>, body STRING, created_at STRING, updated_at STRING"


def repository_metadata(github: DataFrame, gitlab: DataFrame) -> DataFrame:
    """Description, creation time and stars per repository; private, forked and watchers from GitHub,
    archived and has_avatar from GitLab (NULL where a dialect has no such property)."""
    gh = github.select(
        "repo_name", F.lit("github").alias("dialect"), F.col("id").alias("repo_id"), "description",
        utc_text(F.col("created_at")).alias("create_time"), F.col("stargazers_count").alias("star_count"),
        F.col("private"), F.col("fork").alias("forked"), F.col("watchers_count").alias("watch_count"),
        F.lit(None).cast("boolean").alias("archived"), F.lit(None).cast("boolean").alias("has_avatar"))
    gl = gitlab.select(
        "repo_name", F.lit("gitlab").alias("dialect"), F.col("id").alias("repo_id"), "description",
        utc_text(F.col("created_at")).alias("create_time"), "star_count",
        F.lit(None).cast("boolean").alias("private"), F.lit(None).cast("boolean").alias("forked"),
        F.lit(None).cast("bigint").alias("watch_count"), "archived", F.col("avatar_url").isNotNull().alias("has_avatar"))
    return gh.unionByName(gl)


def hosted_issues(issues: DataFrame, comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hosted issues with label count, closer and the pull request number taken from its URL; and their notes.

    Notes are kept whoever wrote them: automated accounts are not filtered here.
    """
    pr = F.regexp_extract(F.col("pull_request.url"), r"/pulls/([0-9]+)$", 1)
    out = issues.select(
        "repo_name", F.col("number").alias("id"), "title", F.col("body").alias("description"), F.col("state").alias("status"),
        F.col("user.login").alias("author"), F.col("assignee.login").alias("assignee"),
        utc_text(F.col("created_at")).alias("created_at"), utc_text(F.col("updated_at")).alias("updated_at"),
        F.when(pr != "", pr.cast("bigint")).alias("pull_request_id"),
        F.coalesce(F.size("labels"), F.lit(0)).cast("int").alias("labels"),
        utc_text(F.col("closed_at")).alias("closed_at"), F.col("closed_by.login").alias("closed_by"))
    notes = comments.select(
        "repo_name", F.col("id").alias("note_id"), F.col("user.login").alias("author"), F.col("body").alias("comment"),
        utc_text(F.col("created_at")).alias("created_at"), utc_text(F.col("updated_at")).alias("updated_at"),
        F.col("issue_number").alias("issue_id"))
    return out, notes
