"""Cursor-driven incremental work: what changed since the last run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .keyed import keep_last


def stale_repositories(commits: DataFrame, pushes: DataFrame, cursors: DataFrame) -> DataFrame:
    """Repositories that need a new run, with the first applicable reason.

    ``cursors`` has (repo_name, head, cursor).  A repository is stale when it
    has no cursor (``new``), its current head differs (``moved``) or a push
    landed after the cursor (``activity``).
    """
    heads = keep_last(commits.select("repo_name", "version_id", "commit_date"), ["repo_name"],
                      ["commit_date", "version_id"]).select("repo_name", F.col("version_id").alias("now_head"))
    last_push = pushes.groupBy("repo_name").agg(F.max("pushed_at").alias("last_push"))
    repos = commits.select("repo_name").unionByName(pushes.select("repo_name")).distinct()
    j = repos.join(cursors, "repo_name", "left").join(heads, "repo_name", "left").join(last_push, "repo_name", "left")
    reason = (
        F.when(F.col("cursor").isNull(), "new")
        .when(~F.col("now_head").eqNullSafe(F.col("head")), "moved")
        .when(F.col("last_push") > F.col("cursor"), "activity")
    )
    return j.select("repo_name", reason.isNotNull().alias("stale"), reason.alias("reason"))
