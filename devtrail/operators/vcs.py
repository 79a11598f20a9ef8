"""Version-control operators over commit logs and file changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ZERO_SHA = "0" * 40


def distinct_commits(commits: DataFrame) -> DataFrame:
    """One row per (repo_name, version_id); rows sharing the key are copies landed twice."""
    return commits.dropDuplicates(["repo_name", "version_id"])


def first_parent(parents: Column) -> Column:
    return F.try_element_at(parents, F.lit(1))


def commit_type(parents: Column) -> Column:
    return F.when(F.size(parents) > 1, "merge").otherwise("commit")


def commit_stats(commits: DataFrame, changes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Insertions, deletions, files and lines per commit against its first parent.

    Change rows are aggregated per (repo, version, parent) before the join,
    so the join meets one small row per commit and parent; a merge's rows
    against other parents are dropped as they differ from the first parent.
    ``keep`` names further columns of ``commits`` to return, which saves
    callers from joining the statistics back to them.
    """
    per_parent = changes.groupBy("repo_name", "version_id", "parent_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.coalesce("insertions", F.lit(0))).alias("insertions"),
        F.sum(F.coalesce("deletions", F.lit(0))).alias("deletions"),
    )
    c = commits.select("repo_name", "version_id", first_parent(F.col("parents")).alias("__fp"), "size", *keep)
    # The parent is compared beside the keys: as a key it would have all commits shuffled by it, and callers again by commit.
    first = F.coalesce(c["__fp"] == per_parent["parent_id"], c["__fp"].isNull() & per_parent["parent_id"].isNull())
    cond = (c["repo_name"] == per_parent["repo_name"]) & (c["version_id"] == per_parent["version_id"]) & first
    j = c.join(per_parent, cond, "left")
    ins = F.coalesce(per_parent["insertions"], F.lit(0)).cast("bigint")
    dels = F.coalesce(per_parent["deletions"], F.lit(0)).cast("bigint")
    return j.select(
        c["repo_name"], c["version_id"], ins.alias("insertions"), dels.alias("deletions"),
        F.coalesce(per_parent["files"], F.lit(0)).cast("bigint").alias("files"),
        (ins + dels).alias("lines"), c["size"], *(c[k] for k in keep),
    )


def file_change_paths(changes: DataFrame) -> DataFrame:
    """One row per commit, parent and file with line counts and blob size.

    The file is the new path (the old one for a deletion); rows without a
    line-count path are dropped; binary counts and missing sizes become 0.
    Rows are kept as they are, including a path listed once per merge parent.
    """
    return changes.filter(F.col("numstat_path").isNotNull()).select(
        "repo_name", "version_id", "parent_id",
        F.when(F.col("change_type") == "D", F.coalesce("old_path", "new_path")).otherwise(F.col("new_path")).alias("file"),
        "change_type",
        F.coalesce("insertions", F.lit(0)).cast("bigint").alias("insertions"),
        F.coalesce("deletions", F.lit(0)).cast("bigint").alias("deletions"),
        F.coalesce("blob_size", F.lit(0)).cast("bigint").alias("size"),
    )


def hot_files(changes: DataFrame, k: int = 10) -> DataFrame:
    """Per repository the k files changed by the most distinct commits (a top-k report).

    Distinct (repo, file, version) rows are pre-aggregated before counting,
    and the per-repository ranking runs on one row per file.
    """
    counts = changes.select("repo_name", F.col("new_path").alias("file"), "version_id").distinct().groupBy(
        "repo_name", "file").agg(F.count(F.lit(1)).alias("commits"))
    w = Window.partitionBy("repo_name").orderBy(F.col("commits").desc(), F.col("file").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "repo_name", "file", "commits", F.col("rank").cast("int").alias("rank"))


def commit_log(commits: DataFrame, changes: DataFrame | None, path_prefix: str | None, limit: int | None) -> DataFrame:
    """Ordered history per repository, optionally of commits touching a path prefix, optionally the newest k."""
    c = distinct_commits(commits)
    if path_prefix is not None and changes is not None:
        touching = changes.filter(
            F.col("new_path").startswith(path_prefix) | F.coalesce(F.col("old_path").startswith(path_prefix), F.lit(False))
        ).select("repo_name", "version_id").distinct()
        c = c.join(touching, ["repo_name", "version_id"], "left_semi")
    w = Window.partitionBy("repo_name").orderBy(F.col("commit_date").desc(), F.col("version_id").desc())
    ranked = c.withColumn("rank", F.row_number().over(w).cast("int"))
    if limit is not None:
        ranked = ranked.filter(F.col("rank") <= limit)
    return ranked


def commit_at_time(probes: DataFrame, commits: DataFrame, ts: str) -> DataFrame:
    """Per (repo, probe second) the smallest version_id committed in that second, else NULL."""
    per_second = commits.groupBy("repo_name", F.date_trunc("second", "commit_date").alias("probe_time")).agg(
        F.min("version_id").alias("version_id"))
    p = probes.select("repo_name", F.date_trunc("second", F.col(ts)).alias("probe_time")).distinct()
    return p.join(per_second, ["repo_name", "probe_time"], "left")


def repository_tags(pushes: DataFrame) -> DataFrame:
    """One row per tag from its latest push; a tag whose latest push deletes it has none."""
    tags = pushes.dropDuplicates().filter(F.col("ref_name").startswith("refs/tags/")).withColumn(
        "tag_name", F.expr("substring(ref_name, 11)"))
    w = Window.partitionBy("repo_name", "tag_name").orderBy(F.col("pushed_at").desc(), F.col("event_id").desc())
    latest = tags.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
    return latest.filter(F.col("new_sha") != ZERO_SHA).select(
        "repo_name", "tag_name", F.col("new_sha").alias("version_id"), F.col("pusher_name").alias("tagger"),
        F.col("pushed_at").alias("tagged_date"))


def push_event_rows(pushes: DataFrame) -> DataFrame:
    """One event row per pushed ref with its action; automation pushers dropped."""
    p = pushes.dropDuplicates().filter(~F.coalesce(F.col("pusher_login").startswith("vstfs:///"), F.lit(False)))
    action = (
        F.when(F.col("old_sha") == ZERO_SHA, "pushed new")
        .when(F.col("new_sha") == ZERO_SHA, "deleted")
        .otherwise("pushed to")
    )
    version = F.when((F.col("new_sha") == ZERO_SHA) & (F.col("old_sha") != ZERO_SHA), F.col("old_sha")).otherwise(F.col("new_sha"))
    return p.select(
        "event_id", "repo_name", version.alias("version_id"), action.alias("action"),
        F.when(F.col("ref_name").startswith("refs/tags/"), "tag").otherwise("branch").alias("kind"),
        F.regexp_replace("ref_name", r"^refs/(heads|tags)/", "").alias("ref"),
        F.col("pusher_name").alias("user"), F.col("pushed_at").alias("date"),
    )


def web_links(changes: DataFrame, base: Column) -> DataFrame:
    """Tree and compare links for every distinct changed file of every commit."""
    d = changes.select("repo_name", "version_id", "parent_id", "new_path").distinct()
    return d.select(
        "repo_name", "version_id", F.col("new_path").alias("file"),
        F.concat(base, F.lit("/tree/"), F.col("version_id"), F.lit("/"), F.col("new_path")).alias("tree_url"),
        F.when(F.col("parent_id").isNotNull(),
               F.concat(base, F.lit("/compare/"), F.col("parent_id"), F.lit("..."), F.col("version_id"))).alias("compare_url"),
    )


def drop_denylisted(df: DataFrame, column: str, patterns: list[str]) -> DataFrame:
    """Drop rows whose ``column`` matches any pattern at its start; no patterns drop nothing."""
    if not patterns:
        return df
    anchored = "^(?:" + "|".join(f"(?:{p})" for p in patterns) + ")"
    return df.filter(~F.coalesce(F.col(column).rlike(anchored), F.lit(False)))
