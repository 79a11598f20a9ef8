"""Comparable source URLs and their environments.

URLs of the same repository arrive in several spellings: SCP form
(``git@host:group/repo.git``), ``ssh://`` with a port, ``https://`` with or
without ``.git``, SVN paths ending in ``/trunk``, and TFS paths in any case.
``with_canonical_source`` turns each into one comparable form and derives
the dialect, the repository name and the namespace or collection.  The
steps are separate columns, so every pattern is evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strip_url(url: Column) -> Column:
    """SCP form to ``ssh://``; trailing slashes, ``.git`` and ``/trunk`` removed."""
    u = F.trim(url)
    u = F.when(~u.contains("://") & u.rlike(r"^[^@/\s]+@[^:/\s]+:"),
               F.regexp_replace(u, r"^([^@/\s]+@[^:/\s]+):", "ssh://$1/")).otherwise(u)
    u = F.regexp_replace(u, r"(/trunk)?(\.git)?/*$", "")
    return u


def with_canonical_source(df: DataFrame, url: str, source_type: str | None = None) -> DataFrame:
    """Add canonical_url, dialect, host, namespace, source_repo and environment."""
    d = df.withColumn("__u", strip_url(F.col(url)))
    d = d.withColumn("__scheme", F.lower(F.regexp_extract("__u", r"^([a-zA-Z+]+)://", 1))) \
        .withColumn("__host", F.lower(F.regexp_extract("__u", r"^[a-zA-Z+]+://(?:[^@/]+@)?([^:/]+)", 1))) \
        .withColumn("__path", F.regexp_extract("__u", r"^[a-zA-Z+]+://[^/]+/?(.*)$", 1))
    detected = (
        F.when(F.col("__path").rlike(r"(?i)(^|/)_git/"), "tfs")
        .when(F.col("__host").contains("github"), "github")
        .when(F.col("__host").contains("gitlab"), "gitlab")
        .when(F.lower("__path").rlike(r"(^|/)svn(/|$)") | (F.col("__scheme") == "svn"), "svn")
        .otherwise("git")
    )
    d = d.withColumn("dialect", F.coalesce(F.lower(F.col(source_type)), detected) if source_type else detected)
    d = d.withColumn("__norm", F.when(F.col("dialect") == "tfs", F.lower("__path")).otherwise(F.col("__path")))
    d = d.withColumn("__parts", F.split("__norm", "/"))
    first = F.element_at("__parts", 1)
    d = d.select(
        *df.columns,
        F.concat(F.lit("https://"), F.col("__host"), F.lit("/"), F.col("__norm")).alias("canonical_url"),
        "dialect", F.col("__host").alias("host"),
        F.when(F.col("dialect") == "tfs", first)
        .when(F.col("dialect").isin("gitlab", "github"),
              F.array_join(F.slice("__parts", 1, F.greatest(F.size("__parts") - 1, F.lit(1))), "/")).alias("namespace"),
        F.try_element_at("__parts", F.lit(-1)).alias("source_repo"),
        F.when(F.col("dialect").isin("gitlab", "github", "tfs"), F.concat_ws("/", F.col("__host"), first)).alias("environment"),
    )
    return d
