"""Project sources: canonical URLs and the environments they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import with_canonical_source
from ..sources.tables import settings


def canonicalize_sources(sources: DataFrame, url: str = "url", source_type: str | None = None) -> DataFrame:
    """Add the canonical URL, dialect, host, namespace, repository name and environment of every source."""
    return with_canonical_source(sources, url, source_type)


def source_environments(canonical: DataFrame) -> DataFrame:
    """One row per environment: its dialect, the least canonical URL as its representative, and source count.

    Plain Git and SVN sources belong to no environment.
    """
    return canonical.filter(F.col("environment").isNotNull()).groupBy("environment", "dialect").agg(
        F.min("canonical_url").alias("url"), F.count_distinct("canonical_url").alias("sources"))


def source_inventory(entries: DataFrame) -> DataFrame:
    """Sources of every project under comparable web addresses.

    Repositories follow their host and group where these have moved, so that all
    spellings of one repository share an address.  Returns project_key, web_url,
    environment (the address of the group or collection), in_scope (whether the
    host's group, where it has one, holds the repository) and the number of
    configured sources.
    """
    sources = settings(entries, "source").where("url is not null")
    hosts = settings(entries, "host").select(F.col("key").alias("host"), "new_host", "protocol", "strip", "group_name")
    is_git = F.coalesce(F.col("source_type").isin("git", "gitlab", "github"), F.lit(False))

    url = F.regexp_replace("url", "^([^/:@]+@[^/:]+):(?!//)", "ssh://$1/")
    parts = [F.regexp_extract(url, "^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/@]*@)?([^/]*)(.*)$", i) for i in (1, 2, 3)]
    git = sources.where(is_git).select("project_key", F.lower(parts[0]).alias("scheme"), F.lower(parts[1]).alias("host"), F.regexp_replace(parts[2], "^/+|/+$", "").alias("path"))
    moved = git.join(hosts.select("host", "new_host", "group_name"), "host", "left").withColumn("final", F.coalesce("new_host", "host"))
    final = hosts.select(F.col("host").alias("final"), "protocol", F.regexp_replace("strip", "^/+|/+$", "").alias("strip"))
    placed = moved.join(final, "final", "left")
    lead = F.concat("strip", F.lit("/"))
    path = F.regexp_replace(F.when(F.startswith("path", lead), F.substr("path", F.length(lead) + 1)).otherwise(F.col("path")), "[.]git$", "")
    first, rest = F.substring_index("path", "/", 1), F.expr("substr(path, instr(path, '/') + 1)")
    regroup = F.col("new_host").isNotNull() & F.col("group_name").isNotNull() & F.col("path").contains("/") & (first != F.col("group_name"))
    placed = placed.withColumn("path", path).withColumn("path", F.when(regroup, F.concat("group_name", F.lit("/"), first, F.lit("-"), rest)).otherwise(F.col("path")))
    protocol = F.coalesce("protocol", F.when(F.col("scheme").isin("http", "https"), F.col("scheme")), F.lit("http"))
    base = F.concat(protocol, F.lit("://"), F.col("final"), F.coalesce(F.concat(F.lit("/"), F.when(F.col("strip") != "", F.col("strip"))), F.lit("")), F.lit("/"))
    repositories = placed.select(
        "project_key", F.concat(base, "path").alias("web_url"), F.concat(base, first).alias("environment"), (F.col("group_name").isNull() | (F.col("group_name") == first)).alias("in_scope")
    )

    kind, bare = F.col("source_type"), F.regexp_replace("url", "/+$", "")
    address = F.when(kind == "tfs", F.lower(bare)).when(kind == "svn", F.regexp_replace(bare, "/trunk$", "")).otherwise(bare)
    environment = F.when(kind == "tfs", F.regexp_replace("web_url", "/_git/.*$", "")).when(kind == "svn", F.lit(None)).otherwise(F.col("web_url"))
    others = sources.where(~is_git).withColumn("web_url", address).select("project_key", "web_url", environment.alias("environment"), F.lit(True).alias("in_scope"))
    return repositories.union(others).groupBy("project_key", "web_url").agg(
        F.max("environment").alias("environment"), F.bool_or("in_scope").alias("in_scope"), F.count(F.lit(1)).alias("sources")
    )
