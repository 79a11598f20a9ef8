"""Sources named under quality reports, subjects and metrics.

Report pages nest subjects, their metrics and each metric's sources.  The
flattened sources are mapped to source types (unmapped types are dropped);
version-control sources of the TFS kind get ``/<project>/_git/<repository>``
appended to their URL; a ``component`` parameter gives a source ID.  When a
source appears under several subjects, the subject that sorts first names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE = "STRUCT<type: STRING, url: STRING, project: STRING, repository: STRING, component: STRING>"
METRIC = f"STRUCT<metric_uuid: STRING, sources: ARRAY<{SOURCE}>>"
SUBJECT = f"STRUCT<name: STRING, metrics: ARRAY<{METRIC}>>"
REPORT = f"report_uuid STRING, project_key STRING, title STRING, subjects ARRAY<{SUBJECT}>"


def discover_sources(reports: DataFrame, type_map: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """(sources, source_ids) from report pages.

    ``sources`` has one row per (project, type, url) with the naming subject;
    ``source_ids`` one row per source with a component ID.
    """
    flat = reports.select("project_key", F.explode("subjects").alias("s")).select(
        "project_key", F.col("s.name").alias("subject"), F.explode("s.metrics").alias("m")).select(
        "project_key", "subject", F.explode("m.sources").alias("src")).select("project_key", "subject", "src.*")
    mapping = F.create_map(*[x for k, v in type_map.items() for x in (F.lit(k), F.lit(v))])
    typed = flat.withColumn("source_type", F.element_at(mapping, F.col("type"))).filter(F.col("source_type").isNotNull())
    url = F.regexp_replace(F.trim("url"), "/+$", "")
    url = F.when((F.col("source_type") == "tfs") & F.col("project").isNotNull() & F.col("repository").isNotNull(),
                 F.concat_ws("/", url, F.col("project"), F.lit("_git"), F.col("repository"))).otherwise(url)
    typed = typed.withColumn("url", url)
    sources = typed.groupBy("project_key", "source_type", "url").agg(F.min("subject").alias("name")).select(
        "project_key", F.col("source_type").alias("type"), "name", "url")
    ids = typed.filter(F.col("component").isNotNull()).groupBy("project_key", "source_type", "url", "component").agg(
        F.min("subject").alias("domain_name")).select(
        "project_key", "domain_name", "url", F.col("component").alias("source_id"), "source_type",
        F.lit("component").alias("domain_type"))
    return sources, ids
