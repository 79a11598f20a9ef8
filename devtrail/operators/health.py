"""Host health lines: JSON arrays of checks flattened into status rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHECK_SCHEMA = "ARRAY<STRUCT<name: STRING, lastCheck: STRUCT<time: BIGINT, ISO: STRING>, isOk: BOOLEAN, details: STRING>>"


def parse_health_lines(lines: DataFrame, payload: str = "payload") -> DataFrame:
    """Parse each payload as a JSON array of checks; ``checks`` is NULL for lines that are anything else as a whole."""
    array = F.try_parse_json(payload).isNotNull() & F.col(payload).rlike(r"(?s)^\s*\[.*\]\s*$")
    return lines.withColumn("checks", F.when(array, F.from_json(F.col(payload), CHECK_SCHEMA, {"mode": "PERMISSIVE"})))


def _first_present(details: Column, paths: list[str]) -> Column:
    v = F.try_parse_json(details)
    return F.coalesce(*[F.try_variant_get(v, p, "double") for p in paths])


def health_rows(parsed: DataFrame) -> DataFrame:
    """One status row per check of every parsed line, with value and maximum."""
    return parsed.filter(F.col("checks").isNotNull()).select(
        "line_id", "project_key", F.explode("checks").alias("c")
    ).select(
        "line_id", "project_key", F.col("c.name").alias("name"),
        F.timestamp_millis(F.col("c.lastCheck.time")).alias("checked_time"),
        F.col("c.isOk").alias("ok"),
        _first_present(F.col("c.details"), ["$.usedIps", "$.used", "$.loadavg['15']", "$.time"]).alias("value"),
        _first_present(F.col("c.details"), ["$.totalIps", "$.total"]).alias("max"),
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Lines whose payload is not a JSON array of checks."""
    return parsed.filter(F.col("checks").isNull()).drop("checks")


def hourly(rows: DataFrame) -> DataFrame:
    """Per project, check and UTC hour: checks, failures and mean value (tumbling windows)."""
    return rows.groupBy("project_key", "name", F.window("checked_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("ok") == F.lit(False)).alias("failures"),
        F.avg("value").alias("mean_value"),
    ).select("project_key", "name", F.col("w.start").alias("hour"), "checks", "failures", "mean_value")


def spool_health_lines(lines: DataFrame, path: str) -> None:
    """Write payloads as text files, one a line, in a folder per project.

    Line ends inside a payload become tabs, which JSON reads alike: blank between values, an error in a string.
    """
    payload = F.regexp_replace("payload", r"[\r\n]", "\t")
    lines.select("project_key", payload.alias("value")).write.partitionBy("project_key").text(path)


def read_status_lines(spark: SparkSession, path: str, project_key: str | None = None) -> DataFrame:
    """Health lines spooled as text files, one JSON array of checks per line, as (line_id, project_key, payload).

    Without ``project_key``, ``path`` holds a folder per project.  ``line_id`` hashes the file,
    its modification time and the line, so a re-read gives the same ids.
    """
    spooled = spark.read.text(path) if project_key else spark.read.schema("value string, project_key string").text(path)
    lines = spooled.select(
        F.col("value").alias("payload"), (F.lit(project_key) if project_key else F.col("project_key")).alias("project_key"),
        F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_modification_time").alias("__mtime"))
    return lines.select(F.xxhash64("__file", "__mtime", "payload").alias("line_id"), "project_key", "payload")


def outages(checks: DataFrame) -> DataFrame:
    """Every stretch in which a host check failed, from its first failure to the next success.

    ``checks`` are rows of ``health_rows``; those at one time count as one, which failed if any did.
    """
    key = ["project_key", "name"]
    known = checks.where("name is not null and checked_time is not null and ok is not null")
    known = known.groupBy(*key, "checked_time").agg(F.bool_and("ok").alias("ok"))
    # A success and the failures behind it share a number.
    so_far = Window.partitionBy(*key).orderBy("checked_time").rowsBetween(Window.unboundedPreceding, 0)
    runs = known.withColumn("run", F.sum(F.col("ok").cast("int")).over(so_far)).groupBy(*key, "run").agg(
        F.min(F.when(F.col("ok"), F.col("checked_time"))).alias("success"), F.min(F.when(~F.col("ok"), F.col("checked_time"))).alias("started_at"), F.count_if(~F.col("ok")).alias("failed_checks"))
    runs = runs.withColumn("ended_at", F.lead("success").over(Window.partitionBy(*key).orderBy("run")))
    hours = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 3.6e9
    return runs.where("started_at is not null").select(*key, "started_at", "ended_at", "failed_checks", hours.alias("hours"))
