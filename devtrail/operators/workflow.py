"""Where issues wait: the time they spend in each status, and the unfinished issues that block them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder
from .issues import issue_versions, points
from .stats import lower_median


def unfinished(status: Column) -> Column:
    return ~F.coalesce(status.isin("5", "6"), F.lit(False))


def status_times(current: DataFrame) -> DataFrame:
    """Finished stays by project, status and next status: moves, issues, returns and hours.

    A stay is a run of versions with one status.  It returns if the issue had
    the next status before.  All windows are per issue, so the rebuilt versions
    are shuffled once.
    """
    issue = Window.partitionBy("issue_id").orderBy("changelog_id")
    versions = issue_versions(current).select("project_key", "issue_id", "changelog_id", F.col("status").cast("string").alias("status"), "changed_at")
    before = F.lag(F.struct("status")).over(issue)
    stays = versions.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status")))
    known = F.row_number().over(Window.partitionBy("issue_id", "status").orderBy("changelog_id")) > 1
    following = F.lead(F.struct("status", "changed_at", "known")).over(issue)
    moves = stays.withColumn("known", known).withColumn("next", following).where("next is not null")
    micros = F.unix_micros(F.col("next.changed_at").cast("timestamp")) - F.unix_micros(F.col("changed_at").cast("timestamp"))
    moves = moves.select("project_key", "status", F.col("next.status").alias("next_status"), "issue_id", "next.known", (micros / 3.6e9).alias("hours"))

    keys = ["project_key", "status", "next_status"]
    totals = moves.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("issue_id").alias("issues"), F.count_if("known").alias("returns"), F.sum("hours").alias("total_hours")
    )
    medians = lower_median(moves, keys, "hours", "timed", "median_hours").toDF(*(f"m_{k}" for k in keys), "timed", "median_hours")
    same = [F.col(k).eqNullSafe(F.col(f"m_{k}")) for k in keys]
    return totals.join(medians, same, "left").select(*keys, "moves", "issues", "returns", "median_hours", "total_hours")


def blocking_links(current: DataFrame) -> DataFrame:
    """Distinct (issue_id, blocker) between unfinished issues, whichever of the two lists the link."""
    waiting = current.where(unfinished(F.col("status")))
    links = waiting.select("issue_id", F.explode("links").alias("link")).where("link.link_type = 'Blocks'")
    others = waiting.select(F.col("issue_key").alias("other_key"), F.col("issue_id").alias("other"))
    pairs = links.select("issue_id", "link.direction", "link.other_key").where("direction in ('inward', 'outward')").join(others, "other_key")
    outward = F.col("direction") == "outward"
    return pairs.select(F.when(outward, F.col("other")).otherwise(F.col("issue_id")).alias("issue_id"), F.when(outward, F.col("issue_id")).otherwise(F.col("other")).alias("blocker")).distinct()


def blocked_work(current: DataFrame) -> DataFrame:
    """For every unfinished issue with a blocker: direct and all blockers, circular waits, depth and blocking points.

    Blockers are found by their distance, one link further a round, and each
    round is stored in the shared checkpoint folder.  A pair of issues is found
    once, so circular waits end too.
    """
    spark = current.sparkSession
    folder = run_folder(spark, "blockers")

    def keep(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    links = keep(blocking_links(current), "links")
    steps, found = links.toDF("blocker", "next"), spark.read.schema("issue_id long, blocker long, distance int")
    newest, distance = keep(links.withColumn("distance", F.lit(1)), "found/round=1"), 1
    while not newest.isEmpty():
        distance += 1
        further = newest.join(steps, "blocker").select("issue_id", F.col("next").alias("blocker")).distinct()
        earlier = found.parquet(f"{folder}/found").select("issue_id", "blocker")
        newest = keep(further.join(earlier, ["issue_id", "blocker"], "left_anti").withColumn("distance", F.lit(distance)), f"found/round={distance}")

    other = F.col("blocker") != F.col("issue_id")
    sizes = current.select(F.col("issue_id").alias("blocker"), F.coalesce(points(F.col("story_points")), F.lit(0.0)).alias("points"))
    return found.parquet(f"{folder}/found").join(sizes, "blocker").groupBy("issue_id").agg(
        F.count_if(other & (F.col("distance") == 1)).alias("direct"), F.count_if(other).alias("blockers"), F.bool_or(~other).alias("circular"),
        F.coalesce(F.max(F.when(other, F.col("distance"))), F.lit(0)).cast("bigint").alias("depth"), F.sum(F.when(other, F.col("points")).otherwise(0.0)).alias("blocking_points"),
    )
