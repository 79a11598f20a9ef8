"""One row of features per sprint, from issues, commits, reviews, builds and measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .quality import scale_status
from .reviews import latest_requests

SPRINT = ["sprint_id", "project_key"]


def with_velocity(sprints: DataFrame) -> DataFrame:
    """``sprints`` with their velocity: the mean done points of the three sprints of the project that ended last before the start."""
    order = Window.partitionBy("project_key").orderBy("end_date", "sprint_id").rowsBetween(-2, Window.currentRow)
    means = sprints.withColumn("mean", F.avg("done_points").over(order))
    # The end of a sprint gives a mean and its start asks for one, so each sprint is taken twice.
    end = F.struct(F.col("end_date").alias("time"), F.lit(0).alias("starts"), F.col("mean").alias("given"))
    start = F.struct(F.col("start_date").alias("time"), F.lit(1).alias("starts"), F.lit(None).cast("double").alias("given"))
    # Of equal times ends come first, so a sprint that ends when another starts counts for it.
    before = Window.partitionBy("project_key").orderBy("time", "starts", "sprint_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    times = means.select(*sprints.columns, F.inline(F.array(end, start)))
    return times.withColumn("velocity", F.last("given", ignorenulls=True).over(before)).where("starts = 1").select(*sprints.columns, "velocity")


def during(facts: DataFrame, sprints: DataFrame) -> DataFrame:
    """``facts`` (project_key, time, ...) with each sprint of their project that they fall into.

    Both sides meet on project and day, so a fact is only compared with the
    sprints of its day.
    """
    days = sprints.where("start_date <= end_date").select(*SPRINT, "start_date", "end_date", F.explode(F.expr("sequence(to_date(start_date), to_date(end_date))")).alias("day"))
    return facts.withColumn("day", F.to_date("time")).join(days, ["project_key", "day"]).where("time between start_date and end_date")


def sprint_features(
    board: DataFrame, scope: DataFrame, churn: DataFrame, commits: DataFrame, requests: DataFrame, notes: DataFrame, jobs: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Scope and churn of every dated sprint with its velocity, notes, builds and metrics; counts without anything to count are 0.

    What falls into several sprints of its project counts for each.
    """
    sprints = scope.join(board.select("sprint_id", "start_date", "end_date").distinct(), "sprint_id")
    projects = commits.where("project_key is not null").groupBy("repo_name").agg(F.min("project_key").alias("project_key"))
    asked = latest_requests(requests).select("request_id", "repo_name").join(projects, "repo_name")
    written = notes.distinct().select("request_id", F.col("created_at").alias("time")).join(asked, "request_id")

    listed = jobs.select("job_id", "project_key", F.posexplode("builds").alias("place", "build"))
    builds = listed.groupBy("job_id", "project_key", F.col("build.number").alias("number")).agg(F.min_by("build", "place").alias("build"))
    built = builds.select("project_key", F.timestamp_millis("build.started_ms").alias("time"), F.col("build.result").isin("FAILURE", "UNSTABLE").alias("failed"))

    measured = measurements.select("project_key", "metric_uuid", F.col("end").alias("time"), "measurement_id", (scale_status() == "target_met").alias("met"))
    last = during(measured, sprints).groupBy(*SPRINT, "metric_uuid").agg(F.max_by("met", F.struct("time", "measurement_id")).alias("met"))

    def count(name: str) -> Column:
        return F.count(F.lit(1)).alias(name)

    parts = [
        churn.select(*SPRINT, "commits", "authors", (F.col("insertions") + F.col("deletions")).alias("changed_lines")),
        during(written, sprints).groupBy(*SPRINT).agg(count("notes")),
        during(built, sprints).groupBy(*SPRINT).agg(count("builds"), F.count_if("failed").alias("failed_builds")),
        last.groupBy(*SPRINT).agg(count("metrics"), F.count_if("met").alias("met")),
    ]
    rows = with_velocity(sprints)
    for part in parts:
        rows = rows.join(part, SPRINT, "left")
    counts = ["commits", "authors", "changed_lines", "notes", "builds", "failed_builds", "metrics", "met"]
    return rows.fillna(0, counts).select(*SPRINT, "committed", "added", "done", "committed_points", "done_points", "velocity", *counts)
