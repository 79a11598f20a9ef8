"""Build server catalogues: jobs, builds, parameters, latest builds and usage per host."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUILD = "STRUCT<number: BIGINT, result: STRING, building: BOOLEAN, timestamp: BIGINT>"
PARAMETER = "STRUCT<name: STRING, defaultParameterValue: STRUCT<value: STRING>>"
ACTION = f"STRUCT<parameterDefinitions: ARRAY<{PARAMETER}>>"
CHILD = f"STRUCT<name: STRING, builds: ARRAY<{BUILD}>>"
JOB = f"name: STRING, builds: ARRAY<{BUILD}>, jobs: ARRAY<{CHILD}>, actions: ARRAY<{ACTION}>, property: ARRAY<{ACTION}>"
INSTANCE = f"host STRING, jobs ARRAY<STRUCT<{JOB}>>, views ARRAY<STRUCT<name: STRING>>, nodes ARRAY<STRUCT<displayName: STRING>>"


def ci_job_catalog(instances: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flatten jobs, multibranch children (``parent/child``), builds and default parameters.

    A job with many builds may land in several rows, each with some of them.
    Defaults come from the first parameter block in ``actions``, else in ``property``.
    """
    top = instances.select("host", F.explode("jobs").alias("j"))
    jobs = top.select("host", F.col("j.name").alias("job"), F.lit(None).cast("string").alias("parent"),
                      F.lit(None).cast("string").alias("branch"), F.col("j.builds").alias("builds"))
    children = top.select("host", F.col("j.name").alias("parent"), F.explode_outer("j.jobs").alias("c")).filter(
        F.col("c").isNotNull()).select("host", F.concat_ws("/", "parent", "c.name").alias("job"), "parent",
                                       F.col("c.name").alias("branch"), F.col("c.builds").alias("builds"))
    all_jobs = jobs.unionByName(children)
    builds = all_jobs.select("host", "job", "parent", "branch", F.explode("builds").alias("b")).select(
        "host", "job", "parent", "branch", F.col("b.number").alias("number"), F.col("b.result").alias("result"),
        F.coalesce(F.col("b.building"), F.lit(False)).alias("building"),
        F.timestamp_millis(F.col("b.timestamp")).alias("started_at"))

    def first_block(arr):
        return F.try_element_at(F.filter(arr, lambda a: F.size(a["parameterDefinitions"]) > 0), F.lit(1))["parameterDefinitions"]

    params = top.select("host", F.col("j.name").alias("job"),
                        F.coalesce(first_block(F.col("j.actions")), first_block(F.col("j.property"))).alias("p")).select(
        "host", "job", F.explode("p").alias("d")).select(
        "host", "job", F.col("d.name").alias("parameter"), F.col("d.defaultParameterValue.value").alias("default_value"))
    return all_jobs.drop("builds").distinct(), builds, params.distinct()


def latest_builds(builds: DataFrame) -> DataFrame:
    """Highest build number per job and branch, and per job for each kind of build.

    Kinds: any, completed (not building), failed (FAILURE), stable
    (SUCCESS), successful (SUCCESS or UNSTABLE), unstable (UNSTABLE),
    unsuccessful (completed and not SUCCESS).
    """
    done = ~F.col("building")
    kinds = {
        "last_build": F.lit(True),
        "last_completed": done,
        "last_failed": done & (F.col("result") == "FAILURE"),
        "last_stable": done & (F.col("result") == "SUCCESS"),
        "last_successful": done & F.col("result").isin("SUCCESS", "UNSTABLE"),
        "last_unstable": done & (F.col("result") == "UNSTABLE"),
        "last_unsuccessful": done & (F.coalesce(F.col("result"), F.lit("")) != "SUCCESS"),
    }
    b = builds.withColumn("base_job", F.coalesce("parent", "job"))
    per_job = b.groupBy("host", "base_job").agg(*[F.max(F.when(c, F.col("number"))).alias(k) for k, c in kinds.items()])
    branch_last = b.filter(F.col("branch").isNotNull()).groupBy("host", "base_job", "branch").agg(
        F.max("number").alias("last_branch_build"))
    return per_job.join(branch_last, ["host", "base_job"], "left").withColumnRenamed("base_job", "job")


def ci_usage(instances: DataFrame) -> DataFrame:
    """Number of top-level jobs, views and nodes per build server host; a job that lands in several rows counts once."""
    jobs = instances.select("host", F.explode("jobs.name").alias("job")).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("jobs"))
    others = instances.groupBy("host").agg(
        F.sum(F.coalesce(F.size("views"), F.lit(0))).alias("views"),
        F.sum(F.coalesce(F.size("nodes"), F.lit(0))).alias("nodes"),
    )
    return others.join(jobs, "host", "left").select("host", F.coalesce("jobs", F.lit(0)).alias("jobs"), "views", "nodes")


def broken_stretches(jobs: DataFrame) -> DataFrame:
    """Every stretch in which a branch of a build job was broken.

    A stretch starts at an unstable or failed build and ends at the branch's
    next success.  Builds that still run, have no number or another result don't
    count; of builds with the same number the first one listed does.  The
    duration is in hours, up to the end of the build that fixed the branch.
    """
    listed = jobs.select("job_id", "project_key", F.posexplode("builds").alias("place", "build"))
    builds = (
        listed.where("build.number is not null")
        .groupBy("job_id", "project_key", F.col("build.number").alias("number")).agg(F.min_by("build", "place").alias("build"))
        .where("not coalesce(build.building, false) and build.result in ('SUCCESS', 'UNSTABLE', 'FAILURE')")
        .select("job_id", "project_key", "number", "build.branch", "build.started_ms", "build.duration_ms", (F.col("build.result") == "SUCCESS").alias("good"))
    )
    before = Window.partitionBy("job_id", "branch").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    # Builds between two successes, with the success that ends them, share the number of successes before them.
    stretches = builds.withColumn("successes", F.coalesce(F.count_if("good").over(before), F.lit(0))).groupBy("job_id", "project_key", "branch", "successes").agg(
        F.min(F.when(~F.col("good"), F.struct("number", "started_ms"))).alias("first"),
        F.max(F.when(F.col("good"), F.struct("number", (F.col("started_ms") + F.col("duration_ms")).alias("ended_ms")))).alias("fix"),
        F.count_if(~F.col("good")).alias("failed_builds"),
    )
    return stretches.where("failed_builds > 0").select(
        "job_id", "branch", F.col("first.number").alias("broken_build"), F.col("fix.number").alias("fixed_build"), "failed_builds",
        F.timestamp_millis("first.started_ms").alias("broken_at"), ((F.col("fix.ended_ms") - F.col("first.started_ms")) / 3_600_000).alias("hours"), "project_key",
    )
