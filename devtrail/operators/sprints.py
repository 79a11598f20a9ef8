"""Assign moments to possibly overlapping sprints (as-of interval joins).

Sprints of a project are ordered by (start_date, sprint_id).  The match of a
moment ``ts`` is the last sprint starting at or before it; if ``ts`` is past
that sprint's end, only the sprint just before it may contain it.  Both ends
are inclusive, so a shared boundary goes to the later sprint.

Spark has no range index.  Each sprint's *slot* (from its start to the next
sprint's start, cut where no match is possible) is expanded into the days it
covers, so the join is an equi-join on (project, day) followed by a range
check: each fact meets only the few slots of its own day, never all sprints
of its project.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sprint_slots(sprints: DataFrame) -> DataFrame:
    """Dated sprints with their order index, previous sprint and next start."""
    s = sprints.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    w = Window.partitionBy("project_key").orderBy("start_date", "sprint_id")
    return s.select(
        "project_key", "sprint_id", "name", "start_date", "end_date",
        F.row_number().over(w).alias("idx"),
        F.lead("start_date").over(w).alias("next_start"),
        F.lag(F.struct("sprint_id", "name", "start_date", "end_date")).over(w).alias("prev"),
    )


def _slot_days(slots: DataFrame) -> DataFrame:
    reach = F.greatest(F.col("end_date"), F.coalesce(F.col("prev.end_date"), F.col("end_date")))
    upper = F.least(F.coalesce(F.col("next_start"), reach), reach)
    upper = F.greatest(upper, F.col("start_date"))
    return slots.withColumn("day", F.explode(F.sequence(F.to_date("start_date"), F.to_date(upper))))


def assign_sprint(facts: DataFrame, sprints: DataFrame, ts: str, out: str = "sprint_id") -> DataFrame:
    """Add the sprint of ``facts.project_key`` current at ``facts[ts]`` (NULL when none).

    Also adds ``__sprint_idx`` (the order index of the matched sprint) for
    callers that walk further back; drop it when not needed.
    """
    days = _slot_days(sprint_slots(sprints)).select(
        F.col("project_key").alias("__p"), F.col("day").alias("__day"), "start_date", "end_date", "next_start",
        "sprint_id", "idx", "prev")
    f = facts.withColumn("__day", F.to_date(F.col(ts)))
    cond = (
        (f["project_key"] == days["__p"]) & (f["__day"] == days["__day"])
        & (days["start_date"] <= f[ts]) & (days["next_start"].isNull() | (f[ts] < days["next_start"]))
    )
    joined = f.join(days, cond, "left")
    in_own = F.col(ts) <= F.col("end_date")
    in_prev = F.col("prev").isNotNull() & (F.col(ts) >= F.col("prev.start_date")) & (F.col(ts) <= F.col("prev.end_date"))
    match = F.when(in_own, F.col("sprint_id")).when(in_prev, F.col("prev.sprint_id"))
    match_idx = F.when(in_own, F.col("idx")).when(in_prev, F.col("idx") - 1)
    return joined.select(*facts.columns, match.alias(out), match_idx.alias("__sprint_idx"))


def assign_allowed_sprint(facts: DataFrame, sprints: DataFrame, ts: str, allowed: Column, key: list[str],
                          out: str = "sprint_id") -> DataFrame:
    """Like ``assign_sprint`` but walk back through containing sprints until one is allowed.

    From the match, step to the previous sprint in order while the current
    one is not allowed; stop with NULL at the first sprint that does not
    contain the moment.  Candidates are the sprints containing the moment
    (an equi-join on day as above); the walk runs over that short list.
    """
    slots = sprint_slots(sprints).withColumn("allowed", allowed)
    matched = assign_sprint(facts, sprints, ts, "__match")
    containing = slots.withColumn("__day", F.explode(F.sequence(F.to_date("start_date"), F.to_date(F.greatest("end_date", "start_date"))))).select(
        F.col("project_key").alias("__p"), "__day", F.col("idx").alias("__cidx"), F.col("sprint_id").alias("__cid"),
        F.col("start_date").alias("__cs"), F.col("end_date").alias("__ce"), F.col("allowed").alias("__ca"))
    m = matched.withColumn("__day", F.to_date(F.col(ts)))
    cond = (
        (m["project_key"] == containing["__p"]) & (m["__day"] == containing["__day"])
        & (containing["__cs"] <= m[ts]) & (m[ts] <= containing["__ce"]) & (containing["__cidx"] <= m["__sprint_idx"])
    )
    cands = m.join(containing, cond, "left")
    grouped = cands.groupBy(*key).agg(
        F.first("__sprint_idx", ignorenulls=True).alias("__m"),
        F.collect_list(F.struct(F.col("__cidx").alias("i"), F.col("__cid").alias("id"), F.col("__ca").alias("ok"))).alias("__c"),
    )
    # Walk back from the match over consecutive containing sprints (indices m, m-1, ...).
    cs = F.array_sort(F.col("__c"), lambda a, b: F.when(a["i"] > b["i"], -1).when(a["i"] < b["i"], 1).otherwise(0))
    prefix = F.aggregate(
        cs, F.struct(F.lit(True).alias("go"), F.lit(0).alias("k"), F.lit(None).cast("bigint").alias("hit")),
        lambda acc, e: F.when(
            acc["go"] & (e["i"] == F.col("__m") - acc["k"]) & acc["hit"].isNull(),
            F.struct(F.lit(True).alias("go"), (acc["k"] + 1).alias("k"),
                     F.when(e["ok"], e["id"]).alias("hit")),
        ).otherwise(F.struct(F.lit(False).alias("go"), acc["k"].alias("k"), acc["hit"].alias("hit"))),
    )
    res = grouped.select(*key, F.when(F.col("__m").isNotNull(), prefix["hit"]).alias(out))
    return facts.join(res, key, "left")
