"""Reserved meeting time of projects, set against their commits by local calendar day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import local_from_utc, local_time, utc_from_local
from .keyed import keep_last

_WORD = "[A-Za-z0-9]+"


def reservations(texts: DataFrame, zone: str) -> DataFrame:
    """The last landed line of every reservation number: text, and start and end as instants.

    Lines without two valid times, or that don't end after they start, are left out.
    """
    cells = F.from_json("body", "array<string>")
    rows = texts.where("kind = 'sheet' and source = 'reservations'").select("text_id", cells.alias("cells"))
    number, text, start, end = (F.get("cells", F.lit(i)) for i in (0, 2, 3, 4))
    rows = rows.select("text_id", number.alias("number"), text.alias("text"), *(utc_from_local(local_time(t, ["yyyy-MM-dd'T'HH:mm:ss"]), zone).alias(n) for t, n in ((start, "start"), (end, "end"))))
    # Lines without a number are reservations of their own.
    rows = rows.withColumn("own", F.when(F.col("number").isNull(), F.col("text_id")))
    return keep_last(rows, ["number", "own"], ["text_id"]).where("end > start").select("text_id", "text", "start", "end")


def named_projects(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """``rows`` (text, ..) with every ``project_key`` that stands in the text with no ASCII letter or digit beside it.

    The first word of a key is a whole word of such a text, so texts and keys meet on words.
    """
    keys = projects.select("project_key", F.regexp_extract("project_key", _WORD, 0).alias("word")).distinct()
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all("text", F.lit(_WORD), 0)))
    quoted = F.concat(F.lit("(?<![A-Za-z0-9])"), F.regexp_replace("project_key", r"([^A-Za-z0-9])", r"\\$1"), F.lit("(?![A-Za-z0-9])"))
    return rows.withColumn("word", F.explode(words)).join(keys, "word").where(F.regexp_like("text", quoted)).drop("word")


def reserved_stretches(rows: DataFrame, zone: str) -> DataFrame:
    """Per project and local day, the stretches of time with at least one of ``rows`` (project_key, start, end)."""

    def day_of(instant: Column) -> Column:
        return local_from_utc(instant, zone).cast("date")

    last = day_of(F.col("end") - F.expr("interval 1 microsecond"))
    days = rows.withColumn("day", F.explode(F.sequence(day_of(F.col("start")), last)))
    midnight = [utc_from_local(F.date_add("day", n).cast("timestamp_ntz"), zone) for n in (0, 1)]
    days = days.select("project_key", "day", F.greatest("start", midnight[0]).alias("start"), F.least("end", midnight[1]).alias("end"))
    by_start = Window.partitionBy("project_key", "day").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    days = days.withColumn("stretch", F.sum("apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return days.groupBy("project_key", "day", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def meeting_load(texts: DataFrame, commits: DataFrame, zone: str) -> DataFrame:
    """Per project and local day: reserved hours, commits, and commits made in reserved time."""
    made = commits.where("project_key is not null").select("project_key", "commit_date", local_from_utc(F.col("commit_date"), zone).cast("date").alias("day"))
    stretches = reserved_stretches(named_projects(reservations(texts, zone), made.select("project_key").distinct()), zone)
    seconds = (F.unix_micros("end") - F.unix_micros("start")) / 1e6
    reserved = stretches.groupBy("project_key", "day").agg((F.sum(seconds) / 3600).alias("reserved_hours"))
    # Stretches of a day don't overlap, so a commit meets one at most.
    met = made.join(stretches, ["project_key", "day"], "left").groupBy("project_key", "day", "commit_date", "stretch").agg(F.count(F.lit(1)).alias("n"), F.first("start").alias("start"), F.first("end").alias("end"))
    inside = (F.col("commit_date") >= F.col("start")) & (F.col("commit_date") < F.col("end"))
    per_day = made.groupBy("project_key", "day").agg(F.count(F.lit(1)).alias("commits"))
    in_meetings = met.where(inside).groupBy("project_key", "day").agg(F.sum("n").alias("commits_in_meetings"))
    key = ["project_key", "day"]
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("commits", "commits_in_meetings")]
    return reserved.join(per_day.join(in_meetings, key, "left"), key, "full").select(*key, F.coalesce("reserved_hours", F.lit(0.0)).alias("reserved_hours"), *counts)
