"""Which commits are likely to have caused a bug."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import moment
from .delivery import named_issues
from .vcs import distinct_commits


def defect_origins(current: DataFrame, commits: DataFrame, changes: DataFrame) -> DataFrame:
    """For every bug, commit that fixes it and file of the fix: the last change of the file before the report and the fix.

    The changes of a file are ordered month by month, and only each month's
    newest change is carried on to later months, so a file that most commits
    touch is spread over many tasks.
    """
    commit, file = ["repo_name", "version_id"], ["repo_name", "file"]
    bugs = current.where("issuetype = '1'").select("issue_id", "issue_key", moment(F.col("created")).alias("reported"))
    # Messages and parents are long, so only what is read from them goes with a commit when copies are dropped.
    read = commits.select(*commit, "commit_date", (F.coalesce(F.size("parents"), F.lit(0)) <= 1).alias("single"), named_issues("message").alias("issue_keys"))
    single = distinct_commits(read).where("single")
    fixes = single.select(*commit, F.explode("issue_keys").alias("issue_key")).join(bugs, "issue_key").select(*commit, F.struct("issue_id", "reported", F.col("version_id").alias("fix")).alias("asked"))
    edits = changes.select(*commit, F.col("new_path").alias("file")).join(single.select(*commit, "commit_date").join(fixes, commit, "left"), commit)

    # Every change is one event of its file, and one of a fix is also a question.
    at = F.struct("commit_date", "version_id")
    # No version is less than '', so this bound leaves out all that happened at the report or later.
    report = F.struct(F.col("asked.reported").alias("commit_date"), F.lit("").alias("version_id"))
    change = F.struct(at.alias("at"), F.lit(None).cast(fixes.schema["asked"].dataType).alias("asked"))
    question = F.struct(F.least(at, report).alias("at"), "asked")
    events = F.when(F.col("asked").isNull(), F.array(change)).otherwise(F.array(change, question))
    timeline = edits.select(*file, F.inline(events)).withColumn("month", F.trunc("at.commit_date", "month"))

    edit = F.when(F.col("asked").isNull(), F.col("at"))
    # Of equal times the question comes first, so a fix doesn't find itself.
    within = Window.partitionBy(*file, "month").orderBy("at", F.col("asked").isNull())
    newest = F.max(edit).over(within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    same_month = F.when(F.col("asked").isNotNull(), F.max(edit).over(within.rowsBetween(Window.unboundedPreceding, -1)))
    kept = timeline.select("*", newest.alias("newest"), same_month.alias("same_month")).where("asked is not null or at = newest").drop("newest")

    # Questions that their own month answers stay apart from the months of their file, so they don't gather in one task.
    kept = kept.withColumn("settled", F.when(F.col("same_month").isNotNull(), F.col("month")))
    earlier = F.max(edit).over(Window.partitionBy(*file, "settled").orderBy("month", F.col("asked").isNull()).rowsBetween(Window.unboundedPreceding, -1))
    # Without a month, the fix or the report has no time that could be read.
    suspect = F.when(F.col("month").isNotNull(), F.coalesce("same_month", earlier))
    answered = kept.withColumn("suspect", suspect).where("asked is not null and (file is not null or month is null)")
    hours = (F.unix_micros("asked.reported") - F.unix_micros("suspect.commit_date")) / 3.6e9
    # A file that a commit lists twice has asked twice.
    found = answered.select(*file, "settled", "asked.issue_id", "asked.fix", F.col("suspect.version_id").alias("suspect"), hours.alias("hours")).distinct()
    return found.select("issue_id", "repo_name", "fix", "file", "suspect", "hours")
