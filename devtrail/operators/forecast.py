"""When releases will be done, from how many issues a project finished per week so far."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .issues import first_done
from .workflow import unfinished

CERTAINTIES = (0.5, 0.85)
#: Larger releases are counted in units of several issues, so a forecast's memory is bounded.
UNITS = 1 << 17


def _sum_below(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Chances of each total of two independent numbers, as far as it is below the size of the arrays."""
    n = len(a)
    size = 1 << (2 * n - 1).bit_length()
    return np.maximum(np.fft.irfft(np.fft.rfft(a, size) * np.fft.rfft(b, size), size)[:n], 0)


def weeks_needed(remaining: int, finished: np.ndarray, weeks: np.ndarray, certainties: tuple[float, ...] = CERTAINTIES, units: int = UNITS) -> list[int]:
    """The fewest weeks that finish ``remaining`` issues with each certainty.

    ``weeks`` says how many past weeks finished ``finished`` issues; coming
    weeks are drawn from them.  The chances for 1, 2, 4, ... weeks come from
    doubling, and the number of weeks is put together from these.
    """
    if remaining <= 0:
        return [0] * len(certainties)
    unit = -(-remaining // units)
    size = -(-remaining // unit)
    share, rest = np.divmod(finished, unit)
    one = np.zeros(size + 2)
    # What a unit doesn't divide goes to both neighbours, so that the mean stays.
    np.add.at(one, np.minimum(share, size), weeks * (1 - rest / unit))
    np.add.at(one, np.minimum(share + 1, size), weeks * rest / unit)
    doubled = [one[:size] / weeks.sum()]
    while 1 - doubled[-1].sum() < max(certainties):
        doubled.append(_sum_below(doubled[-1], doubled[-1]))
    out = []
    for certainty in certainties:
        so_far, count = np.eye(1, size)[0], 0
        for k in reversed(range(len(doubled))):
            longer = _sum_below(so_far, doubled[k])
            if 1 - longer.sum() < certainty:
                so_far, count = longer, count + (1 << k)
        out.append(count + 1)
    return out


def _forecast(remaining: pd.Series, finished: pd.Series, weeks: pd.Series) -> pd.DataFrame:
    rows = [weeks_needed(int(r), np.asarray(f, np.int64), np.asarray(w, np.float64)) if f is not None else [None if r else 0] * 2 for r, f, w in zip(remaining, finished, weeks)]
    return pd.DataFrame(rows, columns=["weeks_50", "weeks_85"]).astype("Int64")


def release_forecast(current: DataFrame) -> DataFrame:
    """Per unreleased version of a project: remaining issues, the project's mean pace, and weeks with 50 and 85 % certainty."""
    listed = current.select("project_key", "issue_id", "status", F.explode("fix_versions").alias("version")).where("version.id is not null")
    releases = (
        listed.groupBy("project_key", F.col("version.id").alias("release_id")).agg(
            F.bool_or(~F.col("version.released")).alias("open"), F.count_distinct(F.when(unfinished(F.col("status")), F.col("issue_id"))).alias("remaining")
        ).where("open").drop("open")
    )
    done = first_done(current).join(current.select("issue_id", "project_key"), "issue_id")
    per_week = done.groupBy("project_key", F.trunc("done_at", "week").alias("week")).agg(F.count(F.lit(1)).alias("finished"))
    equal = per_week.groupBy("project_key", "finished").agg(F.count(F.lit(1)).alias("weeks"), F.min("week").alias("first"), F.max("week").alias("last"))
    pace = equal.groupBy("project_key").agg(
        F.collect_list(F.struct("finished", "weeks")).alias("paces"), F.sum("weeks").alias("busy"), F.sum(F.expr("finished * weeks")).alias("all_finished"),
        (F.datediff(F.max("last"), F.min("first")) / 7 + 1).cast("bigint").alias("span"),
    )
    # Weeks without a finished issue have no rows, but belong to the pace.
    paces = F.expr("array_append(paces, struct(0L as finished, span - busy as weeks))")
    pace = pace.select("project_key", (F.col("all_finished") / F.col("span")).alias("mean_pace"), paces.alias("paces"))
    forecast = F.pandas_udf(_forecast, "weeks_50 long, weeks_85 long")("remaining", "paces.finished", "paces.weeks")
    return releases.join(pace, "project_key", "left").withColumn("forecast", forecast).select("project_key", "release_id", "remaining", "mean_pace", "forecast.*")
