"""Event-time lateness by arrival time.

A row is late when its event time is behind the watermark at its arrival:
the greatest event time of the rows that arrived before it, minus a delay.
Rows are first reduced to one maximum per arrival time.  The running maximum
over those is taken inside each minute, over the minutes of each day and over
the days, so no task gets more than the arrivals of a minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAINS = ("minute", "day")


def _max_before(maxima: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """(at, before) of every row of ``maxima`` (at, top): the greatest ``top`` at any earlier ``at``."""
    part = F.date_trunc(grains[0], "at") if grains else F.lit(0)
    parted = maxima.withColumn("part", part)
    earlier = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    inside = parted.withColumn("before", F.max("top").over(earlier))
    if not grains:
        return inside.select("at", "before")
    outer = _max_before(parted.groupBy(F.col("part").alias("at")).agg(F.max("top").alias("top")), grains[1:])
    outer = outer.select(F.col("at").alias("outer_part"), F.col("before").alias("outer_before"))
    return inside.join(outer, F.col("part").eqNullSafe(F.col("outer_part"))).select(
        "at", F.greatest("before", "outer_before").alias("before"))


def drop_late(df: DataFrame, arrival: str, event_time: str, delay: str, initial: Column | None = None) -> DataFrame:
    """Keep rows whose event time is not behind the watermark at their arrival.

    Rows with the same ``arrival`` don't count for each other.  ``initial`` is
    the greatest event time of earlier input (a stream's state).
    """
    maxima = df.groupBy(F.col(arrival).alias("at")).agg(F.max(event_time).alias("top"))
    start = initial if initial is not None else F.lit(None).cast(df.schema[event_time].dataType)
    before = _max_before(maxima).select(F.col("at").alias("__at"), F.greatest(start, F.col("before")).alias("__before"))
    watermark = F.col("__before") - F.expr(f"INTERVAL {delay}")
    return df.join(before, F.col(arrival).eqNullSafe(F.col("__at"))).filter(
        F.col("__before").isNull() | (F.col(event_time) >= watermark)).drop("__at", "__before")
