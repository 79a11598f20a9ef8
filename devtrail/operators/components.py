"""Measures of analysed components against the targets of their quality gates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import settings

#: Scale of a metric by its value type.
SCALES = {"INT": "count", "PERCENT": "percentage", "WORK_DUR": "duration", "RATING": "rating"}
#: Best values of types where less is better.
BEST = {"WORK_DUR": 0.0, "RATING": 1.0}
_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def number(text: Column) -> Column:
    """Text as a number; NULL for all that isn't written as a decimal, NaN included."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def qualitative_metrics(entries: DataFrame) -> DataFrame:
    """metric, value_type, scale and direction (-1: less is better) of the metrics that tell quality."""
    kind = F.col("value_type")
    scale = F.coalesce(*(F.when(kind == k, name) for k, name in SCALES.items()), F.when(kind.isNull(), "count"))
    direction = F.when(~F.coalesce(kind.isin(*BEST), F.lit(False)) & (F.col("direction") == 1), 1).otherwise(-1)
    return settings(entries, "metric").where("qualitative and not coalesce(hidden, false) and not startswith(key, 'new_')").select(
        F.col("key").alias("metric"), "value_type", scale.alias("scale"), direction.alias("direction")
    )


def component_targets(entries: DataFrame) -> DataFrame:
    """component, metric and target of every condition in the components' own gates; a metric's last condition counts."""
    gates = settings(entries, "gate").where("not coalesce(is_default, false)").select(F.col("key").alias("gate"), F.posexplode("conditions").alias("place", "condition"))
    last = gates.groupBy("gate", F.col("condition.metric").alias("metric")).agg(F.max_by("condition.error", "place").alias("error"))
    components = settings(entries, "component").select(F.col("key").alias("component"), "gate")
    return components.join(last, "gate").select("component", "metric", number(F.col("error")).alias("target"))


def classify_components(measures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every numeric measure of a qualitative metric with its target and category.

    Measures without a target are grey; the best possible value is perfect;
    others are green when they reach the target and red when they don't.
    """
    components = settings(entries, "component").select(F.col("key").alias("component"), "project_key")
    judged = (
        measures.withColumn("value", number(F.col("value"))).where("value is not null")
        .join(components, "component").join(qualitative_metrics(entries), "metric").join(component_targets(entries), ["component", "metric"], "left")
    )
    value, target = F.col("value"), F.col("target")
    best = F.coalesce(*(F.when(F.col("value_type") == k, value == v) for k, v in BEST.items()), F.lit(False))
    reached = F.when(F.col("direction") == 1, value >= target).otherwise(value <= target)
    category = F.when(target.isNull(), "grey").when(best, "perfect").when(reached, "green").otherwise("red")
    return judged.select(
        "measure_id", "project_key", F.concat_ws("_", "metric", "component").alias("name"), "scale", "direction", "target", "value", category.alias("category"), "measured_at"
    )


def targets_by_component(entries: DataFrame) -> DataFrame:
    """component, metric, target and is_default for every component and qualitative metric, measured or not.

    ``is_default`` marks metrics that the component's own gate sets no target for.
    """
    metrics = qualitative_metrics(entries).agg(F.collect_set("metric").alias("metrics"))
    components = settings(entries, "component").select(F.col("key").alias("component")).distinct()
    return (
        components.crossJoin(F.broadcast(metrics)).select("component", F.explode("metrics").alias("metric"))
        .join(component_targets(entries), ["component", "metric"], "left")
        .select("component", "metric", "target", F.col("target").isNull().alias("is_default"))
    )
