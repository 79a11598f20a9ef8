"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); component is the smallest id reachable.

    Each round gives every tree of the forest the smallest tree it has a link
    to, then halves the depth of all trees, so long chains take a logarithmic
    number of rounds.  Only sums and minima are shuffled, and joins meet a side
    with one row a key, so a hot component can be split over tasks.
    """
    links = stored(links.select("a", "b").where("a <> b"), "links")
    ids = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    labels = stored(ids.withColumn("component", F.col("id")), "labels")
    while True:
        left = labels.toDF("a", "root_a")
        right = labels.toDF("b", "root_b")
        links = stored(
            links.join(left, "a").join(right, "b")
            .where("root_a <> root_b")
            .select(F.greatest("root_a", "root_b").alias("a"), F.least("root_a", "root_b").alias("b"))
            .distinct(),
            "links",
        )
        if links.isEmpty():
            return labels
        parent = stored(links.groupBy(F.col("a").alias("component")).agg(F.min("b").alias("up")), "parents")
        while True:  # follow parents to the top: every step points to a smaller id
            above = parent.toDF("up", "top")
            longer = stored(
                parent.join(above, "up", "left").select("component", F.coalesce("top", "up").alias("up"), F.col("top").isNotNull().alias("moved")),
                "parents",
            )
            parent = longer.select("component", "up")
            if longer.where("moved").isEmpty():
                break
        labels = stored(
            labels.join(parent, "component", "left").select("id", F.coalesce("up", "component").alias("component")),
            "labels",
        )
