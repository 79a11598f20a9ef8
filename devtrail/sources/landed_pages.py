"""Items of paged service queries, whatever envelope their pages have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ITEMS = "array<variant>"


def parsed_pages(texts: DataFrame) -> DataFrame:
    """Landed pages with ``page``, their JSON object by member; NULL if the body is none."""
    value = F.try_parse_json("body")
    members = F.when(F.schema_of_variant(value).startswith("OBJECT"), F.try_variant_get(value, "$", "map<string,variant>"))
    return texts.where("kind = 'page'").withColumn("page", members)


def current_pages(pages: DataFrame) -> DataFrame:
    """For every query and address the page fetched last, with its items, next address and the query's stated total.

    Items are under ``value``, ``values`` or the name of the service.  Only what
    is needed of them is moved between tasks.
    """
    items = F.coalesce(*(F.try_variant_get(F.col("page")[name], "$", _ITEMS) for name in (F.lit("value"), F.lit("values"), F.col("source"))))
    short = F.transform(items, lambda i: F.struct(F.try_variant_get(i, "$.id", "bigint").alias("item_id"), F.try_variant_get(i, "$.rev", "int").alias("rev")))
    read = F.struct(
        F.col("text_id").alias("page_id"), F.col("source").alias("service"), "project_key", short.alias("items"),
        F.try_variant_get(F.col("page")["nextLink"], "$", "string").alias("next_url"), F.try_variant_get(F.col("page")["paging"], "$.total", "bigint").alias("total"),
    )
    latest = pages.where("page is not null").groupBy("query_id", "url").agg(F.max_by(read, F.struct("fetched_at", "text_id")).alias("p"))
    return latest.select("query_id", "url", "p.*")


def page_items(current: DataFrame) -> DataFrame:
    """One row for every item of the pages that count; its position counts from 0."""
    return current.select("page_id", "query_id", "service", "project_key", F.posexplode("items").alias("position", "item")).select(
        "page_id", "position", "query_id", "service", "project_key", "item.item_id", "item.rev"
    )


def broken_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is no JSON object, for another fetch."""
    return pages.where("page is null").select(F.col("text_id").alias("page_id"), "query_id", "url", "fetched_at", "body")


def missing_pages(current: DataFrame) -> DataFrame:
    """query_id and url of pages that another page names as the next one but that haven't landed."""
    named = current.where("next_url is not null").select("query_id", F.col("next_url").alias("url")).distinct().alias("n")
    landed = current.select("query_id", "url").alias("l")
    return named.join(landed, F.col("n.query_id").eqNullSafe(F.col("l.query_id")) & (F.col("n.url") == F.col("l.url")), "left_anti")


def short_queries(current: DataFrame) -> DataFrame:
    """Queries with fewer landed items than the total that their pages state."""
    counted = current.groupBy("query_id").agg(F.sum(F.coalesce(F.size("items"), F.lit(0))).alias("items"), F.max("total").alias("total"))
    return counted.where("items < total")
