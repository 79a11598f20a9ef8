"""Revisit records of web archives, resolved to the response they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

#: Headers that a not-modified answer may bring up to date; all others describe the stored response.
REFRESHED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "age", "warning")
#: Parameters that don't change what a page shows.
IGNORED_PARAMETERS = ("ref", "utm_source", "utm_medium", "utm_campaign", "fbclid", "gclid", "sessionid")
#: Records of one address are searched in stretches of so many seconds, so a busy address fills many tasks.
STRETCH_S = 86_400


def canonical_url(url: Column) -> Column:
    """Addresses that name one page, in one spelling: no scheme, www, default port, fragment or ignored parameters; parameters sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i)[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), "^www\\.", ""), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.regexp_extract(bare, "\\?(.*)$", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~F.lower(F.substring_index(p, "=", 1)).isin(*IGNORED_PARAMETERS))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(kept), "&"))).otherwise(""))


def _lowered(headers: str) -> Column:
    """Headers by lower-case name; of equal names the last one in order of spelling and value counts."""
    pairs = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast(T.MapType(T.StringType(), T.StringType())))))
    names = F.array_distinct(F.transform(pairs, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(pairs, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The full response behind every not-modified revisit.

    ``records`` needs record_id, url, captured_at, kind (``response`` or
    ``revisit``), status, headers (map) and body; other columns are ignored.  A
    revisit stands for the latest full response (status 200) of its canonical
    address before it.  Their validators must agree: the etag where both have one
    (weak and strong count alike), else last-modified where both have one.

    Returns every revisit with record_id, url, captured_at, refers_to, outcome
    (``resolved``, ``changed`` where validators differ, ``missing`` without an
    earlier response), and for resolved ones status, headers (the response's,
    brought up to date by those a not-modified answer may change) and body.
    Without an address or time a revisit is missing.  Of responses at the same
    time the greatest record_id counts; repeated rows count once.
    """
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    own = F.struct("at", "record_id", F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified"))
    located = (
        records.where("record_id is not null and (kind = 'revisit' or (kind = 'response' and status = 200))")
        .select("record_id", "url", "captured_at", "kind", _lowered("headers").alias("headers"), at.alias("at"))
        .withColumns({"page": canonical_url(F.col("url")), "stretch": F.floor(F.col("at") / (STRETCH_S * 1_000_000))})
        .withColumn("full", F.when((F.col("kind") == "response") & F.col("at").isNotNull() & F.col("page").isNotNull(), own))
    )
    # The last response of each stretch is carried on to the following ones; within a stretch the rows are searched.
    earlier = Window.partitionBy("page").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = located.groupBy("page", "stretch").agg(F.max("full").alias("last")).select("page", "stretch", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    before = Window.partitionBy("page", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (
        located.withColumn("near", F.max("full").over(before)).where("kind = 'revisit'")
        .join(carried, ["page", "stretch"], "left")
        .withColumn("full", F.coalesce("near", "carried"))
        .dropDuplicates(["record_id"])
    )
    etag, modified = F.regexp_replace(F.col("headers")["etag"], "^W/", ""), F.col("headers")["last-modified"]
    agree = F.coalesce(etag == F.regexp_replace("full.etag", "^W/", ""), modified == F.col("full.modified"), F.lit(True))
    outcome = F.when(F.col("full").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    judged = found.select("record_id", "url", "captured_at", F.col("full.record_id").alias("refers_to"), outcome.alias("outcome"), F.col("headers").alias("fresh"))

    stored = records.where("kind = 'response' and status = 200").select(F.col("record_id").alias("source"), "status", F.col("headers").alias("sent"), "body").dropDuplicates(["source"])
    fresh = F.map_filter("fresh", lambda name, _: name.isin(*REFRESHED_HEADERS))
    kept = F.map_filter(_lowered("sent"), lambda name, _: ~F.array_contains(F.map_keys(fresh), name))
    resolved = F.col("outcome") == "resolved"
    return judged.join(stored, resolved & (F.col("refers_to") == F.col("source")), "left").select(
        "record_id", "url", "captured_at", "refers_to", "outcome", "status", F.when(resolved, F.map_concat(kept, fresh)).alias("headers"), "body"
    )
