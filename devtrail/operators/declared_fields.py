"""Issue fields as a specification declares them: where a value comes from and which casts it passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..sources.tables import settings

_MEMBERS = "map<string,variant>"
NO_DATE = "1900-01-01 00:00:00"


def _members(value: Column) -> Column:
    """Members of a JSON object; NULL for any other value."""
    return F.when(_kind(value).startswith("OBJECT"), F.try_variant_get(value, "$", _MEMBERS))


def _kind(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID"))


def _text(value: Column) -> Column:
    """Text, numbers and truth values as text; NULL for lists and objects."""
    return F.when(~_kind(value).rlike("^(OBJECT|ARRAY|VOID)"), F.try_variant_get(value, "$", "string"))


def _decimal(text: Column) -> Column:
    """A number with at least one digit behind the point."""
    plain = text.try_cast("decimal(38,12)").cast("string")
    return F.regexp_replace(F.regexp_replace(plain, "0+$", ""), "[.]$", ".0")


def _date(text: Column) -> Column:
    """Date and time without fraction and offset; texts of another form become ``NO_DATE``."""
    bare = F.regexp_replace(F.regexp_replace(F.replace(text, F.lit("T"), F.lit(" ")), "(?s)[+.].*$", ""), "Z$", "")
    known = bare.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z")
    return F.when(text.isNotNull(), F.when(known, bare).otherwise(NO_DATE))


def _no_value(text: Column) -> Column:
    return F.lit(None).cast("string")


#: Casts from text to text.
TEXT_CASTS = {
    "str": lambda t: t,
    "unicode": lambda t: t,
    "int": lambda t: F.regexp_extract(t, r"\A([+-]?[0-9]+)([.].*)?\z", 1).try_cast("decimal(38,0)").cast("string"),
    "identifier": lambda t: F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("decimal(38,0)").cast("string")),
    "decimal": _decimal,
    "boolean": lambda t: F.when(t == "Yes", "1").when(t == "No", "-1"),
    "date": _date,
}


def _is_empty(value: Column) -> Column:
    kind, items = _kind(value), F.try_variant_get(value, "$", "array<variant>")
    return (kind == "VOID") | ((kind == "STRING") & (_text(value) == "")) | (kind.startswith("ARRAY") & (F.size(items) == 0))


#: Casts that look at the JSON value itself.
VALUE_CASTS = {
    "flag": lambda v: F.when(_is_empty(v), "0").otherwise("1"),
    "ready_status": lambda v: _text(_members(v)["id"]),
    "labels": lambda v: F.when(_kind(v).startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")))
    .when(_kind(v) == "STRING", F.regexp_count(_text(v), F.lit("[^ ]+"))).when(_kind(v) == "VOID", 0).cast("string"),
}


def field_value(document: Column, field: Row) -> Column:
    """The text that a declared field takes from an issue's JSON document."""
    if field.primary_name is not None:
        value = _members(document)[field.primary_name]
    else:
        value = _members(_members(document)["fields"])[field.field]
        if field.property is not None:
            value = _members(value)[field.property]
    text = None
    for cast in field.casts or []:
        if cast in VALUE_CASTS:
            text = VALUE_CASTS[cast](value if text is None else text.cast("variant"))
        else:
            text = TEXT_CASTS.get(cast, _no_value)(_text(value) if text is None else text)
    return _text(value) if text is None else text


def unknown_casts(entries: DataFrame) -> DataFrame:
    """Declared fields that name a cast which doesn't exist, so that they never have a value."""
    casts = settings(entries, "field").select(F.col("key").alias("column_name"), F.explode("casts").alias("cast"))
    return casts.where(~F.col("cast").isin(*TEXT_CASTS, *VALUE_CASTS))


def latest_documents(texts: DataFrame) -> DataFrame:
    """issue_id and the parsed ``document`` that was fetched last."""
    documents = texts.where("kind = 'document' and issue_id is not null")
    return documents.groupBy("issue_id").agg(F.max_by("body", F.struct("fetched_at", "text_id")).alias("body")).select("issue_id", F.try_parse_json("body").alias("document"))


def declared_fields(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """One row for every issue and declared field with a value.

    The specification is a short list of settings; it is read while the plan is
    built, so every field becomes a column expression.
    """
    fields = settings(entries, "field").orderBy("key").collect()
    values = F.array(*(F.struct(F.lit(f.key).alias("column_name"), field_value(F.col("document"), f).alias("value")) for f in fields))
    if not fields:
        values = F.array().cast("array<struct<column_name:string,value:string>>")
    return latest_documents(texts).select("issue_id", F.inline(values)).where("value is not null")


def ready_statuses(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """id and name of every ready status in the documents, the name without its markup."""
    fields = [f for f in settings(entries, "field").collect() if "ready_status" in (f.casts or []) and f.field]
    values = F.array(*(_members(_members(_members(F.col("document"))["fields"])[f.field]) for f in fields)).cast(f"array<{_MEMBERS}>")
    found = latest_documents(texts).select(F.explode(values).alias("status")).select(_text(F.col("status.id")).alias("id"), _text(F.col("status.value")).alias("name"))
    return found.where("id is not null").groupBy("id").agg(F.min(F.trim(F.regexp_replace("name", "<[^>]*>", ""))).alias("name"))
