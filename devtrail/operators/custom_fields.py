"""User-declared issue fields and child tables.

A custom field names a column of the landed issue, a chain of casts applied
to it, and optionally the changelog field that records its history: such a
field is rewound like the built-in ones, so every issue version carries it.
Casts are ``Column -> Column`` callables, so a user may pass built-in
expressions or a ``pandas_udf``.  A child table is any extractor turning the
issue table into rows of its own, deduplicated by key with the first row
winning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .issues import TrackedField, history_fields, issue_versions
from .keyed import keep_first

Cast = Callable[[Column], Column]


def as_int(c: Column) -> Column:
    """Integer cast that cuts at the decimal point: '3.5' is 3."""
    return F.substring_index(F.trim(c), ".", 1).try_cast("bigint")


def as_double(c: Column) -> Column:
    return F.trim(c).try_cast("double")


def choice(c: Column) -> Column:
    """Yes is 1, No is -1, anything else NULL."""
    return F.when(c == "Yes", 1).when(c == "No", -1).cast("int")


def word_count(c: Column) -> Column:
    """Number of space-separated words; NULL or empty text counts 0."""
    return F.when(F.coalesce(F.trim(c), F.lit("")) == "", 0).otherwise(F.size(F.split(F.trim(c), r"\s+"))).cast("int")


def list_count(c: Column) -> Column:
    """Number of list elements; NULL counts 0."""
    return F.coalesce(F.size(c), F.lit(0)).cast("int")


def flag(c: Column) -> Column:
    """True for a non-empty text or a list with a non-empty element."""
    return F.coalesce(F.length(c) > 0, F.lit(False))


def any_nonempty(c: Column) -> Column:
    return F.coalesce(F.exists(c, lambda x: F.length(x) > 0), F.lit(False))


def text_length(c: Column) -> Column:
    return F.length(c).cast("int")


@dataclass(frozen=True)
class CustomField:
    """``source`` is a column of the landed issue; ``casts`` apply in order to the current value.

    ``changelog`` names the item field that records the field's history;
    ``old_casts`` turn a changelog old value into the same type (defaults to
    ``casts``).  Without ``changelog`` every version shows the current value.
    """

    name: str
    source: str
    casts: Sequence[Cast] = ()
    changelog: str | None = None
    old_casts: Sequence[Cast] | None = field(default=None)

    def current(self) -> Column:
        c = F.col(self.source)
        for cast in self.casts:
            c = cast(c)
        return c

    def old(self) -> Cast:
        chain = self.old_casts if self.old_casts is not None else self.casts

        def apply(c: Column) -> Column:
            for cast in chain:
                c = cast(c)
            return c

        return apply


def with_custom_fields(current: DataFrame, fields: Sequence[CustomField]) -> DataFrame:
    """Current issues with one column per custom field."""
    return current.select("issue_id", *[f.current().alias(f.name) for f in fields])


def custom_field_history(current: DataFrame, fields: Sequence[CustomField]) -> DataFrame:
    """Every issue version with the built-in and the custom fields as they stood."""
    tracked = [TrackedField(f.name, f.changelog, f.current(), f.old()) for f in fields if f.changelog]
    versions = issue_versions(current, history_fields() + tracked)
    static = [f for f in fields if not f.changelog]
    if static:
        versions = versions.join(with_custom_fields(current, static), "issue_id")
    return versions


def side_table(current: DataFrame, columns: dict[str, Column], keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """A keyed side table of values named on issues; the first row by ``order`` wins per key."""
    rows = current.select(*order, *[c.alias(n) for n, c in columns.items()]).filter(
        F.coalesce(*[F.col(k).isNotNull() for k in keys]))
    return keep_first(rows, list(keys), list(order)).select(*columns)


def with_child_table(issues: DataFrame, extractor: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                     order: Sequence[str]) -> DataFrame:
    """Rows a user extractor derives from issues, the first per key by ``order``."""
    rows = extractor(issues)
    return keep_first(rows, list(keys), list(order)).drop(*[c for c in order if c not in keys and c.startswith("_")])
