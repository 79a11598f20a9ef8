"""Time columns.

Tracker texts carry a local offset that the history tables ignore: their
times are *wall clock* (``TIMESTAMP_NTZ``).  Other services send UTC text,
which becomes a real ``TIMESTAMP``.  Month, week and hour buckets are taken in
UTC; jobs pin the session time zone to UTC before bucketing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_FALLBACK = "1900-01-01 00:00:00"


def wall_clock(text: Column) -> Column:
    """First 19 characters of an ISO text, ``T`` read as a space; offset and fraction ignored."""
    return F.substring(text, 1, 19).try_cast("timestamp_ntz")


def wall_clock_or_fallback(text: Column) -> Column:
    """Export cast of dates: unparseable text becomes 1900-01-01 00:00:00."""
    return F.coalesce(wall_clock(text), F.lit(EPOCH_FALLBACK).cast("timestamp_ntz"))


def utc_text(text: Column) -> Column:
    """ISO 8601 UTC text (``...Z``, any precision) to a timestamp at whole seconds."""
    base = F.regexp_replace(F.substring(text, 1, 19), " ", "T")
    return F.try_to_timestamp(F.concat(base, F.lit("+00:00")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def local_time(text: Column, formats: Sequence[str]) -> Column:
    """A wall clock time in the first of ``formats`` that fits the whole text; NULL if none does."""
    return F.coalesce(*(F.try_to_timestamp(F.concat(text, F.lit(" +00")), F.lit(f"{f} x")) for f in formats)).cast("timestamp_ntz")


def utc_from_local(wall: Column, zone: Column | str) -> Column:
    """The instant at which clocks of ``zone`` show ``wall``.

    A time that a clock change repeats means its first occurrence.  One that a change
    skips is read as if the clocks had not changed yet, so it moves on by what was skipped.
    """
    return F.convert_timezone(F.lit(zone) if isinstance(zone, str) else zone, F.lit("UTC"), wall).cast("timestamp")


def local_from_utc(instant: Column, zone: Column | str) -> Column:
    """What clocks of ``zone`` show at an instant."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone) if isinstance(zone, str) else zone, instant.cast("timestamp_ntz"))


def second(ts: Column) -> Column:
    return F.date_trunc("second", ts)


def month_start(ts: Column) -> Column:
    """First day of the month (UTC for timestamps, as-is for wall clock)."""
    return F.trunc(ts, "month")


def iso_week_monday(ts: Column) -> Column:
    return F.date_trunc("week", ts).cast("date")


def moment(text: Column) -> Column:
    """The instant that an ISO text with an offset such as ``+0200`` names; NULL if it can't be read."""
    return F.regexp_replace(text, r"([+-]\d\d)(\d\d)$", "$1:$2").try_cast("timestamp")
