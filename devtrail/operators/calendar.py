"""Meeting calendars from sheet exports.

Columns are found by header, cells that contain a placeholder are blanked,
text is trimmed, and rows without a topic or a date are dropped.  A date is a
spreadsheet serial (days since 1899-12-30) or, when that is missing, a
weekday, week and year in the ``%w %W %Y`` sense: weekday 0 is Sunday, and
week 1 starts on the year's first Monday (days before it are week 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIAL_EPOCH = "1899-12-30"


def week_date(weekday: Column, week: Column, year: Column) -> Column:
    """Date of weekday (0 Sunday .. 6 Saturday) in week (Monday-based, week 0 before the first Monday) of year."""
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    iso_dow = ((F.dayofweek(jan1) + 5) % 7) + 1  # Monday 1 .. Sunday 7
    first_monday = F.date_add(jan1, ((8 - iso_dow) % 7).cast("int"))
    offset = (week - 1) * 7 + ((weekday + 6) % 7)
    return F.date_add(first_monday, offset.cast("int"))


def meeting_calendar(sheet: DataFrame, columns: dict[str, str], placeholders: list[str]) -> DataFrame:
    """``columns`` maps output names (topic, serial, weekday, week, year, location, ...) to sheet headers."""
    def cell(name: str) -> Column:
        header = columns.get(name)
        if header is None or header not in sheet.columns:
            return F.lit(None).cast("string")
        c = F.trim(F.col(f"`{header}`"))
        blank = F.lit(False)
        for p in placeholders:
            blank = blank | F.coalesce(F.lower(c).contains(p.lower()), F.lit(False))
        return F.when(blank | (c == ""), None).otherwise(c)

    serial = cell("serial").try_cast("double")
    by_serial = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(serial).cast("int"))
    by_week = week_date(cell("weekday").try_cast("int"), cell("week").try_cast("int"), cell("year").try_cast("int"))
    extra = [n for n in columns if n not in ("topic", "serial", "weekday", "week", "year")]
    out = sheet.select(
        cell("topic").alias("topic"), F.coalesce(F.when(serial.isNotNull(), by_serial), by_week).alias("date"),
        *[cell(n).alias(n) for n in extra])
    return out.filter(F.col("topic").isNotNull() & F.col("date").isNotNull())
