"""Export files: the all-text encoding, JSON writers per project, and rule checks.

The export encoding writes every value as text: integers as decimal digits,
timestamps as ``YYYY-MM-DD HH:MM:SS`` (in the session time zone, UTC for the jobs), doubles without exponent, and a
missing value as ``"0"``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING = "0"


def _text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        out = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, T.TimestampNTZType):
        out = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        out = F.regexp_replace(F.format_number(c, 6).cast("string"), ",", "")
        out = F.regexp_replace(F.regexp_replace(out, r"0+$", ""), r"\.$", ".0")
    elif isinstance(dtype, T.BooleanType):
        out = F.when(c, "1").when(~c, "-1")
    else:
        out = c.cast("string")
    return F.coalesce(out, F.lit(MISSING))


def encode_text(df: DataFrame) -> DataFrame:
    """Every column as export text; NULL becomes ``"0"``."""
    return df.select(*[_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def write_export(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Write JSON Lines export parts, one folder per value of ``partition``.

    An empty table still gets its folder (Spark writes the commit marker), so
    readers see an empty table rather than a missing one.
    """
    w = df.write.mode("overwrite")
    if partition:
        w = w.partitionBy(partition)
    w.json(path)


def read_export(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an export written by ``write_export``: every column is text."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    return spark.read.schema(schema).json(path).select(*columns)


def validate(df: DataFrame, rules: list[tuple[str, str, Column]], keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Check rules ``(column, rule, ok_expression)``.

    Returns the violation counts per (column, rule), with no row for rules
    without violations, and the violating rows with the rules they break.
    """
    checks = F.array(*[
        F.when(~F.coalesce(ok, F.lit(False)), F.struct(F.lit(col).alias("column"), F.lit(rule).alias("rule")))
        for col, rule, ok in rules
    ])
    flagged = df.withColumn("__broken", F.filter(checks, lambda x: x.isNotNull()))
    bad = flagged.filter(F.size("__broken") > 0)
    counts = bad.select(*keys, F.explode("__broken").alias("b")).groupBy(
        F.col("b.column").alias("column"), F.col("b.rule").alias("rule")).agg(
        F.count_distinct(*keys).alias("violations"))
    return counts, bad.withColumnRenamed("__broken", "broken_rules")


def read_export_or_empty(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Like ``read_export``, but a missing export is an empty table with the same columns."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], ", ".join(f"`{c}` STRING" for c in columns))
    return read_export(spark, path, columns)


def decode_missing(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Turn export sentinels back into typed NULLs.

    ``columns`` maps a text column to its type; ``"0"`` means missing for
    the columns named here only (``"-1"`` too for measurement values).
    """
    out = df
    for c, dtype in columns.items():
        missing = F.col(c).isin("0", "-1") if dtype == "measurement" else (F.col(c) == "0")
        target = "bigint" if dtype == "measurement" else dtype
        out = out.withColumn(c, F.when(missing, F.lit(None)).otherwise(F.col(c)).try_cast(target))
    return out


def read_csv_dump(spark: SparkSession, path: str, names: dict[str, str]) -> DataFrame:
    """Read a CSV dump with a header row and rename localised headers through ``names``.

    Quoted fields may span lines.  Columns absent from ``names`` keep their header.
    """
    df = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return df.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in df.columns])
