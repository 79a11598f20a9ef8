"""Review notes and pushes as one stream: bot-filtered, pseudonymised, late rows dropped.

Event time is the note's ``created_at`` or the push's ``pushed_at``; rows
arrive in ``landed_at`` order.  The watermark at a row's arrival is the
greatest event time of rows with an earlier ``landed_at`` minus the allowed
delay; a row behind it is dropped.  State between batches is that greatest
event time, written per batch id.  A row identical to one already emitted is
not emitted again: hashes of emitted rows lie in a folder per day of their event
time, and a batch reads only the days that the watermark has not passed yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.privacy import canonical_login, is_bot, is_group_account, pseudonym
from ..operators.lateness import drop_late
from ..sources.tables import stream_table
from .batches import finished_batches, folders

#: The day of rows without an event time.
NO_DAY = "none"
OUTPUT = "source STRING, id BIGINT, request_or_repo STRING, author STRING, event_time TIMESTAMP, row_hash BIGINT"


def row_hash(rows: DataFrame) -> Column:
    """A hash of all columns that also tells which of them are NULL."""
    return F.xxhash64(*[x for c in rows.columns for x in (F.col(c).isNull(), F.col(c))]).alias("row_hash")


def note_events(notes: DataFrame) -> DataFrame:
    return notes.select(
        F.lit("note").alias("source"), F.col("note_id").alias("id"), F.col("request_id").cast("string").alias("request_or_repo"),
        F.col("author_login").alias("login"), F.col("author_type").alias("login_type"),
        F.col("created_at").alias("event_time"), "landed_at",
        row_hash(notes))


def push_events(pushes: DataFrame) -> DataFrame:
    return pushes.select(
        F.lit("push").alias("source"), F.col("event_id").alias("id"), F.col("repo_name").alias("request_or_repo"),
        F.col("pusher_login").alias("login"), F.lit(None).cast("string").alias("login_type"),
        F.col("pushed_at").alias("event_time"), "landed_at",
        row_hash(pushes))


def review_activity(events: DataFrame, salt: Column | str, pepper: Column | str, delay: str,
                    initial: Column | None = None) -> DataFrame:
    """Drop late rows, automated accounts and repeats; hash the author."""
    on_time = drop_late(events, "landed_at", "event_time", delay, initial)
    human = on_time.filter(~is_bot(F.col("login"), F.col("login_type")) & ~is_group_account(F.col("login")))
    once = human.dropDuplicates(["source", "id", "request_or_repo", "login", "event_time", "row_hash"])
    return once.select("source", "id", "request_or_repo",
                       pseudonym(canonical_login(F.col("login")), salt, pepper).alias("author"), "event_time", "row_hash")


PROJECTED = ("source STRING, id BIGINT, request_or_repo STRING, login STRING, login_type STRING, "
             "event_time TIMESTAMP, landed_at TIMESTAMP, row_hash BIGINT")


def _read(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    ids = finished_batches(spark, root, before)
    return spark.read.parquet(f"{root}/batch={ids[-1]}") if ids else None


SEEN = "source STRING, row_hash BIGINT, event_time TIMESTAMP, batch INT"


def open_days(spark: SparkSession, out_dir: str, best: dt.datetime | None, delay: str) -> list[str]:
    """Days of emitted rows that a repeat could still be on time for; rows without an event time have a day of their own."""
    days = folders(spark, f"{out_dir}/seen", "day")
    if best is None:
        return days
    first = spark.range(1).select((F.lit(best).cast("timestamp") - F.expr(f"INTERVAL {delay}")).cast("date").cast("string")).first()[0]
    return [d for d in days if d >= first or d == NO_DAY]


def _process(ready: DataFrame, out_dir: str, batch_id: int, salt: str, pepper: str, delay: str,
             best: dt.datetime | None, target: str) -> DataFrame:
    spark = ready.sparkSession
    rows = review_activity(ready, salt, pepper, delay, F.lit(best).cast("timestamp") if best is not None else None)
    days = open_days(spark, out_dir, best, delay)
    if days:
        emitted = spark.read.schema(SEEN).option("basePath", f"{out_dir}/seen").parquet(*[f"{out_dir}/seen/day={d}" for d in days]).where(F.col("batch") < batch_id)
        emitted = emitted.select(F.col("source").alias("__source"), F.col("row_hash").alias("__hash"), F.col("event_time").alias("__time"))
        rows = rows.join(emitted, (F.col("source") == F.col("__source")) & (F.col("row_hash") == F.col("__hash"))
                         & F.col("event_time").eqNullSafe(F.col("__time")), "left_anti")
    rows.write.mode("overwrite").parquet(target)
    return rows


def _remember(spark: SparkSession, out_dir: str, batch_id: int, best: dt.datetime | None, delay: str) -> None:
    """File the hashes of a batch's rows by day, but for rows whose repeats are late by now.

    A repeated batch has the same days, and replaces its own files there.
    """
    emitted = spark.read.schema(OUTPUT).parquet(f"{out_dir}/rows/batch={batch_id}")
    if best is not None:
        emitted = emitted.where(F.col("event_time").isNull() | (F.col("event_time") >= F.lit(best).cast("timestamp") - F.expr(f"INTERVAL {delay}")))
    day = F.coalesce(F.col("event_time").cast("date").cast("string"), F.lit(NO_DAY))
    emitted.select("source", "row_hash", "event_time", day.alias("day"), F.lit(batch_id).alias("batch")).repartition("day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(f"{out_dir}/seen")


def emit_batch(batch: DataFrame, batch_id: int, out_dir: str, salt: str, pepper: str, delay: str) -> None:
    """Merge both sources in arrival order.

    Rows wait in a buffer until every source has delivered a later
    ``landed_at``; only then is their place in the arrival order certain.
    State per batch id: the buffer, each source's greatest ``landed_at`` and
    the greatest event time processed.
    """
    spark = batch.sparkSession
    state = _read(spark, f"{out_dir}/state", batch_id)
    buffer = _read(spark, f"{out_dir}/buffer", batch_id)
    pool = batch.select(*[c.split()[0] for c in PROJECTED.split(", ")])
    if buffer is not None:
        pool = buffer.select(*pool.columns).unionByName(pool)
    seen = batch.groupBy("source").agg(F.max("landed_at").alias("landed"))
    if state is not None:
        seen = state.select("source", "landed").unionByName(seen).groupBy("source").agg(F.max("landed").alias("landed"))
    marks = {r["source"]: r["landed"] for r in seen.collect()}
    horizon = min(marks.values()) if len(marks) == 2 else None
    best = state.first()["best"] if state is not None else None
    if horizon is not None:
        ready = pool.filter(F.col("landed_at") < F.lit(horizon).cast("timestamp"))
        hold = pool.filter(F.col("landed_at") >= F.lit(horizon).cast("timestamp"))
    else:
        ready = pool.limit(0)
        hold = pool
    _process(ready, out_dir, batch_id, salt, pepper, delay, best, f"{out_dir}/rows/batch={batch_id}")
    hold.write.mode("overwrite").parquet(f"{out_dir}/buffer/batch={batch_id}")
    new_best = ready.agg(F.max("event_time").alias("m")).first()["m"]
    if best is not None and (new_best is None or best > new_best):
        new_best = best
    _remember(spark, out_dir, batch_id, new_best, delay)
    spark.createDataFrame([(k, v, new_best) for k, v in marks.items()],
                          "source STRING, landed TIMESTAMP, best TIMESTAMP").write.mode("overwrite").parquet(
        f"{out_dir}/state/batch={batch_id}")


def flush(spark: SparkSession, out_dir: str, salt: str, pepper: str, delay: str) -> None:
    """Process the buffer as if no further rows will arrive; written apart, replaced on every call."""
    ids = finished_batches(spark, f"{out_dir}/state")
    if not ids:
        return
    last = ids[-1]
    state = spark.read.parquet(f"{out_dir}/state/batch={last}")
    best = state.first()["best"]
    buffer = spark.read.parquet(f"{out_dir}/buffer/batch={last}")
    _process(buffer, out_dir, last + 1, salt, pepper, delay, best, f"{out_dir}/flush")


def stream_review_activity(spark: SparkSession, source: str, out_dir: str, checkpoint: str, salt: str, pepper: str,
                           delay: str = "1 DAY", notes_glob: str = "review_notes.parquet",
                           pushes_glob: str = "push_events.parquet") -> DataFrame:
    """Run both streams over ``source`` until drained; return the emitted rows plus the flushed buffer."""
    notes = stream_table(spark, "review_notes", source, notes_glob)
    pushes = stream_table(spark, "push_events", source, pushes_glob)
    events = note_events(notes).unionByName(push_events(pushes))
    q = (
        events.writeStream.foreachBatch(lambda df, bid: emit_batch(df, bid, out_dir, salt, pepper, delay))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    cols = ["source", "id", "request_or_repo", "author", "event_time"]
    if not finished_batches(spark, f"{out_dir}/state"):
        return spark.createDataFrame([], OUTPUT).select(*cols)
    flush(spark, out_dir, salt, pepper, delay)
    emitted = spark.read.schema(OUTPUT).parquet(f"{out_dir}/rows").select(*cols)
    return emitted.unionByName(spark.read.schema(OUTPUT).parquet(f"{out_dir}/flush").select(*cols))
