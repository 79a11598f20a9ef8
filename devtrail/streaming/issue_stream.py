"""Issue pages as a stream, merged into the issue history table.

Each micro-batch keeps the latest fetch of every issue it carries, rebuilds
those issues' versions and writes them to a folder named by its batch id.
Nothing stored is read or written again: readers take every issue from the
batch with its latest fetch, the later batch on equal times.  A batch replayed
after a restart rewrites its own folder, so no row is lost or repeated.

Every so many batches the current history is written to one folder.  Readers
follow the last one that is complete and take only later batches from their
own folders.  Earlier folders stay for readers that already opened them; nothing
reads them afterwards, so whoever runs the stream can remove them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import issues as I
from ..sources.tables import SCHEMAS, stream_table, table_path
from .batches import finished_batches, read_batches

#: Batches after which the history is written to one folder again.
COMPACT_EVERY = 100

HISTORY_COLUMNS = ["issue_id", "changelog_id", "issue_key", "project_key", "issuetype", "status", "priority",
                   "assignee", "summary", "story_points", "sprint_id", "updated", "updated_by"]


def _latest(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    whole = finished_batches(spark, f"{table_dir}/compacted", before)
    ids = [i for i in finished_batches(spark, f"{table_dir}/fetches", before) if not whole or i > whole[-1]]
    parts = [spark.read.parquet(f"{table_dir}/compacted/batch={whole[-1]}")] if whole else []
    parts += [read_batches(spark, f"{table_dir}/fetches", ids).withColumnRenamed("batch", "from_batch")] if ids else []
    if not parts:
        return None
    stored = reduce(DataFrame.unionByName, parts)
    latest = stored.groupBy("issue_id").agg(F.max(F.struct("fetched_at", "from_batch"))["from_batch"].alias("from_batch"))
    return stored.join(latest, ["issue_id", "from_batch"], "left_semi")


def latest_history(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The versions of every issue as of its latest fetch; None before the first batch."""
    found = _latest(spark, table_dir)
    return found and found.drop("from_batch")


def compact(spark: SparkSession, table_dir: str, through: int) -> None:
    """Write the history after batch ``through`` to one folder, which replaces the folders of these batches for readers."""
    found = _latest(spark, table_dir, through + 1)
    if found is not None:
        found.write.mode("overwrite").parquet(f"{table_dir}/compacted/batch={through}")


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str, compact_every: int = COMPACT_EVERY) -> None:
    current = I.current_issues(batch)
    fresh = I.history_table(I.issue_versions(current)).join(current.select("issue_id", "fetched_at"), "issue_id")
    fresh.write.mode("overwrite").parquet(f"{table_dir}/fetches/batch={batch_id}")
    if (batch_id + 1) % compact_every == 0 and batch_id not in finished_batches(batch.sparkSession, f"{table_dir}/compacted"):
        compact(batch.sparkSession, table_dir, batch_id)


def stream_issue_versions(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, file_glob: str | None = None,
                          compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Run the stream over the files in ``source`` (a folder; ``file_glob`` picks files or folders of files) until drained, then return the merged history."""
    stream = stream_table(spark, "tracker_issues", source, file_glob, max_files_per_trigger)
    q = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, table_dir, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    out = latest_history(spark, table_dir)
    if out is None:
        return spark.createDataFrame([], I.history_table(I.issue_versions(I.current_issues(
            spark.createDataFrame([], SCHEMAS["tracker_issues"])))).schema)
    return out.select(*HISTORY_COLUMNS)


def issue_pages_path(data_dir: str) -> str:
    return table_path(data_dir, "tracker_issues")
