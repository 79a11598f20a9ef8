"""Host health lines as a stream, flattened and appended continuously.

Each micro-batch writes its status rows and its quarantined lines into
folders named by the batch id.  A batch replayed after a restart overwrites
its own folders, so every line is appended exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import health as H
from ..sources.tables import stream_table
from .batches import finished_batches

STATUS = "line_id BIGINT, project_key STRING, name STRING, checked_time TIMESTAMP, ok BOOLEAN, value DOUBLE, max DOUBLE"


def append_batch(batch: DataFrame, batch_id: int, table_dir: str, quarantine_dir: str) -> None:
    parsed = H.parse_health_lines(batch).cache()
    H.health_rows(parsed).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")
    H.quarantined(parsed).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
    parsed.unpersist()


def stream_host_health(spark: SparkSession, source: str, table_dir: str, quarantine_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Run the stream over the files in ``source`` (a folder; ``file_glob`` picks files or folders of files) until drained, then return the appended status rows."""
    lines = stream_table(spark, "health_lines", source, file_glob, max_files_per_trigger)
    q = (
        lines.writeStream
        .foreachBatch(lambda df, bid: append_batch(df, bid, table_dir, quarantine_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not finished_batches(spark, table_dir):
        return spark.createDataFrame([], STATUS)
    return spark.read.schema(STATUS).parquet(table_dir)
