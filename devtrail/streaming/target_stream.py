"""Report snapshots as a stream, replayed into target versions.

Spark's state store keeps, per report, the latest snapshot seen (it may still
grow if its rows arrive over several batches) and the snapshot before it, with
which it is compared.  A batch therefore reads the state of the reports it
touches and of no others.  It writes their target rows to a folder named by its
id, along with the time from which on they replace earlier ones, which readers
apply.  A batch replayed after a restart starts from the same state and rewrites
its own folder.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators import quality as Q
from ..sources.tables import stream_table
from .batches import finished_batches, read_batches

SETTINGS = ["target", "low_target", "debt_target", "comment", "scale", "direction"]
TARGETS = ("report_uuid STRING, version_time TIMESTAMP, metric_uuid STRING, target STRING, low_target STRING, "
           "debt_target STRING, comment STRING, scale STRING, direction STRING")
#: Times are microseconds, so that neither Python nor a time zone rounds or moves them.
REPLAYED = "report_uuid STRING, at BIGINT, metric_uuid STRING, settings ARRAY<STRING>, replaces_from BIGINT"


def replay(key: tuple[str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Targets that are new or changed in each snapshot of a report, from its last two known snapshots and new rows.

    The first row has no metric; it says from which time on the others replace earlier ones.
    """
    known = {int(t): s for t, s in json.loads(state.get[0]).items()} if state.exists else {}
    snapshots = defaultdict(dict, {t: dict(s) for t, s in known.items()})
    for part in parts:
        for at, metric, settings in zip(part["at"], part["metric_uuid"], part["settings"]):
            snapshots[int(at)][metric] = [None if s is None else str(s) for s in settings]
    times = sorted(snapshots)
    # Of two known snapshots, the earlier one is only compared with.
    base = min(known) if len(known) > 1 else None
    rows = [(key[0], 0, None, None, max(known, default=None))]
    for before, at in zip([None, *times], times):
        if base is None or at > base:
            earlier = snapshots[before] if before is not None else {}
            rows += [(key[0], at, m, s, None) for m, s in snapshots[at].items() if m not in earlier or earlier[m] != s]
    state.update((json.dumps({t: snapshots[t] for t in times[-2:]}),))
    found = pd.DataFrame(rows, columns=["report_uuid", "at", "metric_uuid", "settings", "replaces_from"])
    yield found.astype({"replaces_from": "Int64"})


def current_targets(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Target rows of all batches without those that a later batch of their report replaced; None before the first batch."""
    ids = finished_batches(spark, out_dir)
    if not ids:
        return None
    stored = read_batches(spark, out_dir, ids)
    later = Window.partitionBy("report_uuid").orderBy("batch")
    final = stored.where("metric_uuid is null").select("report_uuid", "batch", F.lead("replaces_from").over(later).alias("until"))
    rows = stored.where("metric_uuid is not null").join(final, ["report_uuid", "batch"]).where("until is null or at < until")
    return rows.select("report_uuid", F.timestamp_micros("at").alias("version_time"), "metric_uuid", *(F.col("settings")[i].alias(c) for i, c in enumerate(SETTINGS)))


def stream_target_changes(spark: SparkSession, source: str, types: DataFrame, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Run the stream over the files in ``source`` until drained; return the target rows."""
    settings = stream_table(spark, "metric_settings", source, file_glob, max_files_per_trigger)
    rows = Q.target_rows(settings, types).select(
        "report_uuid", F.unix_micros("snapshot_at").alias("at"), "metric_uuid", F.array(*SETTINGS).alias("settings"))
    changes = rows.groupBy("report_uuid").applyInPandasWithState(replay, REPLAYED, "snapshots STRING", "append", GroupStateTimeout.NoTimeout)
    q = (
        changes.writeStream.outputMode("append")
        .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(f"{out_dir}/batch={bid}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    out = current_targets(spark, out_dir)
    return spark.createDataFrame([], TARGETS) if out is None else out
