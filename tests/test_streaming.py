"""Streams equal their batch twins, also across a restart with new files arriving."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq

from compare import bag, diff
from devtrail.operators import health as H
from devtrail.plans import issue_jobs
from devtrail.streaming.health_stream import stream_host_health
from devtrail.streaming.issue_stream import stream_issue_versions


def place(files: list[str], folder: str, first: int) -> None:
    """Copy files into a stream's source folder with increasing modification times (arrival order)."""
    import os
    import shutil

    for i, f in enumerate(files):
        target = shutil.copy(f, folder)
        os.utime(target, (1_700_000_000 + first + i, 1_700_000_000 + first + i))


def split_by(path: str, column: str, parts: int, folder: str) -> list[str]:
    table = pq.read_table(path).sort_by(column)
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        f = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(chunk, f)
        files.append(f)
    return files


def test_issue_stream_restart_equals_batch(spark, odd):
    src = tempfile.mkdtemp(prefix="issue-src-")
    staging = tempfile.mkdtemp(prefix="issue-stage-")
    out = tempfile.mkdtemp(prefix="issue-out-")
    files = split_by(f"{odd}/tracker_issues.parquet", "fetched_at", 3, staging)
    place(files[:2], src, 0)
    stream_issue_versions(spark, src, f"{out}/issue", f"{out}/ckpt", max_files_per_trigger=1)
    place(files[2:], src, 2)
    got = stream_issue_versions(spark, src, f"{out}/issue", f"{out}/ckpt", max_files_per_trigger=1)
    want = issue_jobs.issue_history(spark, odd)
    a, b = bag(got.collect()), bag(want.collect())
    assert a == b, diff(a, b)


def test_health_stream_restart_equals_batch(spark, odd):
    src = tempfile.mkdtemp(prefix="health-src-")
    staging = tempfile.mkdtemp(prefix="health-stage-")
    out = tempfile.mkdtemp(prefix="health-out-")
    files = split_by(f"{odd}/health_lines.parquet", "received_at", 3, staging)
    place(files[:1], src, 0)
    stream_host_health(spark, src, f"{out}/rows", f"{out}/quarantine", f"{out}/ckpt", max_files_per_trigger=1)
    place(files[1:], src, 1)
    got = stream_host_health(spark, src, f"{out}/rows", f"{out}/quarantine", f"{out}/ckpt", max_files_per_trigger=1)
    lines = spark.read.parquet(f"{odd}/health_lines.parquet")
    want = H.health_rows(H.parse_health_lines(lines))
    a, b = bag(got.select(*want.columns).collect()), bag(want.collect())
    assert a == b, diff(a, b)


def _activity_walk(data_dir):
    """Rows in arrival order with a running watermark, written as a plain loop."""
    import datetime as dt
    import hashlib

    notes = pq.read_table(f"{data_dir}/review_notes.parquet").to_pylist()
    pushes = pq.read_table(f"{data_dir}/push_events.parquet").to_pylist()
    rows = [("note", n["note_id"], str(n["request_id"]), n["author_login"], n["author_type"], n["created_at"], n["landed_at"],
             tuple(sorted(n.items())))
            for n in notes]
    rows += [("push", p["event_id"], p["repo_name"], p["pusher_login"], None, p["pushed_at"], p["landed_at"],
              tuple(sorted(p.items())))
             for p in pushes]
    rows.sort(key=lambda r: r[6])
    best, newest, landed, out, seen = None, None, None, [], set()
    for src, i, ref, login, kind, t, at, whole in rows:
        if at != landed:  # rows that land together don't count for each other
            best, landed = newest, at
        late = best is not None and t < best - dt.timedelta(days=1)
        newest = t if newest is None else max(newest, t)
        if late:
            continue
        bot = (kind == "Bot") or (login or "").endswith("[bot]")
        group = (login or "").startswith("[") and "]\\" in (login or "")
        if bot or group or whole in seen:
            continue
        seen.add(whole)
        canon = (login or "").strip().lower()
        canon = canon[3:] if canon.startswith("ad\\") else canon
        author = hashlib.sha256(f"s4lt{canon}p3pp3r".encode()).hexdigest() if login is not None else None
        out.append((src, i, ref, author, t))
    return out


def test_review_activity_matches_walk(spark, odd):
    from devtrail.plans.stream_jobs import stream_review_activity

    got = bag(stream_review_activity(spark, odd).collect())
    want = bag(_activity_walk(odd))
    assert got == want, diff(got, want)


def test_review_activity_stream_in_pieces_equals_walk(spark, odd):
    """Both sources split by landing time and delivered over two runs give the same rows."""
    from devtrail.streaming.review_stream import stream_review_activity

    src = tempfile.mkdtemp(prefix="review-src-")
    staging = tempfile.mkdtemp(prefix="review-stage-")
    out = tempfile.mkdtemp(prefix="review-out-")
    import os

    notes_dir, pushes_dir = f"{staging}/n", f"{staging}/p"
    os.makedirs(notes_dir)
    os.makedirs(pushes_dir)
    notes = split_by(f"{odd}/review_notes.parquet", "landed_at", 3, notes_dir)
    pushes = split_by(f"{odd}/push_events.parquet", "landed_at", 3, pushes_dir)
    renamed = []
    for kind, files in (("review_notes", notes), ("push_events", pushes)):
        for i, f in enumerate(files):
            target = f"{staging}/{kind}-{i}.parquet"
            os.rename(f, target)
            renamed.append((i, target))
    first = [f for i, f in renamed if i == 0]
    rest = [f for i, f in sorted(renamed) if i > 0]
    place(first, src, 0)
    kwargs = dict(notes_glob="review_notes-*.parquet", pushes_glob="push_events-*.parquet")
    stream_review_activity(spark, src, f"{out}/a", f"{out}/c", "s4lt", "p3pp3r", **kwargs)
    place(rest, src, 10)
    got = bag(stream_review_activity(spark, src, f"{out}/a", f"{out}/c", "s4lt", "p3pp3r", **kwargs).collect())
    want = bag(_activity_walk(odd))
    assert got == want, diff(got, want)


def test_compacted_history_reads_the_same(spark, odd):
    """Readers see equal rows before, during and after a compaction, and no longer need the folders it covers."""
    import os

    from devtrail.streaming.issue_stream import compact, latest_history

    src, staging, out = (tempfile.mkdtemp(prefix=f"compact-{p}-") for p in ("src", "stage", "out"))
    place(split_by(f"{odd}/tracker_issues.parquet", "fetched_at", 5, staging), src, 0)
    whole = bag(stream_issue_versions(spark, src, f"{out}/issue", f"{out}/ckpt", max_files_per_trigger=1, compact_every=2).collect())
    assert sorted(os.listdir(f"{out}/issue/compacted")) == ["batch=1", "batch=3"]
    assert whole == bag(issue_jobs.issue_history(spark, odd).collect())
    opened = latest_history(spark, f"{out}/issue")
    compact(spark, f"{out}/issue", 4)
    os.remove(f"{out}/issue/compacted/batch=4/_SUCCESS")
    unfinished = latest_history(spark, f"{out}/issue")
    compact(spark, f"{out}/issue", 4)
    finished = latest_history(spark, f"{out}/issue")
    assert {f.rsplit("/", 2)[1] for f in finished.inputFiles()} == {"batch=4"}
    a, b, c = (bag(df.collect()) for df in (opened, finished, unfinished.select(*finished.columns)))
    assert a == b == c


def test_review_stream_reads_only_open_days(spark, odd):
    """Of rows over two years, only those of the last days are remembered, and fewer are read as time goes on."""
    import datetime as dt

    from devtrail.streaming.batches import folders
    from devtrail.streaming.review_stream import open_days, stream_review_activity

    out = tempfile.mkdtemp(prefix="review-days-")
    rows = stream_review_activity(spark, odd, f"{out}/a", f"{out}/c", "s4lt", "p3pp3r")
    assert rows.selectExpr("date(event_time) as day").distinct().count() > 50
    days = sorted(folders(spark, f"{out}/a/seen", "day"))
    assert 1 <= len(days) <= 3
    assert open_days(spark, f"{out}/a", dt.datetime.fromisoformat(days[-1]) + dt.timedelta(days=3), "1 DAY") == []


def in_folders(data_dir: str, *names: str) -> str:
    """Copies of these tables, each a folder of three files."""
    import os

    root = tempfile.mkdtemp(prefix="folders-")
    for name in names:
        os.makedirs(f"{root}/{name}.parquet")
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        third = -(-table.num_rows // 3)
        for i in range(3):
            pq.write_table(table.slice(i * third, third), f"{root}/{name}.parquet/part-{i}.parquet")
    return root


def test_health_stream_reads_a_table_of_several_files(spark, odd):
    from devtrail.plans import stream_jobs

    got = bag(stream_jobs.stream_host_health(spark, in_folders(odd, "health_lines")).collect())
    want = bag(stream_jobs.stream_host_health(spark, odd).collect())
    assert got and got == want, diff(got, want)


def test_issue_and_target_streams_read_tables_of_several_files(spark, odd):
    from devtrail.plans import stream_jobs

    folders = in_folders(odd, "tracker_issues", "metric_settings", "metric_types")
    for job in (stream_jobs.stream_issue_versions, stream_jobs.stream_target_changes):
        got, want = bag(job(spark, folders).collect()), bag(job(spark, odd).collect())
        assert got and got == want, diff(got, want)


def test_health_stream_without_files_is_empty(spark):
    src, out = tempfile.mkdtemp(prefix="health-none-"), tempfile.mkdtemp(prefix="health-out-")
    assert stream_host_health(spark, src, f"{out}/rows", f"{out}/quarantine", f"{out}/ckpt").count() == 0


def test_review_stream_reads_tables_of_several_files(spark, odd):
    from devtrail.plans.stream_jobs import stream_review_activity

    got = bag(stream_review_activity(spark, in_folders(odd, "review_notes", "push_events")).collect())
    want = bag(_activity_walk(odd))
    assert got == want, diff(got, want)


def test_review_stream_without_files_is_empty(spark):
    import os

    from devtrail.plans.stream_jobs import stream_review_activity

    src = tempfile.mkdtemp(prefix="review-none-")
    for name in ("review_notes", "push_events"):
        os.makedirs(f"{src}/{name}.parquet")
    assert stream_review_activity(spark, src).count() == 0
