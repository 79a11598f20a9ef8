"""User-declared fields and child tables against plain Python over the same issues."""

from __future__ import annotations

import pyarrow.parquet as pq

from compare import bag, diff
from devtrail.plans import issue_jobs


def latest(rows):
    out = {}
    for r in rows:
        k = r["issue_id"]
        if k not in out or (r["fetched_at"], r["page_no"], r["item_no"]) > (
                out[k]["fetched_at"], out[k]["page_no"], out[k]["item_no"]):
            out[k] = r
    return out


def test_child_table_first_position_per_label(spark, odd):
    rows = latest(pq.read_table(f"{odd}/tracker_issues.parquet").to_pylist())
    want = []
    for r in rows.values():
        seen = set()
        for i, label in enumerate(r["labels"] or []):
            if label is not None and label not in seen:
                seen.add(label)
                want.append((r["issue_id"], label, i))
    got = bag(issue_jobs.issue_child_table(spark, odd).collect())
    assert got == bag(want), diff(got, bag(want))


def test_custom_fields_last_version_is_current(spark, odd):
    rows = latest(pq.read_table(f"{odd}/tracker_issues.parquet").to_pylist())
    df = issue_jobs.issue_custom_fields(spark, odd)
    last = {r["issue_id"]: r for r in df.collect()}
    by_issue = {}
    for r in df.collect():
        if r["issue_id"] not in by_issue or r["changelog_id"] > by_issue[r["issue_id"]]["changelog_id"]:
            by_issue[r["issue_id"]] = r
    assert set(last) == set(rows)
    for iid, r in rows.items():
        v = by_issue[iid]
        assert v["label_count"] == len(r["labels"] or [])
        assert v["flagged"] == any(x for x in (r["flagged"] or []))
        assert v["description_length"] == (len(r["description"]) if r["description"] is not None else None)
        assert v["resolution"] == r["resolution"]
