"""The issue rewind against a straightforward per-issue walk written in plain Python.

The walk follows the rules directly: distinct change seconds, per field the
old value of the last item of a second, versions rebuilt by walking back from
the current state.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from compare import bag, diff
from devtrail.plans import issue_jobs

TRACKED = {"issuetype": "issuetype", "status": "status", "priority": "priority", "assignee": "assignee",
           "summary": "summary", "Story Points": "story_points", "Sprint": "sprint_id"}


def wall(text):
    if text is None:
        return None
    try:
        return dt.datetime.strptime(text[:19].replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def points(text):
    try:
        return float(text.strip()) if text is not None else None
    except ValueError:
        return None


def last_sprint(text):
    if text is None:
        return None
    try:
        return int(text.split(",")[-1].strip())
    except ValueError:
        return None


def current_sprint(sprints):
    import re

    if not sprints:
        return None
    body = sprints[-1].split("[")[-1]
    m = re.search(r"(?:^|,)id=([0-9]+)", body)
    return int(m.group(1)) if m else None


def cast(field, value):
    if field == "story_points":
        return points(value)
    if field == "sprint_id":
        return last_sprint(value)
    return value


def rewind(rows):
    latest = {}
    for r in rows:
        k = r["issue_id"]
        if k not in latest or (r["fetched_at"], r["page_no"], r["item_no"]) > (
                latest[k]["fetched_at"], latest[k]["page_no"], latest[k]["item_no"]):
            latest[k] = r
    out = {}
    for r in latest.values():
        cur = {"issuetype": r["issuetype"], "status": r["status"], "priority": r["priority"], "assignee": r["assignee"],
               "summary": r["summary"], "story_points": points(r["story_points"]), "sprint_id": current_sprint(r["sprints"])}
        seconds = {}
        for h in r["histories"] or []:
            t = wall(h["created"])
            if t is None:
                continue
            d = seconds.setdefault(t, {"author": None, "fields": {}, "attach": 0, "rank": None})
            d["author"] = h["author"]
            for it in h["items"] or []:
                f = it["field"]
                if f in TRACKED:
                    old = it["from_id"] if it["from_id"] is not None else it["from_text"]
                    d["fields"][TRACKED[f]] = cast(TRACKED[f], old)
                if f == "Attachment":
                    d["attach"] += (it["to_id"] is not None) - (it["from_id"] is not None)
                if f == "Rank" and it["to_text"] in ("Ranked higher", "Ranked lower"):
                    d["rank"] = 1 if it["to_text"] == "Ranked higher" else -1
        times = sorted(seconds)
        n = len(times)
        versions = [None] * (n + 1)
        state = dict(cur)
        attach = r["attachments"]
        for k in range(n, -1, -1):
            v = dict(state)
            v["attachments"] = attach
            if k == 0:
                v["updated"], v["updated_by"] = wall(r["created"]), r["creator"]
                v["changed_at"], v["author"], v["rank_change"] = wall(r["created"]), r["creator"], None
            else:
                d = seconds[times[k - 1]]
                v["updated"] = wall(r["updated"]) if k == n else times[k - 1]
                v["updated_by"] = d["author"]
                v["changed_at"], v["author"], v["rank_change"] = times[k - 1], d["author"], d["rank"]
                state.update(d["fields"])
                attach = max(0, attach - d["attach"])
            versions[k] = v
        if n > 0:
            versions[0]["sprint_id"] = versions[1]["sprint_id"]
        for k, v in enumerate(versions):
            out[(r["issue_id"], k)] = (r, v)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_history_matches_walk(spark, folder):
    from conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    rows = pq.read_table(f"{data_dir}/tracker_issues.parquet").to_pylist()
    want = bag(
        (iid, k, r["issue_key"], r["project_key"], v["issuetype"], v["status"], v["priority"], v["assignee"],
         v["summary"], v["story_points"], v["sprint_id"], v["updated"], v["updated_by"])
        for (iid, k), (r, v) in rewind(rows).items()
    )
    got = bag(issue_jobs.issue_history(spark, data_dir).collect())
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", ["odd"])
def test_attachments_and_attribution_match_walk(spark, folder):
    from conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    rows = pq.read_table(f"{data_dir}/tracker_issues.parquet").to_pylist()
    walk = rewind(rows)
    want_att = bag((iid, k, v["attachments"]) for (iid, k), (_, v) in walk.items())
    got_att = bag(issue_jobs.attachment_history(spark, data_dir).collect())
    assert got_att == want_att, diff(got_att, want_att)
    want_attr = bag((iid, k, v["changed_at"], v["author"], v["rank_change"]) for (iid, k), (_, v) in walk.items())
    got_attr = bag(issue_jobs.version_attribution(spark, data_dir).collect())
    assert got_attr == want_attr, diff(got_attr, want_attr)


def test_incremental_equals_full(spark, sf001):
    """On consistent landings (no later fetch rewriting the past) an incremental run equals a full one."""
    full = bag(issue_jobs.issue_history(spark, sf001).select(
        "issue_id", "changelog_id", "status", "assignee", "story_points", "sprint_id", "updated").collect())
    inc = bag(issue_jobs.issue_history_incremental(spark, sf001).collect())
    assert inc == full, diff(inc, full)


def test_sprint_status_summary_matches_walk(spark, odd):
    import pyarrow.parquet as pq2

    rows = pq2.read_table(f"{odd}/tracker_issues.parquet").to_pylist()
    walk = rewind(rows)
    last, people = {}, {}
    for (iid, k), (r, v) in walk.items():
        if iid not in last or k > last[iid][0]:
            last[iid] = (k, r, v)
        if v["updated_by"] is not None:
            people.setdefault(iid, set()).add(v["updated_by"])
    names = {b["sprint_id"]: b["name"] for b in pq2.read_table(f"{odd}/sprint_board.parquet").to_pylist()}
    groups = {}
    for iid, (_, r, v) in last.items():
        g = groups.setdefault((r["project_key"], v["sprint_id"], v["status"]), [0, None, set()])
        g[0] += 1
        if v["story_points"] is not None:
            g[1] = (g[1] or 0.0) + v["story_points"]
        g[2] |= people.get(iid, set())
    want = bag((p, s, names.get(s), st, n, pts, len(ppl)) for (p, s, st), (n, pts, ppl) in groups.items())
    got = bag(issue_jobs.sprint_status_summary(spark, odd).collect())
    assert got == want, diff(got, want)
