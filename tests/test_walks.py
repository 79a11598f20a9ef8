"""Jobs without a simple SQL statement against plain Python walks over the same rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from compare import bag, diff
from devtrail.plans import issue_jobs, vcs_jobs
from test_graph import PATTERNS, closure, load
from test_issue_rewind import wall


def latest(issue_rows):
    out = {}
    for r in issue_rows:
        k = r["issue_id"]
        if k not in out or (r["fetched_at"], r["page_no"], r["item_no"]) > (
                out[k]["fetched_at"], out[k]["page_no"], out[k]["item_no"]):
            out[k] = r
    return out


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def test_link_intervals(spark, odd):
    cur = latest(rows(odd, "tracker_issues"))
    defs = []
    for iid in sorted(cur):
        for pos, link in enumerate(cur[iid]["links"] or []):
            if link["link_type"] is None:
                continue
            for sub, (phrase, out) in enumerate(((link["inward"], -1), (link["outward"], 1))):
                if phrase:
                    defs.append(((iid, pos, sub), phrase, link["link_type"], out))
    phrases = {}
    for _, phrase, kind, out in sorted(defs, key=lambda d: d[0]):
        phrases[phrase] = (kind, out)
    now = {}
    for r in cur.values():
        for link in r["links"] or []:
            if link["other_key"] and link["link_type"]:
                key = (r["issue_key"], link["other_key"], link["link_type"], -1 if (link["direction"] or "").lower() == "inward" else 1)
                now[key] = [None, None, True]
    found = dict(now)
    for r in cur.values():
        for h in r["histories"] or []:
            t = wall(h["created"])
            if t is None:
                continue
            for it in h["items"] or []:
                if it["field"] != "Link":
                    continue
                add = it["to_id"] is not None or it["to_text"] is not None
                text = it["to_text"] if add else it["from_text"]
                target = it["to_id"] if add else it["from_id"]
                if text is None or target is None:
                    continue
                matches = sorted(((text.find(p), -len(p), p) for p in phrases if p in text))
                if not matches:
                    continue
                known = [m for m in matches if (r["issue_key"], target, *phrases[m[2]]) in now]
                pick = known[0][2] if known else max(matches, key=lambda m: (m[0], -m[1]))[2]
                key = (r["issue_key"], target, *phrases[pick])
                cell = found.setdefault(key, [None, None, False])
                if add:
                    cell[0] = t if cell[0] is None else min(cell[0], t)
                else:
                    cell[1] = t if cell[1] is None else max(cell[1], t)
    want = bag((*k, v[0], v[1], v[2]) for k, v in found.items())
    got = bag(issue_jobs.link_intervals(spark, odd).collect())
    assert got == want, diff(got, want)


def parse_sprint(text):
    body = text.rsplit("[", 1)[-1]
    if "]" in body:
        body = body[: body.rindex("]")]
    kv = []
    for part in body.split(",") if body else []:
        if "=" in part:
            k, v = part.split("=", 1)
            kv.append([k, v])
        elif kv:
            kv[-1][1] += "," + part
    out = {}
    for k, v in kv:
        out.setdefault(k, None if v == "<null>" else v)
    return out


def test_sprint_dimension(spark, odd):
    parsed = {}
    for r in sorted(rows(odd, "tracker_issues"), key=lambda r: (r["fetched_at"], r["page_no"], r["item_no"])):
        for s in r["sprints"] or []:
            d = parse_sprint(s)
            try:
                sid = int(d.get("id"))
            except (TypeError, ValueError):
                continue
            if sid not in parsed:
                parsed[sid] = (sid, d.get("name"), wall(d.get("startDate")), wall(d.get("endDate")),
                               wall(d.get("completeDate")), int(d["rapidViewId"]) if (d.get("rapidViewId") or "").isdigit() else None)
    for b in rows(odd, "sprint_board"):
        naive = [x.replace(tzinfo=None) if x is not None else None for x in (b["start_date"], b["end_date"], b["complete_date"])]
        parsed[b["sprint_id"]] = (b["sprint_id"], b["name"], *naive, b["board_id"])
    got = bag(issue_jobs.sprint_dimension(spark, odd).collect())
    want = bag(parsed.values())
    assert got == want, diff(got, want)


def sprint_match(sprints, ts, allowed=None):
    order = sorted(sprints, key=lambda s: (s["start_date"], s["sprint_id"]))
    idx = None
    for i, s in enumerate(order):
        if s["start_date"] <= ts:
            idx = i
    if idx is None:
        return None
    if ts > order[idx]["end_date"]:
        idx -= 1
        if idx < 0 or not (order[idx]["start_date"] <= ts <= order[idx]["end_date"]):
            return None
    if allowed is None:
        return order[idx]["sprint_id"]
    while idx >= 0 and order[idx]["start_date"] <= ts <= order[idx]["end_date"]:
        if allowed(order[idx]):
            return order[idx]["sprint_id"]
        idx -= 1
    return None


@pytest.mark.parametrize("which", ["plain", "allowed"])
def test_sprint_attribution(spark, odd, which):
    board = defaultdict(list)
    for s in rows(odd, "sprint_board"):
        if s["start_date"] is not None and s["end_date"] is not None:
            board[s["project_key"]].append(s)
    allowed = (lambda s: "Team B" not in (s["name"] or "")) if which == "allowed" else None
    commits, _, _ = load(odd)
    want = bag((k[0], k[1], sprint_match(board[c["project_key"]], c["commit_date"], allowed)) for k, c in commits.items())
    job = vcs_jobs.sprint_at_time if which == "plain" else vcs_jobs.allowed_sprint_at_time
    got = bag(job(spark, odd).collect())
    assert got == want, diff(got, want)


KEYS = ["target", "near_target", "debt_target", "comment", "scale", "direction"]
PATTERN = re.compile(r"^(.*) changed the (.*) of metric '(.*)' of subject '(.*)' in report '(.*)' from '(.*)' to '(.*)'\.$")


def test_commit_history_export(spark, odd):
    commits, parents, children = load(odd)
    changes = defaultdict(lambda: [0, 0, 0])
    for r in rows(odd, "file_changes"):
        c = commits.get((r["repo_name"], r["version_id"]))
        if c is None:
            continue
        first = c["parents"][0] if c["parents"] else None
        if r["parent_id"] == first:
            cell = changes[(r["repo_name"], r["version_id"])]
            cell[0] += r["insertions"] or 0
            cell[1] += r["deletions"] or 0
            cell[2] += 1
    board = defaultdict(list)
    for s in rows(odd, "sprint_board"):
        if s["start_date"] is not None and s["end_date"] is not None:
            board[s["project_key"]].append(s)

    def branch(k):
        desc = closure(k, children) - {k}
        merges = [commits[m] for m in desc if len(commits[m]["parents"]) > 1]
        best = min(merges, key=lambda c: (c["commit_date"], c["version_id"]), default=None)
        if best is None:
            return None
        for p in PATTERNS:
            m = re.match(p, best["message"])
            if m:
                return m.group(1)
        return None

    def h(v):
        return hashlib.sha256(f"s4lt{v}p3pp3r".encode()).hexdigest() if v is not None else None

    want = []
    for k, c in commits.items():
        ins, dels, files = changes[k]
        want.append((k[0], k[1], "merge" if len(c["parents"]) > 1 else "commit",
                     sprint_match(board[c["project_key"]], c["commit_date"]), ins, dels, files, ins + dels, branch(k),
                     h(c["author_email"]), h(c["author_name"]), c["commit_date"], c["author_date"], c["size"]))
    got = bag(vcs_jobs.commit_history_export(spark, odd).collect())
    assert got == bag(want), diff(got, bag(want))


def test_external_projects(spark, odd):
    cur = latest(rows(odd, "tracker_issues"))
    owner = {r["issue_key"]: r["project_key"] for r in cur.values()}
    want = set()
    for r in cur.values():
        refs = [("parent", r["parent_key"])] + [("link", link["other_key"]) for link in r["links"] or []]
        for field, ref in refs:
            if ref is None:
                continue
            other = owner.get(ref)
            want.add((r["issue_id"], field, ref, other if other is not None and other != r["project_key"] else None))
    got = issue_jobs.external_project_resolution(spark, odd).collect()
    assert bag(got) == bag(want), diff(bag(got), bag(want))
