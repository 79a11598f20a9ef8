"""Jobs over landed texts and settings, against plain Python walks and small cases."""

import hashlib
import json
import re
import xml.etree.ElementTree as ET
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from devtrail.operators.ci import broken_stretches
from devtrail.operators.components import qualitative_metrics, targets_by_component
from devtrail.operators.declared_fields import declared_fields, ready_statuses
from devtrail.operators.delivery import named_issues
from devtrail.operators.identities import apply_rules
from devtrail.operators.issues import current_issues, issue_versions
from devtrail.operators.sources import source_inventory
from devtrail.plans import landed_jobs
from devtrail.sources import landed_pages
from devtrail.sources.tables import SCHEMAS, read_table, settings

FOLDERS = ["sf0.01", "odd"]


def rows(folder, name):
    return pq.read_table(f"{data_root()}/{folder}/{name}.parquet").to_pylist()


def utc(text):
    return datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None, microsecond=0)


def walk_archives(texts):
    """Every commit by repository and revision, read line by line."""
    out, diffs = {}, {}
    for t in sorted(texts, key=lambda t: t["text_id"]):
        if t["kind"] == "git":
            commit = None
            for line in t["body"].split("\n"):
                if line.startswith("commit "):
                    _, version, *parents = line.split()
                    commit = {"type": "merge" if len(parents) > 1 else "commit", "message": [], "counts": [0, 0, 0]}
                    if (t["source"], version) not in out:
                        out[t["source"], version] = commit
                elif line.startswith("Author: "):
                    commit["author"] = line[8:].strip().split(" <")[0]
                elif line.startswith("CommitDate: "):
                    commit["date"] = utc(line[12:].strip())
                elif line.startswith("    "):
                    commit["message"].append(line[4:])
                elif line.count("\t") >= 2:
                    added, removed, _ = line.split("\t", 2)
                    commit["counts"] = [a + b for a, b in zip(commit["counts"], (1, int(added.replace("-", "0")), int(removed.replace("-", "0"))))]
        elif t["kind"] == "diff" and (t["source"], str(t["number"])) not in diffs:
            counts, inside = [0, 0, 0], False
            for line in t["body"].split("\n"):
                if line.startswith("Index: "):
                    counts[0], inside = counts[0] + 1, False
                elif line.startswith("@@"):
                    inside = True
                elif inside and line[:1] in ("+", "-"):
                    counts[1 if line[0] == "+" else 2] += 1
            diffs[t["source"], str(t["number"])] = counts
        elif t["kind"] == "svn":
            for e in ET.fromstring(t["body"].encode()):
                commit = {"type": "commit", "author": e.findtext("author"), "message": [e.findtext("msg") or ""], "date": utc(e.findtext("date"))}
                out.setdefault((t["source"], e.get("revision")), commit)
    return {(*k, c["type"], c["author"], "\n".join(c["message"]), c["date"], *(c.get("counts") or diffs.get(k, [0, 0, 0]))) for k, c in out.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_archived_commits_equal_a_line_by_line_walk(spark, folder):
    got = landed_jobs.archived_history_import(spark, f"{data_root()}/{folder}").collect()
    want = walk_archives(rows(folder, "landed_texts"))
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_items_equal_a_walk(spark, folder):
    latest = {}
    for t in rows(folder, "landed_texts"):
        if t["kind"] == "page":
            try:
                page = json.loads(t["body"])
            except ValueError:
                continue
            latest[t["query_id"], t["url"]] = max(latest.get((t["query_id"], t["url"]), (datetime.min,)), (t["fetched_at"].replace(tzinfo=None), t["text_id"], t["source"], t["project_key"], page), key=lambda x: x[:2])
    want = Counter(
        (text_id, i, query, source, project, int(item["id"]), item.get("rev"))
        for (query, _), (_, text_id, source, project, page) in latest.items() for i, item in enumerate(page.get("value", page.get("values", page.get(source, []))))
    )
    assert Counter(tuple(r) for r in landed_jobs.landed_page_import(spark, f"{data_root()}/{folder}").collect()) == want


def texts(spark, *values):
    """Landed texts of (text_id, kind, url, query_id, issue_id, body), fetched at the same time."""
    made = [(i, kind, None, "work_items", url, query, issue, None, datetime(2024, 1, 1), body) for i, kind, url, query, issue, body in values]
    return spark.createDataFrame(made, SCHEMAS["landed_texts"])


def test_reports_on_pages(spark):
    pages = landed_pages.parsed_pages(texts(
        spark, (1, "page", "a", 1, None, '{"values": [{"id": 1}], "nextLink": "b"}'), (2, "page", "b", 2, None, '{"value": [], "paging": {"total": 3}}'),
        (3, "page", "c", None, None, '{"values": [{"id"'), (4, "page", "d", None, None, '{"work_items": [{"id": 7, "rev": 2}], "nextLink": "d"}'),
    ))
    current = landed_pages.current_pages(pages)
    assert [r.page_id for r in landed_pages.broken_pages(pages).collect()] == [3]
    assert [tuple(r) for r in landed_pages.missing_pages(current).collect()] == [(1, "b")]
    assert [tuple(r) for r in landed_pages.short_queries(current).collect()] == [(2, 0, 3)]


def entries(spark, *values):
    """Settings of (name, project_key, columns of its kind)."""
    return spark.createDataFrame([{"name": name, "project_key": project, name.split("/")[0]: kind} for name, project, kind in values], SCHEMAS["config_entries"])


CASTS = [
    ("int", "4.7", "4"), ("int", "x4", None), ("identifier", "12", "12"), ("identifier", "1.5", None), ("decimal", 3, "3.0"), ("decimal", "2.50", "2.5"), ("decimal", "NaN", None),
    ("boolean", "Yes", "1"), ("boolean", "No", "-1"), ("boolean", "Maybe", None), ("date", "2024-01-02T03:04:05.678+0100", "2024-01-02 03:04:05"), ("date", "2024-01-02", "2024-01-02"),
    ("date", "2 Jan", "1900-01-01 00:00:00"), ("date", None, None), ("flag", [], "0"), ("flag", None, "0"), ("flag", ["x"], "1"), ("labels", ["a", "a"], "2"), ("labels", "a b", "2"),
    ("labels", "", "0"), ("labels", None, "0"), ("str", "a\ud83d", "a?"), ("str", ["a"], None), ("ready_status", {"id": "2", "value": "<b>Ready</b>"}, "2"), ("ready_status", "2", None),
]


def test_casts_of_declared_fields(spark):
    settings = entries(spark, *((f"field/c{i:02}", None, {"field": f"f{i}", "casts": [cast]}) for i, (cast, _, _) in enumerate(CASTS)), ("field/key", None, {"primary_name": "key", "casts": ["str"]}))
    document = json.dumps({"key": "A-1", "fields": {f"f{i}": value for i, (_, value, _) in enumerate(CASTS)}})
    landed = texts(spark, (1, "document", "u", None, 5, '{"key": "old"}'), (2, "document", "u", None, 5, document))
    want = {f"c{i:02}": result for i, (_, _, result) in enumerate(CASTS) if result is not None} | {"key": "A-1"}
    assert {r.column_name: r.value for r in declared_fields(landed, settings).collect()} == want
    assert [tuple(r) for r in ready_statuses(landed, settings).collect()] == [("2", "Ready")]


def test_broken_branches(spark):
    def build(number, result, branch="main", building=False):
        return (number, branch, result, building, number * 3_600_000, 1_800_000)

    builds = [build(5, "SUCCESS"), build(4, "ABORTED"), build(3, "FAILURE"), build(3, "SUCCESS"), build(2, "UNSTABLE"), build(1, "SUCCESS"), build(6, None, None, True), build(7, "FAILURE", None)]
    jobs = spark.createDataFrame([(1, "s", "P", None, "j", builds), (2, "s", "P", None, "empty", [])], SCHEMAS["ci_jobs"])
    got = {(r.branch, r.broken_build, r.fixed_build, r.failed_builds, r.hours) for r in broken_stretches(jobs).collect()}
    assert got == {("main", 2, 5, 2, 3.5), (None, 7, None, 1, None)}


def test_login_rules(spark):
    rules = "array(named_struct('prefix', 'AD\\\\', 'pattern', null, 'replacement', null, 'mutate', 'lower'), named_struct('prefix', '%.%x', 'pattern', '^([a-z]+)[.]([a-z]+).*$', 'replacement', '$2.$1', 'mutate', null))"
    logins = spark.createDataFrame([("AD\\Ann",), ("ad\\Ann",), ("bob.dox1",), ("bob",)], "login string")
    got = [r[0] for r in logins.select(apply_rules(F.col("login"), F.expr(rules))).collect()]
    assert got == ["ann", "ad\\Ann", "dox.bob", "bob"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_people_of_projects_equal_a_walk(spark, folder):
    project = {}
    for c in rows(folder, "vcs_commits"):
        if c["project_key"] is not None:
            project[c["repo_name"]] = min(project.get(c["repo_name"], c["project_key"]), c["project_key"])
    secrets = {e["project_key"]: e["secrets"] for e in rows(folder, "config_entries") if e["name"].startswith("secrets/")}
    requests = {r["request_id"]: r for r in sorted(rows(folder, "review_requests"), key=lambda r: r["fetched_at"])}
    acts = [(r["repo_name"], r["author_login"], 0) for r in requests.values()]
    acts += [(requests[n["request_id"]]["repo_name"], n["author_login"], 1) for n in {repr(n): n for n in rows(folder, "review_notes")}.values() if n["request_id"] in requests]
    acts += [(p["repo_name"], p["pusher_login"], 2) for p in {p["event_id"]: p for p in rows(folder, "push_events")}.values()]
    want = {}
    for repo, login, kind in acts:
        if repo not in project or login is None:
            continue
        own = secrets.get(project[repo]) or {"salt": None, "pepper": None, "username_rules": None}
        for rule in own["username_rules"] or []:
            like = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in rule["prefix"])
            if re.match(like, login, re.S):
                login = re.sub(rule["pattern"] or like, re.sub(r"\$(\d)", r"\\\1", rule["replacement"] or ""), login)
                login = login.lower() if rule["mutate"] == "lower" else login
                break
        hashed = own["salt"] is not None and own["pepper"] is not None
        person = hashlib.sha256((own["salt"] + login + own["pepper"]).encode()).hexdigest() if hashed else login
        want.setdefault((project[repo], person, hashed), [0, 0, 0])[kind] += 1
    got = landed_jobs.project_identity_export(spark, f"{data_root()}/{folder}").collect()
    assert len(got) == len(want) and {tuple(r[:3]): list(r[3:]) for r in got} == want


def test_addresses_of_sources(spark):
    def source(n, kind, url):
        return f"source/{n}", "P", {"source_type": kind, "url": url}

    settings = entries(
        spark, ("host/old.test", None, {"new_host": "git.test:8080", "group_name": "team"}), ("host/git.test:8080", None, {"protocol": "https", "strip": "code", "group_name": "team"}),
        source(1, "git", "me@old.test:p/tool.git"), source(2, "gitlab", "http://u:x@GIT.test:8080/code/team/p-tool/"), source(3, "git", "ssh://git@git.test:8080/code/other/x"),
        source(4, "svn", "https://svn.test/p/trunk/"), source(5, "tfs", "https://tfs.test/Main/P/_git/Tool"), source(6, "ci", "https://ci.test/"), source(7, "git", None), source(8, "github", "ssh://git@hub.test/a/b"),
    )
    assert {tuple(r[1:]) for r in source_inventory(settings).collect()} == {
        ("https://git.test:8080/code/team/p-tool", "https://git.test:8080/code/team", True, 2), ("https://git.test:8080/code/other/x", "https://git.test:8080/code/other", False, 1),
        ("https://svn.test/p", None, True, 1), ("https://tfs.test/main/p/_git/tool", "https://tfs.test/main/p", True, 1), ("https://ci.test", "https://ci.test", True, 1),
        ("http://hub.test/a/b", "http://hub.test/a", True, 1),
    }


def test_keys_named_in_texts(spark):
    texts = spark.createDataFrame([("AB-1, xAB-2 AB-3x (AB-12) AB-1 ab-1 X_AB-4", None)], "a string, b string")
    assert texts.select(named_issues("a", "b")).first()[0] == ["AB-1", "xAB-2", "AB-12", "ab-1", "AB-4"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_sprint_scope_equals_a_walk(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    got = landed_jobs.sprint_scope_report(spark, data_dir).collect()
    history = {}
    for v in issue_versions(current_issues(read_table(spark, data_dir, "tracker_issues"))).orderBy("issue_id", "changelog_id").collect():
        history.setdefault(v.issue_id, []).append(v)

    def states(time):
        return {i: past[-1] for i, versions in history.items() if (past := [v for v in versions if v.changed_at <= time])}

    sprints = [s for s in read_table(spark, data_dir, "sprint_board").distinct().collect() if s.start_date and s.end_date]
    want = {}
    for s in sprints:
        start, end = ({i: v for i, v in states(t).items() if v.sprint_id == s.sprint_id} for t in (s.start_date, s.end_date))
        done = [v for v in end.values() if str(v.status) in ("5", "6")]
        want[s.sprint_id] = (s.project_key, len(start), len(end.keys() - start.keys()), len(start.keys() - end.keys()), len(done), sum(v.story_points or 0 for v in start.values()), sum(v.story_points or 0 for v in done))
    assert len(got) == len(want) and {r.sprint_id: tuple(r[1:]) for r in got} == want


def test_every_component_has_a_target_row_for_every_metric(spark, sf001):
    entries = read_table(spark, sf001, "config_entries")
    components = {r.key for r in settings(entries, "component").collect()}
    metrics = {r.metric for r in qualitative_metrics(entries).collect()}
    found = [(r.component, r.metric) for r in targets_by_component(entries).collect()]
    assert components and metrics and sorted(found) == sorted((c, m) for c in components for m in metrics)
