"""Jobs that write exports or spooled files and read them back, against plain walks."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from collections import defaultdict
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import bag, diff
from conftest import data_root
from devtrail.functions.times import local_from_utc, local_time, utc_from_local
from devtrail.operators.health import outages
from devtrail.operators.meetings import meeting_load, named_projects
from devtrail.plans import landed_jobs

FOLDERS = ["odd", "sf0.01"]
UTC = dt.timezone.utc


def rows(folder, name):
    return pq.read_table(f"{data_root()}/{folder}/{name}.parquet").to_pylist()


def hashed(value, salt, pepper):
    return None if value is None else hashlib.sha256(f"{salt}{value}{pepper}".encode()).hexdigest()


def commits_of(folder):
    return {(c["repo_name"], c["version_id"]): c for c in rows(folder, "vcs_commits")}.values()


@pytest.mark.parametrize("folder", FOLDERS)
def test_people_found_in_hashed_exports(spark, folder):
    entries = rows(folder, "config_entries")
    secrets = {e["project_key"]: e["secrets"] for e in entries if e["name"].startswith("secrets/")}
    people = {(r.project_key, r.person): (r.requests, r.notes, r.pushes) for r in landed_jobs.project_identity_export(spark, f"{data_root()}/{folder}").collect()}
    by_project = defaultdict(list)
    for c in commits_of(folder):
        if c["project_key"] is not None:
            by_project[c["project_key"]].append(c)

    def canonical(login, rules):
        for rule in rules or ():
            if re.match(re.escape(rule["prefix"]).replace("%", ".*").replace("_", "."), login, re.S):
                replaced = re.sub(rule["pattern"] or re.escape(rule["prefix"]).replace("%", ".*").replace("_", "."), re.sub(r"\$(\d)", r"\\\1", rule["replacement"] or "") if rule["pattern"] else "", login)
                return replaced.lower() if rule["mutate"] == "lower" else replaced
        return login

    want = []
    for e in entries:
        if not e["name"].startswith("account/"):
            continue
        account = e["account"] or dict.fromkeys(("login", "display_name", "mail"))
        for project in by_project:
            own = secrets.get(project) or {"salt": None, "pepper": None, "username_rules": None}
            mine = [c["commit_date"] for c in by_project[project] if (account["display_name"] is not None and c["author_name"] == account["display_name"]) or (account["mail"] is not None and c["author_email"] == account["mail"])]
            person = account["login"] and canonical(account["login"], own["username_rules"])
            if own["salt"] is not None and own["pepper"] is not None:
                person = hashed(person, own["salt"], own["pepper"])
            acts = people.get((project, person))
            if mine or acts:
                want.append((e["name"], project, len(mine), min(mine, default=None), max(mine, default=None), *(acts or (0, 0, 0))))
    got = bag(landed_jobs.person_data_report(spark, f"{data_root()}/{folder}").collect())
    want = bag([[v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r] for r in want])
    assert want and got == want, diff(got, want)
    assert len({r[1] for r in want if secrets.get(r[1], {}).get("salt")}) > 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_three_generations_of_exports(spark, folder):
    pushed, want = {p["repo_name"] for p in rows(folder, "push_events")}, []
    for c in commits_of(folder):
        day = c["commit_date"].strftime("%Y-%m-%d")
        export = 3 if day >= "2024-04-01" else 2 if day >= "2023-07-01" else 1
        if c["repo_name"] in pushed:
            size = c["size"] if export == 3 or export == 2 and c["size"] != 0 else None
            name = None if export == 1 and c["author_name"] == "0" else c["author_name"]
            kind = ("merge" if len(c["parents"]) > 1 else "commit") if export == 3 else None
            want.append((c["repo_name"], c["version_id"], export, kind, size, hashed(name, "s4lt", "p3pp3r"), c["commit_date"].replace(microsecond=0, tzinfo=None)))
    got = bag(landed_jobs.archived_export_merge(spark, f"{data_root()}/{folder}").collect())
    assert got == bag(want), diff(got, bag(want))
    assert {r[2] for r in want} == {1, 2, 3}


@pytest.mark.parametrize("folder", FOLDERS)
def test_outages_equal_a_walk_over_all_checks(spark, folder):
    known = {e["name"].removeprefix("project/") for e in rows(folder, "config_entries") if e["name"].startswith("project/")}
    checks = defaultdict(dict)
    for line in rows(folder, "health_lines"):
        try:
            listed = json.loads(line["payload"])
        except ValueError:
            continue
        for c in listed if isinstance(listed, list) and line["project_key"] in known else ():
            time = (c.get("lastCheck") or {}).get("time")
            if c.get("name") is not None and time is not None and c.get("isOk") is not None:
                own = checks[line["project_key"], c["name"]]
                own[time] = own.get(time, True) and c["isOk"]
    want = []
    for key, own in checks.items():
        began, failed = None, 0
        for time in sorted(own):
            if own[time] and began is not None:
                want.append((*key, began, time, failed))
                began, failed = None, 0
            elif not own[time]:
                began, failed = began if began is not None else time, failed + 1
        if began is not None:
            want.append((*key, began, None, failed))
    found = landed_jobs.host_outage_report(spark, f"{data_root()}/{folder}")
    got = bag(found.select("project_key", "name", F.unix_millis("started_at"), F.unix_millis("ended_at"), "failed_checks").collect())
    assert want and got == bag(want), diff(got, bag(want))


def test_outages_of_repeated_and_simultaneous_checks(spark):
    made = [("P", "disk", t, ok) for t, ok in ((5, True), (1, False), (2, True), (2, False), (1, False), (7, False), (9, False), (None, False), (8, None))]
    checks = spark.createDataFrame(made, "project_key string, name string, t int, ok boolean").withColumn("checked_time", F.timestamp_seconds(F.col("t") * 3600))
    got = {(r.started_at.timestamp() / 3600, r.ended_at and r.ended_at.timestamp() / 3600, r.failed_checks, r.hours) for r in outages(checks).collect()}
    assert got == {(1.0, 5.0, 2, 4.0), (7.0, None, 2, None)}


def test_clock_changes_in_both_directions(spark):
    """Skipped hours move on, repeated ones mean the first, as plain zone rules say."""
    zones = ["Europe/Berlin", "America/New_York", "Australia/Lord_Howe", "UTC"]
    days = [dt.datetime(2024, m, d) for m, d in ((3, 31), (10, 27), (3, 10), (11, 3), (10, 6), (4, 7), (7, 1))]
    walls = [(z, (day + dt.timedelta(minutes=15 * i)).isoformat()) for z in zones for day in days for i in range(20)]
    found = spark.createDataFrame(walls, "zone string, text string").withColumn("at", utc_from_local(local_time(F.col("text"), ["yyyy-MM-dd HH:mm", "yyyy-MM-dd'T'HH:mm:ss"]), F.col("zone")))
    for r in found.select("zone", "text", F.unix_seconds("at").alias("at"), local_from_utc(F.col("at"), F.col("zone")).alias("back")).collect():
        wall = dt.datetime.fromisoformat(r.text).replace(tzinfo=ZoneInfo(r.zone), fold=0)
        assert r.at == wall.timestamp(), r
        assert r.back == dt.datetime.fromtimestamp(r.at, ZoneInfo(r.zone)).replace(tzinfo=None)


def test_projects_named_in_texts(spark):
    keys = spark.createDataFrame([("AB",), ("AB-C",), ("$",), ("C.D",), ("X",)], "project_key string")
    texts = spark.createDataFrame([(1, "AB-C review"), (2, "xAB AB1 ab"), (3, "pay $ now"), (4, "CxD C.D"), (5, None), (6, "(AB) and AB"), (7, "C.Dx")], "id int, text string")
    assert sorted((r.id, r.project_key) for r in named_projects(texts, keys).collect()) == [(1, "AB"), (1, "AB-C"), (3, "$"), (4, "C.D"), (6, "AB")]


def plain_load(lines, commits, zone):
    """Minute by minute; all made-up times are whole minutes."""
    tz, latest = ZoneInfo(zone), {}
    for line in sorted(lines, key=lambda x: x["text_id"]):
        cells = json.loads(line["body"])
        latest[cells[0]] = cells
    reserved, made = defaultdict(set), defaultdict(set)
    projects = {c["project_key"] for c in commits if c["project_key"] is not None}
    for _, _, text, start, end, *_ in latest.values():
        try:
            first, last = (int(dt.datetime.strptime(t, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=tz).timestamp()) // 60 for t in (start, end))
        except (ValueError, TypeError):
            continue
        for p in projects:
            if re.search(f"(?<![A-Za-z0-9]){re.escape(p)}(?![A-Za-z0-9])", text or ""):
                reserved[p].update(range(first, last))
    days = defaultdict(lambda: [0, 0, 0])
    for p, minutes in reserved.items():
        for m in minutes:
            days[p, dt.datetime.fromtimestamp(m * 60, tz).date()][0] += 1
    for c in {(c["repo_name"], c["version_id"]): c for c in commits if c["project_key"] is not None}.values():
        at = c["commit_date"].replace(tzinfo=UTC)
        own = days[c["project_key"], at.astimezone(tz).date()]
        own[1] += 1
        own[2] += int(at.timestamp()) // 60 in reserved[c["project_key"]]
    return bag((p, day, minutes / 60, n, met) for (p, day), (minutes, n, met) in days.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_meeting_load_equals_a_walk_by_minutes(spark, folder):
    lines = [t for t in rows(folder, "landed_texts") if t["kind"] == "sheet" and t["source"] == "reservations"]
    want = plain_load(lines, rows(folder, "vcs_commits"), "Europe/Berlin")
    got = bag(landed_jobs.meeting_load_report(spark, f"{data_root()}/{folder}").collect())
    assert got == want, diff(got, want)


def test_meetings_over_clock_changes_and_midnight(spark):
    """Made-up reservations: overlapping, landed twice, over days on which clocks change."""
    times = [("1", "2024-03-30T22:00:00", "2024-03-31T05:00:00"), ("2", "2024-10-27T01:00:00", "2024-10-27T04:00:00"), ("3", "2024-10-27T02:30:00", "2024-10-27T02:45:00"),
             ("4", "2024-05-01T10:00:00", "2024-05-01T12:00:00"), ("4", "2024-05-01T11:00:00", "2024-05-01T12:00:00"), ("5", "2024-05-01T10:30:00", "2024-05-01T11:30:00"),
             ("6", "soon", "2024-05-01T11:30:00"), ("7", "2024-05-02T11:00:00", "2024-05-02T11:00:00"), ("8", "2024-05-01T14:00:00", "2024-05-03T00:00:00")]
    lines = [{"text_id": i, "kind": "sheet", "source": "reservations", "body": json.dumps([n, "", "AB demo", a, b, ""])} for i, (n, a, b) in enumerate(times)]
    dates = [dt.datetime(2024, 5, 1, 8, 30), dt.datetime(2024, 5, 1, 10, 0), dt.datetime(2024, 10, 27, 0, 40), dt.datetime(2024, 10, 26, 22, 30), dt.datetime(2024, 6, 1)]
    commits = [{"repo_name": "r", "version_id": str(i), "project_key": "AB", "commit_date": d} for i, d in enumerate(dates)]
    texts = spark.createDataFrame([tuple(x.values()) for x in lines], "text_id long, kind string, source string, body string")
    made = spark.createDataFrame([(*list(c.values())[:3], c["commit_date"].isoformat()) for c in commits], "repo_name string, version_id string, project_key string, commit_date string")
    got = bag(meeting_load(texts, made.withColumn("commit_date", F.col("commit_date").cast("timestamp")), "Europe/Berlin").collect())
    assert got == plain_load(lines, commits, "Europe/Berlin")
