"""Planning reports against plain Python walks."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from compare import bag, diff, duck_rows
from conftest import data_root
from devtrail.operators.defects import defect_origins
from devtrail.operators.forecast import weeks_needed
from devtrail.operators.sprint_features import with_velocity
from devtrail.operators.workflow import blocked_work
from devtrail.plans import report_jobs, vcs_jobs
from devtrail.sources.tables import SCHEMAS

FOLDERS = ["sf0.01", "odd"]


def current(folder):
    latest = {}
    for r in pq.read_table(f"{data_root()}/{folder}/tracker_issues.parquet").to_pylist():
        if r["issue_id"] not in latest or (r["fetched_at"], r["page_no"], r["item_no"]) > latest[r["issue_id"]][0]:
            latest[r["issue_id"]] = (r["fetched_at"], r["page_no"], r["item_no"]), r
    return [r for _, r in latest.values()]


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return 0.0


def walk_blockers(issues):
    """One breadth-first search an issue."""
    waiting = {i["issue_id"]: i for i in issues if i["status"] not in ("5", "6")}
    by_key, blockers = defaultdict(list), defaultdict(set)
    for i in waiting.values():
        by_key[i["issue_key"]].append(i["issue_id"])
    for i in waiting.values():
        for link in i["links"] or []:
            if link["link_type"] == "Blocks":
                for other in by_key[link["other_key"]]:
                    blocked, blocker = (other, i["issue_id"]) if link["direction"] == "outward" else (i["issue_id"], other)
                    blockers[blocked].add(blocker)
    out = set()
    for issue in list(blockers):
        far, ring, step = {}, {issue}, 0
        while ring:
            step += 1
            ring = {b for i in ring for b in blockers.get(i, ())} - set(far)
            far |= dict.fromkeys(ring, step)
        others = {b: d for b, d in far.items() if b != issue}
        size = sum(number(waiting[b]["story_points"]) for b in others)
        out.add((issue, sum(d == 1 for d in others.values()), len(others), issue in far, max(others.values(), default=0), round(size, 6)))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_blocked_work_equals_a_search_from_every_issue(spark, folder):
    got, want = report_jobs.blocked_work_report(spark, f"{data_root()}/{folder}").collect(), walk_blockers(current(folder))
    assert bag(got) == Counter(want), diff(bag(got), Counter(want))


def test_circular_waits_long_chains_and_shared_keys(spark):
    def issue(number, key, *blocks, status="1", points="2"):
        links = [("Blocks", None, None, "outward", b) for b in blocks]
        return {"issue_id": number, "issue_key": key, "status": status, "story_points": points, "links": [dict(zip(("link_type", "inward", "outward", "direction", "other_key"), x)) for x in links]}

    issues = [issue(1, "A-1", "A-2"), issue(2, "A-2", "A-1", "A-3"), issue(3, "A-3", "A-4"), issue(4, "A-4", "A-5", status="5"), issue(5, "A-5"), issue(6, "A-3", points="x"), issue(7, "A-7", "A-7")]
    issues += [issue(100 + i, f"B-{i}", f"B-{i + 1}", points=None) for i in range(12)]
    fields = ", ".join(f for f in SCHEMAS["tracker_issues"].split(", ") if f.split()[0] in ("issue_id", "issue_key", "status", "story_points"))
    links = "links ARRAY<STRUCT<link_type: STRING, inward: STRING, outward: STRING, direction: STRING, other_key: STRING>>"
    got = {tuple(r) for r in blocked_work(spark.createDataFrame(issues, f"{fields}, {links}")).collect()}
    assert got == walk_blockers(issues)
    assert {(1, 1, 1, True, 1, 2.0), (6, 1, 2, False, 2, 4.0), (7, 0, 0, True, 0, 0.0), (111, 1, 11, False, 11, 0.0)} <= got


def chances(remaining, paces, weeks):
    """For 0, 1, 2, ... weeks, how likely they finish ``remaining`` issues, adding one week at a time."""
    left, out = np.eye(1, max(remaining, 1))[0] * (remaining > 0), []
    for _ in range(weeks + 1):
        out.append(1 - left.sum())
        left = sum(np.r_[np.zeros(min(p, len(left))), left[: len(left) - min(p, len(left))]] for p in paces) / len(paces)
    return out


def fits(weeks, remaining, paces, certainty):
    f = chances(remaining, paces, weeks)
    return f[weeks] >= certainty - 0.02 and (weeks == 0 or f[weeks - 1] < certainty + 0.02)


@pytest.mark.parametrize("folder", FOLDERS)
def test_releases_are_forecast_from_every_past_week(spark, folder):
    done, remaining, unreleased = defaultdict(Counter), Counter(), set()
    for i in current(folder):
        for version in {v["id"] for v in i["fix_versions"] or [] if v["id"] is not None}:
            remaining[i["project_key"], version] += i["status"] not in ("5", "6")
        unreleased |= {(i["project_key"], v["id"]) for v in i["fix_versions"] or [] if v["id"] is not None and v["released"] is False}
        times = [h["created"][:19] for h in i["histories"] or [] if h["created"] for x in h["items"] or [] if x["field"] == "status" and x["to_id"] in ("5", "6")]
        if times:
            day = datetime.fromisoformat(min(times)).date()
            done[i["project_key"]][day - timedelta(days=day.weekday())] += 1
    got = report_jobs.release_forecast(spark, f"{data_root()}/{folder}").collect()
    assert {(r.project_key, r.release_id) for r in got} == unreleased and len(got) == len(unreleased)
    for r in got:
        weeks = done[r.project_key]
        assert r.remaining == remaining[r.project_key, r.release_id]
        if not weeks:
            assert r.mean_pace is None and r.weeks_50 == r.weeks_85 == (None if r.remaining else 0)
            continue
        paces = [weeks[min(weeks) + timedelta(days=7 * k)] for k in range((max(weeks) - min(weeks)).days // 7 + 1)]
        assert r.mean_pace == pytest.approx(np.mean(paces))
        assert fits(r.weeks_50, r.remaining, paces, 0.5) and fits(r.weeks_85, r.remaining, paces, 0.85)


@pytest.mark.parametrize("remaining", [1, 7, 400])
@pytest.mark.parametrize("units", [1 << 17, 100])
def test_weeks_for_uneven_paces(remaining, units):
    paces = [0, 0, 0, 3, 3, 11]
    found, counts = np.unique(paces, return_counts=True)
    half, most = weeks_needed(remaining, found, counts.astype(float), units=units)
    assert fits(half, remaining, paces, 0.5) and fits(most, remaining, paces, 0.85)


SPRINT_COUNTS = """
WITH projects AS (SELECT repo_name, min(project_key) AS project_key FROM vcs_commits WHERE project_key IS NOT NULL GROUP BY 1),
latest AS (SELECT request_id, repo_name FROM review_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1),
notes AS (SELECT project_key, created_at AS t FROM (SELECT DISTINCT * FROM review_notes) JOIN latest USING (request_id) JOIN projects USING (repo_name)),
listed AS (SELECT job_id, project_key, unnest(builds) AS b, generate_subscripts(builds, 1) AS place FROM ci_jobs),
built AS (SELECT project_key, b.result AS result, make_timestamp(b.started_ms * 1000) AS t FROM listed QUALIFY row_number() OVER (PARTITION BY job_id, b.number ORDER BY place) = 1),
measured AS (
  SELECT s.sprint_id, m.metric_uuid, CASE WHEN coalesce(scale, 'count') = 'count' THEN count_status ELSE percentage_status END = 'target_met' AS met
  FROM sprint_board s JOIN quality_measurements m ON m.project_key = s.project_key AND m."end" BETWEEN s.start_date AND s.end_date
  QUALIFY row_number() OVER (PARTITION BY s.sprint_id, m.metric_uuid ORDER BY m."end" DESC, m.measurement_id DESC) = 1
)
SELECT sprint_id, (SELECT count(*) FROM notes n WHERE n.project_key = s.project_key AND t BETWEEN start_date AND end_date),
  (SELECT count(*) FROM built b WHERE b.project_key = s.project_key AND t BETWEEN start_date AND end_date),
  (SELECT count(*) FROM built b WHERE b.project_key = s.project_key AND t BETWEEN start_date AND end_date AND result IN ('FAILURE', 'UNSTABLE')),
  (SELECT count(*) FROM measured m WHERE m.sprint_id = s.sprint_id), (SELECT count(*) FROM measured m WHERE m.sprint_id = s.sprint_id AND met)
FROM sprint_board s WHERE start_date IS NOT NULL AND end_date IS NOT NULL
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_sprint_features_equal_counts_over_whole_tables(spark, folder):
    data = f"{data_root()}/{folder}"
    got = report_jobs.sprint_feature_table(spark, data).collect()
    counted = bag((r.sprint_id, r.notes, r.builds, r.failed_builds, r.metrics, r.met) for r in got)
    want = bag(duck_rows(data, SPRINT_COUNTS))
    assert counted == want, diff(counted, want)
    dates = {r["sprint_id"]: (r["start_date"], r["end_date"]) for r in pq.read_table(f"{data}/sprint_board.parquet").to_pylist()}
    for r in got:
        ended = sorted((dates[o.sprint_id][1], o.sprint_id, o.done_points) for o in got if o.project_key == r.project_key and dates[o.sprint_id][1] <= dates[r.sprint_id][0])
        assert r.velocity == (pytest.approx(np.mean([e[2] for e in ended[-3:]])) if ended else None)
    churn = {(c.project_key, c.sprint_id): (c.commits, c.authors, c.insertions + c.deletions) for c in vcs_jobs.churn_per_sprint(spark, data).collect()}
    assert all((r.commits, r.authors, r.changed_lines) == churn.get((r.project_key, r.sprint_id), (0, 0, 0)) for r in got)


def test_empty_tables_give_empty_reports(spark, tmp_path):
    for name in ("tracker_issues", "vcs_commits", "file_changes"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (report_jobs.blocked_work_report, report_jobs.defect_origin_report, report_jobs.release_forecast, report_jobs.workflow_time_report):
        assert job(spark, str(tmp_path)).collect() == []


def scans(df, column):
    """How many scans of the plan read ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("FileScan" in line and column in line.partition("Batched")[0] for line in plan.splitlines())


def test_causes_of_bugs_come_from_one_pass_over_the_changes(spark, odd):
    assert scans(report_jobs.defect_origin_report(spark, odd), "new_path") == 1


def test_causes_of_bugs_with_missing_times_and_paths_and_repeated_rows(spark):
    day = lambda month, day: datetime(2024, month, day)
    bugs = [(1, "P-1", "1", "2024-03-10T12:00:00.000+0000"), (2, "P-2", "1", "unknown"), (3, "P-3", "2", "2024-03-10T12:00:00.000+0000"), (4, "P-1", "1", "2024-01-01T00:00:00.000+0000")]
    commits = [
        ("r", "undated", None, "", None), ("r", "old", ["undated"], None, day(1, 5)), ("r", "same month", [], "", day(3, 2)), ("r", "late", [], "", day(3, 11)),
        ("r", "fix", ["late"], "P-1, P-2 and P-3", day(4, 1)), ("r", "merge", ["fix", "late"], "P-1", day(4, 2)), ("r", "undated fix", [], "P-1", None), (None, "lost", [], "P-1", day(4, 3)),
    ]
    changes = [("r", "old", "a"), ("r", "old", "b"), ("r", "same month", "a"), ("r", "late", "a"), ("r", "late", "b"), ("r", "undated", "c"), ("r", "merge", "a"), (None, "lost", "a")]
    changes += [("r", fix, f) for fix in ("fix", "undated fix") for f in ("a", "a", "b", "c", "new", None)]
    got = defect_origins(
        spark.createDataFrame(bugs, "issue_id long, issue_key string, issuetype string, created string"),
        spark.createDataFrame(commits * 2, "repo_name string, version_id string, parents array<string>, message string, commit_date timestamp"),
        spark.createDataFrame(changes, "repo_name string, version_id string, new_path string"),
    )
    unknown = {(i, "r", fix, f, None, None) for i, fix in ((1, "undated fix"), (2, "fix"), (4, "undated fix")) for f in ("a", "b", "c", "new", None)}
    hours = lambda since: (datetime(2024, 3, 10, 12) - since).total_seconds() / 3600
    # Commits without a date count as the oldest.
    want = unknown | {(1, "r", "fix", "a", "same month", hours(day(3, 2))), (1, "r", "fix", "b", "old", hours(day(1, 5)))}
    want |= {(i, "r", "fix", f, "undated fix", None) for i, f in ((1, "c"), (1, "new"), (4, "a"), (4, "b"), (4, "c"), (4, "new"))}
    assert bag(got.collect()) == Counter(want), diff(bag(got.collect()), Counter(want))


def test_sprint_features_rebuild_issues_once(spark, odd):
    assert scans(report_jobs.sprint_feature_table(spark, odd), "histories") == 1


def test_velocity_of_sprints_that_touch_or_have_no_project(spark):
    day = lambda d: datetime(2024, 3, d)
    sprints = [(1, "P", 4.0, day(1), day(5)), (2, "P", 8.0, day(5), day(9)), (3, "P", None, day(5), day(9)), (4, "P", 1.0, day(9), day(9)), (5, "P", 2.0, day(20), day(10)), (6, None, 3.0, day(1), day(2)), (7, None, 5.0, day(3), day(4))]
    got = with_velocity(spark.createDataFrame(sprints, "sprint_id long, project_key string, done_points double, start_date timestamp, end_date timestamp"))
    # Sprint 4 starts as it ends, so it counts for itself; sprint 5 ends before it starts.
    assert {tuple(r)[:5]: r.velocity for r in got.collect()} == dict(zip(sprints, (None, 4.0, 4.0, 4.5, 1.5, None, 3.0)))
