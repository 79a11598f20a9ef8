"""Project tables, build catalogues, reservations and churn against small cases and plain versions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from compare import bag, diff
from devtrail.operators import ci, projects
from devtrail.operators.declared_fields import declared_fields, unknown_casts
from devtrail.operators.reservations import matched_patterns
from devtrail.plans import vcs_jobs
from devtrail.sources.tables import SCHEMAS

TEAM = ("page INT, repo_name STRING, team_name STRING, description STRING, members ARRAY<STRUCT<user: STRING, username: STRING>>, "
        "iterations ARRAY<STRUCT<name: STRING, start: STRING, end: STRING>>")


def test_team_tables_keep_the_first_of_each(spark):
    pages = spark.createDataFrame([
        (2, "r", "A", "later", [("Ann", "ann2"), ("Cy", "cy")], [("S1", "2024-02-01T00:00:00Z", None)]),
        (1, "r", "A", "first", [("Ann", "ann"), (None, "x"), ("Bo", "bo"), ("Ann", "again")], [("S1", "2024-01-01T00:00:00Z", "soon"), (None, None, None)]),
        (1, "r", "B", None, [], None)], TEAM)
    teams, members, sprints = (bag(t.collect()) for t in projects.team_tables(pages))
    assert teams == bag([("r", "A", "first"), ("r", "B", None)])
    assert members == bag([("r", "A", "Ann", "ann"), ("r", "A", "Bo", "bo"), ("r", "A", "Cy", "cy")])
    assert [(r[2], str(r[3]), r[4]) for r in sprints] == [("S1", "2024-01-01 00:00:00", None)]


def test_project_metadata_of_projects_with_and_without_sources(spark):
    found = projects.project_metadata(
        spark.createDataFrame([("P", "Project", None), ("SUB", None, "P"), ("NEW", None, None)], "project_key string, name string, main_project string"),
        spark.createDataFrame([("P", "gitlab", "zeta"), ("P", "gitlab", "alpha"), ("P", "tfs", "main"), ("SUB", "github", "team")], "project_key string, dialect string, namespace string"),
        spark.createDataFrame([("P", "Second", 2), ("P", "First", 1), ("SUB", "Part", 1)], "project_key string, report_title string, snapshot_at int"))
    assert bag(found.collect()) == bag([
        ("P", "Project", None, "alpha", "main", "p", "First", None), ("SUB", "SUB", "team", None, None, None, "Part", "P"), ("NEW", "NEW", None, None, None, None, None, None)])


def test_a_job_over_several_rows_counts_once(spark):
    def row(host, name, *builds, **more):
        return {"host": host, "jobs": [{"name": name, "builds": [], "jobs": [{"name": "main", "builds": [{"number": n, "result": "SUCCESS"} for n in builds]}], "property": more.get("property")}]}

    defaults = [{"parameterDefinitions": [{"name": "B", "defaultParameterValue": {"value": "1"}}]}]
    rows = [row("h", "a", 1, 2, property=defaults), row("h", "a", 3, property=defaults), row("h", "b", 1), {"host": "h", "views": [{"name": "v"}], "nodes": []}, {"host": "empty"}]
    instances = spark.createDataFrame(rows, ci.INSTANCE)
    jobs, builds, defaults = ci.ci_job_catalog(instances)
    assert jobs.count() == 4 and builds.count() == 4 and defaults.count() == 1
    assert {r.job: r.last_build for r in ci.latest_builds(builds).collect()} == {"a": 3, "b": 1}
    assert {r.host: (r.jobs, r.views, r.nodes) for r in ci.ci_usage(instances).collect()} == {"h": (2, 1, 0), "empty": (0, 0, 0)}


def test_texts_meet_the_patterns_they_match(spark):
    """Patterns made up for the test; the join must find what trying every pattern on every text finds."""
    patterns = ["router", "log(in|out)", "a|demo", "re?view", r"\bPQQB\b", "[xyz]ab+c", "(?:one|two) three", "", ".*", "ab{0}cde", "x{2}yz", r"\d{4}", r"\Qa.b\E", "sprint (review|demo)?", "^kick-?off$", "(a(b)c)def", "café", r"\x41bcd", "tea[mr]s?", "abc*", "abcd*", "[[a]bcd]e", "(?x) a b c", r"a\|bcd", "one|"]
    texts = ["Router demo", "login", "LOGOUT now", "rview of review", "PQQB refinement", "xPQQBx", "zabbc", "two three", "cde", "ade", "xxyz", "in 2024", "a.b", "axb", "sprint ", "kickoff", "abcdef", "CAFÉ", "café", "Abcd", "teams", "ab", "abc", None, "", "be", "a|bcd", "de"]
    rules = spark.createDataFrame([(str(i), p) for i, p in enumerate(patterns)], "project_key string, pattern string")
    rows = spark.createDataFrame(list(enumerate(texts)), "reservation_id int, description string")
    found = matched_patterns(rows, rules)
    every = rows.crossJoin(rules).where(F.regexp_like(F.coalesce("description", F.lit("")), F.concat(F.lit("(?i)"), "pattern")))
    want = {(r.reservation_id, r.project_key) for r in every.collect()}
    got = {(r.reservation_id, r.rule_project) for r in found.collect()}
    assert got == want, (got ^ want)
    assert "NestedLoop" not in found._jdf.queryExecution().toString() and "Cartesian" not in found._jdf.queryExecution().toString()


def test_a_field_with_an_unknown_cast_has_no_value(spark):
    entries = spark.createDataFrame([{"name": f"field/{n}", "field": {"field": "f", "casts": casts}} for n, casts in (("good", ["str"]), ("bad", ["str", "roman"]))], SCHEMAS["config_entries"])
    texts = spark.createDataFrame([{"text_id": 1, "kind": "document", "issue_id": 5, "body": '{"fields": {"f": "x"}}'}], SCHEMAS["landed_texts"])
    assert bag(declared_fields(texts, entries).collect()) == bag([(5, "good", "x")])
    assert bag(unknown_casts(entries).collect()) == bag([("bad", "roman")])


def test_churn_sums_the_exported_commits(spark, odd):
    exported = vcs_jobs.commit_history_export(spark, odd).select("repo_name", "version_id", "sprint_id", "type", "insertions", "deletions")
    commits = spark.read.parquet(f"{odd}/vcs_commits.parquet").dropDuplicates(["repo_name", "version_id"]).select("repo_name", "version_id", "project_key", "author_email")
    groups = {}
    for r in exported.join(commits, ["repo_name", "version_id"]).collect():
        own = groups.setdefault((r.project_key, r.sprint_id), [0, 0, set(), 0, 0])
        own[0] += 1
        own[1] += r.type == "merge"
        own[2].add(r.author_email.lower())
        own[3] += r.insertions
        own[4] += r.deletions
    want = bag((*k, n, m, len(people), a, b) for k, (n, m, people, a, b) in groups.items())
    got = bag(vcs_jobs.churn_per_sprint(spark, odd).collect())
    assert got == want, diff(got, want)


def test_churn_reads_commits_once_besides_branches(spark, odd):
    plan = vcs_jobs.churn_per_sprint(spark, odd)._jdf.queryExecution().executedPlan().toString()
    # Changes, sprints and commits, and twice the commits for their branches.
    assert plan.count("FileScan parquet") == 5


def test_churn_with_missing_keys_parents_and_projects(spark, tmp_path):
    row = dict.fromkeys(f.split()[0] for f in SCHEMAS["vcs_commits"].split(", "))
    made = lambda repo, version, parents, **more: row | {"repo_name": repo, "version_id": version, "parents": parents, "author_email": "A@x", "project_key": "P"} | more
    commits = [
        made("r", "root", None), made("r", "merge", ["a", "b"], author_email="a@X"), made("r", "empty", [""]), made("r", "plain", ["root"], project_key=None), made("r", "unlisted", ["x"]),
        made(None, "root", None), made("r", None, ["root"]),
    ]
    sums = [("r", "root", None, 1), ("r", "root", "a", 10), ("r", "merge", "a", 100), ("r", "merge", "a", None), ("r", "merge", "b", 1000), ("r", "empty", None, 10_000), ("r", "plain", "root", 7), (None, "root", None, 100_000)]
    change = dict.fromkeys(f.split()[0] for f in SCHEMAS["file_changes"].split(", "))
    changes = [change | {"repo_name": r, "version_id": v, "parent_id": p, "insertions": n} for r, v, p, n in sums]
    for name, rows in (("vcs_commits", commits * 2), ("file_changes", changes), ("sprint_board", [])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert bag(vcs_jobs.churn_per_sprint(spark, str(tmp_path)).collect()) == bag([("P", None, 4, 1, 1, 101, 0), (None, None, 1, 0, 1, 7, 0)])
