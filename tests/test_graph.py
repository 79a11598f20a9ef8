"""Commit-graph jobs against plain Python walks over the same commits."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import bag, diff
from devtrail.operators import graph, vcs
from devtrail.plans import vcs_jobs

PATTERNS = [
    r".*\bMerge branch '([^']+)'",
    r".*\bMerge remote-tracking branch '(?:(?:refs/)?remotes)?origin/([^']+)'",
    r"Merge pull request \d+ from ([^\s]+) into .+",
    r"([A-Z]{3,}\d+) [Mm]erge",
    r"(?:Merge )?([^\s]+) >\s?master",
]


def load(folder):
    rows = pq.read_table(f"{folder}/vcs_commits.parquet").to_pylist()
    commits = {}
    for r in rows:
        commits.setdefault((r["repo_name"], r["version_id"]), r)
    parents = {k: [(k[0], p) for p in (r["parents"] or []) if (k[0], p) in commits] for k, r in commits.items()}
    children = defaultdict(list)
    for k, ps in parents.items():
        for p in ps:
            children[p].append(k)
    return commits, parents, children


def closure(start, step):
    seen, todo = {start}, [start]
    while todo:
        x = todo.pop()
        for y in step[x]:
            if y not in seen:
                seen.add(y)
                todo.append(y)
    return seen


def depth_walk(parents):
    depth = {}
    for k in parents:
        stack = [k]
        while stack:
            x = stack[-1]
            if x in depth:
                stack.pop()
                continue
            todo = [p for p in parents[x] if p not in depth]
            if todo:
                stack.extend(todo)
                continue
            depth[x] = 1 + max((depth[p] for p in parents[x]), default=-1)
            stack.pop()
    return depth


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_commit_depth(spark, folder):
    from conftest import data_root

    d = f"{data_root()}/{folder}"
    _, parents, _ = load(d)
    want = bag((k[0], k[1], v) for k, v in depth_walk(parents).items())
    got = bag(vcs_jobs.commit_depth(spark, d).collect())
    assert got == want, diff(got, want)


def branch(message):
    for p in PATTERNS:
        m = re.match(p, message or "")
        if m:
            return m.group(1)
    return None


@pytest.mark.parametrize("folder", ["odd"])
def test_origin_branch(spark, folder):
    from conftest import data_root

    d = f"{data_root()}/{folder}"
    commits, parents, children = load(d)
    want = []
    for k in commits:
        desc = closure(k, children) - {k}
        merges = [commits[m] for m in desc if len(commits[m]["parents"] or []) > 1]
        best = min(merges, key=lambda c: (c["commit_date"], c["version_id"]), default=None)
        want.append((k[0], k[1], branch(best["message"]) if best else None))
    got = bag(vcs_jobs.origin_branch(spark, d).collect())
    assert got == bag(want), diff(got, bag(want))


def newest(cs):
    return max(cs, key=lambda c: (c["commit_date"], c["version_id"]))


@pytest.mark.parametrize("folder", ["odd"])
def test_revision_range(spark, folder):
    import datetime as dt

    from conftest import data_root

    d = f"{data_root()}/{folder}"
    commits, parents, _ = load(d)
    cut = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    want = []
    for repo in {k[0] for k in commits}:
        mine = [c for k, c in commits.items() if k[0] == repo]
        to = newest(mine)
        older = [c for c in mine if c["commit_date"] < cut]
        a = closure((repo, to["version_id"]), parents)
        b = closure((repo, newest(older)["version_id"]), parents) if older else set()
        want += [(r, v) for r, v in (a ^ b)]
    got = bag(vcs_jobs.revision_range(spark, d).collect())
    assert got == bag(want), diff(got, bag(want))


def commits_of(spark, folder):
    return vcs.distinct_commits(spark.read.parquet(f"{folder}/vcs_commits.parquet"))


def test_small_blocks_give_the_same_as_whole_histories(spark, odd):
    """Blocks of 40 commits, so that most merges and ranges cross borders."""
    commits = commits_of(spark, odd)
    for job in (graph.commit_depth, graph.origin_branch):
        assert bag(job(commits, size=40).collect()) == bag(job(commits).collect())
    to = graph.latest_commit(commits).withColumnRenamed("version_id", "to_id")
    bounds = to.join(commits.groupBy("repo_name").agg({"version_id": "min"}).toDF("repo_name", "from_id"), "repo_name")
    assert bag(graph.revision_range(commits, bounds, size=40).collect()) == bag(graph.revision_range(commits, bounds).collect())


def test_forced_and_distant_pushes_over_small_blocks(spark, odd):
    """Pushes between any two commits of a repository, most of them neither's ancestor."""
    commits, parents, _ = load(odd)
    draw, repos = random.Random(3), defaultdict(list)
    for repo, version in sorted(commits):
        repos[repo].append(version)
    pushes = [(i, repo, *draw.choices(repos[repo], k=2)) for i, repo in enumerate(draw.choices(sorted(repos), k=60))]
    pushes += [(100, pushes[0][1], pushes[0][2], pushes[0][2]), (101, pushes[0][1], "missing", pushes[0][2])]
    ancestors = {k: closure(k, parents) for k in {(r, v) for _, r, *ends in pushes for v in ends if v != "missing"}}
    want = bag((i, r, v) for i, repo, old, new in pushes if old != "missing" for r, v in ancestors[repo, new] - ancestors[repo, old])
    rows = spark.createDataFrame(pushes, "event_id long, repo_name string, old_sha string, new_sha string")
    for size in (40, 100_000):
        got = bag(graph.expand_push_ranges(rows, commits_of(spark, odd), size=size, pushes_at_once=7).collect())
        assert got == want, (size, diff(got, want))


def test_stored_merges_are_extended_by_new_commits_only(spark, odd):
    """Three batches by time, one of them landing before its parents, end where one run over all commits does."""
    commits = commits_of(spark, odd).withColumn("batch", F.expr("case when commit_date < '2023-10-01' then 1 when commit_date < '2024-06-01' then 0 else 2 end")).cache()
    state, rewritten = None, []
    for batch in range(3):
        new = commits.where(F.col("batch") == batch).drop("batch")
        changed = graph.changed_merges(state, new) if state is not None else graph.stored_merges(new)
        changed = changed.checkpoint()
        rewritten.append((changed.count(), new.count()))
        state = changed if state is None else state.join(changed, ["repo_name", "version_id"], "left_anti").unionByName(changed).checkpoint()
    whole = graph.stored_merges(commits.drop("batch"))
    columns = ["repo_name", "version_id", "merge"]
    assert bag(state.select(*columns).collect()) == bag(whole.select(*columns).collect())
    assert bag(graph.with_branches(state, commits).collect()) == bag(graph.origin_branch(commits).collect())
    last, added = rewritten[2]
    assert added <= last < added + commits.where("batch < 2").count() / 4
    commits.unpersist()


def test_two_runs_name_the_same_branches_as_one(spark, odd):
    assert bag(vcs_jobs.origin_branch_incremental(spark, odd).collect()) == bag(vcs_jobs.origin_branch(spark, odd).collect())


def test_rounds_of_a_long_history_leave_short_ones_alone(spark, monkeypatch):
    """One history of several blocks beside forty of one block: what rounds store is of the long one only."""
    sizes, cut, stored = {"long": 90, **{f"short-{i}": 30 for i in range(40)}}, graph._cut, []
    monkeypatch.setattr(graph, "_cut", lambda df: stored.append(cut(df)) or stored[-1])
    rows = [(repo, f"{repo}/{i}", [f"{repo}/{i - 1}"] if i else [], i) for repo, n in sizes.items() for i in range(n)]
    commits = spark.createDataFrame(rows, "repo_name string, version_id string, parents array<string>, at long").withColumn("commit_date", F.timestamp_seconds("at"))
    pushes = spark.createDataFrame([(k, repo, f"{repo}/3", f"{repo}/{n - 2}") for k, (repo, n) in enumerate(sizes.items())], "event_id long, repo_name string, old_sha string, new_sha string")
    got = bag(graph.expand_push_ranges(pushes, commits, size=40).collect())
    assert got == bag((k, repo, f"{repo}/{i}") for k, (repo, n) in enumerate(sizes.items()) for i in range(4, n - 1))
    assert bag(graph.commit_depth(commits, size=40).collect()) == bag((repo, version, i) for repo, version, _, i in rows)
    assert stored and max(df.count() for df in stored) <= 2 * sizes["long"]
