"""Property tests: rewinding a history generated forwards recovers it, whatever the partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import bag
from devtrail.operators import issues as I
from devtrail.operators.keyed import merge_with_previous

ISSUE_SCHEMA = (
    "issue_id BIGINT, project_key STRING, issue_key STRING, fetched_at TIMESTAMP, page_no INT, item_no INT, "
    "issuetype STRING, status STRING, priority STRING, summary STRING, assignee STRING, creator STRING, created STRING, "
    "updated STRING, story_points STRING, sprints ARRAY<STRING>, attachments INT, "
    "histories ARRAY<STRUCT<history_id: BIGINT, created: STRING, author: STRING, items: ARRAY<STRUCT<field: STRING, "
    "from_id: STRING, from_text: STRING, to_id: STRING, to_text: STRING>>>>"
)

FIELDS = {"status": ["1", "3", "5", None], "priority": ["1", "2", "3"], "assignee": ["ann", "bob", None]}

change = st.tuples(st.sampled_from(sorted(FIELDS)), st.integers(0, 3), st.integers(1, 5000))
issue_histories = st.lists(st.lists(change, min_size=0, max_size=6), min_size=1, max_size=4)


def stamp(base: dt.datetime, seconds: int) -> str:
    return (base + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.000+0000")


def build(histories):
    """Apply changes forwards; return landed rows and the expected state after every distinct second."""
    base = dt.datetime(2024, 1, 1)
    rows, expected = [], {}
    for iid, changes in enumerate(histories, start=1):
        state = {"status": "1", "priority": "3", "assignee": None}
        versions = [dict(state)]
        entries = []
        t = 0
        for field, pick, gap in changes:
            t += gap
            new = FIELDS[field][pick % len(FIELDS[field])]
            old = state[field]
            state[field] = new
            versions.append(dict(state))
            entries.append({"history_id": len(entries) + 1, "created": stamp(base, t), "author": f"u{len(entries)}",
                            "items": [{"field": field, "from_id": old, "from_text": old, "to_id": new, "to_text": new}]})
        rows.append((iid, "P", f"P-{iid}", dt.datetime(2025, 1, 1), 0, iid, "1", state["status"], state["priority"], "s",
                     state["assignee"], "c", stamp(base, 0), stamp(base, t + 1), None, None, 0, entries))
        for k, v in enumerate(versions):
            expected[(iid, k)] = (v["status"], v["priority"], v["assignee"])
    return rows, expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(issue_histories)
def test_rewind_recovers_forward_history(spark, histories):
    rows, expected = build(histories)
    df = spark.createDataFrame(rows, ISSUE_SCHEMA)
    for data in (df, df.repartition(3, "issue_key")):
        got = {(r["issue_id"], r["changelog_id"]): (r["status"], r["priority"], r["assignee"])
               for r in I.issue_versions(I.current_issues(data)).collect()}
        assert got == expected
    assert bag(I.history_table(I.issue_versions(I.current_issues(df))).collect()) == bag(
        I.history_table(I.issue_versions(I.current_issues(df.repartition(5)))).collect())


rows_strategy = st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.integers(0, 5), st.one_of(st.none(), st.text(max_size=3))),
                         max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy, rows_strategy)
def test_keyed_merge_is_idempotent(spark, old_rows, new_rows):
    schema = "repo_name STRING, version_id INT, message STRING"
    old = spark.createDataFrame(old_rows, schema).distinct()
    new = spark.createDataFrame(new_rows, schema).dropDuplicates(["repo_name", "version_id"])
    once = merge_with_previous(new, old, ["repo_name", "version_id"])
    twice = merge_with_previous(new, once, ["repo_name", "version_id"])
    assert bag(once.collect()) == bag(twice.collect())
    keys = {(r[0], r[1]) for r in new_rows}
    for r in once.collect():
        if (r["repo_name"], r["version_id"]) in keys:
            assert tuple(r) in {tuple(x) for x in new.collect()}
