"""Small hand-built cases for the operators' documented behaviour, odd rows included."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from devtrail.functions.logins import DEFAULT_RULES, canonicalize
from devtrail.functions.times import wall_clock, wall_clock_or_fallback
from devtrail.operators import issues as I
from devtrail.operators.custom_fields import as_int
from devtrail.operators.health import parse_health_lines
from devtrail.operators.reservations import PERSON_NAME
from devtrail.operators.sprints import assign_allowed_sprint, assign_sprint
from devtrail.operators.vcs import drop_denylisted
from devtrail.plans.issue_jobs import changelog_items, collapsed_changes, export_issue_history


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


SPRINTS = [  # two in a row that overlap by a day, a short one inside the second, a gap, and a last one
    (11, "2024-05-01 08:00", "2024-05-15 08:00"),
    (12, "2024-05-14 09:00", "2024-05-29 09:00"),
    (13, "2024-05-20 09:00", "2024-05-27 09:00"),
    (14, "2024-06-03 07:30", "2024-06-17 07:30"),
]


def sprint_board(spark, names=None):
    rows = [("P", sid, (names or {}).get(sid, f"Sprint {sid}"), ts(a), ts(b)) for sid, a, b in SPRINTS]
    rows.append(("P", 15, "Undated", None, None))
    return spark.createDataFrame(rows, "project_key STRING, sprint_id BIGINT, name STRING, start_date TIMESTAMP, end_date TIMESTAMP")


def probes(spark, times):
    return spark.createDataFrame([(i, "P", ts(t)) for i, t in enumerate(times)], "id INT, project_key STRING, at TIMESTAMP")


def test_sprint_at_time_overlaps_and_boundaries(spark):
    times = ["2024-05-14 12:00", "2024-05-21 10:00", "2024-05-28 10:00", "2024-06-10 10:00",
             "2024-05-01 08:00", "2024-04-01 00:00", "2024-06-01 00:00"]
    got = {r["id"]: r["sprint_id"] for r in assign_sprint(probes(spark, times), sprint_board(spark), "at").collect()}
    assert got == {0: 12, 1: 13, 2: 12, 3: 14, 4: 11, 5: None, 6: None}


def test_allowed_sprint_walks_back_through_containing_sprints(spark):
    board = sprint_board(spark, {12: "Sprint 12 guests", 13: "Sprint 13 guests"})
    allowed = ~F.col("name").contains("guests")
    got = assign_allowed_sprint(probes(spark, ["2024-05-21 10:00", "2024-05-28 10:00"]), board, "at", allowed, ["id"])
    assert {r["id"]: r["sprint_id"] for r in got.collect()} == {0: None, 1: None}
    board = sprint_board(spark, {13: "Sprint 13 guests"})
    got = assign_allowed_sprint(probes(spark, ["2024-05-21 10:00"]), board, "at", allowed, ["id"])
    assert [r["sprint_id"] for r in got.collect()] == [12]


def test_sprint_strings(spark):
    rows = [("org.Sprint@1[id=456,rapidViewId=3,name=Bar,baz,startDate=<null>]",), ("Sprint[]",),
            ("x[id=7,name=a=b]",), (None,)]
    df = spark.createDataFrame(rows, "s STRING").select(I.sprint_definitions(F.col("s")).alias("kv"))
    out = df.select(I.kv_get(F.col("kv"), "id").alias("id"), I.kv_get(F.col("kv"), "name").alias("name"),
                    I.kv_get(F.col("kv"), "startDate").alias("start")).collect()
    assert (out[0]["id"], out[0]["name"], out[0]["start"]) == ("456", "Bar,baz", None)
    assert out[1]["id"] is None and out[1]["name"] is None
    assert out[2]["name"] == "a=b"


def test_date_and_integer_casts(spark):
    df = spark.createDataFrame([("2024-04-17T15:10:05.1234+00:00", "3.5"), ("invalid date", "x"), (None, None)],
                               "d STRING, n STRING")
    out = df.select(wall_clock(F.col("d")).alias("w"), wall_clock_or_fallback(F.col("d")).alias("f"),
                    as_int(F.col("n")).alias("i")).collect()
    assert out[0]["w"] == dt.datetime(2024, 4, 17, 15, 10, 5) and out[0]["i"] == 3
    assert out[1]["w"] is None and out[1]["f"] == dt.datetime(1900, 1, 1) and out[1]["i"] is None


SETTINGS = "setting_id BIGINT, report_uuid STRING, snapshot_at TIMESTAMP, metric_uuid STRING, metric_type STRING, " \
           "target STRING, near_target STRING, debt_target STRING, comment STRING, scale STRING, direction STRING"


MEASURES = "measurement_id BIGINT, project_key STRING, metric_uuid STRING, start TIMESTAMP, `end` TIMESTAMP, scale STRING, " \
           "count_value STRING, count_status STRING, percentage_value STRING, percentage_status STRING"


def issue_row(histories, components=()):
    return {
        "issue_id": 1, "project_key": "P", "issue_key": "P-1", "fetched_at": dt.datetime(2025, 1, 1), "page_no": 0,
        "item_no": 0, "issuetype": "5", "status": "1", "priority": "3", "summary": "s", "assignee": None,
        "creator": "c", "created": "2024-01-01T10:00:00.000+0100", "updated": "2024-02-01T10:00:00.000+0100",
        "story_points": None, "sprints": None, "attachments": 1, "links": [],
        "components": [{"id": c, "name": c} for c in components], "histories": histories,
    }


def item(field, from_id=None, to_id=None, from_text=None, to_text=None):
    return {"field": field, "from_id": from_id, "from_text": from_text, "to_id": to_id, "to_text": to_text}


ISSUE_SCHEMA = (
    "issue_id BIGINT, project_key STRING, issue_key STRING, fetched_at TIMESTAMP, page_no INT, item_no INT, "
    "issuetype STRING, status STRING, priority STRING, summary STRING, assignee STRING, creator STRING, created STRING, "
    "updated STRING, story_points STRING, sprints ARRAY<STRING>, attachments INT, "
    "links ARRAY<STRUCT<link_type: STRING, inward: STRING, outward: STRING, direction: STRING, other_key: STRING>>, "
    "components ARRAY<STRUCT<id: STRING, name: STRING>>, histories ARRAY<STRUCT<history_id: BIGINT, created: STRING, "
    "author: STRING, items: ARRAY<STRUCT<field: STRING, from_id: STRING, from_text: STRING, to_id: STRING, to_text: STRING>>>>"
)


def test_rewind_same_second_changes(spark):
    """One change, then two entries in the same second changing the summary, the type and adding an attachment."""
    histories = [
        {"history_id": 1, "created": "2024-01-05T10:00:00.000+0100", "author": "first", "items": [item("summary", from_text="s1", to_text="s2")]},
        {"history_id": 2, "created": "2024-01-09T10:00:00.100+0100", "author": "second", "items": [item("summary", from_text="s2", to_text="s3")]},
        {"history_id": 3, "created": "2024-01-09T10:00:00.900+0100", "author": "second", "items": [
            item("issuetype", from_id="1", to_id="5"), item("Attachment", to_id="a1", to_text="log.txt")]},
        {"history_id": 4, "created": None, "author": "ghost", "items": [item("status", from_id="9", to_id="1")]},
    ]
    current = I.current_issues(spark.createDataFrame([issue_row(histories)], ISSUE_SCHEMA))
    v = I.issue_versions(current).orderBy("changelog_id").collect()
    assert [r["issuetype"] for r in v] == ["1", "1", "5"]
    assert [r["summary"] for r in v] == ["s1", "s2", "s"]
    assert [r["updated_by"] for r in v] == ["c", "first", "second"]
    assert [r["attachments"] for r in v] == [0, 0, 1]
    assert [r["status"] for r in v] == ["1", "1", "1"]


def test_component_intervals_keep_earliest_add_and_latest_removal(spark):
    times = ["11:20:10", "10:05:30", "10:40:00", "12:10:20", "13:50:05", "13:30:45"]
    histories = []
    for i, t in enumerate(times):
        change = item("Component", to_id="c1", to_text="web") if i < 3 else item("Component", from_id="c1", from_text="web")
        histories.append({"history_id": i, "created": f"2024-03-01T{t}.000+0000", "author": "a", "items": [change]})
    histories.append({"history_id": 9, "created": "2024-03-02T10:00:00.000+0000", "author": "a",
                      "items": [item("Component", from_id="c2", from_text="db")]})
    current = I.current_issues(spark.createDataFrame([issue_row(histories, ["c1"])], ISSUE_SCHEMA))
    got = {r["component_id"]: (r["start_date"], r["end_date"], r["is_current"]) for r in I.component_intervals(current).collect()}
    assert got["c1"] == (dt.datetime(2024, 3, 1, 10, 5, 30), dt.datetime(2024, 3, 1, 13, 50, 5), True)
    assert got["c2"] == (None, dt.datetime(2024, 3, 2, 10, 0, 0), False)


def test_week_dates_follow_strptime(spark):
    from devtrail.operators.calendar import week_date

    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(0, 800, 3)]
    probe = [(d, int(d.strftime("%w")), int(d.strftime("%W")), d.year) for d in days]
    df = spark.createDataFrame(probe, "d DATE, w INT, wk INT, y INT")
    got = df.select("d", week_date(F.col("w"), F.col("wk"), F.col("y")).alias("back")).collect()
    assert all(r["d"] == r["back"] for r in got)


def test_status_lines_from_text_files(spark):
    import tempfile

    from devtrail.operators import health as H

    folder = tempfile.mkdtemp(prefix="status-")
    # Made-up host checks; the second line is cut short as spooled files sometimes are.
    with open(f"{folder}/status.log", "w") as f:
        f.write('[{"name": "ips", "lastCheck": {"time": 1700000000000, "ISO": "x"}, "isOk": true, '
                '"details": {"usedIps": 5, "totalIps": 10}}]\n')
        f.write('[{"name": "load", "lastCheck"\n')
    lines = H.read_status_lines(spark, folder, "P")
    parsed = H.parse_health_lines(lines)
    rows = H.health_rows(parsed).collect()
    assert [(r["name"], r["value"], r["max"], r["ok"]) for r in rows] == [("ips", 5.0, 10.0, True)]
    assert H.quarantined(parsed).count() == 1


def test_points_are_decimal_numbers(spark):
    rows = spark.createDataFrame([("3.0",), (" 5 ",), ("5d",), ("NaN",), ("",), (None,)], "p STRING")
    assert [r[0] for r in rows.select(I.points(F.col("p"))).collect()] == [3.0, 5.0, None, None, None, None]


def test_health_lines_must_be_whole_arrays(spark):
    lines = ['[{"name": "a", "isOk": true}]', '{"name": "a"}', '[{"name": "a"}] more', '[{"name": "a"', "[]", None]
    parsed = parse_health_lines(spark.createDataFrame([(x,) for x in lines], "payload STRING")).collect()
    assert [r["checks"] is not None for r in parsed] == [True, False, False, False, True, False]


def test_history_keeps_numeric_project_keys_and_change_cursors(spark, tmp_path):
    """The issue was updated after its last change, by a comment say; the cursor stays at the change."""
    change = {"history_id": 1, "created": "2024-01-05T10:00:00.000+0000", "author": "a", "items": [item("status", from_id="9", to_id="1")]}
    row = issue_row([change]) | {"project_key": "007"}
    out = export_issue_history(spark.createDataFrame([row], ISSUE_SCHEMA), str(tmp_path))
    assert {r["project_key"] for r in out.collect()} == {"007"}
    cursor = spark.read.schema("cursor TIMESTAMP_NTZ, project_key STRING").parquet(f"{tmp_path}/issue_cursor").collect()
    assert [(r["project_key"], r["cursor"].day) for r in cursor] == [("007", 5)]


def test_collapsed_changes_cover_the_seconds_of_tracked_items(spark, odd):
    seconds = changelog_items(spark, odd).select("issue_id", "changed_at").distinct()
    found = collapsed_changes(spark, odd).select("issue_id", "changed_at")
    assert found.count() == seconds.count() and found.exceptAll(seconds).count() == 0


def test_names_with_particles_and_accents_are_personal(spark):
    texts = ["Jan van der Berg", "Zo\u00eb Jansen", "Planning team blue", "Review"]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING")
    assert [r[0] for r in rows.select(F.col("t").rlike(PERSON_NAME)).collect()] == [True, True, False, False]


def test_only_the_leading_directory_prefix_is_removed(spark):
    rows = spark.createDataFrame([("AD\\brad\\x",), (" ad\\Kim ",), ("kim",), ("vstfs:///1",), (None,)], "login STRING")
    assert [r[0] for r in rows.select(canonicalize(F.col("login"), DEFAULT_RULES)).collect()] == ["brad\\x", "kim", "kim", None, None]


def test_denied_texts_are_dropped_by_their_start(spark):
    rows = spark.createDataFrame([("Revert a",), ("No Revert a",), (None,)], "message STRING")
    assert [r[0] for r in drop_denylisted(rows, "message", ["Revert "]).collect()] == ["No Revert a", None]
    assert drop_denylisted(rows, "message", []).count() == 3
