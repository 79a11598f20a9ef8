"""Issue tracker operators: current state, changelog, rewind to past versions.

The rewind needs, per issue, the distinct change seconds t1 < ... < tn and for
each version k the old value of the earliest later change touching a field.
It is computed with one exchange on ``issue_id``:

1. keep the latest fetch of every issue (window partitioned by ``issue_id``);
2. flatten each issue's histories into one array of *events*: a leading
   version-0 marker that carries the current attributes, every item, and one
   marker closing each history entry (so entries without items still count);
3. aggregate events per (issue, second) into one wide diff row, with a
   struct per tracked field so that "was NULL" stays distinct from "untouched";
4. one window ordered by second gives version numbers, and
   ``first(struct, ignorenulls)`` over the following rows the value in force.

Steps 3 and 4 reuse the partitioning of step 1, so the whole rebuild is one
shuffle of the issue table whatever the number of tracked fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import wall_clock
from .keyed import first_by_key, keep_first, keep_last
from .stats import lower_median


@dataclass(frozen=True)
class TrackedField:
    """A field rewound through the changelog.

    ``name`` is the output column, ``changelog`` the item field, ``current``
    the expression for the present value, and ``cast`` turns an old changelog
    value into the output type.
    """

    name: str
    changelog: str
    current: Column
    cast: object = None

    def old(self, value: Column) -> Column:
        return self.cast(value) if self.cast else value


def last_sprint_id(text: Column) -> Column:
    """Last ID of a changelog sprint list such as ``"2046, 2047"``."""
    return F.trim(F.try_element_at(F.split(text, ","), F.lit(-1))).try_cast("bigint")


def current_sprint_id(sprints: Column) -> Column:
    """ID of the last sprint string of an issue's ``sprints`` list."""
    last = F.try_element_at(sprints, F.lit(-1))
    body = F.substring_index(last, "[", -1)
    return F.regexp_extract(body, r"(?:^|,)id=([0-9]+)", 1).try_cast("bigint")


def points(text: Column) -> Column:
    """Story points text as a double; anything but a decimal number gives NULL."""
    return F.when(F.trim(text).rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), F.trim(text).try_cast("double"))


def history_fields() -> list[TrackedField]:
    """Fields rewound by the issue history export."""
    return [
        TrackedField("issuetype", "issuetype", F.col("issuetype")),
        TrackedField("status", "status", F.col("status")),
        TrackedField("priority", "priority", F.col("priority")),
        TrackedField("assignee", "assignee", F.col("assignee")),
        TrackedField("summary", "summary", F.col("summary")),
        TrackedField("story_points", "Story Points", points(F.col("story_points")), points),
        TrackedField("sprint_id", "Sprint", current_sprint_id(F.col("sprints")), last_sprint_id),
    ]


# Item fields that the changelog export keeps.
# Characters of a link phrase that a changelog text must share before the whole phrase is looked for.
PHRASE_START = 4
CHANGELOG_FIELDS = [
    "status", "priority", "assignee", "issuetype", "summary", "Story Points", "Sprint",
    "Attachment", "Rank", "Component", "Link", "labels", "Flagged",
]


def current_issues(issues: DataFrame) -> DataFrame:
    """Per ``issue_id`` the row of the latest fetch (copies share it)."""
    return keep_last(issues, ["issue_id"], ["fetched_at", "page_no", "item_no"])


def issue_events(current: DataFrame, fields: list[TrackedField] | None = None) -> DataFrame:
    """Flatten histories into one row per event with a global item position.

    Kinds: ``v0`` (one per issue, carrying the current attributes in ``cur``),
    ``item`` (a changelog item) and ``entry`` (closes a history entry).  The
    position of an item counts all items of the issue in history then item
    order; every earlier entry added exactly one closing marker, and the
    version-0 marker leads, so ``position = index - 1 - entry``.
    """
    fields = fields if fields is not None else history_fields()
    cur = F.struct(
        F.col("issue_key"), F.col("project_key"), F.col("creator"),
        wall_clock(F.col("created")).alias("created_at"),
        wall_clock(F.col("updated")).alias("updated_at"),
        F.col("attachments"),
        *[f.current.alias(f.name) for f in fields],
    )
    item_t = "STRUCT<field: STRING, from_id: STRING, from_text: STRING, to_id: STRING, to_text: STRING>"
    null_item = F.lit(None).cast(item_t)

    def event(kind: str, entry: Column, history_id: Column, created: Column, author: Column, item: Column, cur_c: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), entry.alias("entry"), history_id.alias("history_id"),
            created.alias("created"), author.alias("author"), item.alias("item"), cur_c.alias("cur"),
        )

    null_cur = F.lit(None).cast(current.select(cur.alias("c")).schema["c"].dataType)

    per_entry = F.transform(
        F.coalesce(F.col("histories"), F.array()),
        lambda h, i: F.concat(
            F.transform(
                F.coalesce(h["items"], F.array()),
                lambda it: event("item", i, h["history_id"], h["created"], h["author"], it, null_cur),
            ),
            F.array(event("entry", i, h["history_id"], h["created"], h["author"], null_item, null_cur)),
        ),
    )
    head = F.array(event("v0", F.lit(-1), F.lit(None).cast("bigint"), F.lit(None).cast("string"),
                         F.lit(None).cast("string"), null_item, cur))
    events = F.concat(head, F.flatten(per_entry))
    return current.select("issue_id", F.posexplode(events).alias("idx", "e")).select(
        "issue_id",
        F.col("e.kind").alias("kind"),
        F.col("e.entry").alias("entry"),
        F.col("e.history_id").alias("history_id"),
        F.when(F.col("e.kind") == "item", F.col("idx") - 1 - F.col("e.entry")).cast("int").alias("position"),
        wall_clock(F.col("e.created")).alias("changed_at"),
        F.col("e.author").alias("author"),
        F.col("e.item.field").alias("field"),
        F.col("e.item.from_id").alias("from_id"),
        F.col("e.item.from_text").alias("from_text"),
        F.col("e.item.to_id").alias("to_id"),
        F.col("e.item.to_text").alias("to_text"),
        F.col("e.cur").alias("cur"),
    )


def changelog_items(current: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per tracked item with time, author, old and new value."""
    fields = fields if fields is not None else CHANGELOG_FIELDS
    ev = issue_events(current, [])
    return ev.filter((F.col("kind") == "item") & F.col("changed_at").isNotNull() & F.col("field").isin(fields)).select(
        "issue_id", "history_id", "position", "changed_at", "author", "field",
        F.coalesce("from_id", "from_text").alias("old_value"),
        F.coalesce("to_id", "to_text").alias("new_value"),
    )


def _touched(field: str) -> Column:
    return (F.col("kind") == "item") & (F.col("field") == field)


def collapse_changes(events: DataFrame, fields: list[TrackedField]) -> DataFrame:
    """One diff row per issue and change second (plus the version-0 row).

    For each field the last item of the second in source order gives the old
    value, wrapped as ``struct(v)`` so that a NULL old value differs from an
    untouched field (NULL struct).  The author is the one of the second's last
    entry.  Attachment delta and rank move are folded in the same pass.
    """
    ev = events.filter((F.col("kind") == "v0") | F.col("changed_at").isNotNull())
    old = F.coalesce(F.col("from_id"), F.col("from_text"))
    aggs = [
        F.max_by(F.col("author"), F.col("entry")).alias("author"),
        F.first(F.col("cur"), ignorenulls=True).alias("cur"),
        F.sum(
            F.when(_touched("Attachment"),
                   F.col("to_id").isNotNull().cast("int") - F.col("from_id").isNotNull().cast("int"))
        ).alias("attach_delta"),
        F.max_by(
            F.when(F.col("to_text") == "Ranked higher", 1).when(F.col("to_text") == "Ranked lower", -1),
            F.when(_touched("Rank") & F.col("to_text").isin("Ranked higher", "Ranked lower"), F.col("position")),
        ).alias("rank_change"),
    ]
    for f in fields:
        aggs.append(F.max_by(F.struct(f.old(old).alias("v")), F.when(_touched(f.changelog), F.col("position"))).alias(f"d_{f.name}"))
    return ev.groupBy("issue_id", (F.col("kind") == "v0").alias("is_v0"), "changed_at").agg(*aggs)


def issue_versions(current: DataFrame, fields: list[TrackedField] | None = None) -> DataFrame:
    """Every version 0..n of every issue with the tracked fields as they stood.

    Columns: issue_id, changelog_id, issue_key, project_key, the tracked
    fields, updated, updated_by, changed_at, author (of that version only),
    rank_change, attachments and ``n`` (the issue's last version number).
    """
    fields = fields if fields is not None else history_fields()
    diffs = collapse_changes(issue_events(current, fields), fields)
    order = Window.partitionBy("issue_id").orderBy(F.col("is_v0").desc(), F.col("changed_at").asc())
    following = order.rowsBetween(1, Window.unboundedFollowing)
    from_start = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [
        F.col("issue_id"),
        (F.row_number().over(order) - 1).cast("int").alias("changelog_id"),
        (F.count(F.lit(1)).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - 1)
        .cast("int").alias("n"),
        F.first("cur").over(from_start).alias("cur"),
        F.col("is_v0"), F.col("changed_at"), F.col("author"), F.col("rank_change"),
        F.coalesce(F.sum("attach_delta").over(following), F.lit(0)).alias("after_delta"),
    ]
    for f in fields:
        nxt = F.first(F.col(f"d_{f.name}"), ignorenulls=True).over(following)
        cols.append(nxt.alias(f"n_{f.name}"))
    sprint = next((f for f in fields if f.name == "sprint_id"), None)
    if sprint is not None:
        cols.append(F.first(F.col("d_sprint_id"), ignorenulls=True).over(order.rowsBetween(2, Window.unboundedFollowing)).alias("n2_sprint_id"))
    v = diffs.select(*cols)

    out = [
        "issue_id", "changelog_id", F.col("cur.issue_key").alias("issue_key"), F.col("cur.project_key").alias("project_key"),
    ]
    for f in fields:
        value = F.when(F.col(f"n_{f.name}").isNotNull(), F.col(f"n_{f.name}.v")).otherwise(F.col(f"cur.{f.name}"))
        if f.name == "sprint_id":
            v1 = F.when(F.col("n2_sprint_id").isNotNull(), F.col("n2_sprint_id.v")).otherwise(F.col("cur.sprint_id"))
            value = F.when(F.col("is_v0") & (F.col("n") > 0), v1).otherwise(value)
        out.append(value.alias(f.name))
    out += [
        F.when(F.col("is_v0"), F.col("cur.created_at"))
        .when(F.col("changelog_id") == F.col("n"), F.col("cur.updated_at"))
        .otherwise(F.col("changed_at")).alias("updated"),
        F.when(F.col("is_v0"), F.col("cur.creator")).otherwise(F.col("author")).alias("updated_by"),
        F.when(F.col("is_v0"), F.col("cur.created_at")).otherwise(F.col("changed_at")).alias("changed_at"),
        F.when(F.col("is_v0"), F.col("cur.creator")).otherwise(F.col("author")).alias("author"),
        F.when(F.col("is_v0"), F.lit(None)).otherwise(F.col("rank_change")).cast("int").alias("rank_change"),
        F.col("after_delta"), F.col("cur.attachments").alias("current_attachments"), "n",
    ]
    rows = v.select(*out)
    # Attachments walk back from the current count, floored at zero each step:
    # a_k = max(c, max_{k' >= k} T_k') - T_k with T_k the delta sum after k.
    suffix = Window.partitionBy("issue_id").orderBy("changelog_id").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = rows.withColumn(
        "attachments",
        (F.greatest(F.col("current_attachments"), F.max("after_delta").over(suffix)) - F.col("after_delta")).cast("int"),
    ).drop("after_delta", "current_attachments")
    return rows


def history_table(versions: DataFrame) -> DataFrame:
    """The issue history export columns."""
    return versions.select(
        "issue_id", "changelog_id", "issue_key", "project_key", "issuetype", "status", "priority",
        "assignee", "summary", "story_points", "sprint_id", "updated", "updated_by",
    )


def versions_since(versions: DataFrame, cursors: DataFrame) -> DataFrame:
    """Versions a run with per-project cursors emits.

    Versions k > 0 whose change time is strictly after the project's cursor,
    and version 0 only when the issue was created after it.  Projects without
    a cursor emit everything.
    """
    c = cursors.select("project_key", F.col("cursor").alias("__cursor"))
    return (
        versions.join(c, "project_key", "left")
        .filter(F.col("__cursor").isNull() | (F.col("changed_at") > F.col("__cursor")))
        .drop("__cursor")
    )


# ---------------------------------------------------------------- dimensions

def issue_dimensions(current: DataFrame) -> DataFrame:
    """Issue types, statuses and priorities named on current issues; first seen wins."""
    order = ["fetched_at", "page_no", "item_no"]
    dims = current.select(
        *order,
        F.explode(F.array(
            F.struct(F.lit("issuetype").alias("dimension"), F.col("issuetype").alias("id"),
                     F.col("issuetype_name").alias("name"), F.lit(None).cast("string").alias("category")),
            F.struct(F.lit("status").alias("dimension"), F.col("status").alias("id"),
                     F.col("status_name").alias("name"), F.col("status_category").alias("category")),
            F.struct(F.lit("priority").alias("dimension"), F.col("priority").alias("id"),
                     F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("category")),
        )).alias("d"),
    ).select(*order, "d.*").filter(F.col("id").isNotNull())
    return first_by_key(dims, ["dimension", "id"], order).select("dimension", "id", "name", "category")


def sprint_definitions(text: Column) -> Column:
    """Parse ``Class@hex[k=v,k=v,...]`` into an array of (key, value) structs.

    Text after the last ``[`` up to the final ``]`` is split on commas; a part
    without ``=`` continues the previous value, so names keep their commas; a
    value keeps any further ``=``; ``<null>`` is NULL.
    """
    body = F.substring_index(text, "[", -1)
    body = F.when(body.contains("]"), F.regexp_extract(body, r"^(.*)\]", 1)).otherwise(body)
    parts = F.split(body, ",")
    kv_t = "ARRAY<STRUCT<k: STRING, v: STRING>>"

    def merge(acc: Column, p: Column) -> Column:
        pos = F.instr(p, "=")
        added = F.array_append(acc, F.struct(F.substring_index(p, "=", 1).alias("k"),
                                             F.substring(p, pos + 1, 1 << 30).alias("v")))
        n = F.size(acc)
        last = F.element_at(acc, F.greatest(n, F.lit(1)))
        cont = F.array_append(F.slice(acc, 1, n - 1),
                              F.struct(last["k"].alias("k"), F.concat(last["v"], F.lit(","), p).alias("v")))
        return F.when(pos > 0, added).when(n == 0, acc).otherwise(cont)

    kvs = F.aggregate(F.when(F.length(body) > 0, parts).otherwise(F.array().cast("array<string>")),
                      F.array().cast(kv_t), merge)
    return F.transform(kvs, lambda e: F.struct(e["k"].alias("k"), F.when(e["v"] == "<null>", None).otherwise(e["v"]).alias("v")))


def kv_get(kvs: Column, key: str) -> Column:
    return F.try_element_at(F.filter(kvs, lambda e: e["k"] == key), F.lit(1))["v"]


def sprint_dimension(issues: DataFrame, board: DataFrame) -> DataFrame:
    """Sprints parsed from issue sprint strings; catalogue rows replace parsed ones.

    Parsed sprints: the first definition by (fetched_at, page_no, item_no,
    list position) wins.  The small catalogue side is joined by ``sprint_id``.
    """
    parsed = issues.select(
        "fetched_at", "page_no", "item_no", F.posexplode("sprints").alias("pos", "s")
    ).withColumn("kv", sprint_definitions(F.col("s"))).select(
        "fetched_at", "page_no", "item_no", "pos",
        kv_get(F.col("kv"), "id").try_cast("bigint").alias("sprint_id"),
        kv_get(F.col("kv"), "name").alias("name"),
        wall_clock(kv_get(F.col("kv"), "startDate")).alias("start_date"),
        wall_clock(kv_get(F.col("kv"), "endDate")).alias("end_date"),
        wall_clock(kv_get(F.col("kv"), "completeDate")).alias("complete_date"),
        kv_get(F.col("kv"), "rapidViewId").try_cast("bigint").alias("board_id"),
    ).filter(F.col("sprint_id").isNotNull())
    parsed = first_by_key(parsed, ["sprint_id"], ["fetched_at", "page_no", "item_no", "pos"]).select(
        "sprint_id", "name", "start_date", "end_date", "complete_date", "board_id")
    catalogue = board.select(
        "sprint_id", "name",
        F.col("start_date").cast("timestamp_ntz").alias("start_date"),
        F.col("end_date").cast("timestamp_ntz").alias("end_date"),
        F.col("complete_date").cast("timestamp_ntz").alias("complete_date"),
        "board_id",
    )
    return catalogue.unionByName(parsed.join(catalogue.select("sprint_id"), "sprint_id", "left_anti"))


def release_dimension(current: DataFrame) -> DataFrame:
    """Valid fix versions (id, name and released present); first seen wins."""
    rel = current.select(
        "fetched_at", "page_no", "item_no", F.posexplode("fix_versions").alias("pos", "v")
    ).filter(F.col("v.id").isNotNull() & F.col("v.name").isNotNull() & F.col("v.released").isNotNull())
    rel = rel.select("fetched_at", "page_no", "item_no", "pos", F.col("v.id").alias("release_id"),
                     F.col("v.name").alias("name"),
                     F.when(F.col("v.released"), 1).otherwise(-1).cast("int").alias("released"))
    return first_by_key(rel, ["release_id"], ["fetched_at", "page_no", "item_no", "pos"]).select("release_id", "name", "released")


def issue_last_release(current: DataFrame) -> DataFrame:
    """The last valid fix version ID each issue keeps."""
    valid = F.filter("fix_versions", lambda v: v["id"].isNotNull() & v["name"].isNotNull() & v["released"].isNotNull())
    return current.select("issue_id", F.try_element_at(valid, F.lit(-1))["id"].alias("fix_version"))


def issue_developers(issues: DataFrame) -> DataFrame:
    """People named on issues: one row per exact login with first time seen and issue count."""
    fields = issues.select(
        "issue_id", wall_clock(F.col("created")).alias("seen"),
        F.explode(F.array("reporter", "assignee", "creator")).alias("login"),
    )
    authors = issues.select("issue_id", F.explode("histories").alias("h")).select(
        "issue_id", wall_clock(F.col("h.created")).alias("seen"), F.col("h.author").alias("login"))
    people = fields.unionByName(authors).filter(F.col("login").isNotNull())
    return people.groupBy("login").agg(
        F.min("seen").alias("first_seen"), F.count_distinct("issue_id").alias("issues"))


# ---------------------------------------------------------------- intervals

def items_raw(current: DataFrame, fields: list[str]) -> DataFrame:
    """Dated changelog items of ``fields`` with their raw ID and text columns."""
    ev = issue_events(current, [])
    return ev.filter((F.col("kind") == "item") & F.col("changed_at").isNotNull() & F.col("field").isin(fields)).drop("cur")


def _interval_rows(events: DataFrame, keys: list[str]) -> DataFrame:
    return events.groupBy(*keys).agg(
        F.min("added").alias("start_date"), F.max("removed").alias("end_date"),
        F.max("is_current").alias("is_current"))


def component_intervals(current: DataFrame) -> DataFrame:
    """Per issue and component: earliest add, latest removal, current membership.

    A re-added member keeps its old end date; ``is_current`` tells whether the
    component is on the issue now.
    """
    none = F.lit(None).cast("timestamp_ntz")
    items = items_raw(current, ["Component"])
    adds = items.filter(F.col("to_id").isNotNull()).select(
        "issue_id", F.col("to_id").alias("component_id"), F.col("changed_at").alias("added"),
        none.alias("removed"), F.lit(False).alias("is_current"))
    removals = items.filter(F.col("from_id").isNotNull()).select(
        "issue_id", F.col("from_id").alias("component_id"), none.alias("added"),
        F.col("changed_at").alias("removed"), F.lit(False).alias("is_current"))
    members = current.select("issue_id", F.explode("components").alias("c")).select(
        "issue_id", F.col("c.id").alias("component_id"), none.alias("added"), none.alias("removed"),
        F.lit(True).alias("is_current"),
    ).filter(F.col("component_id").isNotNull())
    return _interval_rows(members.unionByName(adds).unionByName(removals), ["issue_id", "component_id"])


def link_phrases(current: DataFrame) -> DataFrame:
    """Link phrases from current links: (phrase, relationshiptype, outward).

    A phrase defined twice takes its last definition by (issue_id, position),
    so symmetric types, whose inward and outward texts match, end up outward.
    """
    defs = current.select("issue_id", F.posexplode("links").alias("pos", "l")).select(
        "issue_id", "pos", F.col("l.link_type").alias("relationshiptype"),
        F.explode(F.array(
            F.struct(F.col("l.inward").alias("phrase"), F.lit(-1).alias("outward"), F.lit(0).alias("sub")),
            F.struct(F.col("l.outward").alias("phrase"), F.lit(1).alias("outward"), F.lit(1).alias("sub")),
        )).alias("d"),
    ).select("issue_id", "pos", "relationshiptype", "d.*").filter(
        F.col("phrase").isNotNull() & (F.length("phrase") > 0) & F.col("relationshiptype").isNotNull())
    return first_by_key(defs, ["phrase"], ["issue_id", "pos", "sub"], last=True).select("phrase", "relationshiptype", "outward")


def current_links(current: DataFrame) -> DataFrame:
    """Current typed links: from the issue to ``other_key``, outward 1 or inward -1."""
    return current.select("issue_key", F.explode("links").alias("l")).select(
        F.col("issue_key").alias("from_key"), F.col("l.other_key").alias("to_key"),
        F.col("l.link_type").alias("relationshiptype"),
        F.when(F.lower(F.col("l.direction")) == "inward", -1).otherwise(1).alias("outward"),
    ).filter(F.col("to_key").isNotNull() & F.col("relationshiptype").isNotNull())


def link_intervals(current: DataFrame) -> DataFrame:
    """Per directed typed link: earliest add, latest removal, current membership.

    A Link item's text (``to_text`` for adds, ``from_text`` for removals)
    names a phrase by substring: texts and phrases meet on the phrase's first
    characters, then the whole phrase is looked for.  Among the
    matches the first phrase in text order that gives a current link of the
    issue wins, else the last match; no match drops the change.
    """
    none = F.lit(None).cast("timestamp_ntz")
    keys = ["from_key", "to_key", "relationshiptype", "outward"]
    items = items_raw(current, ["Link"]).join(current.select("issue_id", F.col("issue_key").alias("from_key")), "issue_id")
    items = items.withColumn("is_add", F.col("to_id").isNotNull() | F.col("to_text").isNotNull()).select(
        "issue_id", "position", "from_key", "changed_at", "is_add",
        F.when(F.col("is_add"), F.col("to_text")).otherwise(F.col("from_text")).alias("text"),
        F.when(F.col("is_add"), F.col("to_id")).otherwise(F.col("from_id")).alias("to_key"),
    ).filter(F.col("text").isNotNull() & F.col("to_key").isNotNull())
    phrases = link_phrases(current).withColumn("__start", F.left("phrase", F.lit(PHRASE_START)))
    starts = F.expr(f"flatten(transform(sequence(1, {PHRASE_START}), n -> transform(sequence(1, greatest(length(text), 1)), i -> substring(text, i, n))))")
    cand = items.withColumn("__start", F.explode(F.array_distinct(starts))).join(phrases, "__start").drop("__start").filter(
        F.col("text").contains(F.col("phrase"))).withColumn("at", F.instr(F.col("text"), F.col("phrase")))
    now = current_links(current)
    cand = cand.join(now.withColumn("known", F.lit(True)), keys, "left")
    w = Window.partitionBy("issue_id", "position").orderBy(
        F.col("known").isNotNull().desc(),
        F.when(F.col("known").isNotNull(), F.col("at")).asc_nulls_last(),
        F.col("at").desc(), F.length("phrase").desc())
    chosen = cand.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
    events = chosen.select(
        *keys,
        F.when(F.col("is_add"), F.col("changed_at")).alias("added"),
        F.when(~F.col("is_add"), F.col("changed_at")).alias("removed"),
        F.lit(False).alias("is_current"),
    )
    members = now.select(*keys, none.alias("added"), none.alias("removed"), F.lit(True).alias("is_current"))
    return _interval_rows(members.unionByName(events), keys)


def issue_subtasks(current: DataFrame) -> DataFrame:
    """Parent and child edges whose parent key names a current issue."""
    parents = current.select(F.col("issue_key").alias("parent_key"), F.col("issue_id").alias("from_id"))
    return current.filter(F.col("parent_key").isNotNull()).select("parent_key", F.col("issue_id").alias("to_id")).join(
        parents, "parent_key").select("from_id", "to_id").distinct()


def issue_flags_and_labels(current: DataFrame) -> DataFrame:
    """Flag as boolean, label and sprint counts, and story points per current issue."""
    return current.select(
        "issue_id",
        F.coalesce(F.exists("flagged", lambda x: F.length(x) > 0), F.lit(False)).alias("flagged"),
        F.when(F.col("labels").isNull(), 0).otherwise(F.size("labels")).cast("int").alias("labels"),
        F.when(F.col("labels").isNull(), 0).otherwise(F.size(F.array_distinct("labels"))).cast("int").alias("distinct_labels"),
        F.when(F.col("sprints").isNull(), 0).otherwise(F.size("sprints")).cast("int").alias("sprints"),
        points(F.col("story_points")).alias("story_points"),
    )


def first_done(current: DataFrame, done_ids: tuple[str, ...] = ("5", "6")) -> DataFrame:
    """issue_id and done_at, when an issue first got a done status; issues that never did are left out."""
    items = issue_events(current, []).filter((F.col("kind") == "item") & (F.col("field") == "status") & F.col("to_id").isin(*done_ids))
    return items.filter(F.col("changed_at").isNotNull()).groupBy("issue_id").agg(F.min("changed_at").alias("done_at"))


def issue_lead_times(current: DataFrame, done_ids: tuple[str, ...] = ("5", "6")) -> DataFrame:
    """Per project and month of the first done status: issues and the lower median of hours from creation."""
    facts = first_done(current, done_ids).join(current.select("issue_id", "project_key", wall_clock(F.col("created")).alias("created_at")), "issue_id")
    hours = (F.unix_micros(F.col("done_at").cast("timestamp")) - F.unix_micros(F.col("created_at").cast("timestamp"))) / 3.6e9
    facts = facts.select("project_key", F.trunc("done_at", "month").alias("month"), hours.alias("hours"))
    return lower_median(facts, ["project_key", "month"], "hours", "issues", "median_hours")


def external_projects(current: DataFrame) -> DataFrame:
    """Projects that issue fields point to, NULL for the issue's own project or an unknown issue.

    Fields that name other issues (link targets and the parent) are resolved
    to the project of the named issue through the current issue table.
    """
    refs = current.select("issue_id", "project_key", F.explode(F.array(
        F.struct(F.lit("parent").alias("field"), F.col("parent_key").alias("ref")),
    )).alias("r")).select("issue_id", "project_key", "r.*").unionByName(
        current.select("issue_id", "project_key", F.explode("links").alias("l")).select(
            "issue_id", "project_key", F.lit("link").alias("field"), F.col("l.other_key").alias("ref"))
    ).filter(F.col("ref").isNotNull()).distinct()
    owners = current.select(F.col("issue_key").alias("ref"), F.col("project_key").alias("ref_project"))
    j = refs.join(owners, "ref", "left")
    return j.select("issue_id", "field", "ref",
                    F.when(F.col("ref_project") != F.col("project_key"), F.col("ref_project")).alias("external_project"))


COMMENT = "STRUCT<id: BIGINT, author: STRING, body: STRING, created: STRING, updated: STRING>"


def issue_comments(issues: DataFrame, since: Column | None = None) -> DataFrame:
    """One row per comment of the latest fetch of each issue, kept when created or updated after ``since``.

    ``issues`` carries ``comments ARRAY<STRUCT<id, author, body, created,
    updated>>`` with tracker text times (wall clock).  Without a cursor every
    comment is kept.
    """
    cur = keep_last(issues.select("issue_id", "fetched_at", "comments"), ["issue_id"], ["fetched_at"])
    c = cur.select("issue_id", F.explode("comments").alias("c")).select(
        F.col("c.id").alias("id"), "issue_id", F.col("c.body").alias("comment"), F.col("c.author").alias("author"),
        wall_clock(F.col("c.created")).alias("created_at"), F.col("c.author").alias("updater"),
        wall_clock(F.coalesce(F.col("c.updated"), F.col("c.created"))).alias("updated_at"))
    if since is not None:
        c = c.filter(F.greatest("created_at", "updated_at") > since)
    return c
