"""Commit-graph operators: depth, branch of origin, revision ranges, push ranges.

Commits form a DAG per repository (edges to parents present in the repository).
A history is cut into blocks of bounded size, and a task settles a whole block
at once.  Only what crosses a border between blocks is shuffled, and blocks that
get something new are settled again, so rounds follow the number of blocks
along a history and not its merges.  Histories of one block need no rounds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from heapq import heapify, heappop, heappush
from operator import or_
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Commits that a task settles at once, about 50 MB of ids and links.
BLOCK_COMMITS = 100_000
#: Places at which a history can be cut.
CUTS = 1_000
#: Pushes that a task follows through a block.
BLOCK_PUSHES = 20_000

# Patterns naming the merged branch in a merge message, tried in order and anchored at the start:
# a local branch merge, a remote-tracking merge, a numbered pull request, a ticket key followed
# by "merge", and "branch > master".
BRANCH_PATTERNS = [
    r".*\bMerge branch '([^']+)'",
    r".*\bMerge remote-tracking branch '(?:(?:refs/)?remotes)?origin/([^']+)'",
    r"Merge pull request \d+ from ([^\s]+) into .+",
    r"([A-Z]{3,}\d+) [Mm]erge",
    r"(?:Merge )?([^\s]+) >\s?master",
]


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's state and cut its lineage in the shared checkpoint folder.

    Each round's plan references the previous state more than once, so
    without a cut the lineage would double every round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def by_length(commits: DataFrame, size: int) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """``commits`` of repositories with up to ``size`` of them, those of longer ones, and the names of the longer ones, if any."""
    names = _cut(commits.groupBy("repo_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > size).select("repo_name"))
    if names.isEmpty():
        return commits, None, None
    # Names are few, as each stands for more than ``size`` commits.
    names = F.broadcast(names)
    return commits.join(names, "repo_name", "left_anti"), _cut(commits.join(names, "repo_name", "left_semi")), names


def in_blocks(commits: DataFrame, place: Column, size: int) -> tuple[DataFrame, bool]:
    """``commits`` (repo_name, node, ..) with the number of their ``block``, and whether any history has several.

    Blocks follow ``place``, a whole number; commits of one place may be dealt to neighbouring blocks.
    """
    counts = commits.groupBy("repo_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > size)
    if counts.isEmpty():
        return commits.withColumn("block", F.lit(0)), False
    commits = commits.withColumn("__place", place + F.pmod(F.xxhash64("node"), F.lit(1 << 20)) / (1 << 20))
    shares = [i / CUTS for i in range(1, CUTS)]
    found = commits.join(counts, "repo_name").groupBy("repo_name", "n").agg(F.percentile_approx("__place", shares, 10 * CUTS).alias("cuts"))
    every = F.greatest(F.lit(1), F.floor(F.lit(CUTS * size) / F.col("n"))).cast("int")
    chosen = found.select("repo_name", every.alias("every"), "cuts").select("repo_name", F.expr("filter(cuts, (c, i) -> (i + 1) % every = 0)").alias("cuts"))
    block = F.coalesce(F.expr("size(filter(cuts, c -> c < __place))"), F.lit(0))
    placed = commits.join(chosen, "repo_name", "left").withColumn("block", F.when(F.col("cuts").isNull(), 0).otherwise(block))
    return placed.drop("cuts", "__place"), True


class Flow(NamedTuple):
    """A value that commits hand on to their parents, or their children, until nothing changes."""

    upwards: bool
    pick: Callable[[Any, Any], Any]
    gather: Callable[[str], Column]
    kind: str
    #: What a commit hands on, from its own value and the one handed to it.
    send: Callable[[Any, Any], Any]


def _either(pick: Callable[[Any, Any], Any], a: Any, b: Any) -> Any:
    return b if a is None else a if b is None else pick(a, b)


def _parents_first(parents: list[list[int]]) -> list[int]:
    waiting, children = [len(p) for p in parents], [[] for _ in parents]
    for i, own in enumerate(parents):
        for p in own:
            children[p].append(i)
    order = [i for i, n in enumerate(waiting) if not n]
    for i in order:
        for c in children[i]:
            waiting[c] -= 1
            if not waiting[c]:
                order.append(c)
    return order


def _settled(nodes: DataFrame, flow: Flow) -> DataFrame:
    """repo_name, node, ``value`` (handed to it) and ``sent`` (hands on), from own and given values within each block."""

    def settle(block: pa.Table) -> pa.Table:
        node, own, value = (block[c].to_pylist() for c in ("node", "own", "given"))
        at = {n: i for i, n in enumerate(node)}
        parents = [[at[p] for p in listed or () if p in at] for listed in block["parents"].to_pylist()]
        order = _parents_first(parents)
        for i in order if flow.upwards else reversed(order):
            for p in parents[i]:
                source, target = (p, i) if flow.upwards else (i, p)
                value[target] = _either(flow.pick, value[target], flow.send(own[source], value[source]))
        kind = block.schema.field("given").type
        sent = pa.array(map(flow.send, own, value), kind)
        return pa.table({"repo_name": block["repo_name"], "node": node, "value": pa.array(value, kind), "sent": sent})

    return nodes.select("repo_name", "block", "node", "parents", "own", "given").groupBy("repo_name", "block").applyInArrow(
        settle, f"repo_name string, node string, value {flow.kind}, sent {flow.kind}")


def hand_on(commits: DataFrame, place: Column, flow: Flow, size: int) -> DataFrame:
    """repo_name, node and the ``value`` that ``flow`` hands to every commit of ``commits`` (repo_name, node, parents, own, given)."""
    short, long, _ = by_length(commits, size)
    settled = _settled(short.withColumn("block", F.lit(0)), flow).drop("sent")
    return settled if long is None else settled.union(_in_rounds(long, place, flow, size))


def _in_rounds(commits: DataFrame, place: Column, flow: Flow, size: int) -> DataFrame:
    """``hand_on`` for histories of several blocks; a round moves only blocks that got something new."""
    nodes = _cut(in_blocks(commits, place, size)[0])
    ends = nodes.select("repo_name", F.col("node").alias("parent"), F.col("block").alias("parent_block"))
    links = nodes.select("repo_name", F.col("node").alias("child"), F.col("block").alias("child_block"), F.explode("parents").alias("parent"))
    source, target = ("parent", "child") if flow.upwards else ("child", "parent")
    borders = _cut(links.join(ends, ["repo_name", "parent"]).where("child_block <> parent_block").select(
        "repo_name", F.col(source).alias("node"), F.col(target).alias("target"), F.col(f"{target}_block").alias("block")).distinct())
    key, active = ["repo_name", "block", "node"], nodes
    given = _cut(nodes.where("given is not null").select(*key, "given"))
    while True:
        sent = _settled(active, flow).where("sent is not null").join(borders, ["repo_name", "node"]).select("repo_name", "block", F.col("target").alias("node"), F.col("sent").alias("given"))
        now = sent.union(given).groupBy(*key).agg(flow.gather("given").alias("now"))
        given = _cut(now.join(given, key, "left").select(*key, F.col("now").alias("given"), (~F.col("now").eqNullSafe(F.col("given"))).alias("changed")))
        changed = given.where("changed").select("repo_name", "block").distinct()
        given = given.drop("changed")
        if changed.isEmpty():
            return _settled(nodes.drop("given").join(given, key, "left"), flow).drop("sent")
        active = nodes.drop("given").join(F.broadcast(changed), ["repo_name", "block"], "left_semi").join(given, key, "left")


def _nodes(commits: DataFrame, own: Column, given: str) -> DataFrame:
    return commits.select("repo_name", F.col("version_id").alias("node"), "parents", "commit_date", own.alias("own"), F.lit(None).cast(given).alias("given"))


def commit_depth(commits: DataFrame, size: int = BLOCK_COMMITS) -> DataFrame:
    """Generation number: 0 for roots, else 1 + the greatest depth of present parents."""
    flow = Flow(True, max, F.max, "long", lambda own, value: (value or 0) + 1)
    depths = hand_on(_nodes(commits, F.lit(None).cast("long"), "long"), F.unix_seconds("commit_date"), flow, size)
    return depths.select("repo_name", F.col("node").alias("version_id"), F.coalesce("value", F.lit(0)).alias("depth"))


def branch_name(message: Column) -> Column:
    """The branch a merge message names: the first pattern that matches at the start."""
    out = F.lit(None).cast("string")
    for p in reversed(BRANCH_PATTERNS):
        anchored = "^(?:" + p + ")"
        out = F.when(message.rlike(anchored), F.regexp_extract(message, anchored, 1)).otherwise(out)
    return out


def _merge_key() -> Column:
    """Text that sorts merges by time, then id; NULL for other commits."""
    return F.when(F.size("parents") > 1, F.format_string("%020d%s", F.unix_micros("commit_date") + F.lit(1 << 62), "version_id"))


OLDEST_MERGE = Flow(False, min, F.min, "string", lambda own, value: _either(min, own, value))


def stored_merges(commits: DataFrame, size: int = BLOCK_COMMITS) -> DataFrame:
    """What later runs need to go on from: repo_name, version_id, parents, commit_date, own and merge.

    ``merge`` is the key of the oldest merge among a commit's strict descendants, ``own`` that of the commit itself.
    """
    found = hand_on(_nodes(commits, _merge_key(), "string"), F.unix_seconds("commit_date"), OLDEST_MERGE, size)
    found = found.select("repo_name", F.col("node").alias("version_id"), F.col("value").alias("merge"))
    return commits.select("repo_name", "version_id", "parents", "commit_date", _merge_key().alias("own")).join(found, ["repo_name", "version_id"])


def with_branches(found: DataFrame, commits: DataFrame) -> DataFrame:
    """repo_name, version_id and the branch that the message of each commit's ``merge`` names."""
    names = commits.where(F.size("parents") > 1).select("repo_name", _merge_key().alias("merge"), branch_name(F.col("message")).alias("branch"))
    return found.join(names, ["repo_name", "merge"], "left").select("repo_name", "version_id", "branch")


def origin_branch(commits: DataFrame, size: int = BLOCK_COMMITS) -> DataFrame:
    """Per commit, the branch named by the oldest merge among its strict descendants, by (commit_date, version_id)."""
    found = hand_on(_nodes(commits, _merge_key(), "string"), F.unix_seconds("commit_date"), OLDEST_MERGE, size)
    return with_branches(found.select("repo_name", F.col("node").alias("version_id"), F.col("value").alias("merge")), commits)


def changed_merges(stored: DataFrame, commits: DataFrame, size: int = BLOCK_COMMITS) -> DataFrame:
    """What new ``commits`` add to or change in ``stored``, whose rows are as ``stored_merges`` returns them.

    A stored commit can only change if it has no merge yet, or one younger than the
    oldest new one of its repository, and so can all commits between the two.  Only
    those are read again.  ``commits`` must not be stored yet; parents may land after their children.
    """
    merges = commits.withColumn("own", _merge_key())
    # A stored child that lands before its parent hands on its merge, or itself if it is one.
    late = stored.select("repo_name", F.explode("parents").alias("version_id"), "merge", "own").join(commits.select("repo_name", "version_id"), ["repo_name", "version_id"], "left_semi")
    late = late.groupBy("repo_name", "version_id").agg(F.min(F.least("merge", "own")).alias("given"))
    merges = merges.join(late, ["repo_name", "version_id"], "left")
    oldest = merges.groupBy("repo_name").agg(F.min(F.least("own", "given")).alias("oldest"))
    open_ = stored.join(oldest, "repo_name").where("merge is null or merge > oldest")
    columns = ["repo_name", F.col("version_id").alias("node"), "parents", "commit_date", "own"]
    region = merges.select(*columns, "given", F.lit(True).alias("new")).union(open_.select(*columns, F.col("merge").alias("given"), F.lit(False).alias("new")))
    region = _cut(region)
    found = hand_on(region.drop("new"), F.unix_seconds("commit_date"), OLDEST_MERGE, size)
    before = region.select("repo_name", "node", "parents", "commit_date", "own", "new", F.col("given").alias("before"))
    rows = before.join(found, ["repo_name", "node"]).where("new or not (before <=> value)")
    return rows.select("repo_name", F.col("node").alias("version_id"), "parents", "commit_date", "own", F.col("value").alias("merge"))


def revision_range(commits: DataFrame, bounds: DataFrame, size: int = BLOCK_COMMITS) -> DataFrame:
    """Commits in ``from...to``: those in exactly one of the two ancestor sets.

    ``bounds`` has one row (repo_name, to_id, from_id) a repository; a NULL ``from_id``
    gives all ancestors of ``to_id``.  Both ends pass a mark of their own down the history.
    """
    marks = [F.when(F.col("version_id") == F.col(c), mark).otherwise(0) for c, mark in (("to_id", 1), ("from_id", 2))]
    starts = commits.join(bounds, "repo_name").withColumn("mark", F.nullif((marks[0] + marks[1]).cast("long"), F.lit(0)))
    flow = Flow(False, or_, F.bit_or, "long", lambda own, value: _either(or_, own, value))
    nodes = _nodes(starts, F.col("mark"), "long").withColumn("given", F.col("own"))
    found = hand_on(nodes, F.unix_seconds("commit_date"), flow, size)
    return found.where("value in (1, 2)").select("repo_name", F.col("node").alias("version_id"))


NEW, OLD = 1, 2


def _walked(history: pa.Table, marked: pa.Table) -> pa.Table:
    """Follow pushes through a block, deepest commits first: ``done`` rows are in the range, others go on in lower blocks.

    A push is done when all commits still to visit are ancestors of its old end.
    """
    depth = dict(zip(history["node"].to_pylist(), history["depth"].to_pylist()))
    parents = dict(zip(depth, history["parents"].to_pylist()))
    lowest, pushes, rows = history["block"][0].as_py() == 0, defaultdict(list), []
    for row in marked.select(["event_id", "node", "marks", "elsewhere"]).to_pylist():
        pushes[row["event_id"]].append(row)
    for event, starts in pushes.items():
        marks, elsewhere = {r["node"]: r["marks"] for r in starts}, starts[0]["elsewhere"]
        only_new = {n for n, m in marks.items() if m == NEW}
        heap = [(-depth[n], n) for n in marks]
        heapify(heap)
        while heap and (only_new or elsewhere):
            _, node = heappop(heap)
            mark = marks[node]
            only_new.discard(node)
            if mark == NEW:
                rows.append((event, node, mark, True))
            for p in parents[node] or ():
                if p not in depth and lowest:
                    continue
                if p not in marks and p in depth:
                    heappush(heap, (-depth[p], p))
                marks[p] = marks.get(p, 0) | mark
                (only_new.add if marks[p] == NEW else only_new.discard)(p)
        if only_new or elsewhere:
            rows += [(event, n, m, False) for n, m in marks.items() if n not in depth]
    columns = list(zip(*rows)) or [[]] * 4
    kinds = (pa.int64(), pa.string(), pa.int32(), pa.bool_())
    return pa.table({"repo_name": pa.array([history["repo_name"][0].as_py()] * len(rows), pa.string()), **{n: pa.array(c, k) for n, c, k in zip(("event_id", "node", "marks", "done"), columns, kinds)}})


def _walked_whole(history: pa.Table, pushes: pa.Table) -> pa.Table:
    """Ranges of pushes within a whole history."""
    nodes, parents = history["node"].to_pylist(), history["parents"].to_pylist()
    at = {n: i for i, n in enumerate(nodes)}
    marks = defaultdict(lambda: defaultdict(int))
    for push in pushes.select(["event_id", "old_sha", "new_sha"]).to_pylist():
        for end, mark in (("new_sha", NEW), ("old_sha", OLD)):
            if push[end] in at:
                marks[push["event_id"]][push[end]] |= mark
    rows = [(event, n, m, False) for event, ends in marks.items() if reduce(or_, ends.values()) == NEW | OLD for n, m in ends.items()]
    if not rows:
        return pa.table({"event_id": pa.array([], pa.int64()), "repo_name": pa.array([], pa.string()), "version_id": pa.array([], pa.string())})
    # Parents come first and roots before all others, as by depth.
    depth = [0] * len(nodes)
    for place, i in enumerate(_parents_first([[at[p] for p in listed or () if p in at] for listed in parents])):
        depth[i] = place
    whole = pa.table({"repo_name": history["repo_name"], "node": nodes, "parents": history["parents"], "depth": depth, "block": [0] * len(nodes)})
    found = _walked(whole, pa.table(dict(zip(("event_id", "node", "marks", "elsewhere"), map(list, zip(*rows))))))
    return found.select(["event_id", "repo_name", "node"]).rename_columns(["event_id", "repo_name", "version_id"])


def expand_push_ranges(pushes: DataFrame, commits: DataFrame, size: int = BLOCK_COMMITS, pushes_at_once: int = BLOCK_PUSHES) -> DataFrame:
    """One row per commit in each pushed range old..new: ancestors of new except those of old.

    A push is followed from both ends at once, by depth, so it meets little more
    than the commits of its range, also after a forced push.  A push whose old or
    new hash is not a commit of the repository gives no rows.
    """
    pushes = pushes.where("repo_name is not null and event_id is not null")
    short, long, names = by_length(commits.select("repo_name", "version_id", "parents", "commit_date"), size)
    near = pushes if long is None else pushes.join(names, "repo_name", "left_anti")
    parts = near.groupBy("repo_name").agg(F.ceil(F.count(F.lit(1)) / pushes_at_once).cast("int").alias("parts"))
    # Renamed columns keep the two sides apart where they are grouped together.
    history = short.join(parts, "repo_name").select(F.col("repo_name").alias("repo_name"), F.col("version_id").alias("node"), "parents", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    near = near.join(parts, "repo_name").withColumn("part", F.pmod(F.xxhash64("event_id"), "parts").cast("int"))
    ranges = history.groupBy("repo_name", "part").cogroup(near.groupBy("repo_name", "part")).applyInArrow(_walked_whole, "event_id long, repo_name string, version_id string")
    return ranges if long is None else ranges.union(_expand_in_rounds(pushes.join(names, "repo_name", "left_semi"), long, size, pushes_at_once))


def _expand_in_rounds(pushes: DataFrame, commits: DataFrame, size: int, pushes_at_once: int) -> DataFrame:
    """``expand_push_ranges`` for histories of several blocks, from the top block of each push down."""
    depths = commit_depth(commits, size).withColumnRenamed("version_id", "node")
    nodes = commits.select("repo_name", F.col("version_id").alias("node"), "parents").join(depths, ["repo_name", "node"])
    nodes, push = _cut(in_blocks(_cut(nodes), F.col("depth"), size)[0]), ["repo_name", "event_id"]
    ends = F.inline(F.array(F.struct(F.col("new_sha").alias("node"), F.lit(NEW).alias("marks")), F.struct(F.col("old_sha").alias("node"), F.lit(OLD).alias("marks"))))
    marked = pushes.select(*push, ends).join(nodes.select("repo_name", "node", "block"), ["repo_name", "node"])
    whole = marked.groupBy(*push).agg(F.bit_or("marks").alias("ends")).where(F.col("ends") == NEW | OLD)
    marked, found = marked.join(whole.drop("ends"), push, "left_semi"), []
    at = ["repo_name", "block"]
    while True:
        marked = marked.groupBy(*push, "node", "block").agg(F.bit_or("marks").cast("int").alias("marks"))
        own = Window.partitionBy(*push)
        marked = marked.withColumn("top", F.max("block").over(own)).withColumn("elsewhere", F.max((F.col("marks") == NEW) & (F.col("block") < F.col("top"))).over(own))
        marked = _cut(marked)
        active = marked.where("block = top")
        parts = active.groupBy(*at).agg(F.ceil(F.count(F.lit(1)) / pushes_at_once).cast("int").alias("parts"))
        # Renamed columns keep the two sides apart where they are grouped together.
        history = nodes.join(F.broadcast(parts), at).select("node", "parents", "depth", *(F.col(c).alias(c) for c in at), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        active = active.join(parts, at).withColumn("part", F.pmod(F.xxhash64("event_id"), "parts").cast("int"))
        walked = history.groupBy(*at, "part").cogroup(active.groupBy(*at, "part")).applyInArrow(_walked, "repo_name string, event_id long, node string, marks int, done boolean")
        walked = _cut(walked)
        found.append(walked.where("done"))
        onward = walked.where("not done").join(nodes.select("repo_name", "node", "block"), ["repo_name", "node"])
        marked = marked.where("block < top").select(*push, "node", "block", "marks").union(onward.select(*push, "node", "block", "marks"))
        # Pushes end where nothing is left that only their new end reaches.
        going = marked.groupBy(*push, "node").agg(F.bit_or("marks").alias("marks")).where(F.col("marks") == NEW).select(*push).distinct()
        marked = _cut(marked.join(going, push, "left_semi"))
        if marked.isEmpty():
            return reduce(DataFrame.union, found).select("event_id", "repo_name", F.col("node").alias("version_id"))


def latest_commit(commits: DataFrame, before: Column | None = None) -> DataFrame:
    """Per repository the commit with the greatest (commit_date, version_id), optionally before a time."""
    c = commits if before is None else commits.filter(F.col("commit_date") < before)
    w = Window.partitionBy("repo_name").orderBy(F.col("commit_date").desc(), F.col("version_id").desc())
    return c.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").select("repo_name", "version_id")
