"""Work-item revisions: one row per item and revision from field maps.

Each output field lists candidate field names; the first candidate *present*
in the revision's map gives the value, even when its cast yields nothing,
so a later candidate never fills in for a present but empty one.  Field
names contain dots, so they are map keys, never column paths.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Cast = Callable[[Column], Column]


@dataclass(frozen=True)
class WorkItemField:
    name: str
    candidates: Sequence[str]
    cast: Cast | None = None


def display_name(c: Column) -> Column:
    """``Name <email>`` to the name; text without an address stays as it is."""
    return F.when(c.rlike(r"<[^>]*>\s*$"), F.trim(F.regexp_extract(c, r"^(.*?)\s*<[^>]*>\s*$", 1))).otherwise(c)


def email_of(c: Column) -> Column:
    return F.when(c.rlike(r"<[^>]*>\s*$"), F.regexp_extract(c, r"<([^>]*)>\s*$", 1))


def decimal(c: Column) -> Column:
    return F.trim(c).try_cast("double")


def integer(c: Column) -> Column:
    return F.substring_index(F.trim(c), ".", 1).try_cast("bigint")


def utc_wall_clock(c: Column) -> Column:
    text = F.regexp_replace(F.regexp_replace(c, r"\.[0-9]+", ""), "Z$", "+00:00")
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).cast("timestamp_ntz")


def last_path_part(c: Column) -> Column:
    return F.substring_index(c, "\\", -1)


def tag_count(c: Column) -> Column:
    """Tags separated by ``"; "``; empty or NULL counts 0."""
    return F.when(F.coalesce(F.trim(c), F.lit("")) == "", 0).otherwise(F.size(F.split(c, "; "))).cast("int")


# Output fields and their candidate names in the work item model.
DEFAULT_FIELDS = [
    WorkItemField("status", ["System.State"]),
    WorkItemField("issuetype", ["System.WorkItemType"]),
    WorkItemField("title", ["System.Title"]),
    WorkItemField("assignee", ["System.AssignedTo"], display_name),
    WorkItemField("updated", ["System.ChangedDate"], utc_wall_clock),
    WorkItemField("updated_by", ["System.ChangedBy"], display_name),
    WorkItemField("story_points", ["Microsoft.VSTS.Scheduling.StoryPoints", "Microsoft.VSTS.Scheduling.Effort"], decimal),
    WorkItemField("sprint_name", ["System.IterationPath"], last_path_part),
    WorkItemField("labels", ["System.Tags"], tag_count),
]


def pick(fields: Column, spec: WorkItemField) -> Column:
    """Value of the first present candidate, cast."""
    out = F.lit(None)
    for name in reversed(list(spec.candidates)):
        raw = F.element_at(fields, F.lit(name))
        value = spec.cast(raw) if spec.cast else raw
        out = F.when(F.map_contains_key(fields, F.lit(name)), value).otherwise(out)
    return out


def work_item_revisions(revisions: DataFrame, spec: Sequence[WorkItemField] = DEFAULT_FIELDS) -> DataFrame:
    """(id, rev, fields MAP<STRING, STRING>) to one typed row per item and revision."""
    return revisions.select(
        F.col("id").alias("issue_id"), F.col("rev").alias("changelog_id"),
        *[pick(F.col("fields"), s).alias(s.name) for s in spec],
    )
