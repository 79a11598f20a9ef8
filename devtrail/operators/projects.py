"""Project-level tables: metadata, teams, directory groups and seat allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .keyed import keep_first, keep_last


def project_metadata(projects: DataFrame, sources: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per project from its canonical sources and quality reports.

    ``projects`` has (project_key, name, main_project); ``sources`` the
    canonical sources (project_key, dialect, namespace); ``reports``
    (project_key, report_title, snapshot_at).  The tracker name falls back to
    the key; team, group and collection appear only when such a source
    exists; subprojects (with a main project) get no quality name; the
    display name is the title of the project's first report.
    """
    per_dialect = sources.groupBy("project_key").agg(
        F.min(F.when(F.col("dialect") == "github", F.col("namespace"))).alias("github_team"),
        F.min(F.when(F.col("dialect") == "gitlab", F.col("namespace"))).alias("gitlab_group_name"),
        F.min(F.when(F.col("dialect") == "tfs", F.col("namespace"))).alias("tfs_collection"),
    )
    first_report = reports.groupBy("project_key").agg(
        F.min_by("report_title", F.struct("snapshot_at", "report_title")).alias("quality_display_name"))
    return projects.join(per_dialect, "project_key", "left").join(first_report, "project_key", "left").select(
        F.col("project_key").alias("tracker_key"),
        F.coalesce("name", "project_key").alias("tracker_name"),
        "github_team", "gitlab_group_name", "tfs_collection",
        F.when(F.col("main_project").isNull() & F.col("quality_display_name").isNotNull(), F.lower("project_key")).alias("quality_name"),
        "quality_display_name", "main_project",
    )


def team_tables(teams: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Teams with their members and iterations from landed team pages.

    ``teams`` rows: repo_name, team_name, description, members
    ARRAY<STRUCT<user, username>> and iterations ARRAY<STRUCT<name, start,
    end>> (dates optional, ISO text).  Each table keeps the first row per key.
    """
    t = keep_first(teams.select("repo_name", "team_name", "description", "page"), ["repo_name", "team_name"], ["page"])
    members = teams.select("repo_name", "team_name", "page", F.posexplode("members").alias("pos", "m")).select(
        "repo_name", "team_name", "page", "pos", F.col("m.user").alias("user"), F.col("m.username").alias("username"))
    members = keep_first(members.filter(F.col("user").isNotNull()), ["repo_name", "team_name", "user"], ["page", "pos"])
    sprints = teams.select("repo_name", "team_name", "page", F.posexplode("iterations").alias("pos", "i")).select(
        "repo_name", "team_name", "page", "pos", F.col("i.name").alias("sprint_name"),
        F.substring("i.start", 1, 19).try_cast("timestamp_ntz").alias("start_date"),
        F.substring("i.end", 1, 19).try_cast("timestamp_ntz").alias("end_date"))
    sprints = keep_first(sprints.filter(F.col("sprint_name").isNotNull()), ["repo_name", "team_name", "sprint_name"], ["page", "pos"])
    return (
        t.select("repo_name", "team_name", "description"),
        members.select("repo_name", "team_name", "user", "username"),
        sprints.select("repo_name", "team_name", "sprint_name", "start_date", "end_date"),
    )


def group_members(groups: DataFrame, users: DataFrame) -> DataFrame:
    """Each project's directory group expanded to name, display name and email; users without email are dropped."""
    g = groups.select("project_key", "group", F.explode("members").alias("uid")).distinct()
    return g.join(users, "uid").filter(F.col("email").isNotNull()).select(
        "project_key", "group", F.col("uid").alias("name"), "display_name", "email")


def unpivot_seats(sheet: DataFrame, month_columns: list[str], ignore_prefixes: list[str], strip_prefixes: list[str],
                  forecast: str | None) -> DataFrame:
    """Wide seat sheets (file, row_no, team, one column per month) to (team, month, seats).

    Rows stop at the first row whose name starts with an ignored prefix (per
    file); blank names are skipped; the first matching strip prefix is
    removed; months after the forecast month are left out; text that is not a
    number counts 0.  For a team and month the later file, then the later
    row, wins.
    """
    months = [m for m in month_columns if forecast is None or m <= forecast]
    stop_expr = F.lit(False)
    for p in ignore_prefixes:
        stop_expr = stop_expr | F.coalesce(F.col("team").startswith(p), F.lit(False))
    w = Window.partitionBy("file").orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = sheet.withColumn("__stopped", F.max(stop_expr.cast("int")).over(w) == 1).filter(~F.col("__stopped"))
    s = s.filter(F.length(F.trim(F.coalesce("team", F.lit("")))) > 0)
    name = F.trim("team")
    stripped = name
    for p in reversed(strip_prefixes):
        stripped = F.when(name.startswith(p), F.expr(f"substring(trim(team), {len(p) + 1})")).otherwise(stripped)
    s = s.withColumn("team", F.trim(stripped))
    long = s.unpivot(["file", "row_no", "team"], months, "month", "raw")
    seats = F.coalesce(F.trim("raw").try_cast("double"), F.lit(0.0))
    long = long.select("file", "row_no", "team", "month", seats.alias("seats"))
    return keep_last(long, ["team", "month"], ["file", "row_no"]).select("team", "month", "seats")


def allocate_seats(team_months: DataFrame, mapping: DataFrame) -> DataFrame:
    """Split each team's monthly seats evenly over its projects and sum per project and month.

    ``mapping`` has (team, projects ARRAY<STRING>); unmapped teams are dropped.
    """
    m = mapping.filter(F.size("projects") > 0)
    j = team_months.join(m, "team").select(
        "month", F.explode("projects").alias("project_key"), (F.col("seats") / F.size("projects")).alias("share"))
    return j.groupBy("project_key", "month").agg(F.sum("share").alias("seats"))
