"""Attribute room reservations to projects.

Rules apply in order:

1. rows whose text matches a deny-list pattern are dropped;
2. rows whose text contains every word of the requester's name are personal and dropped;
3. the pass number gives a project;
4. the first matching project pattern overrides it, the row's own project first, then projects in
   alphabetical order; the global pattern only admits a row without assigning a project;
5. rows neither assigned nor admitted are dropped when their text looks like a person's name, or all
   of them in strict mode.

Patterns ignore case.  Most demand some letters in a row, whatever else they allow; texts and patterns
meet on three of these, and only then is the pattern tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Capitalised words of any alphabet, with particles between them and nothing else, read as a person's name.
PERSON_NAME = r"^\s*\p{Lu}[\p{L}'.-]*(\s+(van|von|der|den|de|del|della|di|da|la|le|ten|ter|te|el|al|bin|zu|'t))*(\s+\p{Lu}[\p{L}'.-]*){1,2}\s*$"


def demanded_letters(pattern: Column) -> Column:
    """For each alternative of a regular expression, three letters or digits that stand in every match, in lower case; ``""`` where none are sure."""
    gap, bare = "\u0001", F.lower(pattern)
    odd = bare.rlike(r"\\q|\(\?[a-z]*x|\[[^\]]*\[|\[\^?\]")
    for part in (r"\\(u[0-9a-f]{4}|x[0-9a-f]{2}|0[0-7]+|[pk][{<][^}>]*[}>]|.)", r"\[[^\]]*\]", *[r"\([^()]*\)"] * 4, r".([?*]|\{[^}]*\})"):
        bare = F.regexp_replace(bare, part, gap)
    odd = odd | bare.rlike(r"[()\[\]{}]")
    return F.when(odd, F.array(F.lit(""))).otherwise(F.transform(F.split(bare, r"\|"), lambda a: F.regexp_extract(a, "[a-z0-9]{3}", 0)))


def matched_patterns(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """``texts`` (description, ..) with every rule (project_key, pattern) that their description matches; a pair may occur more than once."""
    rules = rules.select(F.col("project_key").alias("rule_project"), F.concat(F.lit("(?i)"), "pattern").alias("rx"), F.explode(F.array_distinct(demanded_letters(F.col("pattern")))).alias("letters"))
    text = F.coalesce("description", F.lit(""))
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1))), lambda i: F.substring(F.lower(text), i, F.lit(3)))
    found = texts.withColumn("letters", F.explode(F.array_distinct(F.concat(runs, F.array(F.lit(""))))))
    return found.join(rules, "letters").where(F.regexp_like(text, F.col("rx"))).drop("letters", "rx")


def attribute_reservations(rows: DataFrame, passes: DataFrame, rules: DataFrame, deny: list[str],
                           global_pattern: str | None = None, strict: bool = False) -> DataFrame:
    """``rows``: reservation_id, requester, description, project_pass, ...; ``passes``: (project_pass,
    project_key); ``rules``: (project_key, pattern).  Returns the kept rows with ``project_key`` and
    ``admitted``."""
    text = F.coalesce(F.col("description"), F.lit(""))
    r = rows
    if deny:
        r = r.filter(~text.rlike("(?i)(?:" + "|".join(f"(?:{p})" for p in deny) + ")"))
    words = F.filter(F.split(F.lower(F.trim(F.coalesce("requester", F.lit("")))), r"[\s._\\\\]+"), lambda w: F.length(w) > 0)
    personal = (F.size(words) > 0) & F.forall(words, lambda w: F.lower(text).contains(w))
    r = r.filter(~personal)
    r = r.join(passes.select("project_pass", F.col("project_key").alias("pass_project")),
               "project_pass", "left")
    hits = matched_patterns(r.select("reservation_id", "description", "pass_project"), rules)
    w = Window.partitionBy("reservation_id").orderBy(
        F.col("rule_project").eqNullSafe(F.col("pass_project")).desc(), F.col("rule_project").asc())
    best = hits.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").select(
        "reservation_id", F.col("rule_project").alias("matched"))
    r = r.join(best, "reservation_id", "left").withColumn("project_key", F.coalesce("matched", "pass_project"))
    admitted = F.col("project_key").isNotNull()
    if global_pattern:
        admitted = admitted | text.rlike("(?i)" + global_pattern)
    r = r.withColumn("admitted", admitted)
    drop = ~F.col("admitted") & (F.lit(strict) | text.rlike(PERSON_NAME))
    return r.filter(~drop).drop("matched", "pass_project")
