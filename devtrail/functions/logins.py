"""Canonical spellings of logins by ordered prefix rules.

A rule applies when the (trimmed, lower-cased) login starts with its prefix;
the first matching rule wins.  A rule either deletes the prefix, replaces a
regular expression, or drops the login (NULL).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LoginRule:
    prefix: str
    pattern: str | None = None
    replace: str = ""
    drop: bool = False


# Directory domain prefixes are removed; automation identities of the build server are dropped.
DEFAULT_RULES = [LoginRule(prefix="ad\\"), LoginRule(prefix="vstfs:///", drop=True)]


def canonicalize(login: Column, rules: list[LoginRule]) -> Column:
    """Trim and lower-case, then apply the first rule whose prefix matches."""
    base = F.lower(F.trim(login))
    out = base
    for rule in reversed(rules):
        prefix = rule.prefix.lower()
        if rule.drop:
            action = F.lit(None).cast("string")
        elif rule.pattern is not None:
            action = F.regexp_replace(base, rule.pattern, rule.replace)
        else:
            action = base.substr(F.lit(len(prefix) + 1), F.length(base))
        out = F.when(base.startswith(prefix), action).otherwise(out)
    return F.trim(out)


def strip_directory_prefix(login: Column) -> Column:
    """Remove a leading directory prefix ``AD\\`` and nothing else."""
    return F.regexp_replace(login, r"^AD\\", "")
