"""People of each project, by the project's own rules for logins and its own secrets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.privacy import pseudonym, stored_form
from ..sources.tables import settings
from .reviews import latest_requests
from .vcs import distinct_commits

#: A character that no prefix holds, so that a backslash in one stands for itself.
_NO_ESCAPE = "\u0001"


def apply_rules(login: Column, rules: Column) -> Column:
    """The login after the first rule whose prefix matches its start (``%``: any text, ``_``: one character).

    Matches of the rule's pattern are replaced; a rule without one deletes
    matches of the prefix.  Without a matching rule the login stays as it is.
    """
    rule = F.get(F.filter(rules, lambda r: F.like(login, F.concat(r["prefix"], F.lit("%")), F.lit(_NO_ESCAPE))), F.lit(0))
    quoted = F.regexp_replace(rule["prefix"], "([^%_A-Za-z0-9])", r"\\$1")
    prefix = F.concat(F.lit("(?s)"), F.replace(F.replace(quoted, F.lit("_"), F.lit(".")), F.lit("%"), F.lit(".*")))
    changed = F.regexp_replace(login, F.coalesce(rule["pattern"], prefix), F.when(rule["pattern"].isNull(), "").otherwise(F.coalesce(rule["replacement"], F.lit(""))))
    changed = F.when(rule["mutate"] == "lower", F.lower(changed)).otherwise(changed)
    return F.when(rule.isNull(), login).otherwise(changed)


def project_people(entries: DataFrame, commits: DataFrame, requests: DataFrame, notes: DataFrame, pushes: DataFrame) -> DataFrame:
    """Requests, notes and pushes of every person in every project.

    A person is a login after the project's rules, hashed with the project's
    salt and pepper where it has both.  Repositories without commits belong to
    no project and are left out, as are rows without a login.
    """
    latest = latest_requests(requests).select("request_id", "repo_name", F.col("author_login").alias("login"))
    written = notes.distinct().select("request_id", F.col("author_login").alias("login")).join(latest.select("request_id", "repo_name"), "request_id")
    pushed = pushes.select("repo_name", F.col("pusher_login").alias("login"), "event_id").distinct()

    def acts(rows: DataFrame, kind: str) -> DataFrame:
        return rows.where("login is not null").groupBy("repo_name", "login").agg(F.count(F.lit(1)).alias("acts")).withColumn("kind", F.lit(kind))

    projects = commits.where("project_key is not null").groupBy("repo_name").agg(F.min("project_key").alias("project_key"))
    secrets = settings(entries, "secrets").drop("key")
    active = acts(latest, "request").union(acts(written, "note")).union(acts(pushed, "push")).join(projects, "repo_name").join(secrets, "project_key", "left")
    login, secret = apply_rules(F.col("login"), F.col("username_rules")), F.col("salt").isNotNull() & F.col("pepper").isNotNull()
    people = active.withColumn("login", login).withColumn("encrypted", secret)
    people = people.withColumn("person", F.when(secret, pseudonym(F.col("login"), F.col("salt"), F.col("pepper"))).otherwise(F.col("login")))
    counts = [F.sum(F.when(F.col("kind") == kind, F.col("acts")).otherwise(0)).alias(name) for kind, name in (("request", "requests"), ("note", "notes"), ("push", "pushes"))]
    return people.groupBy("project_key", "person", "encrypted").agg(*counts)


def hashed_authors(commits: DataFrame, entries: DataFrame) -> DataFrame:
    """Distinct commits of every project, their author's name and mail held as the project's secrets demand."""
    secrets = settings(entries, "secrets").select("project_key", "salt", "pepper")
    rows = distinct_commits(commits).where("project_key is not null").join(secrets, "project_key", "left")
    people = [stored_form(F.col(c), F.col("salt"), F.col("pepper")).alias(c) for c in ("author_name", "author_email")]
    return rows.select("project_key", "repo_name", "version_id", "commit_date", *people)


def find_people(entries: DataFrame, commits: DataFrame, people: DataFrame) -> DataFrame:
    """What the exports of all projects hold about every account of the directory.

    ``commits`` is as ``hashed_authors`` returns it, ``people`` as ``project_people``.  Pseudonyms
    can't be read back, so each account is put into the form that each project stores, and
    these meet the exports on equality.  Commits are counted per author first, so that
    neither a large project nor a busy author brings many rows to one task.
    """
    held = commits.select("project_key").union(people.select("project_key")).distinct()
    secrets = held.join(settings(entries, "secrets").drop("key"), "project_key", "left")
    accounts = settings(entries, "account").select(F.concat(F.lit("account/"), "key").alias("account"), "login", "display_name", "mail")
    salt, pepper = F.col("salt"), F.col("pepper")
    probes = accounts.crossJoin(secrets).select(
        "account", "project_key", stored_form(F.col("display_name"), salt, pepper).alias("name"), stored_form(F.col("mail"), salt, pepper).alias("mail"),
        stored_form(apply_rules(F.col("login"), F.col("username_rules")), salt, pepper).alias("person"))

    def signs(name: str, mail: str) -> Column:
        return F.inline(F.array(F.struct(F.lit("name").alias("sign"), F.col(name).alias("value")), F.struct(F.lit("mail").alias("sign"), F.col(mail).alias("value"))))

    authors = commits.groupBy("project_key", "author_name", "author_email").agg(
        F.count(F.lit(1)).alias("commits"), F.min("commit_date").alias("first_commit"), F.max("commit_date").alias("last_commit"))
    matched = authors.select("*", signs("author_name", "author_email")).join(probes.select("account", "project_key", signs("name", "mail")), ["project_key", "sign", "value"])
    # An author found by both name and mail is one author.
    matched = matched.drop("sign", "value").distinct().groupBy("account", "project_key").agg(
        F.sum("commits").alias("commits"), F.min("first_commit").alias("first_commit"), F.max("last_commit").alias("last_commit"))
    active = people.join(probes.select("account", "project_key", "person"), ["project_key", "person"]).select("account", "project_key", "requests", "notes", "pushes")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("commits", "requests", "notes", "pushes")]
    return matched.join(active, ["account", "project_key"], "full").select("account", "project_key", counts[0], "first_commit", "last_commit", *counts[1:])
