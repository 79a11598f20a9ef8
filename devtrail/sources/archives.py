"""Commits of archived repositories from landed Git logs, Subversion logs and differences.

Logs land in batches that overlap, so what landed twice counts once, from the
text with the least id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SVN_LOG = "logentry ARRAY<STRUCT<_revision: STRING, author: STRING, date: STRING, msg: STRING>>"


def _first_landed(rows: DataFrame) -> DataFrame:
    """One row for every repository and revision, from the least text id."""
    values = [c for c in rows.columns if c not in ("repo_name", "version_id", "text_id")]
    kept = rows.groupBy("repo_name", "version_id").agg(F.min_by(F.struct(*values), "text_id").alias("kept"))
    return kept.select("repo_name", "version_id", "kept.*")


def _header(name: str) -> Column:
    return F.regexp_extract("head", rf"(?m)^{name}: *(.*)$", 1)


def _lines(pattern: str) -> Column:
    return F.filter("lines", lambda line: line.rlike(pattern))


def _total(counts: Column, place: int) -> Column:
    """Sum of a column of count lines; ``-`` stands for 0."""
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda total, line: total + F.coalesce(F.split(line, "\t")[place].try_cast("bigint"), F.lit(0)))


def archived_git_commits(texts: DataFrame) -> DataFrame:
    """Commits of Git log texts: a header, the message indented by four blanks, and a count line for every file."""
    # Messages are indented, so only headers start a line with "commit".
    record = F.explode(F.split(F.concat(F.lit("\n"), F.col("body")), "\ncommit ")).alias("record")
    records = texts.where("kind = 'git'").select("text_id", F.col("source").alias("repo_name"), record).where("trim(record) <> ''")
    parts = records.withColumn("head", F.substring_index("record", "\n\n", 1)).withColumn("lines", F.split("record", "\n"))
    counts = _lines("^([0-9]+|-)\t([0-9]+|-)\t")
    hashes = F.split(F.trim(F.substring_index("head", "\n", 1)), " +")
    message = F.array_join(F.transform(_lines("^    "), lambda line: F.substring(line, 5, 2**31 - 1)), "\n")
    author = F.substring_index(_header("Author"), " <", 1)
    return _first_landed(parts.select(
        "text_id", "repo_name", hashes[0].alias("version_id"), F.when(F.size(hashes) > 2, "merge").otherwise("commit").alias("type"),
        F.when(author != "", author).alias("author"), message.alias("message"), _header("CommitDate").try_cast("timestamp").alias("commit_date"),
        F.size(counts).cast("bigint").alias("files"), _total(counts, 0).alias("insertions"), _total(counts, 1).alias("deletions"),
    ))


def difference_counts(texts: DataFrame) -> DataFrame:
    """files, insertions and deletions of every landed difference; lines count from a file's first ``@@`` on."""
    files = F.filter(F.split(F.concat(F.lit("\n"), F.col("body")), "\nIndex: "), lambda _, i: i > 0)
    changes = F.array_join(F.transform(files, lambda f: F.regexp_extract(f, r"(?s)\n@@.*", 0)), "")

    def count(sign: str) -> Column:
        return F.regexp_count(changes, F.lit(rf"\n[{sign}]")).cast("bigint")

    return _first_landed(texts.where("kind = 'diff'").select(
        "text_id", F.col("source").alias("repo_name"), F.col("number").cast("string").alias("version_id"),
        F.size(files).cast("bigint").alias("files"), count("+").alias("insertions"), count("-").alias("deletions"),
    ))


def archived_svn_commits(texts: DataFrame) -> DataFrame:
    """Commits of Subversion log texts, with the counts of the revision's difference where one landed."""
    entries = F.from_xml("body", F.lit(_SVN_LOG), {"ignoreSurroundingSpaces": "false"})["logentry"]
    logged = texts.where("kind = 'svn'").select("text_id", F.col("source").alias("repo_name"), F.explode(entries).alias("e"))
    commits = _first_landed(logged.select(
        "text_id", "repo_name", F.col("e._revision").alias("version_id"), F.lit("commit").alias("type"), F.col("e.author").alias("author"),
        F.coalesce("e.msg", F.lit("")).alias("message"), F.date_trunc("second", F.col("e.date").try_cast("timestamp")).alias("commit_date"),
    ))
    counted = ("files", "insertions", "deletions")
    return commits.join(difference_counts(texts), ["repo_name", "version_id"], "left").fillna(0, list(counted))


def archived_commits(texts: DataFrame) -> DataFrame:
    """All commits of archived repositories."""
    return archived_git_commits(texts).unionByName(archived_svn_commits(texts))
