"""Secrets in texts: known formats, and values whose guessing would be expensive.

A run of letters is as cheap as a word only if its letters follow each other as
they do in the documents; otherwise it has to be guessed letter by letter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import in_small_batches

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A value that a credential's name introduces; other words may lead the name, as in DB_PASSWORD or dbPassword.
CONTEXT = re.compile(
    r"""(?ai)(?:(?<![A-Za-z0-9])|(?-i:(?<=[a-z0-9])(?=[A-Z])))(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|credentials?|bearer|auth|login|(?:api|access|private|client)[_-]?(?:key|secret))\b["']?\x20*(?:[:=]\x20*|\x20is\x20)["']?([^\s"']{6,})"""
)
#: Parts of which one occurs wherever ASSIGN or CONTEXT match, to pass over other texts quickly.
STEMS = ("pass", "pwd", "pin", "secret", "token", "credential", "bearer", "auth", "login", "key")

#: Words that open lists of common passwords, most frequent first; their place is their cost.
COMMON = (
    "password admin welcome letmein login master dragon monkey football baseball sunshine princess shadow secret "
    "superman batman trustno iloveyou starwars whatever freedom summer winter spring autumn hello love user root test "
    "guest demo example sample changeme default pass word key token none null true false your here"
).split()
_RANKS = {w: log10(i + 2) for i, w in enumerate(COMMON)}
_LONGEST = max(map(len, COMMON))
#: Any other run of letters in one case may be a word of a large vocabulary, if it looks like one.
WORD_COST = 5.0
_RUN = re.compile(r"[a-z]{3,}")
#: Letters by byte, 0 for anything else.
_LETTERS = np.zeros(256, np.int64)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
#: By letter before and letter: log10 of how much likelier it is there than at random.  Here, nothing is known of either.
UNKNOWN_HABITS = np.zeros((27, 27))
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {a + b for row in KEY_ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d", re.ASCII)
_WORD = re.compile(r"[a-z]{3,20}|[A-Z]{3,20}|[A-Z][a-z]{2,20}")
#: log10 of the guesses from which a value counts as a secret.
LEAST_COST = 9.0


def _char_cost(c: str) -> float:
    return 1.0 if c.isdigit() else log10(26) if c.isalpha() and c.isascii() else log10(33) if c.isascii() else 3.0


def letter_habits(docs: DataFrame) -> np.ndarray:
    """How letters follow each other, and begin words, in all texts of ``docs``; see ``UNKNOWN_HABITS``.

    A word counts once for some hundred texts, so copies of one text don't set habits.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 * 27, np.int64)
        for batch in batches:
            words: set[str] = set()
            for text in batch.column(0):
                words.update(_RUN.findall((text.as_py() or "").lower()))
            letters = _LETTERS[np.frombuffer(" ".join(["", *words]).encode(), np.uint8)]
            total += np.bincount(letters[:-1] * 27 + letters[1:], minlength=27 * 27)
        yield pa.RecordBatch.from_pydict({"pair": np.arange(27 * 27), "n": total})

    found = np.zeros(27 * 27)
    for row in in_small_batches(docs).select(F.col("text").cast("string")).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        found[row.pair] = row.n
    followed = found.reshape(27, 27)[:, 1:] + 5
    return np.c_[np.zeros(27), np.log10(26 * followed / followed.sum(1, keepdims=True))]


def _like_a_word(run: str, habits: np.ndarray) -> bool:
    letters = _LETTERS[np.frombuffer(run.encode(), np.uint8)]
    return bool(habits[np.r_[0, letters[:-1]], letters].sum() >= 0)


def guess_cost(value: str, habits: np.ndarray = UNKNOWN_HABITS) -> float:
    """log10 of the guesses that the cheapest way to build ``value`` takes.

    The value is cut into words, dates, repeats, keyboard walks and single
    characters; costs of parts add up, and the cheapest cut to every position
    is kept.  Runs of repeats and walks are measured once, so the work grows
    with the length.
    """
    n, low = len(value), value.lower()
    repeat, walk = [1] * (n + 1), [1] * (n + 1)
    for i in range(n - 2, -1, -1):
        repeat[i] = repeat[i + 1] + 1 if low[i] == low[i + 1] else 1
        walk[i] = walk[i + 1] + 1 if low[i : i + 2] in _NEXT else 1
    best = [0.0] + [float("inf")] * n

    def reach(start: int, end: int, cost: float) -> None:
        best[end] = min(best[end], best[start] + cost)

    for i in range(n):
        char = _char_cost(value[i])
        reach(i, i + 1, char)
        for run in (repeat[i], walk[i]):
            if run >= 3:
                reach(i, i + run, char + log10(run))
        for size in range(3, min(_LONGEST, n - i) + 1):
            if (rank := _RANKS.get(low[i : i + size])) is not None:
                reach(i, i + size, rank + 0.3 * (value[i : i + size] != low[i : i + size]))
        if found := _DATE.match(value, i):
            reach(i, found.end(), 2.0 if found.end() - i == 4 else 4.5)
        if (i == 0 or not value[i - 1].isalpha()) and (found := _WORD.match(value, i)) and _like_a_word(found[0], habits):
            reach(i, found.end(), WORD_COST)
    return best[n]


def find_secrets(text: str | None, habits: np.ndarray = UNKNOWN_HABITS) -> list[dict]:
    """Spans of secrets by start, then kind; positions count code points, end is exclusive.

    ``value_start`` is where the secret itself begins: behind the name and sign
    of an assignment, else at the start.
    """
    text = text or ""
    found = [(m.start(), kind, m.end(), m.start()) for kind, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]
    low = text.lower()
    if any(stem in low for stem in STEMS):
        found += [(m.start(), 0, m.end(), m.start(1)) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
        for m in CONTEXT.finditer(text):
            value = m[1].rstrip(".,;:!?)]}")
            if len(value) >= 6 and guess_cost(value, habits) >= LEAST_COST:
                found.append((m.start(1), 3, m.start(1) + len(value), m.start(1)))
    return [{"kind": KINDS[kind], "start": start, "end": end, "value_start": value} for start, kind, end, value in sorted(found)]


def secret_spans(text: Column, habits: np.ndarray) -> Column:
    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), *(T.StructField(n, T.IntegerType()) for n in ("start", "end", "value_start"))])))
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32())]))
        return pa.array([find_secrets(t.as_py(), habits) for t in texts], kind)

    return spans(text)


def redact(text: str | None, habits: np.ndarray = UNKNOWN_HABITS) -> str | None:
    """The text with every secret replaced by [SECRET]; other texts and null stay as they are."""
    found = find_secrets(text, habits)
    out, at = [], 0
    for start, end in sorted((s["value_start"], s["end"]) for s in found):
        if start >= at:
            out += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if found else text


def redacted_text(text: Column, habits: np.ndarray) -> Column:
    @F.arrow_udf(T.StringType())
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py(), habits) for t in texts], pa.string())

    return redacted(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``secrets``, the spans of :func:`find_secrets`, for every row; null and empty texts have none."""
    return in_small_batches(docs).select("doc_id", secret_spans(F.col("text"), letter_habits(docs)).alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in text replaced; n_chars, where there is one, follows the changed texts."""
    clean = in_small_batches(docs).withColumn("text", redacted_text(F.col("text"), letter_habits(docs)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)))
    return clean.select(docs.columns)
