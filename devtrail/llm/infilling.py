"""Fill-in-the-middle training texts: each text cut in three, with the middle moved to the end.

Cuts fall between units: runs of the letters A-Z and a-z, or single other
characters.  To place them, texts are cut into chunks where a rolling hash says
so, which gives passages that texts share the same chunks; what is known of a
chunk is kept, and only the two chunks that hold a cut are looked at again.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import in_small_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A chunk ends where the hash of the last 16 bytes begins with 10 zero bits, but has 64 bytes at least.
WINDOW, ZERO_BITS, LEAST_BYTES = 16, 10, 64
#: Chunks that a Python process keeps in mind.
KEPT_CHUNKS = 1 << 15

LETTER = np.zeros(256, bool)
LETTER[ord("A") : ord("Z") + 1] = LETTER[ord("a") : ord("z") + 1] = True


class Chunk(NamedTuple):
    """Units that start in it if no letter stands before it, characters that start in it, and whether letters are at its borders."""

    units: int
    chars: int
    letter_first: bool
    letter_last: bool


def unit_starts(chunk: bytes, after_letter: bool = False) -> np.ndarray:
    """Where units start: at the first letter of a run, and at every other character."""
    raw = np.frombuffer(chunk, np.uint8)
    letter = LETTER[raw]
    behind = np.r_[after_letter, letter[:-1]]
    return np.flatnonzero(np.where(letter, ~behind, raw & 0xC0 != 0x80))


def characters(chunk: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80))


@lru_cache(maxsize=KEPT_CHUNKS)
def described(chunk: bytes) -> Chunk:
    """What is known of a chunk.  It is found by its hash, and taken only if its bytes are the same."""
    return Chunk(len(unit_starts(chunk)), characters(chunk), bool(LETTER[chunk[0]]), bool(LETTER[chunk[-1]]))


def chunks(raw: bytes) -> list[bytes]:
    """The text in chunks that depend only on what stands in them and right before them."""
    rolled, power, size = np.frombuffer(raw, np.uint8).astype(np.uint32) + np.uint32(1), np.full(1, 0x9E3779B1, np.uint32), 1
    while size < WINDOW and len(rolled) > size:
        rolled, power, size = rolled[:-size] * power + rolled[size:], power * power, 2 * size
    cuts = [0]
    for end in (np.flatnonzero(rolled >> np.uint32(32 - ZERO_BITS) == 0) + size).tolist():
        if end - cuts[-1] >= LEAST_BYTES:
            cuts.append(end)
    return [raw[a:b] for a, b in pairwise([*cuts, len(raw)]) if a < b]


def placed_cuts(text: str | None, first: int, second: int) -> tuple[int, int, int]:
    """The number n of units, and the characters before and between the cuts behind ``first % (n + 1)`` and ``second % (n + 1)`` units."""
    parts = chunks((text or "").encode("utf-8", "surrogatepass"))
    found = [described(p) for p in parts]
    joins = [False, *(a.letter_last and b.letter_first for a, b in pairwise(found))]
    units = np.cumsum([0, *(f.units - j for f, j in zip(found, joins))])
    chars = np.cumsum([0, *(f.chars for f in found)])
    n, places = int(units[-1]), []
    for cut in sorted((first % (n + 1), second % (n + 1))):
        at = int(np.searchsorted(units, cut, "right")) - 1
        if at == len(parts):
            places.append(int(chars[-1]))
            continue
        start = unit_starts(parts[at], at > 0 and found[at - 1].letter_last)[cut - units[at]]
        places.append(int(chars[at]) + characters(parts[at][:start]))
    return n, places[0], places[1] - places[0]


def cut_places(text: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(placed_cuts, text, first, second), columns=["n", "prefix_chars", "middle_chars"])


def _draw(seed: int, place: int) -> Column:
    """A number below 2 ** 32 that depends on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """doc_id, text, n (units), form, prefix_chars, middle_chars and the training text ``output``, a row for every row.

    ``percent`` of the texts are cut; the form of the others is ``plain``, as is that of
    texts that are null, empty or hold a mark.  ``suffix_first_percent`` of the cut ones have
    the form ``spm`` (suffix, prefix, middle), the others ``psm``.  Rows of one id are
    cut by the same draws.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    places = F.pandas_udf(cut_places, "n long, prefix_chars long, middle_chars long")
    rows = in_small_batches(docs).select("doc_id", text.alias("text")).withColumn("cut", places("text", _draw(seed, 0), _draw(seed, 1)))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (_draw(seed, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", "cut.*", form.alias("form"))
    prefix = F.expr("left(text, cast(prefix_chars as int))")
    middle = F.expr("substring(text, cast(prefix_chars as int) + 1, cast(middle_chars as int))")
    suffix = F.expr("substring(text, cast(prefix_chars + middle_chars as int) + 1)")
    psm = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    spm = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "spm", spm).otherwise(psm)
    cut = F.col("form") != "plain"
    return rows.select("doc_id", "text", "n", "form", F.when(cut, F.col("prefix_chars")).alias("prefix_chars"), F.when(cut, F.col("middle_chars")).alias("middle_chars"), output.alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from.  Cut texts hold no marks of their own."""
    mark = len(PREFIX)
    body = F.substring(output, F.lit(mark + 1), F.length(output))
    head = F.when(form == "spm", F.substring_index(body, PREFIX, 1)).otherwise(F.substring_index(body, SUFFIX, 1))
    rest = F.substring(body, F.length(head) + mark + 1, F.length(output))
    inner = F.substring_index(rest, MIDDLE, 1)
    middle = F.substring(rest, F.length(inner) + mark + 1, F.length(output))
    cut = F.when(form == "spm", F.concat(inner, middle, head)).otherwise(F.concat(head, middle, inner))
    return F.when(form == "plain", output).otherwise(cut)
