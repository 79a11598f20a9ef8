"""Passages of benchmark items inside training documents.

An item leaks where a document has a stretch of the item's length whose
five-word shingles are at least 80 % like the item's own.  Such a stretch keeps
an unedited run of words, so short windows suffice to find it: items are cut
into windows at every offset, documents at every ``step`` words, and every such
run holds one whole window of both.  A window's fingerprint is its SimHash, the
bitwise majority of its words' hashes.  Fingerprints are compared by blocks of
bits: two that differ in at most ``RADIUS`` bits agree in one of RADIUS + 1
blocks.  Each hit places the item in the document, and the stretch there is
compared exactly.  All of it is DataFrame work without Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .selection import with_ids, without_ids
from .storage import stored

RADIUS = 3
BLOCK_BITS = 16
SHINGLE_WORDS = 5
#: Least words of an item, words of its windows, words between the windows of a document.
WINDOWS = ((13, 7, 6), (SHINGLE_WORDS, 3, 3), (1, 1, 1))
#: Fingerprint rows (of 40 bytes) up to which the benchmark is sent to every executor.
BROADCAST_ROWS = 2_000_000


def words(text: str) -> Column:
    """Lower-cased words of a text column; null has none."""
    return F.expr(f"filter(split(lower(coalesce({text}, '')), '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w <> '')")


def _majority(a: str, b: str, c: str) -> str:
    return f"(({a} & {b}) | ({c} & ({a} ^ {b})))"


def fingerprint(hashes: list[str]) -> str:
    """SimHash of one, three or seven hashes as SQL: each bit is the majority of theirs.

    Seven inputs go through adders: two triples give a carry and a sum each,
    and at least four of seven are set where two of the three carries are.
    """
    if len(hashes) == 1:
        return hashes[0]
    if len(hashes) == 3:
        return _majority(*hashes)
    a, b, c, d, e, f, g = hashes
    return _majority(_majority(a, b, c), _majority(d, e, f), _majority(f"({a} ^ {b} ^ {c})", f"({d} ^ {e} ^ {f})", g))


def _windows(rows: DataFrame, size: int, step: int, keep: list[str]) -> DataFrame:
    """One row for each window of ``words`` and block of its fingerprint."""
    prints = fingerprint([f"get(hashes, p + {i})" for i in range(size)])
    blocks = F.array(*(F.struct(F.lit(i).alias("block"), F.expr(f"shiftrightunsigned(print, {i * BLOCK_BITS}) & {2**BLOCK_BITS - 1}").alias("bits")) for i in range(RADIUS + 1)))
    return (
        rows.select(*keep, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
        .select(*keep, F.explode(F.expr(f"transform(if(size(hashes) < {size}, array(), sequence(0, size(hashes) - {size}, {step})), p -> struct(p as at, {prints} as print))")).alias("w"))
        .select(*keep, "w.at", "w.print")
        .select(*keep, "at", "print", F.explode(blocks).alias("b"))
        .select(*keep, "at", "print", "b.block", "b.bits")
    )


def _shingles(column: str) -> str:
    n = SHINGLE_WORDS
    return f"transform(sequence(0, greatest(size({column}) - {n}, 0)), i -> array_join(slice({column}, i + 1, {n}), ' '))"


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Every document and benchmark item of which it holds a passage.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  Returns doc_id, item_id, start_word (of the passage
    most like the item, counted from 0) and similarity: the shingles that both
    hold over those that either holds, repeats counted.  An item of fewer than
    five words is one shingle and must occur whole.  An item with several texts leaks
    where any of them does.  Texts that are null or
    have no words neither leak nor are leaked, nor do rows without an id.
    Repeated rows count once.
    """
    items = benchmark.select("item_id", words("text").alias("words")).where("item_id is not null and size(words) > 0").distinct()
    # Texts that share an item's id are told apart by their words.
    items = items.withColumn("entry", F.xxhash64("words"))
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    sizes = F.size("words")
    kind = F.coalesce(*(F.when(sizes >= least, F.lit(i)) for i, (least, _, _) in enumerate(WINDOWS)))
    hits = None
    for (i,) in sorted(items.select(kind).distinct().collect()):
        _, size, step = WINDOWS[i]
        wanted = _windows(items.where(kind == i), size, 1, ["item_id", "entry"]).withColumnsRenamed({"at": "offset", "print": "item_print"}).distinct()
        if wanted.count() <= BROADCAST_ROWS:
            wanted = F.broadcast(wanted)
        found = (
            _windows(texts.select("doc_id", words("text").alias("words")), size, step, ["doc_id"])
            .join(wanted, ["block", "bits"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("doc_id", "item_id", "entry", (F.col("at") - F.col("offset")).alias("start_word"))
        )
        hits = found if hits is None else hits.union(found)
    if hits is None:
        return texts.limit(0).join(items.limit(0)).select("doc_id", "item_id", F.lit(0).alias("start_word"), F.lit(0.0).alias("similarity"))

    hits = stored(hits.distinct(), "benchmark-hits")
    place = ["doc_id", "item_id", "entry", "start_word"]
    stretch = F.expr("slice(words, greatest(start_word, 0) + 1, greatest(size(item_words) + least(start_word, 0), 0))")
    sides = F.expr(f"concat(transform({_shingles('stretch')}, s -> struct(s, 1 as here, 0 as there)), transform({_shingles('item_words')}, s -> struct(s, 0 as here, 1 as there)))")
    alike = (
        hits.join(items.select("item_id", "entry", F.col("words").alias("item_words")), ["item_id", "entry"])
        .join(with_ids(texts, hits.select("doc_id").distinct()), "doc_id")
        .withColumn("words", words("text"))
        .select(*place, "item_words", stretch.alias("stretch"))
        .select(*place, F.explode(sides).alias("side"))
        .groupBy(*place, "side.s").agg(F.sum("side.here").alias("here"), F.sum("side.there").alias("there"))
        .groupBy(*place).agg((F.sum(F.least("here", "there")) / F.sum(F.greatest("here", "there"))).alias("similarity"))
        .where(F.col("similarity") >= percent / 100)
    )
    best = F.max_by(F.struct("start_word", "similarity"), F.struct("similarity", -F.col("start_word"))).alias("best")
    return alike.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of a benchmark item; all others and rows without an id stay as they are."""
    return without_ids(docs, stored(benchmark_passages(docs, benchmark).select("doc_id").distinct(), "leaking"))
