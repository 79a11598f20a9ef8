"""Near-duplicate documents through an LSH forest over MinHash signatures.

1. Documents with the same shingle set collapse into one representative.
2. In every tree of the forest, representatives that share ``DEPTH`` signature
   values lie in one region.
3. In a region of up to ``FEW`` documents all pairs are candidates.  In a larger
   one every document is paired with the centre of the whole region (the
   document nearest to its majority sketch), which links the many altered copies
   of one text without comparing all of them with each other.
4. Candidates are confirmed on the full shingle sets of the whole texts.  Each
   document's nearest candidate comes first; of the others only those that
   would join different components are still read.
5. Documents of a larger region that are still in different components are all
   compared on their full shingle sets, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .selection import split_by_ids, with_ids
from .storage import in_small_batches, stored
from .text import mix, shingles, word_hashes

TREES = 20
DEPTH = 4
#: Documents of a region up to which all of its pairs are candidates.
FEW = 16
#: Documents of a larger region that a task compares with as many others at once.
BLOCK = 256
#: Shingles counted in one matrix product.
COLUMNS = 4096
#: Of 64 sketch bits, a pair of similarity 0.8 differs in 6.4 on average with a deviation of 2.4.
SKETCH_DEVIATIONS = 5.5

_FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
_BITS = np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64))


def minhash(found: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a non-empty set of shingles."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for i in range(0, len(found), 4096):
        for k, factor in enumerate(_FACTORS):
            least[k] = min(least[k], (found[i : i + 4096] * factor).min())
    return mix(least)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums, others, sketches, orders = [], [], [], [], []
            for text in batch.column(1):
                found = shingles(word_hashes(text.as_py()), size)
                counts.append(len(found))
                sums.append(int(found.sum(dtype=np.uint64)))
                others.append(int(mix(found).sum(dtype=np.uint64)))
                if not len(found):
                    sketches.append(0)
                    orders.append(None)
                    continue
                values = minhash(found)
                sketches.append(int(_BITS[(values[:64] & np.uint64(1)).astype(bool)].sum(dtype=np.uint64)))
                orders.append((values >> np.uint64(32)).astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (sums, others, sketches)), pa.array(orders, pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "sketch", "signature"],
            )

    return run


def _apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _centres(members: DataFrame) -> DataFrame:
    """region, centre and its sketch: the member nearest to the bits that most members of the whole region have."""
    ones = members.groupBy("region").agg(F.count("*").alias("n"), *(F.sum(F.shiftright("sketch", i).bitwiseAND(F.lit(1))).alias(f"b{i}") for i in range(64)))
    bits = (F.when(2 * F.col(f"b{i}") > F.col("n"), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(0).cast("long") for i in range(64))
    most = stored(ones.select("region", reduce(Column.bitwiseOR, bits).alias("majority")), "majorities")
    nearest = F.min(F.struct(_apart(F.col("sketch"), F.col("majority")).alias("far"), "doc_id", "sketch"))
    return stored(members.join(most, "region").groupBy("region").agg(nearest.alias("c")).select("region", F.col("c.doc_id").alias("centre"), F.col("c.sketch").alias("centre_sketch")), "centres")


def _confirmed(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, last, known = [], None, None
            for text, other in zip(batch.column("text_a"), batch.column("text_b")):
                text = text.as_py()
                if text != last:
                    last, known = text, shingles(word_hashes(text), size)
                found = shingles(word_hashes(other.as_py()), size)
                both = len(np.intersect1d(known, found, assume_unique=True))
                good.append(100 * both >= percent * (len(known) + len(found) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return run


def _in_both(some: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of some sets has in common with each of the others."""
    rows = [np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (some, others)]
    known, of = np.unique(np.concatenate([*some, *others]), return_inverse=True)
    columns = np.split(of, [len(rows[0])])
    shared = np.logical_and(*(np.bincount(c, minlength=len(known)) > 0 for c in columns))
    place = np.where(shared, np.cumsum(shared) - 1, -1)
    columns = [place[c] for c in columns]
    both = np.zeros((len(some), len(others)), np.int64)
    for start in range(0, int(shared.sum()), COLUMNS):
        sides = []
        for row, column, n in zip(rows, columns, both.shape):
            own = (column >= start) & (column < start + COLUMNS)
            side = np.zeros((n, COLUMNS), np.float32)
            side[row[own], column[own] - start] = 1
            sides.append(side)
        both += (sides[0] @ sides[1].T).astype(np.int64)
    return both


def _linked(size: int, percent: int):
    """Links that join different components of two blocks, or of one block alone."""

    def run(table: pa.Table) -> pa.Table:
        ids, roots, first = (table.column(n).to_numpy() for n in ("doc_id", "root", "first"))
        sets = [shingles(word_hashes(t.as_py()), size) for t in table.column("text")]
        some, others = np.flatnonzero(first), np.flatnonzero(~first)
        others = others if len(others) else some
        links, up = [], {}

        def top(root: int) -> int:
            while root in up:
                root = up[root]
            return root

        if len(some):
            both = _in_both([sets[i] for i in some], [sets[i] for i in others])
            lengths = np.array([len(s) for s in sets])
            either = lengths[some][:, None] + lengths[others] - both
            for i, j in zip(*np.nonzero((100 * both >= percent * either) & (roots[some][:, None] != roots[others]))):
                a, b = top(int(roots[some[i]])), top(int(roots[others[j]]))
                if a != b:
                    up[a] = b
                    links.append((int(ids[some[i]]), int(ids[others[j]])))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def _links_between(members: DataFrame, joined: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between the components (id, component) that still share a region of ``members``.

    Documents outside a region's largest component are compared with all others
    of the region.  Both sides are dealt into blocks, and each pair of blocks is
    a task's share, so a large region is spread over many tasks.
    """
    rooted = stored(
        members.join(joined.toDF("doc_id", "root"), "doc_id", "left").select("region", "doc_id", F.coalesce("root", "doc_id").alias("root")), "rooted"
    )
    shares = rooted.groupBy("region", "root").agg(F.count("*").alias("n"))
    regions = stored(
        shares.groupBy("region").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n")).where("main.n < n")
        .select("region", F.col("main.root").alias("main"), F.expr("int(ceil(main.n / %d))" % BLOCK).alias("mains"), F.expr("int(ceil((n - main.n) / %d))" % BLOCK).alias("others")),
        "open-regions",
    )
    # Blocks of the largest component are numbered from -1 downwards, all others from 0 upwards.
    shared = """
        if(root = main,
           transform(sequence(0, others - 1), i -> struct(i as i, -1 - block as j, false as first)),
           concat(transform(sequence(0, others - 1), k -> struct(least(block, k) as i, greatest(block, k) as j, block <= k as first)),
                  transform(sequence(1, mains), k -> struct(block as i, -k as j, true as first))))
    """
    block = F.expr("int(pmod(xxhash64(doc_id), if(root = main, mains, others)))")
    dealt = (
        rooted.join(regions, "region").withColumn("block", block).select("region", "doc_id", "root", F.explode(F.expr(shared)).alias("at"))
        .select("region", "doc_id", "root", "at.*").join(texts, "doc_id")
    )
    return dealt.groupBy("region", "i", "j").applyInArrow(_linked(size, percent), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs doc_id (long) and text; other columns are ignored.  Returns
    for every row doc_id, n_shingles, component_id (the smallest doc_id
    reachable through links, itself included) and kept (doc_id =
    component_id).  Texts that are null or have no words link with nothing.
    Rows that repeat a doc_id count as one document.  A null doc_id cannot be
    grouped: its component_id is null and it is kept.
    """
    signed = stored(
        in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _signatures(shingle_words), "doc_id long, n_shingles long, sum_a long, sum_b long, sketch long, signature array<int>"
        ),
        "signatures",
    )
    sets = ["n_shingles", "sum_a", "sum_b"]
    usable = signed.where("doc_id is not null and n_shingles > 0")
    same = stored(usable.groupBy(sets).agg(F.min("doc_id").alias("rep")), "same-sets")
    firsts = usable.join(same.select(F.col("rep").alias("doc_id"), *sets), ["doc_id", *sets]).dropDuplicates(["doc_id"])

    regions = F.expr("transform(sequence(0, %d), t -> xxhash64(t, slice(signature, t * %d + 1, %d)))" % (TREES - 1, DEPTH, DEPTH))
    forest = stored(firsts.select("doc_id", "sketch", regions.alias("regions")), "forest").select("doc_id", "sketch", F.explode("regions").alias("region"))
    sizes = stored(forest.groupBy("region").agg(F.count("*").alias("members")).where("members > 1"), "regions")
    shared = stored(forest.join(sizes, "region"), "shared-regions")
    small, large = shared.where(F.col("members") <= FEW), shared.where(F.col("members") > FEW).drop("members")

    deviation = (64 * 0.5 * (1 - percent / 100) * (1 - 0.5 * (1 - percent / 100))) ** 0.5
    most_apart = int(64 * 0.5 * (1 - percent / 100) + SKETCH_DEVIATIONS * deviation)
    apart = _apart(F.col("sketch"), F.col("other_sketch")).alias("apart")
    within = (
        small.select("region", F.col("doc_id").alias("a"), "sketch").join(small.select("region", F.col("doc_id").alias("b"), F.col("sketch").alias("other_sketch")), "region")
        .where("a < b").select("a", "b", apart)
    )
    central = (
        large.join(_centres(large).withColumnRenamed("centre_sketch", "other_sketch"), "region")
        .where("doc_id <> centre").select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"), apart)
    )
    pairs = stored(within.union(central).where(F.col("apart") <= most_apart).groupBy("a", "b").agg(F.min("apart").alias("apart")), "candidates")

    members = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(large.select("doc_id")).distinct()
    texts = stored(with_ids(docs.select(F.col("doc_id").cast("long"), "text"), members).dropDuplicates(["doc_id"]), "candidate-texts")

    def confirm(some: DataFrame) -> DataFrame:
        both = some.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return stored(both.mapInArrow(_confirmed(shingle_words, percent), "a long, b long"), "confirmed")

    either = pairs.select(F.col("a").alias("id"), F.struct("apart", "a", "b").alias("pair")).union(pairs.select("b", F.struct("apart", "a", "b")))
    nearest = either.groupBy("id").agg(F.min("pair").alias("pair")).select("pair.*").distinct()
    links = confirm(nearest)
    joined = components(links)
    open_pairs = (
        pairs.join(joined.toDF("a", "root_a"), "a", "left").join(joined.toDF("b", "root_b"), "b", "left")
        .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
    )
    links = links.union(confirm(open_pairs))
    between = stored(_links_between(large, components(links), texts, shingle_words, percent), "links-between")
    final = components(links.union(between))

    roots = same.join(final.withColumnRenamed("id", "rep"), "rep", "left").select(*sets, F.coalesce("component", "rep").alias("root"))
    rows = signed.select("doc_id", *sets).join(roots, sets, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest doc_id of every group, once; rows without a doc_id stay."""
    groups = near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    changed = stored(groups.where("not kept or rows > 1"), "dropped")
    near, others = split_by_ids(docs, changed)
    left = near.join(changed.where("not kept").select(F.col("doc_id").alias("__id")), F.col("doc_id") == F.col("__id"), "left_anti")
    return others.union(left.where("doc_id is null")).union(left.where("doc_id is not null").dropDuplicates(["doc_id"]))
