"""An interpolated modified Kneser-Ney trigram model of a whole corpus.

Counting and merging run as Spark jobs over blocks of numpy arrays: a block holds
the triples, pairs or words of one range of hashes.  The merged counts are written to the
shared checkpoint folder as sorted hash arrays, one file a range, which scoring
tasks map into memory, so all workers of a machine share one copy.  Blocks and
files are kept small, since a corpus has almost as many distinct triples as words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder
from .hash_tables import HashTable, opened_table, write_table
from .sorted_arrays import width
from .storage import in_small_batches
from .text import mix, word_hashes

START, END = np.uint64(1), np.uint64(2)
#: Words are known by 48 bits of their hash, which a billion words share in about 2,000 cases.
WORD_BITS = 48
#: First bits of a hash, which choose its range.
RANGE_BITS = 24
#: Parts that stand for sums over triples, pairs and words.
OF_TRIPLES, OF_PAIRS, OF_WORDS = -1, -2, -3
#: Tokens whose triples are counted at once in a task.
TOKENS = 2_000_000


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the words and, last, of the end."""
    return np.append(word_hashes(text) >> np.uint64(64 - WORD_BITS), END)


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first) + second)


def _place(first: np.ndarray, second: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """What a pair's part goes by: three bits of either word, then the pair's hash.

    A part so meets an eighth of the words on each side, which keeps blocks
    short, and pairs of a frequent word still lie in many parts.
    """
    shift = np.uint64(WORD_BITS - 3)
    return (first >> shift) << np.uint64(61) | (second >> shift) << np.uint64(58) | pair >> np.uint64(6)


def _merge(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sorted distinct keys, where each first occurs, and sums of the columns."""
    found, first, of = np.unique(keys, return_index=True, return_inverse=True)
    return found, first, [np.bincount(of, c, len(found)).astype(np.int64) for c in columns]


def _planes(column: np.ndarray, size: int) -> bytes:
    return np.ascontiguousarray(column.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def _from_planes(data: np.ndarray, size: int) -> np.ndarray:
    column = np.zeros((len(data) // size, 8), np.uint8)
    column[:, :size] = data.reshape(size, -1).T
    return column.view("<u8").ravel().astype(np.uint64)


def _pack(hashes: list[np.ndarray], counts: list[np.ndarray]) -> bytes:
    """Columns by bytes of equal weight, compressed; each word's hash is listed once, and hashes are places in that list.

    Rows are sorted, and the list and the first places are kept as differences.
    """
    words, at = np.unique(np.concatenate(hashes), return_inverse=True)
    places = np.split(at, len(hashes))
    order = np.lexsort(places[::-1])
    first, *others = (c[order] for c in [*places, *counts])
    columns = [np.diff(first, prepend=0), *others]
    widths = [width(c) for c in columns]
    data = _planes(np.diff(words, prepend=np.uint64(0)), WORD_BITS // 8) + b"".join(map(_planes, columns, widths))
    head = np.array([len(hashes), len(words), len(data), *widths], "<u8")
    return bytes([len(head)]) + head.tobytes() + pa.compress(data, "zstd", asbytes=True)


def _unpack(block: bytes) -> list[np.ndarray]:
    start = 1 + 8 * block[0]
    hashes, listed, size, *widths = (int(x) for x in np.frombuffer(block[1:start], "<u8"))
    data = np.frombuffer(pa.decompress(block[start:], size, "zstd", asbytes=True), np.uint8)
    listed *= WORD_BITS // 8
    words, data = np.cumsum(_from_planes(data[:listed], WORD_BITS // 8), dtype=np.uint64), data[listed:]
    n = len(data) // sum(widths)
    first, *others = (_from_planes(c, w) for c, w in zip(np.split(data, np.cumsum(widths)[:-1] * n), widths))
    columns = [np.cumsum(first, dtype=np.uint64), *others]
    return [words[c.astype(np.int64)] for c in columns[:hashes]] + columns[hashes:]


def _blocks(part: np.ndarray, hashes: list[np.ndarray], counts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row for each part that has any entries."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else np.zeros(1, int)
    for a, b in zip(cuts, cuts[1:]):
        own = order[a:b]
        yield pa.RecordBatch.from_pydict({"part": pa.array([int(part[a])], pa.int32()), "block": [_pack([h[own] for h in hashes], [c[own] for c in counts])]})


def _part(hashes: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """Ranges of equal width, in the order of the hashes."""
    return ((hashes >> np.uint64(bits - RANGE_BITS)) * np.uint64(parts) >> np.uint64(RANGE_BITS)).astype(np.int64)


def _chunks(texts: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    held, size = [], 0
    for found in texts:
        held.append(found)
        size += len(found)
        if size >= TOKENS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _triples(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token behind the two before it; two starts lead each text."""
    third, starts = np.concatenate(found), np.cumsum([0] + [len(f) for f in found[:-1]])
    second = np.r_[START, third[:-1]]
    second[starts] = START
    first = np.r_[START, second[:-1]]
    first[starts] = START
    return first, second, third


def _count_triples(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _chunks(tokens(t.as_py()) for batch in batches for t in batch.column(0)):
            first, second, third = _triples(found)
            context = _pair_hash(first, second)
            _, at, (n,) = _merge(_pair_hash(context, third), [np.ones(len(first))])
            yield from _blocks(_part(_place(first, second, context)[at], 64, parts), [first[at], second[at], third[at]], [n])

    return run


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray] | bytes]]:
    """Each part with its blocks' columns joined, and sums of earlier steps as they are; rows come sorted by part."""
    part, held = None, []
    for batch in batches:
        for p, block in zip(batch.column(0).to_pylist(), batch.column(1)):
            if p != part and held:
                yield part, [np.concatenate(c) for c in zip(*held)]
                held = []
            part = p
            if p < 0:
                yield p, block.as_py()
            else:
                held.append(_unpack(block.as_py()))
    if held:
        yield part, [np.concatenate(c) for c in zip(*held)]


def _counts_of_counts(n: np.ndarray) -> np.ndarray:
    """How many are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(n, 5).astype(np.int64), minlength=6)[1:5]


def _sums(kind: int, values: list[int] | bytes) -> pa.RecordBatch:
    """A row that later steps pass on, with sums over one part; ``kind`` is a negative part."""
    data = values if isinstance(values, bytes) else np.array(values, np.int64).tobytes()
    return pa.RecordBatch.from_pydict({"part": pa.array([kind], pa.int32()), "block": [data]})


def _followers(n: np.ndarray) -> list[np.ndarray]:
    """What an entry adds to its context: its count, and whether that is 1, 2 or more."""
    return [n, n == 1, n == 2, n > 2]


def _merge_triples(parts: int, folder: str):
    """Write each range of triples and their contexts; yield in how many triples, and how often, their last pairs occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (first, second, third, n) in _parts(batches):
            context = _pair_hash(first, second)
            triples, at, (n,) = _merge(_pair_hash(context, third), [n])
            write_table(folder, f"triples-{part}", triples, [n])
            contexts, _, columns = _merge(mix(context[at]), _followers(n))
            write_table(folder, f"contexts-{part}", contexts, columns)
            second, third = second[at], third[at]
            pairs, at, columns = _merge(_pair_hash(second, third), [np.ones(len(n)), n])
            second, third = second[at], third[at]
            yield from _blocks(_part(_place(second, third, pairs), 64, parts), [second, third], columns)
            yield _sums(OF_TRIPLES, [len(n), *_counts_of_counts(n)])

    return run


def _merge_pairs(parts: int, folder: str):
    """Write each range of pairs with the number of words before them; yield what they add to the statistics of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _parts(batches):
            if part < 0:
                yield _sums(part, found)
                continue
            first, second, before, n = found
            pairs, at, (before, n) = _merge(mix(_pair_hash(first, second)), [before, n])
            first, second = first[at], second[at]
            write_table(folder, f"pairs-{part}", pairs, [before])
            none, one = np.zeros(len(n)), np.ones(len(n))
            of_second, of_first = [n, one, none, none, none, none], [none, none, *_followers(before)]
            words, _, columns = _merge(np.r_[second, first], [np.r_[a, b] for a, b in zip(of_second, of_first)])
            yield from _blocks(_part(words, WORD_BITS, parts), [words], columns)
            yield _sums(OF_PAIRS, [len(n), *_counts_of_counts(before)])

    return run


def _merge_words(folder: str):
    """Write each range of words; yield the sums over all triples, pairs and words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _parts(batches):
            if part < 0:
                yield _sums(part, found)
                continue
            words, *columns = found
            keys, at, columns = _merge(mix(words), columns)
            write_table(folder, f"words-{part}", keys, columns)
            real = words[at] != START
            yield _sums(OF_WORDS, [int(real.sum()), int(columns[0][real].sum()), *_counts_of_counts(columns[1][real])])

    return run


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, by how many have counts of 1 to 4."""
    n1, n2, n3, n4 = (float(c) for c in counts)
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


@dataclass
class KneserNey:
    """Where the sorted arrays lie, and the sums over all of them."""

    folder: str
    parts: int
    triple_discounts: np.ndarray
    pair_types: int
    pair_discounts: np.ndarray
    words: int
    train_tokens: int
    word_discounts: np.ndarray
    word_rest: float

    def _find(self, kind: str, part: np.ndarray, keys: np.ndarray, columns: int) -> list[np.ndarray]:
        """Counts of distinct keys in their parts; 0 for those that the corpus lacks."""
        out = [np.zeros(len(keys), np.int64) for _ in range(columns)]
        order = np.argsort(part.astype(np.uint64) << np.uint64(40) | keys >> np.uint64(24))
        cuts = np.searchsorted(part[order], np.arange(self.parts + 1))
        for p in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[p] : cuts[p + 1]]
            table: HashTable | None = opened_table(self.folder, f"{kind}-{p}")
            if table is not None:
                for o, c in zip(out, table.find(keys[own])):
                    o[own] = c
        return out

    def score(self, found: list[np.ndarray]) -> list[np.ndarray]:
        """For each text: tokens, known tokens, log10 of the unigram base and of the model."""
        first, second, third = _triples(found)
        words, at = np.unique(np.r_[second, third], return_inverse=True)
        count, before, *followers = self._find("words", _part(words, WORD_BITS, self.parts), mix(words), 6)
        of_second, of_third = at[: len(second)], at[len(second) :]
        e = self.word_discounts
        word = np.maximum(before - e[np.minimum(before, 3)], 0) / max(1, self.pair_types) + self.word_rest / (self.words + 1)

        def behind(n: np.ndarray, d: np.ndarray, followers: list[np.ndarray], of_context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
            """The probability behind a context, which leaves what it discounts to the shorter one."""
            total, one, two, more = followers
            rest = np.where(total > 0, (d[1] * one + d[2] * two + d[3] * more) / np.maximum(total, 1), 1.0)
            return np.maximum(n - d[np.minimum(n, 3)], 0) / np.maximum(total, 1)[of_context] + rest[of_context] * shorter

        pairs, at, of_pair = np.unique(_pair_hash(second, third), return_index=True, return_inverse=True)
        (n,) = self._find("pairs", _part(_place(second[at], third[at], pairs), 64, self.parts), mix(pairs), 1)
        pair = behind(n[of_pair], self.pair_discounts, followers, of_second, word[of_third])
        context = _pair_hash(first, second)
        part = _part(_place(first, second, context), 64, self.parts)
        contexts, at, of_context = np.unique(context, return_index=True, return_inverse=True)
        followers = self._find("contexts", part[at], mix(contexts), 4)
        triples, at, of_triple = np.unique(_pair_hash(context, third), return_index=True, return_inverse=True)
        (n,) = self._find("triples", part[at], triples, 1)
        triple = behind(n[of_triple], self.triple_discounts, followers, of_context, pair)
        known = count[of_third]
        base = np.log10((known + 0.5) / (self.train_tokens + 0.5 * (self.words + 1)))
        starts = np.cumsum([0] + [len(f) for f in found[:-1]])
        model = np.log10(triple)
        return [np.add.reduceat(x, starts) for x in (np.ones(len(third), np.int64), (known > 0).astype(np.int64), base, model)]


def train_language_model(docs: DataFrame, parts: int | None = None) -> KneserNey:
    """Count all runs of three words in ``docs`` (text) and store them as sorted arrays.

    The number of ranges defaults to the shuffle partitions, so a task holds
    one share of the distinct triples, however common a single word is.
    """
    spark = in_small_batches(docs).sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_folder(spark, "kneser-ney")

    def gathered(rows: DataFrame) -> DataFrame:
        return rows.repartition(parts, "part").sortWithinPartitions("part")

    kind = "part int, block binary"
    counted = docs.select(F.col("text").cast("string")).mapInArrow(_count_triples(parts), kind)
    pairs = gathered(counted).mapInArrow(_merge_triples(parts, folder), kind)
    words = gathered(pairs).mapInArrow(_merge_pairs(parts, folder), kind)
    # Only a few sums a part reach this point; the counts themselves went to the files.
    sums = {of: np.zeros(6, np.int64) for of in (OF_TRIPLES, OF_PAIRS, OF_WORDS)}
    for row in gathered(words).mapInArrow(_merge_words(folder), kind).collect():
        found = np.frombuffer(row.block, np.int64)
        sums[row.part][: len(found)] += found
    triple_counts, (pair_types, *pair_counts) = sums[OF_TRIPLES][1:5], sums[OF_PAIRS][:5]
    distinct, train_tokens, *word_counts = sums[OF_WORDS]
    discounts = _discounts(word_counts)
    shares = np.array([0, word_counts[0], word_counts[1], distinct - word_counts[0] - word_counts[1]])
    rest = float(discounts @ shares / pair_types) if pair_types else 1.0
    return KneserNey(folder, parts, _discounts(triple_counts), int(pair_types), _discounts(pair_counts), int(distinct), int(train_tokens), discounts, rest)


def text_scores(docs: DataFrame, model: KneserNey) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every text; the end counts as a token, null texts are empty.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of
    single words with half a count added.  A perplexity is 10 ** (-score / n_tokens).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = [model.score(found) for found in _chunks(tokens(t.as_py()) for t in batch.column(1))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(np.concatenate(c)) for c in zip(*parts))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rows = in_small_batches(docs).select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double")
