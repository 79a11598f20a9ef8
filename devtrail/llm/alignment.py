"""Where two tokenizers agree: texts cut into the smallest groups of tokens that both begin and end together.

Every token points to the token that overlaps it and reaches farthest to the
right.  Following these pointers, each jump twice as far as the one before, leads
all tokens of a group to its last one, which names the group.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sorted_arrays import SortedTable, sorted_table
from .storage import in_small_batches

#: How the byte-level vocabulary splits texts before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: An id pair is one number: the first id, then this many bits for the second.
ID_BITS = 32
#: Characters that a task tokenizes at once.
CHARS = 1_000_000


class Vocabulary(NamedTuple):
    """The bytes of every token, and their number."""

    tokens: list[bytes]
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(tokens, np.array([len(t) for t in tokens], np.int64))


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are, and the others as the characters from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> tuple[tiktoken.Encoding, Vocabulary]:
    """A byte-level tokenizer from its vocabulary, in which ids follow the order of merges; special tokens are left out."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    letters, special = _byte_letters(), {t["content"] for t in held["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), Vocabulary.of(tokens)


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, Vocabulary.of([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of two tokenizations of the same bytes, the place in the first one of its group's last token.

    Tokens are given by where they end.  The first tokenization's token wins where two reach equally far.
    """
    n = len(a_ends)
    a_starts, b_starts = np.r_[0, a_ends[:-1]], np.r_[0, b_ends[:-1]]
    over_a = np.searchsorted(b_starts, a_ends) - 1
    over_b = np.searchsorted(a_starts, b_ends) - 1
    after_a = np.where(b_ends[over_a] > a_ends, n + over_a, np.arange(n))
    after_b = np.where(a_ends[over_b] >= b_ends, over_b, n + np.arange(len(b_ends)))
    to = np.r_[after_a, after_b]
    while not np.array_equal(further := to[to], to):
        to = further
    return to[:n], to[n:]


def _encoded(texts: list[str], a_path: str, b_path: str) -> tuple[list[list[int]], list[list[int]]]:
    """Ids of both tokenizers; none where either does not give back the text behind a blank."""
    (a, a_words), (b, b_words) = byte_tokenizer(a_path), piece_tokenizer(b_path)
    a_ids, b_ids = [a.encode_ordinary(f" {t}") if t else [] for t in texts], b.encode(texts, num_threads=1)
    for i, text in enumerate(texts):
        want = f" {text}".encode("utf-8", "surrogatepass")
        if not text or b"".join(map(b_words.tokens.__getitem__, b_ids[i])) != want or b"".join(map(a_words.tokens.__getitem__, a_ids[i])) != want:
            a_ids[i], b_ids[i] = [], []
    return a_ids, b_ids


def _listed(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, sizes: np.ndarray) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for every text: ids of both tokenizers by group; ``sizes`` are tokens of both kinds a text."""
    a_last, b_last = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
    place = np.r_[np.arange(len(a)) + np.searchsorted(b_group, a_group), np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")]
    sign = np.r_[np.where(a_last, 1, 0), np.where(b_last, 2, 0)]
    ids, signs = np.empty(len(place), np.int64), np.empty(len(place), np.int8)
    ids[place], signs[place] = np.r_[a, b], sign
    words = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), pa.array([",", "|", ";"]).take(pa.array(signs)), "").cast(pa.large_string())
    _, offsets, data = words.buffers()
    borders = np.frombuffer(offsets, np.int64, len(words) + 1)[np.r_[0, np.cumsum(sizes)]]
    joined = data.to_pybytes() if data else b""
    return [joined[x : max(x, y - 1)].decode() for x, y in zip(borders, borders[1:])]


def _aligned(texts: list[str], a_path: str, b_path: str) -> list[pa.Array]:
    a_ids, b_ids = _encoded(texts, a_path, b_path)
    n_a, n_b = np.array([len(i) for i in a_ids]), np.array([len(i) for i in b_ids])
    a, b = (np.fromiter((i for ids in x for i in ids), np.int64) for x in (a_ids, b_ids))
    if not len(a):
        none = pa.array(np.zeros(len(texts), np.int64))
        return [none, none, none, pa.array([""] * len(texts)), *(pa.array([[]] * len(texts), pa.list_(pa.int64())) for _ in range(2))]
    # Texts stand one behind another; both tokenizers end where a text ends, so no group crosses a border.
    a_group, b_group = group_ends(np.cumsum(byte_tokenizer(a_path)[1].lengths[a]), np.cumsum(piece_tokenizer(b_path)[1].lengths[b]))
    last_a, last_b = np.unique(a_group), np.flatnonzero(np.diff(b_group, append=-1))
    doc = np.searchsorted(np.cumsum(n_a), last_a, "right")
    pairs, of = np.unique(a[last_a] << ID_BITS | b[last_b], return_inverse=True)
    own, times = np.unique(doc * len(pairs) + of, return_counts=True)
    borders = pa.array(np.searchsorted(own, np.arange(len(texts) + 1) * len(pairs)), pa.int32())
    lists = [pa.ListArray.from_arrays(borders, pa.array(v, pa.int64())) for v in (pairs[own % len(pairs)], times)]
    n_groups = np.bincount(doc, minlength=len(texts))
    return [*map(pa.array, (n_a, n_b, n_groups)), pa.array(_listed(a, b, a_group, b_group, n_a + n_b)), *lists]


def aligned_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How a byte-level tokenizer (file ``byte_vocabulary``) and a sentencepiece model align on every text.

    Returns doc_id, n_a and n_b (tokens), n_groups, groups (``a1,a2|b1;a3|b2,b3``), and the
    distinct pairs of tokens that end a group with the times they do.  Both see the text
    behind a blank.  A text that is null, empty or not kept byte for byte has no
    tokens.  Every row gives a row; other columns are ignored.
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            start, size = 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text)
                if size >= CHARS or end == len(texts):
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), *_aligned(texts[start:end], byte_vocabulary, piece_model)], names)
                    start, size = end, 0

    rows = in_small_batches(docs).select("doc_id", F.col("text").cast("string"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> SortedTable:
    """How often each pair of tokens ends a group in all texts, and whether no other pair of its second token does so more often."""
    links = aligned.select(F.inline(F.arrays_zip("pairs", "times")))
    counts = links.groupBy(F.col("pairs").alias("key")).agg(F.sum("times").alias("count"))
    # A second token has at most one pair for each entry of the first vocabulary.
    most = F.max("count").over(Window.partitionBy(F.col("key").bitwiseAND(F.lit((1 << ID_BITS) - 1))))
    return sorted_table(counts.select("key", "count", (F.col("count") == most).cast("long").alias("best")), "pair-counts")


def with_pair_counts(aligned: DataFrame, counts: SortedTable) -> DataFrame:
    """``aligned`` without its pairs, but with n_links, n_best (links whose pair is its second token's most frequent) and count_sum (over links)."""
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            borders = np.r_[0, np.cumsum(pc.list_value_length(pairs).to_numpy())]
            keys, of = np.unique(pairs.flatten().to_numpy(), return_inverse=True)
            count, best = counts.find(keys)
            sums = [np.r_[0, np.cumsum(times * x)] for x in (np.ones(len(of), np.int64), best[of], count[of])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(s[borders[1:]] - s[borders[:-1]]) for s in sums)], [*kept, "n_links", "n_best", "count_sum"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*kept).schema)
    return aligned.mapInArrow(run, f"{fields}, n_links long, n_best long, count_sum long")
