"""Token counts of a corpus without tokenizing it whole: every distinct stretch of text is counted once.

A subword model joins two characters only if one of its pieces holds them side
by side.  Texts can therefore be cut before blanks, and around characters that
stand in no longer piece, without changing what the model makes of the parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sorted_arrays import SortedTable, sorted_table
from .storage import in_small_batches
from .text import run_hashes

#: The model writes a blank as the second of these, and reads both alike.
BLANKS = (0x20, 0x2581)
#: Characters that a task cuts at once.
CHARS = 2_000_000


@lru_cache(maxsize=2)
def piece_model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """The model, and for every code point whether it never joins a neighbour."""
    model, alone = sentencepiece.SentencePieceProcessor(model_file=path), np.ones(0x110000, bool)
    alone[list(BLANKS)] = False
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if len(piece) > 1 and not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)):
            alone[[ord(c) for c in piece]] = False
    if not alone[ord("\n")]:
        raise ValueError("the model has pieces that hold line feeds")
    return model, alone


def _stretches(texts: list[str], alone: np.ndarray) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts, each behind the blank that the model adds, and of every stretch its start, hash and text."""
    led = [f" {t}" if t else "" for t in texts]
    joined = "".join(led)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    blank, single = np.isin(codes, BLANKS), alone[codes]
    first = single | blank
    first[1:] &= ~blank[:-1] | single[1:]
    first[1:] |= single[:-1]
    ends = np.cumsum([len(t) for t in led])
    first[[e - len(t) for e, t in zip(ends, led) if t]] = True
    starts = np.flatnonzero(first)
    if not len(starts):
        return joined, starts, np.empty(0, np.int64), starts
    return joined, starts, run_hashes(codes, np.diff(starts, append=len(codes))).view(np.int64), np.searchsorted(ends, starts, "right")


def _chunks(column: pa.Array) -> Iterator[list[str]]:
    """Texts a few at a time, so that long ones don't add up; null ones are empty."""
    held, size = [], 0
    for text in column:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def stretch_counts(docs: DataFrame, model: str) -> SortedTable:
    """How many tokens every distinct stretch of the texts has, by its hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone, seen = piece_model(model)[1], np.empty(0, np.int64)
        for batch in batches:
            for texts in _chunks(batch.column(0)):
                joined, starts, keys, _ = _stretches(texts, alone)
                keys, at = np.unique(keys, return_index=True)
                new = ~np.isin(keys, seen, assume_unique=True)
                seen = np.union1d(seen, keys[new])
                ends = np.append(starts[1:], len(joined))
                yield pa.RecordBatch.from_pydict({"key": keys[new], "stretch": pa.array([joined[starts[i] : ends[i]] for i in at[new]], pa.string())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, lead = piece_model(model)[0], "\n"
        added = len(pieces.encode(lead))
        for batch in batches:
            # A line feed joins nothing, so the blank that the model adds stays in front of it.
            n = [len(ids) - added for ids in pieces.encode([lead + s for s in batch.column(1).to_pylist()], num_threads=1)]
            yield pa.RecordBatch.from_pydict({"key": batch.column(0), "tokens": pa.array(n, pa.int64())})

    distinct = docs.select(F.col("text").cast("string")).mapInArrow(cut, "key long, stretch string").distinct()
    return sorted_table(distinct.mapInArrow(count, "key long, tokens long"), "stretch-tokens")


def token_counts(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row of ``docs`` (doc_id, text) under the sentencepiece model in file ``model``.

    The counts equal those of the model on whole texts, without tokens for begin
    and end.  Null and empty texts have none, however often an id occurs every
    row is counted, and other columns are ignored.  The model must keep texts as they are.
    """
    table = stretch_counts(in_small_batches(docs), model)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone = piece_model(model)[1]
        for batch in batches:
            sums = []
            for texts in _chunks(batch.column(2)):
                _, _, keys, doc = _stretches(texts, alone)
                keys, of = np.unique(keys, return_inverse=True)
                (tokens,) = table.find(keys)
                # How often each text holds each of its stretches.
                pairs, times = np.unique(doc * max(1, len(keys)) + of, return_counts=True)
                doc, of = np.divmod(pairs, max(1, len(keys)))
                sums.append(np.bincount(doc, times * tokens[of], len(texts)).astype(np.int64))
            if sums:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate(sums))], ["doc_id", "n_bytes", "n_tokens"])

    text = F.col("text").cast("string")
    rows = docs.select("doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(total, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
