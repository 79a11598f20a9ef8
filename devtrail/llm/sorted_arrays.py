"""Tables too large to broadcast, looked up by all workers: sorted arrays in the shared folder, mapped into memory."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder


def width(column: np.ndarray) -> int:
    """The bytes that the largest value takes."""
    return max(1, (int(column.max(initial=0)).bit_length() + 7) // 8)


def write_columns(folder: str, name: str, columns: list[np.ndarray]) -> None:
    """Sorted hashes and their counts in one file: a head with the number and widths of the columns, then the columns.

    It is written under a name of its own first, so a repeated task replaces it whole.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    widths = [8, *(next(w for w in (1, 2, 4, 8) if w >= width(c)) for c in columns[1:])]
    draft = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(np.array([len(columns), *widths, *[0] * (7 - len(columns))], "<u8").tobytes())
        for column, size in zip(columns, widths):
            out.write(column.astype(f"<u{size}").tobytes())
    store.move(draft, f"{path}/{name}")


def mapped_columns(folder: str, name: str) -> list[np.ndarray] | None:
    """Columns of a file without reading it; one in a remote store is copied to an unnamed local file first."""
    store, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return None
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(path, np.uint8, "r")
    else:
        with store.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
            shutil.copyfileobj(source, copy)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    head = data[:64].view("<u8")
    widths = [int(w) for w in head[1 : 1 + int(head[0])]]
    n, at, out = (len(data) - 64) // sum(widths), 64, []
    for w in widths:
        # Columns may start off their own width, which numpy reads all the same.
        out.append(np.frombuffer(data, f"<u{w}", n, at))
        at += n * w
    return out


#: Files stay open for all tasks of a Python process, so one in a remote store is copied to it once.
_opened = lru_cache(maxsize=4096)(mapped_columns)


@dataclass(frozen=True)
class SortedTable:
    """Numbers by a 64-bit key: one file for every part of the keys, each sorted by key."""

    folder: str
    parts: int
    columns: int

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """The columns of distinct, ascending signed keys; 0 for those that the table lacks."""
        out = [np.zeros(len(keys), np.int64) for _ in range(self.columns)]
        part = keys % self.parts
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(self.parts + 1))
        for p in np.flatnonzero(np.diff(cuts)):
            columns = _opened(self.folder, f"part-{p}")
            if columns is None:
                continue
            own, known = order[cuts[p] : cuts[p + 1]], columns[0].view(np.int64)
            at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
            there = known[at] == keys[own]
            for o, column in zip(out, columns[1:]):
                o[own] = np.where(there, column[at], 0)
        return out


def sorted_table(rows: DataFrame, name: str) -> SortedTable:
    """Write ``rows`` (distinct longs ``key``, then longs of 0 or more) as a table for lookups.

    There are as many parts as shuffle partitions, and a task holds one of them.
    """
    spark, (_, *values) = rows.sparkSession, rows.columns
    parts, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), run_folder(spark, name)

    def write(part: pa.Table) -> pa.Table:
        part = part.sort_by("key")
        columns = [part[c].to_numpy() for c in ("key", *values)]
        write_columns(folder, f"part-{part['part'][0]}", columns)
        return pa.table({"size": [part.num_rows]})

    placed = rows.withColumn("part", F.pmod("key", F.lit(parts)))
    placed.groupBy("part").applyInArrow(write, "size long").agg(F.sum("size")).collect()
    return SortedTable(folder, parts, len(values))
