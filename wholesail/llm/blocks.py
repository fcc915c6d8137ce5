"""Sorted whole numbers as small binary blocks.

Counting billions of n-grams with one row each moves more bytes than the texts
have. A task therefore sorts its n-grams and hands them on in blocks, one per
range of keys, that hold the differences between neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text that one task handles at once, about.
SHARD_CHARACTERS = 16_000_000


def stored_together(rows: int = 4096) -> Column:
    """A shard of each row of a Parquet table: so many rows that stand next to each other in one file."""
    return F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / rows))


def shards_of(docs: DataFrame, characters: Column) -> Column:
    """Shards of rows that are stored together and hold about as much text as one task handles at once."""
    size = docs.agg(F.avg(characters)).first()[0] or 1
    return stored_together(rows=int(min(4096, 1 + SHARD_CHARACTERS // size)))


def pack_table(table: pa.Table, **encodings: str) -> bytes:
    """A small table as one block; ``encodings`` has the Parquet encoding of some columns."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, use_dictionary=[c for c in table.column_names if c not in encodings], compression="zstd",
                   write_statistics=False, store_schema=False, column_encoding=encodings)
    return sink.getvalue().to_pybytes()


def unpack_table(block: bytes) -> pa.Table:
    return pq.read_table(pa.BufferReader(block), use_threads=False)


def pack(**columns: np.ndarray) -> bytes:
    """Columns of whole numbers; the smaller the differences between neighbours, the smaller the block."""
    return pack_table(pa.table({k: pa.array(v, pa.int64()) for k, v in columns.items()}), **dict.fromkeys(columns, "DELTA_BINARY_PACKED"))


def unpack(block: bytes) -> list[np.ndarray]:
    """The columns of a packed block of whole numbers."""
    return [c.to_numpy() for c in unpack_table(block).columns]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[firsts], np.add.reduceat(counts, firsts) if len(keys) else counts


def in_sorted(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each key is one of ``among``, which is sorted."""
    if not len(among):
        return np.zeros(len(keys), dtype=bool)
    return among[np.minimum(np.searchsorted(among, keys), len(among) - 1)] == keys


def by_range(keys: np.ndarray, span: int) -> Iterator[tuple[int, slice]]:
    """Sorted keys in ranges of ``span``: the number of each range that has keys, and where they stand."""
    number = keys // span
    edges = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(keys)]
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if end > start:
            yield int(number[start]), slice(start, end)
