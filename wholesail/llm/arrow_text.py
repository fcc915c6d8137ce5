"""Arrow and numpy helpers that take whole batches of texts apart.

Texts repeat words a lot, so the operators split a batch into words (or other
chunks), treat each distinct one once and put the results together again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
ALPHANUMERIC, SIGNS = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
ALPHANUMERIC[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
SIGNS[list(b"!\"#$%&()*+,-./:;=?@")] = True
#: Chunks that a tokenizer gets at once.
ENCODED_AT_ONCE = 8192


def with_columns(kept: DataFrame, more: str) -> StructType:
    """The schema of ``kept`` followed by further columns, such as ``n long, spans string``."""
    return StructType([*kept.schema.fields, *StructType.fromDDL(more).fields])


def slices(batch: pa.RecordBatch, text: str = "text", max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that each part holds about ``max_bytes`` of text, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // max_bytes
    start = 0
    for stop in [*(np.flatnonzero(np.diff(part)) + 1), len(sizes)]:
        if stop > start:
            yield batch.slice(start, stop - start)
        start = stop


def whole_texts(texts: pa.Array) -> pa.LargeStringArray:
    """Texts with 64-bit offsets that start at 0; null becomes the empty text."""
    return pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])


def _bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets from 0, and the bytes between the first and the last."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return ends - ends[0], raw


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of each text, A-Z lower-cased and split at ASCII white space.

    Returns each text's first position in the list of words (one more entry
    than texts), the code of every word, and the distinct words by code.
    """
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.int64), pa.array([], pa.large_string())
    split = pc.ascii_split_whitespace(pc.ascii_lower(whole_texts(texts)))
    every = split.flatten()
    filled = pc.greater(pc.binary_length(every), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    ends = split.offsets.to_numpy().astype(np.int64)
    coded = every.filter(filled).dictionary_encode()
    return before[ends - ends[0]].astype(np.int64), coded.indices.to_numpy().astype(np.int64), coded.dictionary


def chunks(texts: pa.Array, space_only: bool = False, at_signs: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cuts texts before every white-space run that follows other characters.

    With ``space_only`` only the space character counts as white space. A chunk
    is a run of white space and the word after it; joined again, the chunks
    give the text. With ``at_signs`` they also end between an ASCII letter or
    digit and the sign after it, so that a word is the same chunk before a comma
    and before a full stop. Returns the same three values as ``words``.
    """
    texts = whole_texts(texts)
    ends, raw = _bytes(texts)
    blank = raw == 32 if space_only else SPACES[raw]
    begins = np.zeros(len(raw) + 1, dtype=bool)
    begins[1:-1] = blank[1:] & ~blank[:-1]
    if at_signs:
        begins[1:-1] |= SIGNS[raw[1:]] & ALPHANUMERIC[raw[:-1]]
    begins[ends] = True
    bounds = np.flatnonzero(begins)
    pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)),
                                              pa.py_buffer(np.ascontiguousarray(raw)))
    coded = pieces.dictionary_encode()
    return np.searchsorted(bounds, ends), coded.indices.to_numpy().astype(np.int64), coded.dictionary


def runs(texts: pa.Array, inside: np.ndarray, ends: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """The longest runs of bytes that ``inside`` (an entry per byte value) marks, after A-Z are lower-cased.

    Returns the same three values as ``words``, and the number of the piece that
    each run belongs to. Texts are pieces, and are cut where ``ends`` says so.
    """
    bounds, raw = _bytes(whole_texts(texts))
    raw = raw + np.uint8(32) * ((raw >= 65) & (raw <= 90))
    within = inside[raw]
    edges = np.zeros(len(raw) + 1, dtype=bool)
    edges[1:-1] = within[1:] != within[:-1]
    edges[bounds] = True
    edges = np.flatnonzero(edges)
    parts = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(raw))
    is_run = within[edges[:-1]]
    starts = edges[:-1][is_run]
    coded = parts.filter(pa.array(is_run)).dictionary_encode()
    firsts = np.searchsorted(starts, bounds)
    pieces = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    if ends is not None:
        pieces = pieces + np.cumsum(ends[raw])[starts]
    return firsts, coded.indices.to_numpy().astype(np.int64), coded.dictionary, pieces


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each run, one run after the other."""
    total = int(lengths.sum())
    firsts = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) if total else starts[:0]
    return firsts + np.arange(total)


class Remembered:
    """Token ids of distinct chunks, kept from batch to batch.

    ``encode`` turns a list of chunks into a list of id lists; it gets a few
    thousand at a time, because tokenizers need far more memory for a chunk than
    its ids do. Once more than ``limit`` chunks are kept, all are forgotten but
    those that most batches had, half of ``limit`` at most.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 300_000):
        self.encode, self.limit = encode, limit
        self.chunks = pa.array([], pa.large_string())
        self.flat, self.ends, self.uses = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _forget_rare(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:self.limit // 2])
        lengths = np.diff(self.ends)[kept]
        self.chunks, self.flat = self.chunks.take(pa.array(kept)), self.flat[spread(self.ends[kept], lengths)]
        # Earlier batches count half, so that chunks which no longer occur make room.
        self.ends, self.uses = np.concatenate([[0], np.cumsum(lengths)]), self.uses[kept] // 2

    def ids(self, codes: np.ndarray, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks one after the other, and how many each chunk has."""
        at = pc.fill_null(pc.index_in(distinct, value_set=self.chunks), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(at < 0)
        if len(new):
            chunks = distinct.take(pa.array(new))
            sizes, flat = [], [self.flat]
            for start in range(0, len(chunks), ENCODED_AT_ONCE):
                found = self.encode(chunks.slice(start, ENCODED_AT_ONCE).to_pylist())
                sizes += map(len, found)
                flat.append(np.fromiter(chain.from_iterable(found), dtype=np.int32))
            at[new] = len(self.chunks) + np.arange(len(new))
            self.chunks = pa.concat_arrays([self.chunks, chunks])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.flat = np.concatenate(flat)
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int32)])
        self.uses[at] += 1
        lengths = np.diff(self.ends)[at][codes]
        ids = self.flat[spread(self.ends[at][codes], lengths)]
        if len(self.chunks) > self.limit:
            self._forget_rare()
        return ids, lengths
