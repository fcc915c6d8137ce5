"""Packing of tokenised documents into as few fixed-length training sequences as possible.

Documents are cut into pieces that fit a sequence, and the pieces are dealt to
groups of a bounded size, each packed by best-fit decreasing. Dual feasible
functions give every group a lower bound on its number of sequences. A group
that meets its bound is proven optimal and stays. Groups with a gap exchange
what lies in their unfilled sequences and are packed again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wholesail.llm.arrow_text import Remembered, chunks, slices, whole_texts, with_columns
from wholesail.session import new_output_dir
from wholesail.sources.sinks import write_and_reload

#: White space beyond ASCII, which the cut into words does not know; texts with it are tokenised whole.
OTHER_SPACES = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: Pieces that are packed together in one task.
GROUP_SIZE = 4096


class ByteTokenizer:
    """A byte-level tokenizer that treats each distinct word once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.remembered = Remembered(self._encode)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the first id of each text (one more entry than texts)."""
        texts = whole_texts(texts)
        whole = np.flatnonzero(pc.match_substring_regex(texts, OTHER_SPACES).to_numpy(zero_copy_only=False))
        starts, codes, distinct = chunks(texts, at_signs=True)
        ids, lengths = self.remembered.ids(codes, distinct)
        firsts = np.concatenate([[0], np.cumsum(lengths)])[starts]
        if not len(whole):
            return ids, firsts
        parts = np.split(ids, firsts[1:-1])
        for row, own in zip(whole, self._encode(texts.take(pa.array(whole)).to_pylist()), strict=True):
            parts[row] = np.array(own, dtype=np.int32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ByteTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return ByteTokenizer(definition)


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                    text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenised documents, each closed by ``end_id``, as pieces of at most ``capacity`` ids.

    Only longer documents are cut; then the first piece takes what is left over
    and all others are full. Columns: id, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` of the ids as
    little-endian 32-bit numbers, and with ``with_ids`` the ``ids`` themselves.
    ``tokenizer`` is the content of a tokenizer file. A null or empty text is a
    document that holds the end id alone.
    """
    schema = with_columns(docs.select(id_col), "piece int, start long, length long, ids_crc32 long"
                          + ", ids array<int>" * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, 2 << 20):
                ids, firsts = _tokenizer(tokenizer).encode(part.column(1))
                ids = np.insert(ids, firsts[1:], end_id).astype("<u4")
                firsts = firsts + np.arange(len(firsts))
                sizes = np.diff(firsts)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = (sizes - 1) % capacity + 1
                start = np.where(number == 0, 0, first[row] + (number - 1) * capacity)
                length = np.where(number == 0, first[row], capacity)
                at = firsts[row] + start
                sums = [zlib.crc32(ids[a:a + n]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
                columns = [part.column(0).take(pa.array(row)), number.astype(np.int32), start, length, pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.append(at, len(ids)).astype(np.int32), ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                                 names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the number of sequences, the largest that two families of dual feasible functions give.

    Such a function changes lengths so that whatever fit one sequence before
    still does; the changed total then needs at least total / capacity sequences.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    totals, numbers = np.cumsum(counts * sizes), np.cumsum(counts)
    small = np.arange(capacity // 2 + 1)
    # Lengths over capacity - s count as a full sequence, those under s as nothing.
    large = numbers[-1] - numbers[capacity - small]
    middle = totals[capacity - small] - np.where(small > 0, totals[small - 1], 0)
    bounds = [int((large - (-middle // capacity)).max())]
    # Rounded down to k-ths of a sequence, where k + 1 equal parts would just fill it.
    for k in range(1, 21):
        exact, rest = np.divmod((k + 1) * sizes, capacity)
        shares = np.where(rest == 0, k * sizes, exact * capacity)
        bounds.append(int(-(-int((counts * shares).sum()) // (k * capacity))))
    return max(bounds)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of every piece: longest first, each into the fullest sequence that has room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0  # bit r of rooms: some sequence has room for exactly r ids
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, opened
            opened += 1
        sequence[piece], offset[piece] = chosen, capacity - room
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return sequence, offset


def _pack_groups(pieces: DataFrame, count: int, capacity: int, turn: int) -> DataFrame:
    """One round: deals pieces to groups and packs each; ``open`` marks unfilled sequences of groups with a gap."""
    groups = max(1, -(-count // GROUP_SIZE))
    keys = [c for c in pieces.columns if c not in ("sequence_id", "offset", "open")]
    dealt = pieces.select(*keys, F.pmod(F.xxhash64(*keys, F.lit(turn)), F.lit(groups)).alias("group"))
    schema = with_columns(pieces.select(*keys), "sequence_id long, offset long, open boolean")

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        gap = sequence.max() + 1 > sequences_needed(lengths, capacity)
        unfilled = np.bincount(sequence, weights=lengths)[sequence] < capacity
        number = (np.int64(turn) << 56) + (table["group"].to_numpy() << 20) + sequence
        return table.drop(["group"]).append_column("sequence_id", pa.array(number)).append_column(
            "offset", pa.array(offset)).append_column("open", pa.array(gap & unfilled))

    return dealt.groupBy("group").applyInArrow(pack, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 1024, rounds: int = 4) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) plus ``sequence_id`` and ``offset`` in that sequence.

    Offsets of a sequence follow each other without gaps from 0. Up to
    ``rounds`` times, pieces from unfilled sequences of groups with a gap are
    dealt anew; a round that saves no sequence ends the exchange.
    """
    spark = pieces.sparkSession

    def stored(frame: DataFrame) -> tuple[DataFrame, int, int]:
        """The written round, and the pieces and sequences that are still open in it."""
        frame = write_and_reload(spark, frame, new_output_dir(spark, "packed_pieces"))
        counts = frame.where("open").agg(F.count("*"), F.countDistinct("sequence_id")).first()
        return frame, counts[0], counts[1]

    pieces = write_and_reload(spark, pieces, new_output_dir(spark, "pieces"))
    packed, waiting, sequences = stored(_pack_groups(pieces, pieces.count(), capacity, 0))
    done = []
    for turn in range(1, rounds):
        if waiting <= 1:
            break
        repacked, left, needed = stored(_pack_groups(packed.where("open"), waiting, capacity, turn))
        if repacked.select("sequence_id").distinct().count() >= sequences:
            break
        done.append(packed.where("not open"))
        packed, waiting, sequences = repacked, left, needed
    for settled in done:
        packed = packed.unionByName(settled)
    return packed.drop("open")
