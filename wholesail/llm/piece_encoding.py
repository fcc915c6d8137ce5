"""SentencePiece encoding that keeps track of where each piece stands in the original text.

A model file holds a compiled character map: a trie of byte sequences and what
replaces them. Texts are normalised here by its longest matching prefixes,
noting for every byte of the result where it came from. The sentencepiece
library then merges pieces, once for each distinct word of a batch, and every
piece is projected back to a span of original bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from wholesail.llm.arrow_text import Remembered, chunks, slices, whole_texts, with_columns

SPACE_MARK = "▁"
#: A second normaliser section: no character map, no added or removed spaces, no escaping. Added to a model, it
#: makes the library take texts as they are.
AS_IS = bytes([0x1A, 8, 0x12, 0, 0x18, 0, 0x20, 0, 0x28, 0])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a serialised protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value |= (message[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if message[at - 1] < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield number, message[at:at + size]
            at += size


class Normalizer:
    """The normalisation that a model asks for, with the origin of every byte."""

    def __init__(self, model: bytes):
        spec = dict(pair for number, value in _fields(model) if number == 3 for pair in _fields(value))
        compiled = spec.get(2, b"")
        size = int.from_bytes(compiled[:4], "little")
        self.trie = np.frombuffer(compiled[4:4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size:]
        self.dummy_prefix, self.squeeze = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        self._starts: dict[str, bool] = {SPACE_MARK: True}

    def _walk(self, text: bytes) -> tuple[int, int, bool]:
        """Length and value of the longest key that ``text`` starts with (0 if none), and if keys go on after it."""
        if not self.trie:
            return 0, 0, False
        length = value = 0
        node = self.trie[0]
        at = (node >> 10) << ((node & 512) >> 6)
        for read, byte in enumerate(text, 1):
            at ^= byte
            node = self.trie[at]
            if node & 0x800000FF != byte:
                return length, value, False
            at ^= (node >> 10) << ((node & 512) >> 6)
            if node & 256:
                length, value = read, self.trie[at] & 0x7FFFFFFF
        return length, value, True

    def changes(self, text: str) -> bool:
        """Whether more may happen to a text than the added prefix."""
        if not self.trie:
            return self.squeeze or SPACE_MARK in text
        chars = set(text)
        for char in chars - self._starts.keys():
            length, _, more = self._walk(char.encode())
            self._starts[char] = bool(length) or more
        return self.squeeze or any(self._starts[c] for c in chars)

    def normalize(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the offset in the original bytes.

        Spaces stay spaces here, and a space mark in the text counts as one.
        """
        raw, out, origin, at = text.encode(), bytearray(), [], 0
        longest = 64
        prefix = b" " if self.dummy_prefix else b""
        after_space = self.squeeze
        while at < len(raw):
            length, value, _ = self._walk(raw[at:at + longest])
            if length:
                new = self.replacements[value:self.replacements.index(b"\0", value)]
            else:
                length = 1 + (raw[at] >= 0xC0) + (raw[at] >= 0xE0) + (raw[at] >= 0xF0)
                new = raw[at:at + length]
            if after_space:
                new = new.lstrip(b" ")
            if new:
                marked = new.replace(SPACE_MARK.encode(), b" ")
                out += marked
                origin += [at] * len(marked) if len(marked) != length else range(at, at + length)
                after_space = self.squeeze and new.endswith(b" ")
            at += length
        while self.squeeze and out.endswith(b" "):
            del out[-1], origin[-1]
        end = origin[-1] + 1 if self.squeeze and origin and len(out) == len(raw) else len(raw)
        if out:
            out, origin = prefix + out, [origin[0]] * len(prefix) + origin
        return bytes(out), np.array([*origin, end], dtype=np.int64)


class Encoder:
    """Encodes batches of texts with one model."""

    def __init__(self, model: bytes):
        self.normalizer = Normalizer(model)
        self.original = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.merging = sentencepiece.SentencePieceProcessor(model_proto=model + AS_IS)
        self.remembered = Remembered(lambda words: self.merging.encode([w.replace(" ", SPACE_MARK) for w in words],
                                                                       num_threads=1))
        pieces = [self.merging.id_to_piece(i) for i in range(len(self.merging))]
        self.sizes = np.array([1 if self.merging.is_byte(i) else len(p.replace(SPACE_MARK, " ").encode())
                               for i, p in enumerate(pieces)])
        # Words can be encoded one by one if no piece reaches over the space before a word.
        self.by_word = SPACE_MARK in pieces and not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces, the first piece of each text (one more entry than texts), and where each piece ends.

        A piece starts in the original bytes where the one before it ends.
        """
        texts = whole_texts(texts)
        plain = np.ones(len(texts), dtype=bool)
        changed: dict[int, tuple[bytes, np.ndarray]] = {}
        for row, text in enumerate(texts):
            if self.normalizer.changes(text := text.as_py()):
                changed[row] = self.normalizer.normalize(text)
                plain[row] = False
        if self.normalizer.dummy_prefix:
            none, space = (pa.scalar(x, texts.type) for x in ("", " "))
            texts = pc.if_else(pc.equal(texts, none), texts, pc.binary_join_element_wise(none, texts, space))
        if changed:
            texts = pc.replace_with_mask(texts, pa.array(~plain), pa.array([t.decode() for t, _ in changed.values()], texts.type))
        starts, codes, distinct = chunks(texts, space_only=True) if self.by_word else \
            (np.arange(len(texts) + 1), np.arange(len(texts)), texts)
        ids, lengths = self.remembered.ids(codes, distinct)
        firsts = np.concatenate([[0], np.cumsum(lengths)])[starts]
        sizes = self.sizes[ids]
        if (unknown := np.flatnonzero(ids == self.merging.unk_id())).size:
            sizes[unknown] = self._unknown_sizes(texts, firsts, unknown, ids)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ends = ends[1:] - np.repeat(ends[firsts[:-1]], np.diff(firsts))
        if self.normalizer.dummy_prefix:
            ends -= np.repeat(plain, np.diff(firsts))
        for row, (_, origin) in changed.items():
            ends[firsts[row]:firsts[row + 1]] = origin[ends[firsts[row]:firsts[row + 1]]]
        return ids, firsts, ends

    def _unknown_sizes(self, texts: pa.Array, firsts: np.ndarray, unknown: np.ndarray, ids: np.ndarray) -> list[int]:
        """Bytes behind each unknown piece, which only the texts tell."""
        sizes = []
        for row in np.unique(np.searchsorted(firsts, unknown, side="right") - 1):
            text = texts[int(row)].as_py().replace(" ", SPACE_MARK)
            pieces = self.merging.encode(text, out_type=str)
            sizes += [len(p.replace(SPACE_MARK, " ").encode()) for p, i in
                      zip(pieces, ids[firsts[row]:firsts[row + 1]], strict=True) if i == self.merging.unk_id()]
        return sizes


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(model)


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids and original byte spans of all pieces: id, ``ids`` and ``ends`` (a piece starts where the last one ends).

    A null or empty text has no pieces. ``model`` is the content of a
    SentencePiece model file.
    """
    schema = with_columns(docs.select(id_col), "ids array<int>, ends array<long>")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                ids, firsts, ends = encoder(model).encode(part.column(1))
                places = pa.array(firsts.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(places, ids), pa.ListArray.from_arrays(places, ends)],
                    names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def round_trip_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every text with an end id, decodes it again, and returns digests of both.

    Columns: id, ``n_tokens`` (with the end id), ``ids_sha256`` of the decimal
    ids joined by spaces, ``decoded_sha256`` of the decoded UTF-8 text, and
    ``bytes_covered`` by the pieces. A null text is treated as empty.
    """
    schema = with_columns(docs.select(id_col),
                          "n_tokens long, ids_sha256 string, decoded_sha256 string, bytes_covered long")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimal = np.array([str(i) for i in range(len(encoder(model).original))], dtype=object)
        end = encoder(model).original.eos_id()
        for batch in batches:
            for part in slices(batch, text_col, 4 << 20):
                ids, firsts, ends = encoder(model).encode(part.column(1))
                rows = []
                for first, last in zip(firsts[:-1], firsts[1:], strict=True):
                    own = ids[first:last]
                    decoded = encoder(model).original.decode([*own.tolist(), end])
                    rows.append((last - first + 1, hashlib.sha256(" ".join([*decimal[own], str(end)]).encode()).hexdigest(),
                                 hashlib.sha256(decoded.encode()).hexdigest(), ends[last - 1] if last > first else 0))
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(digest, schema)
