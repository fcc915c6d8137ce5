"""Language identification by rank-order profiles.

A language is described by its most frequent letter n-grams in order of
frequency. A document belongs to the language whose order is closest to that
of its own most frequent n-grams: for each of them, the distance is how far
its rank is out of place, and the profile length where the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wholesail.llm.arrow_text import with_columns

UNKNOWN = "und"
#: N-grams that a profile and a document are compared by.
PROFILE_SIZE = 300
#: A text is counted in parts of about so many characters, which bounds the memory for very long ones. Parts end at a space.
PART = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space."""
    table = np.full(0x110000, 32, dtype=np.int64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low[0])
    return table


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three characters within words, in code order, and their counts.

    Words are padded with one space on each side. An n-gram is packed into one
    integer, 21 bits a character. A text without letters has none.
    """
    keys = counts = np.zeros(0, dtype=np.int64)
    text, start = text or "", 0
    while start < len(text):
        end = text.find(" ", start + PART) if start + PART < len(text) else -1
        end = end if end >= 0 else len(text)
        raw = text[start:end].encode("utf-32-le", "surrogatepass")
        start = end
        x = np.concatenate([[32], _letters()[np.frombuffer(raw, dtype=np.uint32)], [32]])
        x = x[(x != 32) | np.concatenate([[True], x[:-1] != 32])]
        two = (x[:-1] << 21) | x[1:]
        grams = np.concatenate([x[x != 32], two, ((two[:-1] << 21) | x[2:])[x[1:-1] != 32]]) if len(x) > 2 else x[:0]
        found, n = np.unique(grams, return_counts=True)
        if len(keys):
            found, where = np.unique(np.concatenate([keys, found]), return_inverse=True)
            n = np.bincount(where, weights=np.concatenate([counts, n])).astype(np.int64)
        keys, counts = found, n
    return keys, counts


def _most_frequent(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """N-grams by falling count; equal counts in code order."""
    return keys[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                   size: int = PROFILE_SIZE, max_documents: int = 3000) -> dict[str, list[int]]:
    """The most frequent n-grams of every label, from at most about ``max_documents`` rows for each.

    Rows are chosen by a hash of their id, whatever their place in the table.
    Rows without a label or text are passed over.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_documents / n))])
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.where(place < share[F.col(lang_col)]).select(F.col(lang_col).alias("lang"),
                                                                   F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                parts.setdefault(lang, []).append(count_ngrams(text.as_py()))
            for lang, found in parts.items():
                keys, where = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
                n = np.bincount(where, weights=np.concatenate([c for _, c in found])).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys), pa.string()),
                                                  "gram": keys, "n": n[:len(keys)]})

    grams = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = grams.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class Profiles:
    """Profiles of all languages, ready to compare documents with."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.langs, self.size = sorted(profiles), size
        self.grams = np.unique(np.concatenate([np.zeros(0, np.int64), *(profiles[x] for x in self.langs)])).astype(np.int64)
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1)
        for column, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), column] = np.arange(len(profiles[lang]))

    def closest(self, text: str | None) -> tuple[str, float]:
        """The closest language and how close it is: 1 for the same order, 0 for no common n-gram."""
        grams = _most_frequent(*count_ngrams(text), self.size)
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, grams)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != grams] = len(self.grams)
        ranks = self.ranks[at]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(grams))[:, None])).sum(axis=0)
        best = int(away.argmin())
        return self.langs[best], 1.0 - float(away[best]) / (self.size * len(grams))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text",
                       size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) instead of the text.

    A text that is null or has no letters gets ``und`` and 0. Columns of those
    two names that ``docs`` already has are replaced. Equal distances go to the
    first language in alphabetical order.
    """
    kept = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]
    schema = with_columns(docs.select(*[F.col(f"`{c}`") for c in kept]), "lang_pred string, score double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles, size)
        for batch in batches:
            found = [known.closest(text.as_py()) for text in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=[*kept, "lang_pred", "score"])

    return docs.select(*[F.col(f"`{c}`") for c in [*kept, text_col]]).mapInArrow(predict, schema)
