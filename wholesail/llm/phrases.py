"""Phrases whose words stand together more often than chance has it, per language.

Nearly all n-grams of a corpus are rare, and counting each one exactly takes
more room than the texts. Misra-Gries summaries lose the rare ones: a summary
with more counters than its n-grams occur, divided by the least count asked
for, always keeps the n-grams that reach this count. Summaries merge, so tasks
make them from their own texts, one per range of n-gram hashes. A second pass
over the texts exactly counts the n-grams that the summaries kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wholesail.llm.arrow_text import runs, slices
from wholesail.llm.blocks import by_range, in_sorted, pack, pack_table, summed, unpack, unpack_table
from wholesail.session import new_output_dir
from wholesail.sources.sinks import write_and_reload

#: What ends a piece of text; phrases do not reach across.
PIECE_ENDS = b".,;:!?\n\x0b\f\r"
MAX_WORDS = 5
#: How many times more counters a summary has than it needs; the more, the fewer rare n-grams are counted in vain.
SPARE = 10
#: Bytes of text whose n-grams meet in one summary, about.
SUMMARY_BYTES = 32_000_000
#: Stands for a language that is not known.
UNKNOWN = "und"


def _marked(values: bytes) -> np.ndarray:
    marks = np.zeros(256, dtype=bool)
    marks[list(values)] = True
    return marks


ENDS, INSIDE = _marked(PIECE_ENDS), ~_marked(PIECE_ENDS + b" \t")


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) if len(words) else np.zeros(0, np.uint64)


class Grams:
    """The n-grams of some texts: where each one starts, and its hash, which also depends on the language."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        firsts, self.codes, self.words, self.pieces = runs(texts, INSIDE, ENDS)
        coded = pc.fill_null(langs.cast(pa.string()), UNKNOWN).dictionary_encode()
        self.langs = coded.dictionary
        self.lang_codes = np.repeat(coded.indices.to_numpy(), np.diff(firsts))

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        words = _hashes(self.words)[self.codes]
        grams = _hashes(self.langs)[self.lang_codes]
        for n in range(1, min(MAX_WORDS, len(words)) + 1):
            grams = grams[:len(words) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + words[n - 1:]
            at = np.flatnonzero(self.pieces[:len(grams)] == self.pieces[n - 1:])
            yield n, at, grams[at]

    def phrases(self, n: int, at: np.ndarray) -> pa.Array:
        """The ``n`` words from each position on, joined by spaces."""
        words = [self.words.take(pa.array(self.codes[at + k])) for k in range(n)]
        return pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string()))


def kept_by_summary(blocks: list[bytes], occurrences: int, min_count: int, together: int = 4_000_000) -> np.ndarray:
    """The keys that a Misra-Gries summary of counted keys keeps, among them all with ``min_count`` occurrences."""
    capacity = SPARE * occurrences // min_count + 1
    keys, counts, lost = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    waiting, size = [], 0
    for place, block in enumerate(blocks, 1):
        waiting.append(unpack(block))
        size += len(waiting[-1][0])
        if size < max(capacity, together) and place < len(blocks):
            continue
        keys, counts = summed(np.concatenate([keys, *(w[0] for w in waiting)]), np.concatenate([counts, *(w[1] for w in waiting)]))
        if len(keys) > capacity:
            beyond = len(keys) - capacity - 1
            less = np.partition(counts, beyond)[beyond]  # the largest count without a counter
            lost += less
            keys, counts = keys[counts > less], counts[counts > less] - less
        waiting, size = [], 0
    return keys[counts + lost >= min_count]  # no key occurs more often than this


def _counted(ranges: np.ndarray, langs: pa.Array, phrases: pa.Array, n: np.ndarray) -> pa.Table:
    return pa.table({"range": pa.array(ranges, pa.int64()), "lang": langs.cast(pa.string()), "phrase": phrases.cast(pa.string()),
                     "n": pa.array(n, pa.int64())})


def count_phrases(docs: DataFrame, shard: Column, min_count: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, phrase, n) of all phrases with 1 to 5 words that occur ``min_count`` times in a language.

    One more row per language, with an empty phrase, has the number of its words.
    ``shard`` divides the rows into parts that fit a task; any division gives the same result.
    """
    spark = docs.sparkSession
    docs = docs.select(shard.alias("shard"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    # Eight times as many hash values as n-grams: few share one, and sorted hashes lie close together.
    bits = min(62, int(8 * size).bit_length())
    span = -(-(1 << bits) // -(-size // SUMMARY_BYTES))

    def keys(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(64 - bits)).astype(np.int64)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                for part in slices(batch.slice(start, end - start)):
                    found = [keys(grams) for _, _, grams in Grams(part.column("text"), part.column("lang"))]
                    if not found:
                        continue
                    distinct, counts = np.unique(np.concatenate(found), return_counts=True)
                    rows = [(number, shards[start], int(counts[at].sum()), pack(key=distinct[at] - number * span, n=counts[at]))
                            for number, at in by_range(distinct, span)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                     names=["range", "shard", "occurrences", "block"])

    def keep(key: tuple, table: pa.Table) -> pa.Table:
        blocks = table["block"].to_pylist()
        kept = kept_by_summary(blocks, pc.sum(table["occurrences"]).as_py(), min_count)
        first = key[0].as_py() * span
        found = [pack(key=first + own[in_sorted(own, kept)]) for own in (unpack(block)[0] for block in blocks)]
        return pa.table({"shard": table["shard"], "block": pa.array(found, pa.binary())})

    def count(texts: pa.Table, blocks: pa.Table) -> pa.Table:
        kept = np.unique(np.concatenate([np.zeros(0, np.int64), *(unpack(b)[0] for b in blocks["block"].to_pylist())]))
        near = np.zeros(1 << 22, dtype=bool)  # leaves out most others before they are looked up
        near[kept % len(near)] = True
        found = []
        for batch in texts.combine_chunks().to_batches():
            for part in slices(batch):
                every = Grams(part.column("text"), part.column("lang"))
                words = np.bincount(every.lang_codes, minlength=len(every.langs))
                found.append(_counted(np.zeros_like(words), every.langs, pa.array([""] * len(words)), words))
                for n, at, grams in every:
                    own = keys(grams)
                    hits = np.flatnonzero(near[own % len(near)])
                    hits = hits[in_sorted(own[hits], kept)]
                    _, firsts, counts = np.unique(grams[hits], return_index=True, return_counts=True)
                    firsts = hits[firsts]
                    found.append(_counted(own[firsts] // span, every.langs.take(pa.array(every.lang_codes[at[firsts]])),
                                          every.phrases(n, at[firsts]), counts))
        if not found:
            return pa.table({"range": pa.array([], pa.int64()), "block": pa.array([], pa.binary())})
        table = pa.concat_tables(found).group_by(["range", "lang", "phrase"]).aggregate([("n", "sum")]).sort_by(
            [("range", "ascending"), ("lang", "ascending"), ("phrase", "ascending")]).rename_columns(["range", "lang", "phrase", "n"])
        rows = [(number, pack_table(table.slice(at.start, at.stop - at.start).drop_columns("range"), phrase="DELTA_BYTE_ARRAY",
                                    n="DELTA_BINARY_PACKED")) for number, at in by_range(table["range"].to_numpy(), 1)]
        return pa.table([pa.array(c) for c in zip(*rows, strict=True)], names=["range", "block"])

    def add_up(table: pa.Table) -> pa.Table:
        counts = pa.concat_tables(unpack_table(block) for block in table["block"].to_pylist())
        counts = counts.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"])
        return counts.filter((pc.field("n") >= min_count) | (pc.field("phrase") == ""))

    blocks = docs.mapInArrow(summarise, "range long, shard long, occurrences long, block binary")
    kept = blocks.groupBy("range").applyInArrow(keep, "shard long, block binary")
    counts = docs.groupBy("shard").cogroup(kept.groupBy("shard")).applyInArrow(count, "range long, block binary")
    counts = counts.groupBy("range").applyInArrow(add_up, "lang string, phrase string, n long")
    return write_and_reload(spark, counts, new_output_dir(spark, "phrase_counts"))


def find_collocations(docs: DataFrame, shard: Column, min_count: int = 100, top: int = 2000, text_col: str = "text",
                      lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to 5 words per language whose parts are most bound to each other.

    A phrase that occurs ``count`` times and is cut in two scores
    ``1000 * count * words / (first_count * rest_count)``, rounded down, where
    ``words`` counts all words of the language. Its weakest cut counts, the
    first one among equals. Phrases that only occur inside one longer phrase are
    left out. Returns ``lang``, ``rank``, ``phrase`` and these numbers; equal
    scores are ranked by count, then by phrase.

    A-Z are lower-cased; blanks divide words, and phrases do not reach over
    punctuation or line ends. Rows without a language count as ``und``, null
    texts as empty, and repeated rows all count. Other columns are not read.
    """
    counts = count_phrases(docs, shard, min_count, text_col, lang_col)
    words = F.split("phrase", " ")
    phrases = counts.where(F.col("phrase") != "")
    found = phrases.withColumn("parts", words).where(F.size("parts") > 1)

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("parts", start, length), " ")

    cut, parts = F.col("cut"), F.size("parts")
    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1), parts - 1))).select(
        "lang", "phrase", F.col("n").alias("count"), "cut", part(F.lit(1), cut).alias("first"), part(cut + 1, parts - cut).alias("rest"))
    total = counts.where("phrase = ''").select("lang", F.col("n").alias("words"))
    cuts = (cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("first_count")), ["lang", "first"])
            .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("rest_count")), ["lang", "rest"])
            .join(total, "lang"))
    # The products pass 64 bits.
    bound = F.lit(1000).cast("decimal(4,0)") * F.col("count").cast("decimal(15,0)") * F.col("words").cast("decimal(17,0)")
    apart = F.col("first_count").cast("decimal(19,0)") * F.col("rest_count").cast("decimal(18,0)")
    score = F.call_function("div", bound, apart)
    weakest = cuts.groupBy("lang", "phrase").agg(
        F.min(F.struct(score.alias("score"), "cut", "count", "first_count", "rest_count", "words")).alias("c"))

    # Every shorter phrase inside each one, with the largest count of those that it is inside of.
    start, length = F.col("start"), F.col("length")
    inside = (found.withColumn("length", F.explode(F.filter(F.sequence(F.lit(1), parts - 1), lambda x: x > 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), parts - length + 1)))
              .groupBy("lang", part(start, length).alias("phrase")).agg(F.max("n").alias("longer")))
    alone = weakest.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < c.count")
    order = Window.partitionBy("lang").orderBy(F.desc("c.score"), F.desc("c.count"), "phrase")
    return alone.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "c.count", "c.first_count", "c.rest_count", "c.words", "c.score")
