"""Language-model scores by a weighted backoff automaton.

States are the empty context and every word. Word pairs of the training texts
have their own arc. A failure arc leads from a word to the empty context, which
has an arc for every known word and one for all others. Its weight falls with
the number of times the word was seen, so that frequent words rely on their own
arcs; chances after a word add up to one.

The automaton grows with the corpus and is never held in one place. Each shard
of texts asks for the words and word pairs that it has, in sorted blocks, one
per range of hashes. A range adds up what all shards have counted and answers
each of them in the order it asked. Then the shard traverses its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wholesail.llm.arrow_text import slices, with_columns, words
from wholesail.llm.blocks import by_range, pack, summed, unpack

#: Stands for the end of a text, where words have the hash of their letters.
END = 0
#: Words have keys of so many bits.
WORD_BITS = 63
#: Bytes of text whose words and word pairs are added up in one range of keys, about.
RANGE_BYTES = 32_000_000


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first token of each text (one more entry than texts), the code of every token, and the key for each code.

    A text's tokens are its words and one end.
    """
    firsts, codes, distinct = words(texts)
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False) if len(distinct) else []
    codes = np.insert(codes, firsts[1:], len(distinct))
    keys = np.append(np.array(hashes, np.uint64), np.uint64(END)) >> np.uint64(64 - WORD_BITS)
    return firsts + np.arange(len(firsts)), codes, keys.astype(np.int64)


class Shard:
    """The tokens of some texts, their distinct words and word pairs in the order of their keys, and where each one stands."""

    def __init__(self, texts: pa.Table, pair_bits: int):
        texts = texts.combine_chunks()
        column = texts["text"].cast(pa.large_string()).combine_chunks()
        self.firsts, codes, keys = tokens(column)
        self.words, places = np.unique(keys, return_inverse=True)
        self.word = places[codes]
        follows = np.ones(len(codes), dtype=bool)
        follows[self.firsts[:-1]] = False
        self.at = np.flatnonzero(follows)  # tokens that stand after another one of their text
        both = keys[codes].astype(np.uint64)
        both = both[self.at - 1] * np.uint64(0x9E3779B97F4A7C15) + both[self.at] * np.uint64(0xC2B2AE3D27D4EB4F)
        self.pairs, self.pair = np.unique((both >> np.uint64(64 - pair_bits)).astype(np.int64), return_inverse=True)
        learned = ~texts["held_out"].to_numpy()
        self.learned = np.repeat(learned, np.diff(self.firsts))

    def questions(self) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
        """Keys, and how often training texts have them here; first for words, then for pairs."""
        for pairs, keys, places, learned in ((False, self.words, self.word, self.learned),
                                             (True, self.pairs, self.pair, self.learned[self.at])):
            yield pairs, keys, np.bincount(places, weights=learned, minlength=len(keys)).astype(np.int64)


def _word_numbers(docs: DataFrame, span: int) -> tuple[int, int, int, int]:
    """Of the training texts: how many tokens, distinct tokens, and tokens that occur once and twice."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, codes, keys = tokens(part.column("text"))
                found = summed(keys, np.bincount(codes, minlength=len(keys)))
                rows = [(number, pack(key=found[0][at], n=found[1][at])) for number, at in by_range(found[0], span)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["range", "block"])

    def add_up(table: pa.Table) -> pa.Table:
        keys, counts = zip(*(unpack(block) for block in table["block"].to_pylist()), strict=True)
        _, counts = summed(np.concatenate(keys), np.concatenate(counts))
        return pa.table({"total": [counts.sum()], "distinct": [len(counts)], "once": [(counts == 1).sum()], "twice": [(counts == 2).sum()]})

    blocks = docs.where("not held_out").select("text").mapInArrow(ask, "range long, block binary")
    ranges = blocks.groupBy("range").applyInArrow(add_up, "total long, distinct long, once long, twice long")
    return tuple(x or 0 for x in ranges.agg(*map(F.sum, ranges.columns)).first())


def score_texts(docs: DataFrame, held_out: Column, shard: Column, id_col: str = "doc_id", text_col: str = "text",
                trust: float = 20.0) -> DataFrame:
    """Log10 probabilities of all texts under a model of those that are not ``held_out``.

    Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur
    in training texts), ``train_tokens``, ``base_score`` (add-one smoothed word
    frequencies) and ``score`` (the automaton). Words are lower-cased (A-Z) and
    split at ASCII white space. A null or empty text has its end as only token.
    Repeated rows are all scored, and all learned from. Other columns are not read.

    A word that was seen ``trust`` times gives half of all chances to the words
    that followed it, and half to the failure arc. ``shard`` divides the rows
    into parts that fit a task; any division gives the same result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), shard.alias("shard"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    ranges = -(-size // RANGE_BYTES)
    # Word pairs have keys of just so many bits that few share one, because short keys lie closer together when sorted.
    pair_bits = min(WORD_BITS, int(size).bit_length() + 12)
    spans = {False: (1 << WORD_BITS) // ranges - (ranges == 1), True: -(-(1 << pair_bits) // ranges)}
    total, distinct, once, twice = _word_numbers(docs, spans[False])
    # What is taken off the count of every word for unseen words, by how many words occur once and twice.
    taken = once / (once + 2 * twice) if once and twice else 0.5
    unseen = taken * distinct / total if total else 1.0

    def ask(key: tuple, texts: pa.Table) -> pa.Table:
        rows = [(key[0].as_py(), pairs, number, pack(key=keys[at] - number * spans[pairs], n=n[at]))
                for pairs, keys, n in Shard(texts, pair_bits).questions() for number, at in by_range(keys, spans[pairs])]
        return pa.table([pa.array(c) for c in zip(*rows, strict=True)], names=["shard", "pairs", "range", "block"])

    def answer(table: pa.Table) -> pa.Table:
        keys, counts = zip(*(unpack(block) for block in table["block"].to_pylist()), strict=True)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        _, places = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(places, weights=np.concatenate(counts)).astype(np.int64)[places]
        blocks = pa.array([pack(total=own) for own in np.split(totals, ends)], pa.binary())
        return pa.table([table["shard"], table["pairs"], table["range"], blocks], names=["shard", "pairs", "range", "block"])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        own, answers = Shard(texts, pair_bits), answers.sort_by([("pairs", "ascending"), ("range", "ascending")])
        totals = np.concatenate([unpack(block)[0] for block in answers["block"].to_pylist()])
        uses, pair_uses = totals[:len(own.words)], totals[len(own.words):]
        base = np.log10((uses + 1) / (total + distinct + 1))[own.word]
        weight = np.where(uses > 0, np.maximum(uses - taken, 1e-9) / max(1, total), unseen)[own.word]
        # A token itself tells the state after it, so all texts are traversed at once.
        before = uses[own.word[own.at - 1]]
        weight[own.at] = (pair_uses[own.pair] + trust * weight[own.at]) / (before + trust)
        sums = [np.add.reduceat(x, own.firsts[:-1]) for x in ((uses > 0)[own.word].astype(np.int64), base, np.log10(weight))]
        return pa.table([texts["id"], texts["held_out"], pa.array(np.diff(own.firsts)), pa.array(sums[0]),
                         pa.array(np.full(len(texts), total)), pa.array(sums[1]), pa.array(sums[2])], names=schema.names)

    schema = with_columns(docs.select("id"), "held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                             "base_score double, score double")
    asked = "shard long, pairs boolean, range long, block binary"
    # Both uses of the texts by shard share one shuffle.
    answers = docs.groupBy("shard").applyInArrow(ask, asked).groupBy("pairs", "range").applyInArrow(answer, asked)
    found = docs.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(score, schema)
    return found.withColumnRenamed("id", id_col)
