"""Ranked search of texts: the best documents for every query, without scoring all of them.

Each shard of documents has a list per term with what the term adds to a
document's score (its impact). Terms of a query are taken in pairs, and a list
of the documents that hold both terms gives the most that the pair can add to
any document. That is less than the sum of both terms' maxima when they seldom
meet, so the search stops adding documents sooner, and scores to the end only
those that can still be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wholesail.llm.arrow_text import runs, slices
from wholesail.session import new_output_dir
from wholesail.sources.sinks import write_and_reload

#: Queries that one task runs on its shard.
QUERIES_TOGETHER = 1000

#: ASCII letters and digits, and all other characters.
IN_TERM = np.ones(256, dtype=bool)
IN_TERM[:128] = [chr(c).isalnum() for c in range(128)]


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, term) of texts with an id."""
    for batch in batches:
        for part in slices(batch):
            _, codes, terms, owner = runs(part.column("text"), IN_TERM)
            yield pa.RecordBatch.from_arrays([part.column("query_id").take(pa.array(owner)), terms.take(pa.array(codes)).cast(pa.string())],
                                             names=["query_id", "term"])


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per term with the documents that hold it, and one without a term with all documents' sizes."""
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            for part in slices(batch.slice(start, end - start)):
                firsts, codes, terms, owner = runs(part.column("text"), IN_TERM)
                sizes = np.diff(firsts)
                held, uses = np.unique(codes * part.num_rows + owner, return_counts=True)
                term, at = np.divmod(held, max(1, part.num_rows))
                at = np.concatenate([at, np.flatnonzero(sizes)])
                uses = np.concatenate([uses, sizes[sizes > 0]])
                bounds = pa.array(np.append(np.searchsorted(term, np.arange(len(terms) + 1)), len(at)), pa.int32())
                columns = [part.column("row").take(pa.array(at)), part.column("id").take(pa.array(at)),
                           pa.array(uses, pa.int64()), pa.array(sizes[at], pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(terms) + 1, shards[start])), pa.concat_arrays([terms.cast(pa.string()), pa.nulls(1, pa.string())]),
                     *(pa.ListArray.from_arrays(bounds, c) for c in columns)], names=["shard", "term", "rows", "ids", "uses", "sizes"])


class PairBounds:
    """The most that two terms add to one document, from the list of documents that hold both."""

    def __init__(self, lists: list[tuple[np.ndarray, np.ndarray]]):
        self.lists = lists
        self.most = [int(impacts.max()) for _, impacts in lists]
        self.known: dict[tuple[int, int], int] = {}

    def of(self, a: int, b: int) -> int:
        if (a, b) not in self.known:
            (docs, impacts), (others, more) = self.lists[a], self.lists[b]
            _, here, there = np.intersect1d(docs, others, assume_unique=True, return_indices=True)
            both = int((impacts[here] + more[there]).max()) if len(here) else 0
            self.known[a, b] = max(both, self.most[a], self.most[b])
        return self.known[a, b]


def best_documents(terms: list[int], bounds: PairBounds, documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents of a shard with their scores; of equal ones, those with the smallest numbers."""
    terms = sorted(terms, key=lambda t: (-bounds.most[t], t))
    pairs = [terms[i:i + 2] for i in range(0, len(terms), 2)]
    most = [bounds.of(*pair) if len(pair) == 2 else bounds.most[pair[0]] for pair in pairs]
    left = np.append(np.cumsum(most[::-1])[::-1], 0)  # what this pair and all after it can add
    scores = np.zeros(documents, dtype=np.int64)
    enough = 0

    def kth(values: np.ndarray) -> int:
        return int(np.partition(values, len(values) - k)[len(values) - k]) if len(values) >= k else 0

    for place, pair in enumerate(pairs):
        enough = kth(scores)
        if left[place] < enough:  # a document without any term so far can't get there
            break
        for term in pair:
            docs, impacts = bounds.lists[term]
            scores[docs] += impacts
    else:
        place = len(pairs)
    found = np.flatnonzero(scores)
    for at in range(place, len(pairs)):
        found = found[scores[found] + left[at] >= enough]
        for term in pairs[at]:
            docs, impacts = bounds.lists[term]
            where = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores[found] += np.where(docs[where] == found, impacts[where], 0)
        enough = max(enough, kth(scores[found]))
    found = found[np.lexsort((found, -scores[found]))[:k]]
    return found, scores[found]


def search_texts(docs: DataFrame, queries: DataFrame, shard: Column, k: int = 50, id_col: str = "doc_id",
                 text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each query best: ``query_id``, ``rank``, ``id`` and ``score``.

    A term is a run of letters and digits, where all characters beyond ASCII
    count as letters and only A-Z are lower-cased. Scores are whole numbers.
    They grow with how rare a term is (its weight, by the number of documents
    that hold it) and how often the document has it, and count each term of
    the query once. Longer documents need more occurrences for the same score.

    Documents without any term of a query are not returned, so a query may have
    fewer than ``k``, or none if its text is null. Equal scores are ranked by
    id. Repeated rows of ``docs`` are documents of their own; rows of
    ``queries`` with the same id are one query. Other columns are not read.

    ``shard`` divides the documents into parts that fit a task; any division gives the same result.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("text"))
    id_type, query_type = docs.schema[id_col].dataType.simpleString(), queries.schema[query_id_col].dataType
    asked = asked.mapInArrow(_terms, StructType([StructField("query_id", query_type)]).add("term", "string")).distinct()
    asked = write_and_reload(spark, asked, new_output_dir(spark, "query_terms"))

    texts = docs.select(shard.alias("shard"), F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.col(text_col).alias("text"))
    lists = texts.mapInArrow(_lists, f"shard long, term string, rows array<long>, ids array<{id_type}>, uses array<long>, sizes array<long>")
    # Of the terms, only those that a query has; and the rows that list all documents.
    wanted = asked.select("term", F.lit(True).alias("wanted")).distinct()
    lists = lists.join(wanted, "term", "left").where("wanted or term is null").drop("wanted")
    lists = write_and_reload(spark, lists, new_output_dir(spark, "term_lists"))
    documents, words = (x or 0 for x in lists.where("term is null").agg(
        F.sum(F.size("uses")), F.sum(F.aggregate("uses", F.lit(0).cast("long"), lambda total, n: total + n))).first())

    holders = lists.where("term is not null").groupBy("term").agg(F.sum(F.size("rows")).alias("holders"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("holders") + 1)))
    blocks = F.pmod(F.xxhash64("query_id"), F.lit(-(-asked.select("query_id").distinct().count() // QUERIES_TOGETHER) or 1))
    users = asked.groupBy("term", blocks.alias("block")).agg(F.collect_list("query_id").alias("queries"))
    lists = lists.join(users.join(holders.select("term", weight.alias("weight")), "term"), "term")

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lengths = table["rows"].combine_chunks().value_lengths().to_numpy()
        rows, ids, uses, sizes = (table[c].combine_chunks().flatten() for c in ("rows", "ids", "uses", "sizes"))
        terms = table["term"].combine_chunks().dictionary_encode()
        term = np.repeat(terms.indices.to_numpy(), lengths)
        held, first, doc = np.unique(rows.to_numpy(), return_index=True, return_inverse=True)
        # Documents are numbered in the order of their ids, which decides between equal scores.
        by_id = pc.sort_indices(ids.take(pa.array(first)), null_placement="at_start").to_numpy()
        number = np.empty(len(held), dtype=np.int64)
        number[by_id] = np.arange(len(held))
        first, doc = first[by_id], number[doc]
        uses, sizes = uses.to_numpy(), sizes.to_numpy()
        length = 50 + 50 * sizes * documents // words
        impacts = np.repeat(table["weight"].to_numpy(), lengths) * (1_000_000_000 * uses // (1000 * uses + 20 * length))
        order = np.lexsort((doc, term))
        edges = np.searchsorted(term[order], np.arange(len(terms.dictionary) + 1))
        bounds = PairBounds([(doc[order[a:b]], impacts[order[a:b]]) for a, b in zip(edges[:-1], edges[1:], strict=True)])
        queries: dict = {}
        _, seen = np.unique(terms.indices.to_numpy(), return_index=True)
        for place, users in enumerate(table["queries"].take(pa.array(seen)).to_pylist()):
            for query in users:
                queries.setdefault(query, []).append(place)
        found = [(query, *best_documents(own, bounds, len(held), k)) for query, own in queries.items()]
        at = np.concatenate([f[1] for f in found])
        return pa.table([pa.array([f[0] for f in found], table["queries"].type.value_type).take(
            pa.array(np.repeat(np.arange(len(found)), [len(f[1]) for f in found]))),
            ids.take(pa.array(first[at])), pa.array(np.concatenate([f[2] for f in found]))], names=["query_id", "id", "score"])

    schema = StructType([StructField("query_id", query_type), StructField("id", docs.schema[id_col].dataType)]).add("score", "long")
    best = lists.groupBy("shard", "block").applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
