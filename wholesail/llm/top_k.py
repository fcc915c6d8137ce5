"""Exact top-k search by inner product, block by block.

Candidates are kept in blocks with a forward index (their rows) and the largest
and smallest value of every component. For a query, the sum over its components
of the most that each can contribute bounds every score in a block. Blocks are
scored in falling order of their bounds until these are below the k-th best
score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wholesail.llm.vectors import matrix

#: Candidates of a block, and queries whose bounds are worked out at once.
BLOCK, SLICE = 32, 1024
#: Vector components of the candidates, and of the queries, that meet in one task (8 MB each).
SHARD = 1 << 20


class Blocks:
    """Candidates in blocks of neighbours: ordered by their largest component, then by id."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.lexsort([ids, np.abs(rows).argmax(axis=1) * 2 + (rows.max(axis=1) > -rows.min(axis=1))])
        spare = -len(ids) % BLOCK
        order = np.concatenate([order, np.repeat(order[-1:], spare)])
        self.ids, self.rows = ids[order].reshape(-1, BLOCK), rows[order].reshape(-1, BLOCK, rows.shape[1])
        self.real = (np.arange(len(order)) < len(ids)).reshape(-1, BLOCK)
        self.high, self.low = self.rows.max(axis=1), self.rows.min(axis=1)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For every query and block the most that a candidate in the block can score."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def best(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates other than the query; ties go to the smaller id."""
        order = np.argsort(-bounds)
        ids, scores, least = np.zeros(0, self.ids.dtype), np.zeros(0), -np.inf
        at, step = 0, 1 + k // BLOCK
        while at < len(order) and bounds[order[at]] >= least:
            blocks = order[at:at + step]
            fits = self.real[blocks] & (self.ids[blocks] != query_id)
            ids = np.concatenate([ids, self.ids[blocks][fits]])
            scores = np.concatenate([scores, (self.rows[blocks] @ query)[fits]])
            if len(scores) > k:
                least = np.partition(scores, -k)[-k]
                ids, scores = ids[scores >= least], scores[scores >= least]
            at, step = at + step, 2 * step
        order = np.lexsort([ids, -scores])[:k]
        return ids[order], scores[order]


def search_top_k(candidates: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query.

    Both tables have ``id`` (integers) and ``vector``, whole numbers whose
    scores stay below 2^53. A candidate with the id of the query takes no part.
    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; a query with
    fewer candidates has fewer rows. Rows without an id or vector take no part.

    Candidates and queries are cut into shards that meet pairwise, so no task
    holds more than one shard of each. Every row is copied once per shard of the
    other table; wide vectors have fewer rows in a shard.
    """
    width, count = candidates.agg(F.max(F.size("vector")), F.count("*")).first()
    asked = queries.count()
    shards, parts = (max(1, -(-n * (width or 1) // SHARD)) for n in (count, asked))
    own = F.pmod(F.xxhash64("id"), F.lit(shards))
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    right = candidates.where("id is not null and vector is not null").select(
        "id", "vector", own.cast("int").alias("shard"), every.alias("part"))
    left = queries.where("id is not null and vector is not null").select(
        "id", "vector", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asking.num_rows and held.num_rows:
            blocks = Blocks(held["id"].to_numpy(), matrix(held["vector"], width))
            rows = matrix(asking["vector"], width)
            query_ids = asking["id"].to_numpy()
            for start in range(0, len(rows), SLICE):
                some = slice(start, start + SLICE)
                for query_id, query, bounds in zip(query_ids[some], rows[some], blocks.bounds(rows[some]), strict=True):
                    ids, scores = blocks.best(query_id, query, bounds, k)
                    found.append((np.full(len(ids), query_id), ids, scores.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))

    partial = left.groupBy("shard", "part").cogroup(right.groupBy("shard", "part")).applyInArrow(
        search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
