"""Near-duplicate vectors by a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order.
An inverted list per pivot holds the vectors that it describes. Vectors that
share enough pivots are candidates, and their cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.llm.arrow_text import with_columns
from wholesail.llm.components import connected_components, local_groups
from wholesail.llm.vectors import is_finite, matrix
from wholesail.session import new_output_dir
from wholesail.sources.sinks import write_and_reload

#: Vectors of an inverted list that are compared at once, against as many others.
BLOCK = 512


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, width: int, count: int, per_pivot: int = 128, most: int = 2048,
                  apart: float = 0.7) -> np.ndarray:
    """Reference points from a sample of one vector in ``per_pivot``, but about ``most`` at the most.

    Vectors are chosen by a hash of their id. Of those with a cosine of
    ``apart`` or more, only the first stays: many pivots within one dense group
    would describe its members by chance.
    """
    share = min(1.0, max(64, min(most, count // per_pivot)) / max(1, count))
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * share).select("id", "vector")
    table = sample.toArrow().sort_by("id")
    if not table.num_rows:
        table = vectors.select("id", "vector").limit(1).toArrow()
    rows = _unit(matrix(table["vector"], width))
    chosen: list[int] = []
    for row in range(len(rows)):
        if not chosen or (rows[chosen] @ rows[row]).max() < apart:
            chosen.append(row)
    return rows[chosen]


def link_near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9,
                      nearest: int = 8, shared: int = 2) -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors are linked if they share ``shared`` of their ``nearest`` pivots
    and their cosine is at least ``cosine``. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest id that links lead to,
    and only the row with that id is kept.

    Vectors that are null, zero or empty, or hold null or non-finite components,
    are linked with nothing. A shorter vector counts as filled up with zeros.
    Ids are integers; rows without one are linked with nothing and kept.
    """
    spark = vectors.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        return write_and_reload(spark, frame, new_output_dir(spark, name))

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = F.col("id").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    # Equal vectors are one class, which its smallest id stands for.
    classes = stored(rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("rows")), "vectors")
    count, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    pivots = choose_pivots(classes, width, count)
    nearest, shared = min(nearest, len(pivots)), min(shared, len(pivots))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = np.argsort(-(_unit(matrix(batch.column("vector"), width)) @ pivots.T), axis=1, kind="stable")
                lists = pa.FixedSizeListArray.from_arrays(near[:, :nearest].astype(np.int32).ravel(), nearest)
                yield pa.RecordBatch.from_arrays([*batch.columns, lists.cast(pa.list_(pa.int32()))],
                                                 names=[*batch.schema.names, "pivots"])

    described = stored(classes.mapInArrow(describe, with_columns(classes, "pivots array<int>")), "pivot_lists")
    filed = described.withColumn("pivot", F.explode("pivots"))
    sizes = filed.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    # A long list is cut into blocks, and every block meets every other one (and itself) once.
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    cells = filed.join(F.broadcast(sizes), "pivot").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(table: pa.Table) -> pa.Table:
        pivot, ids = table["pivot"][0].as_py(), table["id"].to_numpy()
        described_by = np.zeros((len(ids), len(pivots)), dtype=np.float32)
        described_by[np.arange(len(ids))[:, None], matrix(table["pivots"], nearest).astype(np.int64)] = 1
        common = described_by @ described_by.T >= shared
        # A pair that shares several pivots is counted in the list of the first one only.
        common &= described_by[:, :pivot] @ described_by[:, :pivot].T == 0
        block = table["own"].to_numpy()
        unit = _unit(matrix(table["vector"], width))
        linked = common & (unit @ unit.T >= cosine)
        if table["low"][0].as_py() != table["high"][0].as_py():
            linked &= block[:, None] != block
        np.fill_diagonal(linked, False)
        found = np.flatnonzero(linked.any(axis=1))
        return pa.table({"id": ids[found], "links": (linked @ table["rows"].to_numpy())[found],
                         "other": ids[local_groups(linked)][found]})

    links = stored(cells.groupBy("pivot", "low", "high").applyInArrow(compare, "id long, links long, other long"), "links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    found = classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    kept_apart = rows.select("id", F.when(usable, F.col("vector")).alias("vector")).join(found, "vector", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return kept_apart.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                             component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
