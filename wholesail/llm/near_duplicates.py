"""Near-duplicate documents by min-max hashing.

Documents are sets of word shingles. Under each permutation both the smallest
and the largest hash of a set are kept, which halves the number of hashes for
a signature. Documents that agree in a band of their signature are candidates;
they are compared by their full sets, block by block, and linked documents form
groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.llm.arrow_text import slices, with_columns
from wholesail.llm.components import connected_components, local_groups
from wholesail.llm.shingles import mixed, shingle_sets, signature
from wholesail.session import new_output_dir
from wholesail.sources.sinks import write_and_reload

#: Documents and shingles that are compared at once, about.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 256, 500_000
#: Tasks that compare blocks, at least, and the shingles that each of them gets, about.
LEAST_TASKS, TASK_SHINGLES = 32, 1_000_000


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band: documents share it if they agree in all ``rows`` signature values of the band."""
    values = signature(shingles, -(-bands * rows // 2))[:bands * rows].reshape(bands, rows)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in values.T:
        keys = mixed(keys ^ column)
    return keys.view(np.int64)


def _describe(docs: DataFrame, id_col: str, text_col: str, words: int, bands: int, rows: int) -> DataFrame:
    """Per document the size and a digest of its shingle set, and its band keys."""
    schema = with_columns(docs.select(F.col(id_col).alias("id")), "n_shingles long, digest binary, bands array<long>")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, 2 << 20):
                sets = shingle_sets(part.column(1), words)
                keys = [band_keys(s, bands, rows) if len(s) else [] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array(keys, pa.list_(pa.int64()))], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(describe, schema)


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every pair of sets whether their intersection is at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owners, column = owners[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    width = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        here = slice(*np.searchsorted(column, [start, start + width]))
        holds = np.zeros((len(sets), width), dtype=np.float32)
        holds[owners[here], column[here] - start] = 1
        common += holds @ holds.T
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def _compare(cells: DataFrame, sets: DataFrame, percent: int, shingles: int) -> DataFrame:
    """Compares the documents of each cell (``cell``, ``id``); returns links that connect what is similar there."""
    tasks = max(LEAST_TASKS, -(-shingles // TASK_SHINGLES))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("id", "ascending")])
        cell, ids = table["cell"].to_numpy(), table["id"].to_numpy()
        held = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in table["shingles"]]
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        ones, others = [], []
        for start, end in zip(starts, [*starts[1:], len(cell)], strict=True):
            if end - start > 1:
                first = local_groups(similar(held[start:end], percent))
                ones.append(ids[start:end])
                others.append(ids[start:end][first])
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (ones, others))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    dealt = cells.join(sets, "id").withColumn("task", F.pmod(F.xxhash64("cell"), F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75,
                          words: int = 5, bands: int = 32, rows: int = 5) -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if their shingle sets overlap by at least ``percent``
    of their union. A component is named after the smallest id that links lead
    to, and only that document is kept. With the defaults, two documents at the
    limit of 75 percent become candidates with a probability of 0.9998.

    A null or empty text has no shingles and is linked with nothing; so is a
    row without an id, which is kept. Rows with the same id are one document.
    Ids are integers.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        return write_and_reload(spark, frame, new_output_dir(spark, name))

    described = stored(_describe(docs, id_col, text_col, words, bands, rows), "signatures")
    # Documents with equal sets are one class, which its smallest id stands for.
    classes = described.where("n_shingles > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    classes = stored(classes, "classes")
    banded = classes.select("id", "n_shingles", F.explode("bands").alias("key"))
    buckets = banded.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.min("id").alias("centre"),
        F.bit_xor(F.xxhash64("id")).alias("members")).where("n > 1")
    # Buckets of different bands often hold the same documents; one of them is enough.
    buckets = buckets.groupBy("n", "size", "centre", "members").agg(F.min("key").alias("key"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_DOCUMENTS), F.ceil(F.col("size") / BLOCK_SHINGLES))
    members = stored(banded.select("id", "key", "n_shingles").join(
        buckets.select("key", "centre", blocks.alias("blocks")), "key"), "candidates")
    shingles = members.agg(F.sum("n_shingles")).first()[0] or 0

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, 2 << 20):
                sets = [s.tobytes() for s in shingle_sets(part.column(1), words)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    wanted = members.select(F.col("id").alias(id_col)).distinct().hint("shuffle_hash")
    sets = stored(docs.select(id_col, text_col).join(wanted, id_col, "left_semi").mapInArrow(
        shingle, "id long, shingles binary"), "shingle_sets")

    # Every block of a bucket is compared within itself and with the bucket's smallest document.
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    places = F.when(F.col("id") == F.col("centre"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block))
    cells = members.select("id", "key", F.explode(places).alias("block")).select("id", F.xxhash64("key", "block").alias("cell"))
    links = stored(_compare(cells, sets, percent, shingles), "links")
    groups = connected_components(links)
    rest = _stragglers(members.where("blocks > 1"), groups)
    if not rest.isEmpty():
        links = links.union(stored(_compare(rest, sets, percent, shingles), "links"))
        groups = connected_components(links)

    named = classes.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return described.select("id", "n_shingles", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def _stragglers(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Cells that compare, in buckets of several blocks, all documents outside the largest group with every other one."""
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    counts = placed.groupBy("key", "component").count()
    largest = counts.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                                        (F.sum("count") - F.max("count")).alias("outside"))
    placed = placed.join(largest.where("outside > 0"), "key").withColumn(
        "parts", F.least("blocks", F.ceil(F.col("outside") / BLOCK_DOCUMENTS) + 1))
    every = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    outside = placed.where("component <> main").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts"))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = every.select("id", "key", "block", "part").union(outside.select("id", "key", "block", "part")).distinct()
    return cells.select("id", F.xxhash64("key", "block", "part").alias("cell"))
