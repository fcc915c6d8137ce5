"""Connected components of a graph that is given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.session import new_output_dir
from wholesail.sources.sinks import write_and_reload


def local_groups(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links the first row that is reachable."""
    labels = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, labels, len(labels)).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that is reachable, from ``links`` (``a``, ``b``).

    Ids that are the smallest of their component, such as those without a link
    to another id, do not appear. In each round, every id
    hands its neighbours over to the smallest of them (first the larger ones,
    then the smaller ones), until each component is a star around its smallest
    id; the number of rounds grows with the logarithm of the longest chain.
    Each round is stored, so a lost executor costs no more than one of them.
    """
    spark = links.sparkSession

    def stored(frame: DataFrame) -> tuple[DataFrame, tuple]:
        frame = write_and_reload(spark, frame.distinct(), new_output_dir(spark, "components"))
        return frame, tuple(frame.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    edges, state = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")))
    while True:
        both = edges.union(edges.select("low", "high")).toDF("id", "other")
        smallest = both.groupBy("id").agg(F.min("other").alias("least")).withColumn("least", F.least("id", "least"))
        larger = both.where("other > id").join(smallest, "id").select(F.col("other").alias("id"), "least").distinct()
        smallest = larger.groupBy("id").agg(F.min("least").alias("low"))
        handed = larger.join(smallest, "id").where("least <> low").select(F.col("least").alias("high"), "low")
        edges, after = stored(handed.union(smallest))
        if after == state:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
        state = after
