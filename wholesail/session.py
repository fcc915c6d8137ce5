"""Session helpers: local sessions for tests and tools, and the shared work folder.

Jobs that must write tables (repriced carts, conformed copies, streaming sinks)
write below the folder named by ``spark.checkpoint.dir``. On a cluster that
setting points at shared storage; it is only filled in here when it is unset,
which is the case for local runs and tests.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

PARTITIONS = "spark.sql.shuffle.partitions"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the production one (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("wholesail")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). When neither is set and the session runs in local mode, a fresh
    folder is created and registered so later calls and
    ``DataFrame.checkpoint()`` use the same place; on a cluster a missing
    setting is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="wholesail-work-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A new, never reused folder for one run of ``job`` below the work folder."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


@contextmanager
def partitions_for(table: DataFrame, rows_each: int = 500_000) -> Iterator[int]:
    """Shuffles that run inside have a partition for every ``rows_each`` rows of ``table``, or more if the session has more.

    A task then needs no more memory when the table grows. Only jobs that run
    inside the block are concerned, so results must be written there. Gives
    the number of partitions.
    """
    spark = table.sparkSession
    usual = spark.conf.get(PARTITIONS)
    number = max(int(usual), table.count() // rows_each)
    spark.conf.set(PARTITIONS, number)
    try:
        yield number
    finally:
        spark.conf.set(PARTITIONS, usual)
