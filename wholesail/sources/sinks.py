"""Writing snapshots. A mutation never rewrites a table in place: each run
writes a new folder, so readers of the previous snapshot are never disturbed
and a retried task or job only ever replaces its own output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet and returns a DataFrame over the written files.

    Later steps then read the stored result instead of recomputing its whole
    lineage, and the plan of what follows stays short.
    """
    write_snapshot(df, path)
    return spark.read.schema(df.schema).parquet(path)
