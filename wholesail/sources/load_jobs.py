"""Ingest: read every raw table with its declared schema, conform codes and
flags, drop exact repeats, and store conformed copies with row counts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.functions.codes import flag
from wholesail.session import new_output_dir, partitions_for
from wholesail.sources.schemas import CODE_COLUMNS, FLAG_COLUMNS, RAW_TABLES
from wholesail.sources.sinks import write_snapshot
from wholesail.sources.tables import read_table


def conform(name: str, raw: DataFrame) -> DataFrame:
    """Trimmed text codes and boolean flags; every other value kept as read."""
    cols = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        if f.name in FLAG_COLUMNS.get(name, ()):
            c = flag(c)
        elif f.name in CODE_COLUMNS and f.dataType.simpleString() == "string":
            c = F.trim(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def load_table(spark: SparkSession, location: str, name: str, target: str) -> tuple[int, int]:
    """Stores the conformed, de-duplicated copy of one table; returns (read, written)."""
    raw = read_table(spark, location, name)
    write_snapshot(conform(name, raw.distinct()), f"{target}/{name}.parquet")
    written = spark.read.parquet(f"{target}/{name}.parquet").count()
    return raw.count(), written


def load_tables(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Conformed copies of all raw tables in a folder ``conformed`` below ``target`` (a new work folder by
    default), which ``Tables`` can open, and one count row per table."""
    target = f"{target or new_output_dir(spark, 'load_tables')}/conformed"
    # Tables are independent: submit their jobs concurrently so small tables
    # do not wait behind large ones (the scheduler shares the executors).
    with partitions_for(read_table(spark, location, "invoice_lines")), ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(lambda n: load_table(spark, location, n, target), RAW_TABLES))
    counts = [(name, *res) for name, res in zip(RAW_TABLES, results)]
    return spark.createDataFrame(
        [(n, r, w, r - w) for n, r, w in counts],
        "table_name string, rows_read bigint, rows_written bigint, rows_repeated bigint")


# Reference SQL (DuckDB): the row counts the ingest reports.
LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM {name}) AS BIGINT) AS rows_read, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS rows_written, "
    f"CAST((SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) "
    f"AS rows_repeated"
    for name in RAW_TABLES)
