"""Versions of a data set. A job stores only the rows that it changed, on top of the folder that it read.

A version is a folder named ``version``. For every changed table it holds the
new rows (``<table>.parquet``) and, unless rows were only added, the keys whose
earlier rows they replace (``<table>.replaced.parquet``). ``Tables`` opens it
like any other data set and sees the complete current tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wholesail.session import new_output_dir
from wholesail.sources.sinks import write_and_reload, write_snapshot
from wholesail.sources.tables import Tables

ADDED, REPLACED, WHOLE = "added", "replaced", "whole"
#: So many versions are read on top of each other; then they are merged before the next one is stored.
LONGEST_CHAIN = 8


def store_version(t: Tables, job: str, added: dict[str, DataFrame] | None = None,
                  replaced: dict[str, tuple[DataFrame, DataFrame]] | None = None,
                  whole: dict[str, DataFrame] | None = None) -> Tables:
    """Stores changes to the tables of ``t`` and returns the next version.

    ``added`` has new rows per table. ``replaced`` has a pair per table: the
    keys (one or more key columns) whose rows are all replaced, and the rows
    that take their place. ``whole`` has complete tables. A long chain of
    versions is merged first, so that reads stay short.
    """
    t = merge_versions(t) if t.length() >= LONGEST_CHAIN else t
    folder = f"{new_output_dir(t.spark, job)}/version"
    kinds = {}
    for name, rows in (added or {}).items():
        kinds[name] = ADDED
        write_snapshot(rows.select(*t.table(name).columns), f"{folder}/{name}.parquet")
    for name, (keys, rows) in (replaced or {}).items():
        kinds[name] = REPLACED
        write_snapshot(keys.distinct(), f"{folder}/{name}.replaced.parquet")
        write_snapshot(rows.select(*t.table(name).columns), f"{folder}/{name}.parquet")
    for name, rows in (whole or {}).items():
        kinds[name] = WHOLE
        write_snapshot(rows.select(*t.table(name).columns), f"{folder}/{name}.parquet")
    write_and_reload(t.spark, t.spark.createDataFrame([(t.location, kinds)], "location string, kinds map<string,string>"),
                     f"{folder}/previous.parquet")
    return Tables(t.spark, folder)


def merge_versions(t: Tables, job: str = "merged_versions") -> Tables:
    """One version with complete copies of all tables that a chain of versions changed, so that reads stay short."""
    return store_version(t.first(), job, whole={name: t.table(name) for name in t.changed()})
