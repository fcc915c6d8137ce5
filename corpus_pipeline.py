"""From raw documents to packed training sequences: a chain of stages, each stored before the next one reads it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.llm import jobs, language_id, near_duplicates, packing, secret_scan
from wholesail.llm.arrow_text import slices
from wholesail.llm.spans import blank_out
from wholesail.session import new_output_dir
from wholesail.sources.sinks import write_and_reload


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; texts that are null or have no letters go.

    Without any labelled text there are no languages to tell apart, and all texts with letters stay.
    """
    profiles = language_id.learn_profiles(docs.where(F.col("lang") != language_id.UNKNOWN))
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = language_id.Profiles(profiles)
        for batch in batches:
            texts = (text.as_py() for text in batch.column(at))
            told = [known.closest(text)[0] != language_id.UNKNOWN if known.langs else any(map(str.isalpha, text or ""))
                    for text in texts]
            yield batch.filter(pa.array(told, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; of rows with one id, one stays."""
    found = near_duplicates.group_near_duplicates(docs)
    kept = found.where("kept").select(F.col("doc_id").alias("kept_id")).distinct().hint("shuffle_hash")
    left = docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id), "left_semi")
    ids = docs.where("doc_id is not null").agg(F.count("*"), F.countDistinct("doc_id")).first()
    if ids[0] == ids[1]:
        return left
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).union(left.where("doc_id is null"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by its kind."""
    at = docs.columns.index("text")

    def blank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(map(slices, batches)):
            texts = [t if t is None else blank_out(t, secret_scan.secret_spans(t)[1]) for t in part.column(at).to_pylist()]
            yield part.set_column(at, "text", pa.array(texts, part.column(at).type))

    clean = docs.mapInArrow(blank, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packing.pack_pieces(packing.cut_into_pieces(docs, jobs.tokenizer_file("byte_bpe_50k.json").decode()))


STAGES = [
    ("known languages", keep_known_languages),
    ("one of each group", keep_one_of_each_group),
    ("secrets blanked out", blank_out_secrets),
    ("packed sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a data set."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = write_and_reload(spark, stage(spark, docs, folder), new_output_dir(spark, name.replace(" ", "_")))
    return STAGES[-1][1](spark, docs, folder)
