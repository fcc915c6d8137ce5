"""The operators applied to the tables of a data set, each a function of (spark, folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.llm import language_id as languages
from wholesail.llm import (language_model, near_duplicates, near_vectors, packing, personal_data, phrases,
                           piece_encoding, repeated_lines, secret_scan, text_search, top_k, url_rules)
from wholesail.llm.blocks import shards_of
from wholesail.llm.vectors import is_finite

#: Hosts (with their subdomains) and paths that are allowed or blocked whatever else is known of a URL.
SITE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
              ("block", "com/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A tokenizer file from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning, to measure accuracy."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = languages.learn_profiles(docs.where(~held_out))
    return languages.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), profiles)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return piece_encoding.round_trip_digests(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of at most 1024 ids."""
    pieces = packing.cut_into_pieces(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json").decode())
    return packing.pack_pieces(pieces)


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return near_vectors.link_near_vectors(_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product, in whole 64ths, for every twentieth embedding."""
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    rows = _table(spark, folder, "embeddings").where(is_finite(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), whole.alias("vector"))
    found = top_k.search_top_k(rows, rows.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return personal_data.find_personal_data(docs, personal_data.train_detector(docs))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of passwords, tokens and keys in every document."""
    return secret_scan.find_secrets(_table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; a seventh of them is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(docs, held_out, shards_of(docs, F.col("n_chars")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), SITE_RULES)


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document without the lines that an earlier document has."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of two to five words that stand together more often than chance has it, per language."""
    docs = _table(spark, folder, "documents")
    found = phrases.find_collocations(docs, shards_of(docs, F.col("n_chars")))
    return found.select("lang", "rank", "phrase", F.col("count").alias("a"), F.col("first_count").alias("l"),
                        F.col("rest_count").alias("r"), F.col("words").alias("n"), "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match the text of each benchmark item best."""
    docs = _table(spark, folder, "documents")
    found = text_search.search_texts(docs, _table(spark, folder, "benchmark"), shards_of(docs, F.col("n_chars")))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
