"""Lines that many documents share (menus, licences, footers) are kept in one document only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wholesail.session import new_output_dir
from wholesail.sources.sinks import write_and_reload

BLANKS = " \t\n\x0b\f\r"
#: So many of the most frequent lines are joined by broadcast. Any other line has at most a thousandth of all rows.
FREQUENT = 1000

#: What ``drop_repeated_lines`` returns for a table ``documents``, with digests of the texts that remain (DuckDB).
REPEATED_LINES_SQL = r"""
WITH d AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
l AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS pos FROM d),
k AS (SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
r AS (SELECT key, min(doc_id) AS keeper FROM k WHERE length(key) >= 10
      GROUP BY key HAVING count(DISTINCT doc_id) >= 2),
m AS (SELECT k.*, r.keeper IS NOT NULL AND k.doc_id <> r.keeper AS dropped FROM k LEFT JOIN r USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM m GROUP BY doc_id
"""


def line_keys(text: Column) -> Column:
    """The lines of a text as they are compared: blanks at both ends stripped, A-Z lower-cased."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(lower, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 10,
                        max_docs: int = 1) -> DataFrame:
    """Drops lines found in more than ``max_docs`` documents from all documents but the first.

    Returns per row the id, ``text`` (the other lines, in order), ``n_lines``
    (before dropping) and ``n_dropped``. The first document is the one with the
    smallest id; it keeps all its copies of the line. Lines with fewer than
    ``min_length`` characters always stay, and so do empty ones.

    A null or empty text is one empty line. Rows with the same id are one
    document, and all are returned; rows without an id are one document that
    comes last. Other columns are not read.

    Lines are compared by 128-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("id", "text"))
    found = texts.select("id", "row", F.posexplode(line_keys(F.col("text"))).alias("pos", "key")).where(
        F.char_length("key") >= min_length)
    # The first value is the seed of what follows, so the two hashes are independent.
    found = found.select("id", "row", "pos", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))
    lines = write_and_reload(spark, found, new_output_dir(spark, "lines"))

    in_docs = F.count_distinct("id") + F.max(F.col("id").isNull().cast("int"))
    repeated = lines.groupBy("a", "b").agg(in_docs.alias("docs"), F.min("id").alias("first"))
    repeated = write_and_reload(spark, repeated.where(F.col("docs") > max_docs), new_output_dir(spark, "repeated_lines"))
    frequent = F.broadcast(repeated.orderBy(F.desc("docs"), "a", "b").limit(FREQUENT))
    others = lines.join(frequent, ["a", "b"], "left_anti").join(repeated, ["a", "b"])
    dropped = (lines.join(frequent, ["a", "b"]).unionByName(others).where(~F.col("id").eqNullSafe(F.col("first")))
               .groupBy("id", "row").agg(F.collect_set("pos").alias("dropped")))

    t, d = texts.alias("t"), dropped.alias("d")
    whole = t.join(d, (F.col("t.row") == F.col("d.row")) & F.col("t.id").eqNullSafe(F.col("d.id")), "left").select(
        "t.id", F.split("text", "\n").alias("lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return whole.select(F.col("id").alias(id_col),
                        F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n").alias("text"),
                        F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"))
