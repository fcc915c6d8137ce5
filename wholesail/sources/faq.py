"""Question and answer files where answers may hold unquoted commas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def split_faq(lines: DataFrame, file_cols: list[str], header: bool = True) -> DataFrame:
    """``question`` and ``answer`` of each line (``line_no``, ``text``), split at its first comma.

    A field wrapped in double quotes loses them and doubled quotes inside become
    one. A line without a comma is a question without an answer. Blank lines
    and, with ``header``, each file's first line are skipped.
    """
    if header:
        first = lines.groupBy(*file_cols).agg(F.min("line_no").alias("first"))
        lines = lines.join(first, file_cols).where("line_no > first")
    parts = F.split(F.regexp_replace("text", "\r$", ""), ",", 2)

    def unquote(c: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(c, '^\\s*"(.*)"\\s*$', 1), '""', '"')
        return F.when(F.trim(c).rlike('^".*"$'), inner).otherwise(F.trim(c))

    return lines.where(F.trim("text") != "").select(
        *file_cols, "line_no", unquote(F.get(parts, 0)).alias("question"), unquote(F.get(parts, 1)).alias("answer"))


def load_faq(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Questions and answers of text files; the stock CSV reader would cut an answer at its first comma."""
    lines = spark.read.text(path).select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("line_no"),
                                         F.col("value").alias("text"))
    return split_faq(lines, ["file"], header).select("question", "answer")
