"""What the chat channel sends: message templates as documents, and answers to frequent questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.functions.codes import ucode
from wholesail.operators import templates as TP
from wholesail.sources.faq import split_faq
from wholesail.sources.tables import Tables


def nest_templates(spark: SparkSession, location: str) -> DataFrame:
    """One document per active template, with its components, buttons, media and examples in order.

    Components stored under another company than their template are left out.
    """
    t = Tables(spark, location)
    heads = t.templates.select("company", "template_id", "name", "language", F.col("content_type").alias("category"),
                               (F.col("active") == 1).alias("active"), (F.col("is_deleted") == 1).alias("deleted"))
    parts = t.template_components.join(heads.select("template_id", "company"), ["template_id", "company"], "left_semi").select(
        "template_id", "component_id", F.col("sort_order").alias("position"), ucode("component_type").alias("type"),
        F.col("component_format").alias("format"), F.col("text_content").alias("text"))

    def items(kind: str) -> DataFrame:
        return t.template_items.where(ucode("item_type") == kind)

    buttons = items("BUTTON").select("component_id", F.col("sort_order").alias("position"), F.col("button_type").alias("type"),
                                     F.col("button_text").alias("text"), F.col("button_url").alias("url"),
                                     F.col("button_phone").alias("phone"))
    media = items("MEDIA").select("component_id", F.col("media_identifier").alias("media_id"))
    examples = items("EXAMPLE").select("component_id", F.col("item_id").alias("position"), F.col("example_value").alias("example"))
    return TP.nest_templates(heads, parts, buttons, media, examples)


def flatten_templates(spark: SparkSession, location: str) -> DataFrame:
    """Header, body, footer, buttons and body variables of every active template, ready to send."""
    return TP.flatten_templates(nest_templates(spark, location))


def load_faq(spark: SparkSession, location: str) -> DataFrame:
    """Questions and answers of all files, split at the first comma of each line."""
    lines = Tables(spark, location).faq_lines.dropDuplicates(["file_id", "line_no"])
    return split_faq(lines, ["company", "file_id"])
