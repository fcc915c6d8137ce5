"""Message templates as nested documents, and their flat sending form.

Templates, components, buttons, media and examples are separate tables; the
document is assembled bottom-up with sorted ``collect_list`` of structs, one
grouping per level, so each template's parts are gathered by key in one
shuffle per level rather than by a per-template query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEMPLATE_COLUMNS = "company string, template_id bigint, name string, language string, category string, " \
                   "active boolean, deleted boolean"
COMPONENT_COLUMNS = "template_id bigint, component_id bigint, position int, type string, format string, text string"
BUTTON_COLUMNS = "component_id bigint, position int, type string, text string, url string, phone string"
MEDIA_COLUMNS = "component_id bigint, media_id string"
EXAMPLE_COLUMNS = "component_id bigint, position bigint, example string"


def nest_templates(templates: DataFrame, components: DataFrame, buttons: DataFrame, media: DataFrame,
                   examples: DataFrame, company: str | None = None, name_part: str | None = None) -> DataFrame:
    """One document per active, undeleted template (optionally of one company and
    whose name contains ``name_part``): components in position order, each with
    its buttons in order, one media id (the smallest) and its examples in order."""
    t = templates.where(F.coalesce("active", F.lit(False)) & ~F.coalesce("deleted", F.lit(False)))
    if company is not None:
        t = t.where(F.col("company") == company)
    if name_part:
        t = t.where(F.col("name").contains(name_part))
    btn = (buttons.groupBy("component_id")
           .agg(F.array_sort(F.collect_list(F.struct("position", "type", "text", "url", "phone"))).alias("buttons")))
    med = media.groupBy("component_id").agg(F.min("media_id").alias("media_id"))
    ex = examples.groupBy("component_id").agg(F.transform(F.array_sort(F.collect_list(
        F.struct("position", "example"))), lambda x: x["example"]).alias("examples"))
    comp = (components.join(t.select("template_id"), "template_id", "left_semi")
            .join(btn, "component_id", "left").join(med, "component_id", "left").join(ex, "component_id", "left")
            .select("template_id", F.struct(
                "position", "type", "format", "text",
                F.coalesce("buttons", F.array().cast(
                    "array<struct<position:int,type:string,text:string,url:string,phone:string>>")).alias("buttons"),
                "media_id",
                F.coalesce("examples", F.array().cast("array<string>")).alias("examples")).alias("c")))
    docs = comp.groupBy("template_id").agg(F.array_sort(F.collect_list("c")).alias("components"))
    out = (t.join(docs, "template_id", "left")
           .withColumn("components", F.coalesce("components", F.array().cast(docs.schema["components"].dataType))))
    return out.select("company", "template_id", "name", "language", "category", "components",
                      F.to_json(F.struct("name", "language", "category", "components")).alias("document"))


def flatten_templates(nested: DataFrame) -> DataFrame:
    """Header, body, footer and buttons of each document (the first component of
    each type) and the body's examples as its variables; missing lists are empty."""
    def first(kind: str):
        return F.get(F.filter("components", lambda c: F.upper(c["type"]) == kind), 0)

    body = first("BODY")
    return nested.select(
        "company", "template_id", "name", "language",
        first("HEADER")["text"].alias("header"), first("HEADER")["media_id"].alias("header_media"),
        body["text"].alias("body"), first("FOOTER")["text"].alias("footer"),
        F.coalesce(first("BUTTONS")["buttons"], F.array().cast(
            "array<struct<position:int,type:string,text:string,url:string,phone:string>>")).alias("buttons"),
        F.coalesce(body["examples"], F.array().cast("array<string>")).alias("variables"))
