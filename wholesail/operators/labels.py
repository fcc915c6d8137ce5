"""Promotion label text shown next to products in search and promotion listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wholesail.functions.codes import code
from wholesail.functions.text import plain_number, whole_number
from wholesail.operators.promotions import FREE_GOODS, PERCENT_DISCOUNT, promo_benefits, promo_skus, promo_tiers


def _promo_facts(promotions: DataFrame, products: DataFrame) -> DataFrame:
    """Per promotion: quantity range (A, B) over non-monetary tiers and the
    per-each of its lowest tier that gives free goods."""
    tiers = promo_tiers(promotions)
    rng = (tiers.where(~F.col("is_monetary"))
           .groupBy("promo_id")
           .agg(F.min("min_value").alias("range_a"),
                F.max(F.coalesce("max_value", F.lit(0))).alias("range_b")))
    w = Window.partitionBy("promo_id").orderBy(F.col("min_value").asc_nulls_last(), F.col("tier_id"))
    each = (tiers.where(F.col("per_each") > 0).withColumn("rn", F.row_number().over(w))
            .where("rn = 1").select("promo_id", F.col("per_each").alias("bonus_each")))
    return promotions.select("promo_id", "company").join(rng, "promo_id", "left").join(each, "promo_id", "left")


def _benefit_rows(promotions: DataFrame, products: DataFrame) -> DataFrame:
    names = (products.select("company", code("sku").alias("bonus_key"), F.trim("name").alias("bonus_name"))
             .dropDuplicates(["company", "bonus_key"]))
    return (promo_benefits(promotions).join(_promo_facts(promotions, products), "promo_id")
            .withColumn("bonus_key", code("bonus_sku"))
            .join(names, ["company", "bonus_key"], "left"))


def promotion_labels(displayable: DataFrame, promotions: DataFrame, products: DataFrame,
                     only: DataFrame | None = None) -> DataFrame:
    """Multi-line label per (company, customer_id, sku).

    'Descuentos:' then one line per distinct discount ('12.5% (1-10 u)'), by
    percent descending; 'Bonus:' then one line per distinct free-goods offer
    ('por cada 3 lleva 1 gratis de NAME (1-99 u)'), by text. A range whose
    upper bound is all nines from 99999 up prints '(A o mas u)'. Discounts of
    promotions without quantity tiers are left out.
    """
    b = _benefit_rows(promotions, products)
    a_txt, b_txt = whole_number(F.col("range_a")), whole_number(F.col("range_b"))
    open_ended = F.col("range_b").cast("string").rlike("^9{5,}(\\.0*)?$")
    rng = F.when(F.col("range_a").isNotNull(),
                 F.concat(F.lit(" ("), a_txt,
                          F.when(open_ended, F.lit(" o mas")).otherwise(F.concat(F.lit("-"), b_txt)),
                          F.lit(" u)")))
    disc = (b.where((F.col("benefit_type") == PERCENT_DISCOUNT) & (F.col("pct") > 0) & F.col("range_a").isNotNull())
            .select("promo_id", F.lit("d").alias("kind"), F.col("pct"),
                    F.concat(plain_number(F.col("pct")), F.lit("%"), rng).alias("text")))
    bonus = (b.where((F.col("benefit_type") == FREE_GOODS) & (F.col("free_qty") > 0) & (F.col("bonus_each") > 0))
             .select("promo_id", F.lit("b").alias("kind"), F.lit(None).cast("decimal(9,4)").alias("pct"),
                     F.concat(F.lit("por cada "), whole_number(F.col("bonus_each")), F.lit(" lleva "),
                              F.col("free_qty").cast("string"), F.lit(" gratis"),
                              F.coalesce(F.concat(F.lit(" de "), F.col("bonus_name")), F.lit("")),
                              F.coalesce(rng, F.lit(""))).alias("text")))
    return _assemble(displayable, promotions, disc.unionByName(bonus), compact=False, only=only)


def promotion_labels_compact(displayable: DataFrame, promotions: DataFrame, products: DataFrame,
                             only: DataFrame | None = None) -> DataFrame:
    """One line per kind: 'Descuentos: 13% (1-99999 u), 5%' and 'Bonus: por cada 3 lleva 1 gratis de NAME'."""
    b = _benefit_rows(promotions, products)
    rng = F.when(F.col("range_a").isNotNull(),
                 F.concat(F.lit(" ("), whole_number(F.col("range_a")), F.lit("-"),
                          whole_number(F.col("range_b")), F.lit(" u)")))
    disc = (b.where((F.col("benefit_type") == PERCENT_DISCOUNT) & (F.col("pct") > 0))
            .select("promo_id", F.lit("d").alias("kind"), F.col("pct"),
                    F.concat(whole_number(F.col("pct")), F.lit("%"), F.coalesce(rng, F.lit(""))).alias("text")))
    bonus = (b.where((F.col("benefit_type") == FREE_GOODS) & (F.col("free_qty") > 0) & (F.col("bonus_each") > 0))
             .select("promo_id", F.lit("b").alias("kind"), F.lit(None).cast("decimal(9,4)").alias("pct"),
                     F.concat(F.lit("por cada "), whole_number(F.col("bonus_each")), F.lit(" lleva "),
                              F.col("free_qty").cast("string"), F.lit(" gratis"),
                              F.coalesce(F.concat(F.lit(" de "), F.col("bonus_name")), F.lit(""))).alias("text")))
    return _assemble(displayable, promotions, disc.unionByName(bonus), compact=True, only=only)


def _assemble(displayable: DataFrame, promotions: DataFrame, items: DataFrame, compact: bool,
              only: DataFrame | None = None) -> DataFrame:
    """Label text per (company, customer_id, sku); ``only`` restricts the pairs
    built (for example to the products shown on result pages).

    Customers are dealt out while they still have one row per promotion. SKUs
    and texts, of which there are far more, come from one broadcast row per
    promotion, so they are put together without being shuffled.
    """
    skus = promo_skus(promotions).groupBy("promo_id").agg(F.collect_list(F.struct("sku")).alias("skus"))
    texts = items.groupBy("promo_id").agg(F.collect_list(F.struct("kind", "pct", "text")).alias("items"))
    rows = (displayable.select("company", "customer_id", "promo_id").repartition("company", "customer_id")
            .join(F.broadcast(skus.join(texts, "promo_id")), "promo_id")
            .select("company", "customer_id", "items", F.inline("skus")))
    if only is not None:
        rows = rows.join(only.select("company", "customer_id", "sku").distinct(),
                         ["company", "customer_id", "sku"], "left_semi")
    rows = rows.select("company", "customer_id", "sku", F.inline("items"))
    per = (rows.groupBy("company", "customer_id", "sku")
           .agg(F.array_sort(F.collect_set(F.when(F.col("kind") == "d", F.struct(
                    (-F.col("pct")).alias("neg_pct"), F.col("text").alias("text"))))).alias("d"),
                F.array_sort(F.collect_set(F.when(F.col("kind") == "b", F.col("text")))).alias("b")))
    d_texts = F.transform("d", lambda x: x["text"])
    if compact:
        d_part = F.when(F.size("d") > 0, F.concat(F.lit("Descuentos: "), F.array_join(d_texts, ", ")))
        b_part = F.when(F.size("b") > 0, F.concat(F.lit("Bonus: "), F.array_join("b", ", ")))
    else:
        d_part = F.when(F.size("d") > 0, F.concat(F.lit("Descuentos:\n"), F.array_join(d_texts, "\n")))
        b_part = F.when(F.size("b") > 0, F.concat(F.lit("Bonus:\n"), F.array_join("b", "\n")))
    label = F.concat_ws("\n", d_part, b_part)
    return (per.select("company", "customer_id", "sku", label.alias("label"))
            .where(F.length("label") > 0))
