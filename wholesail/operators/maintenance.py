"""Data repair and master-data upkeep as idempotent bulk jobs.

Each job takes its keys as data (a DataFrame or parameters), returns what it
changed, and produces the next snapshot of the table it maintains; running it
again on that snapshot changes nothing.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wholesail.functions.codes import code, is_yes, status_in, ucode
from wholesail.functions.joins import join_null_safe
from wholesail.functions.money import MONEY, SUM
from wholesail.operators.catalog import list_prices


def find_orphan_lines(carts: DataFrame, cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of ACTIVE carts whose SKU is unknown or not active in the cart's company."""
    active = carts.where(status_in("status", "ACTIVE")).select("cart_id", "company")
    prod = (products.groupBy("company", ucode("sku").alias("sku_key"))
            .agg(F.max(is_yes("active").cast("int")).alias("any_active")))
    rows = (cart_lines.select("cart_id", "line_id", "sku", ucode("sku").alias("sku_key"))
            .join(active, "cart_id")
            .join(prod, ["company", "sku_key"], "left"))
    return (rows.where(F.coalesce(F.col("any_active"), F.lit(0)) == 0)
            .select("cart_id", "line_id", "sku", F.col("any_active").isNull().alias("missing")))


def repair_orphan_lines(carts: DataFrame, cart_lines: DataFrame, products: DataFrame,
                        ledger: DataFrame | None = None) -> dict[str, DataFrame]:
    """Removes orphan lines (no repricing) with their ledger rows and recomputes the affected headers.

    Returns ``report`` (one row per cart that lost lines), ``lines`` (the next
    cart_lines), ``orphans``, and with a ``ledger`` what remains of it.
    """
    orphans = find_orphan_lines(carts, cart_lines, products)
    keys = orphans.select("cart_id", "line_id")
    remaining = cart_lines.join(keys, ["cart_id", "line_id"], "left_anti")
    removed = orphans.groupBy("cart_id").agg(F.count(F.lit(1)).alias("removed_lines"))
    sums = (remaining.join(removed.select("cart_id"), "cart_id", "left_semi")
            .groupBy("cart_id")
            .agg(F.sum("line_subtotal").alias("s"), F.sum("line_discounts").alias("d"), F.sum("line_total").alias("t")))
    zero = F.lit(0).cast(SUM)
    report = (removed.join(sums, "cart_id", "left")
              .select("cart_id", "removed_lines",
                      F.coalesce(F.col("s").cast(SUM), zero).alias("subtotal"),
                      F.coalesce(F.col("d").cast(SUM), zero).alias("discounts_total"),
                      F.coalesce(F.col("t").cast(SUM), zero).alias("total")))
    result = {"report": report, "lines": remaining, "orphans": orphans}
    return result if ledger is None else result | {"ledger": ledger.join(keys, ["cart_id", "line_id"], "left_anti")}


def extend_promotions(promotions: DataFrame, keys: DataFrame, new_end: dt.date) -> dict[str, DataFrame]:
    """Moves the end date of listed promotions forward to ``new_end`` when it ends earlier.

    NULL end dates are left alone. Returns ``report`` and the next ``promotions``.
    """
    k = keys.select("promo_id").distinct().withColumn("listed", F.lit(True))
    end = F.lit(new_end)
    moves = F.coalesce(F.col("listed"), F.lit(False)) & F.coalesce(F.col("end_date") < end, F.lit(False))
    marked = promotions.join(k, "promo_id", "left").withColumn("moves", moves)
    nxt = marked.withColumn("end_date", F.when(F.col("moves"), end).otherwise(F.col("end_date"))) \
        .drop("listed", "moves")
    report = (marked.where(F.col("listed"))
              .select("promo_id", F.col("end_date").alias("old_end"),
                      F.when(F.col("moves"), end).otherwise(F.col("end_date")).alias("new_end_date"),
                      F.col("moves").alias("changed")))
    return {"report": report, "promotions": nxt.select(*promotions.columns)}


def backfill_portfolio_prices(products: DataFrame, prices: DataFrame, company: str, portfolio_id: int,
                              source_list: str, target_list: str) -> DataFrame:
    """New target-list rows for portfolio SKUs without any target price, copied
    from the source list price at the product's base unit with factor 1."""
    members = (products.where((F.col("company") == company)
                              & F.coalesce(F.array_contains("portfolio_ids", F.lit(portfolio_id)), F.lit(False)))
               .dropDuplicates(["company", "sku"])
               .select("company", "sku", code("sku").alias("sku_key"), "unit_id"))
    priced = (prices.where((F.col("company") == company) & (ucode("price_list") == target_list.upper()))
              .select("company", code("sku").alias("sku_key")).distinct())
    src = (list_prices(prices.where((F.col("company") == company)
                                    & (ucode("price_list") == source_list.upper())))
           .select("company", code("sku").alias("sku_key"), "price"))
    return (members.join(priced, ["company", "sku_key"], "left_anti")
            .join(src, ["company", "sku_key"])
            .select("company", F.lit(target_list).alias("price_list"), "sku", "unit_id",
                    F.col("price").cast(MONEY).alias("price"),
                    F.lit(Decimal("1")).cast(MONEY).alias("conversion_factor")))


def clone_prices(prices: DataFrame, skus: DataFrame, company: str, source_list: str, target_list: str) -> DataFrame:
    """Positive source-list rows of the given SKUs copied unit by unit to the
    target list, unless the target already has that SKU and unit."""
    wanted = skus.select(code("sku").alias("sku_key")).distinct()
    src = (prices.where((F.col("company") == company) & (ucode("price_list") == source_list.upper())
                        & (F.col("price") > 0))
           .withColumn("sku_key", code("sku"))
           .join(wanted, "sku_key", "left_semi")
           .dropDuplicates(["sku_key", "unit_id"]))
    have = (prices.where((F.col("company") == company) & (ucode("price_list") == target_list.upper()))
            .select(code("sku").alias("sku_key"), "unit_id").distinct())
    return (src.join(have, ["sku_key", "unit_id"], "left_anti")
            .select("company", F.lit(target_list).alias("price_list"), "sku", "unit_id", "price",
                    "conversion_factor"))


def insert_missing(target: DataFrame, rows: DataFrame, keys: list[str]) -> dict[str, DataFrame]:
    """Insert-if-absent by ``keys``: returns the ``inserted`` rows and the next ``table``."""
    fresh = rows.dropDuplicates(keys).join(target.select(*keys).distinct(), keys, "left_anti")
    return {"inserted": fresh, "table": target.unionByName(fresh.select(*target.columns))}


def insert_members(target: DataFrame, rows: DataFrame, keys: list[str], lists: str) -> dict[str, DataFrame]:
    """Insert-if-absent into the list column ``lists`` of the rows that ``keys`` name.

    ``rows`` has the keys and ``member``. Text members are compared trimmed, a
    null list is empty, and rows that name nothing in ``target`` are passed over.
    Returns the ``inserted`` members and the ``changed`` rows of the table.
    """
    def plain(member):
        return code(member) if target.schema[lists].dataType.elementType.simpleString() == "string" else member

    have = target.select(*keys, F.explode(lists).alias("member")).withColumn("member", plain(F.col("member")))
    asked = rows.select(*keys, plain(F.col("member")).alias("member")).where("member is not null").distinct()
    fresh = asked.join(target, keys, "left_semi").join(have, [*keys, "member"], "left_anti")
    more = fresh.groupBy(*keys).agg(F.array_sort(F.collect_list("member")).alias("more"))
    none = F.array().cast(target.schema[lists].dataType)
    changed = target.join(more, keys).withColumn(lists, F.concat(F.coalesce(lists, none), "more"))
    return {"inserted": fresh, "changed": changed.select(*target.columns)}


def ensure_promotion_targets(promotions: DataFrame, company: str, node_id: int, target_type: int) -> dict[str, DataFrame]:
    """Makes every open promotion's first assignment target ``(node_id, target_type)``.

    Open promotions (no customer named) of ``company`` get the target on their
    assignment with the smallest id; one without assignments gets a new one
    (status 1). New assignment ids continue after the largest id in use.
    Returns ``report`` (targets of that assignment after the job, with
    ``added``) and the next ``promotions``.
    """
    scope = (F.col("company") == company) & F.col("customer_id").isNull()
    first_id = F.array_min(F.transform("assignments", lambda a: a["assignment_id"]))
    top = promotions.select(F.max(F.array_max(F.transform("assignments", lambda a: a["assignment_id"])))
                            .alias("top_id"))
    need_new = promotions.where(scope & (F.size("assignments") == 0)).select("promo_id")
    # Promotions are master data: numbering the few without assignments in one
    # ordered window is bounded by the promotion count, not by sales data.
    numbered = need_new.withColumn("k", F.row_number().over(Window.orderBy("promo_id")))
    new_ids = (numbered.withColumn("one", F.lit(1))
               .join(F.broadcast(top.withColumn("one", F.lit(1))), "one", "left")
               .select("promo_id", (F.coalesce("top_id", F.lit(0)) + F.col("k")).alias("new_id")))
    tgt = F.struct(F.lit(node_id).cast("bigint").alias("node_id"), F.lit(target_type).alias("target_type"))

    def has_target(a: Column) -> Column:
        found = F.exists(a["targets"], lambda t: t["node_id"].eqNullSafe(F.lit(node_id))
                         & t["target_type"].eqNullSafe(F.lit(target_type)))
        return F.coalesce(found, F.lit(False))  # the list itself may be NULL

    p = promotions.join(new_ids, "promo_id", "left")
    created = F.array(F.struct(F.col("new_id").alias("assignment_id"), F.lit(1).alias("status"),
                               F.array(tgt).alias("targets")))
    updated = F.transform("assignments", lambda a: F.when(
        (a["assignment_id"] == first_id) & ~has_target(a),
        a.withField("targets", F.concat(
            F.coalesce(a["targets"], F.array().cast("array<struct<node_id:bigint,target_type:int>>")),
            F.array(tgt)))).otherwise(a))
    new_assignments = (F.when(~scope, F.col("assignments"))
                       .when(F.size("assignments") == 0, created)
                       .otherwise(updated))
    nxt = p.withColumn("assignments", new_assignments).select(*promotions.columns)
    before = promotions.where(scope).select(
        "promo_id", F.filter("assignments", lambda a: a["assignment_id"] == first_id).alias("a"))
    before_targets = (before.select("promo_id", F.explode(F.flatten(F.transform("a", lambda a: a["targets"])))
                                    .alias("t"))
                      .select("promo_id", "t.node_id", "t.target_type").distinct()
                      .withColumn("was", F.lit(True)))
    after = nxt.where(scope).select(
        "promo_id", F.filter("assignments", lambda a: a["assignment_id"] == first_id).alias("a"))
    after_targets = (after.select("promo_id", F.explode(F.flatten(F.transform("a", lambda a: a["targets"])))
                                  .alias("t"))
                     .select("promo_id", "t.node_id", "t.target_type").distinct())
    report = (after_targets.join(before_targets, ["promo_id", "node_id", "target_type"], "left")
              .select("promo_id", "node_id", "target_type", F.col("was").isNull().alias("added")))
    return {"report": report, "promotions": nxt}


DEFINITION_COLUMNS = (
    "company string, name string, description string, public_description string, start_date date, "
    "end_date date, territory string, customer_id string, sku string, tier_min decimal(18,4), "
    "tier_max decimal(18,4), per_each decimal(18,4), is_monetary boolean, benefit_type int, pct decimal(9,4), "
    "bonus_sku string, free_qty int, node_id bigint, target_type int")


#: What tells one tier of a definition from another; open bounds are NULL.
TIER_KEY = ("tier_min", "tier_max", "per_each", "is_monetary")


def create_promotions(promotions: DataFrame, definitions: DataFrame) -> dict[str, DataFrame]:
    """Expands flat definitions into nested promotions, skipping names that exist.

    A definition row names a promotion (company, name) and optionally one SKU,
    one tier with its benefit, and one target. Rows of a promotion are merged:
    distinct SKUs, distinct tiers each with its benefits, and one assignment
    holding the distinct targets. Only free-goods benefits carry a SKU. New
    promotion, tier and assignment ids continue after the largest ids in use;
    they are derived from the definitions' order, so a rerun gives the same ids.
    """
    d = definitions.join(promotions.select("company", "name"), ["company", "name"], "left_anti")
    tops = promotions.select(
        F.max("promo_id").alias("top_promo"),
        F.max(F.array_max(F.transform("tiers", lambda t: t["tier_id"]))).alias("top_tier"),
        F.max(F.array_max(F.transform("assignments", lambda a: a["assignment_id"]))).alias("top_assignment"))
    heads = (d.groupBy("company", "name")
             .agg(F.first("description", True).alias("description"),
                  F.first("public_description", True).alias("public_description"),
                  F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
                  F.first("territory", True).alias("territory"), F.first("customer_id", True).alias("customer_id")))
    # New promotions are few (definitions are master data): one ordered window
    # numbers them, and the one-row id table is broadcast to every row.
    heads = heads.withColumn("k", F.row_number().over(Window.orderBy("company", "name")))
    ids = F.broadcast(tops.withColumn("one", F.lit(1)))
    heads = (heads.withColumn("one", F.lit(1)).join(ids, "one").drop("one")
             .withColumn("promo_id", F.coalesce("top_promo", F.lit(0)) + F.col("k"))
             .withColumn("assignment_id", F.coalesce("top_assignment", F.lit(0)) + F.col("k")))
    tiers = (d.where(F.col("tier_min").isNotNull())
             .select("company", "name", "tier_min", "tier_max", "per_each", "is_monetary").distinct())
    tiers = (tiers.withColumn("j", F.row_number().over(Window.orderBy("company", "name", "tier_min", "tier_max",
                                                                      "per_each", "is_monetary")))
             .withColumn("one", F.lit(1)).join(ids, "one").drop("one")
             .withColumn("tier_id", F.coalesce("top_tier", F.lit(0)) + F.col("j")))
    ben = (d.where(F.col("benefit_type").isNotNull())
           .transform(join_null_safe, tiers.select("company", "name", *TIER_KEY, "tier_id"),
                      ["company", "name", *TIER_KEY], "left")
           .select("company", "name", F.struct(
               F.col("tier_id"), F.col("benefit_type"), F.col("pct"),
               F.when(F.col("benefit_type") == 2, F.col("bonus_sku")).alias("bonus_sku"),
               F.col("free_qty")).alias("b"))
           .groupBy("company", "name").agg(F.array_sort(F.collect_set("b")).alias("benefits")))
    tier_arr = (tiers.select("company", "name", F.struct(
        F.col("tier_id"), F.col("tier_min").alias("min_value"), F.col("tier_max").alias("max_value"),
        "per_each", "is_monetary").alias("t"))
        .groupBy("company", "name").agg(F.array_sort(F.collect_list("t")).alias("tiers")))
    skus = (d.where(F.col("sku").isNotNull()).groupBy("company", "name")
            .agg(F.array_sort(F.collect_set(F.trim("sku"))).alias("skus")))
    targets = (d.where(F.col("node_id").isNotNull())
               .groupBy("company", "name")
               .agg(F.array_sort(F.collect_set(F.struct("node_id", "target_type"))).alias("targets")))
    empty = promotions.schema
    out = (heads.join(skus, ["company", "name"], "left").join(tier_arr, ["company", "name"], "left")
           .join(ben, ["company", "name"], "left").join(targets, ["company", "name"], "left")
           .select("promo_id", "company", "name", F.coalesce("description", "name").alias("description"),
                   "public_description", "start_date", "end_date", F.lit(1).alias("active"), "territory",
                   "customer_id",
                   F.coalesce("skus", F.array().cast(empty["skus"].dataType)).alias("skus"),
                   F.coalesce("tiers", F.array().cast(empty["tiers"].dataType)).alias("tiers"),
                   F.coalesce("benefits", F.array().cast(empty["benefits"].dataType)).alias("benefits"),
                   F.when(F.col("targets").isNotNull(), F.array(F.struct(
                       F.col("assignment_id"), F.lit(1).alias("status"), F.col("targets"))))
                   .otherwise(F.array().cast(empty["assignments"].dataType)).alias("assignments")))
    created = out.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in empty.fields])
    return {"created": created, "promotions": promotions.unionByName(created)}
