"""Scheduled maintenance runs: orphan-line repair and master-data upkeep.

The parameters below are the run's configuration (which company, lists,
portfolio and dates a run maintains); each job stores what it changed as the
next version of the data set and returns it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.functions.codes import code, is_yes, ucode
from wholesail.functions.money import MONEY
from wholesail.operators import maintenance as M
from wholesail.operators import promotions as P
from wholesail.plans.promotion_jobs import eligible_for
from wholesail.session import new_output_dir
from wholesail.sources.sinks import write_and_reload
from wholesail.sources.tables import Tables
from wholesail.sources.versions import store_version

COMPANY = "C01"
NEW_PROMOTION_END = dt.date(2026, 12, 31)
BACKFILL_PORTFOLIO = 1
BACKFILL_SOURCE_LIST = "P1"
BACKFILL_TARGET_LIST = "P60"
CLONE_SOURCE_LIST = "P1"
CLONE_TARGET_LIST = "P7"
WHOLE_GEOGRAPHY_NODE = 1


def find_orphan_lines(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return M.find_orphan_lines(t.carts, t.unique_cart_lines(), t.products)


def remove_orphans(t: Tables) -> tuple[DataFrame, Tables]:
    """Carts that lost orphan lines, and the next version with these carts' remaining lines, ledger and totals."""
    res = M.repair_orphan_lines(t.carts, t.unique_cart_lines(), t.products, t.cart_discounts)
    report = write_and_reload(t.spark, res["report"], new_output_dir(t.spark, "orphan_report"))
    touched = report.select("cart_id")
    lines, ledger, headers = (f.join(touched, "cart_id", "left_semi") for f in (res["lines"], res["ledger"], t.carts))
    return report, store_version(t, "repair_orphan_lines", replaced={
        "cart_lines": (touched, lines), "cart_discounts": (touched, ledger),
        "carts": (touched, P.with_totals(headers, lines))})


def repair_orphan_lines(spark: SparkSession, location: str) -> DataFrame:
    """Removes orphan lines of ACTIVE carts; the changed carts are stored as the next version."""
    return remove_orphans(Tables(spark, location))[0]


def _store_promotions(t: Tables, res: dict[str, DataFrame], changed: DataFrame, job: str) -> DataFrame:
    """Stores the promotions that ``changed`` (promo_id) names as they are now; returns the report."""
    report = write_and_reload(t.spark, res["report"], new_output_dir(t.spark, f"{job}_report"))
    store_version(t, job, replaced={"promotions": (changed, res["promotions"].join(changed, "promo_id", "left_semi"))})
    return report


def extend_promotions(spark: SparkSession, location: str) -> DataFrame:
    """Extends every active promotion of the company to the new end date."""
    t = Tables(spark, location)
    keys = t.promotions.where((F.col("company") == COMPANY) & (F.col("active") == 1)).select("promo_id")
    res = M.extend_promotions(t.promotions, keys, NEW_PROMOTION_END)
    return _store_promotions(t, res, res["report"].where("changed").select("promo_id"), "extend_promotions")


def _append_prices(t: Tables, rows: DataFrame, job: str) -> DataFrame:
    return store_version(t, job, added={"prices": rows}).added("prices")


def backfill_portfolio_prices(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    rows = M.backfill_portfolio_prices(t.unique_products(), t.prices, COMPANY, BACKFILL_PORTFOLIO,
                                       BACKFILL_SOURCE_LIST, BACKFILL_TARGET_LIST)
    return _append_prices(t, rows, "backfill_portfolio_prices")


def clone_prices(spark: SparkSession, location: str) -> DataFrame:
    """Copies source-list prices of every SKU on one of the company's promotions."""
    t = Tables(spark, location)
    skus = P.promo_skus(t.promotions.where(F.col("company") == COMPANY)).select(code("sku").alias("sku"))
    rows = M.clone_prices(t.prices, skus, COMPANY, CLONE_SOURCE_LIST, CLONE_TARGET_LIST)
    return _append_prices(t, rows, "clone_prices")


def ensure_promotion_targets(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    res = M.ensure_promotion_targets(t.promotions, COMPANY, WHOLE_GEOGRAPHY_NODE, P.GEOGRAPHY)
    return _store_promotions(t, res, res["report"].where("added").select("promo_id").distinct(), "ensure_promotion_targets")


def unlock_promoted(t: Tables) -> tuple[DataFrame, Tables]:
    """Portfolio entries and list prices that customers lack for promotions they are eligible for, and the
    next version of the tables with them.

    What a promotion needs depends only on the portfolios and lists of its
    customers, so these are made distinct before they meet the products.
    """
    eligible = eligible_for(t, t.unique_customers()).withColumn("customer_key", code("customer_id"))
    needs = eligible.join(t.customer_lookup().select("company", "customer_key", "portfolio_id", "catalog_list"),
                          ["company", "customer_key"])
    sold = t.unique_products().where(is_yes("active")).select("company", code("sku").alias("sku"), "portfolio_ids")
    skus = P.promo_skus(t.promotions).join(sold, ["company", "sku"])
    entries = (needs.where("portfolio_id is not null").select("company", "promo_id", "portfolio_id").distinct()
               .join(skus, ["company", "promo_id"])
               .where(~F.coalesce(F.array_contains("portfolio_ids", F.col("portfolio_id")), F.lit(False)))
               .select("company", "sku", "portfolio_id").distinct())
    lists = (needs.select("company", "promo_id", F.col("catalog_list").alias("target")).distinct()
             .join(skus, ["company", "promo_id"]).select("company", "target", "sku").distinct())
    prices = t.unique_prices().withColumn("list_key", ucode("price_list")).withColumn("sku", code("sku"))
    base = prices.where("price > 0").join(t.companies.select("company", ucode("base_list").alias("list_key")),
                                          ["company", "list_key"]).drop("list_key", "price_list")
    copies = (lists.withColumn("list_key", ucode("target")).join(base, ["company", "sku"])
              .join(prices, ["company", "list_key", "sku", "unit_id"], "left_anti"))
    none = F.lit(None).cast(MONEY)
    inserted = write_and_reload(t.spark, entries.select(
        "company", F.lit("PORTFOLIO").alias("kind"), F.col("portfolio_id").cast("string").alias("target"), "sku",
        F.lit("").alias("unit_id"), none.alias("price"), none.alias("conversion_factor")).union(copies.select(
            "company", F.lit("PRICE"), "target", "sku", "unit_id", "price", "conversion_factor")),
        new_output_dir(t.spark, "unlocked_products"))
    added = (inserted.where("kind = 'PORTFOLIO'").groupBy("company", F.col("sku").alias("sku_key"))
             .agg(F.array_sort(F.collect_list(F.col("target").cast("bigint"))).alias("more")))
    extended = t.unique_products().withColumn("sku_key", code("sku")).join(added, ["company", "sku_key"]).withColumn(
        "portfolio_ids", F.concat(F.coalesce("portfolio_ids", F.array().cast("array<bigint>")), "more"))
    return inserted, store_version(
        t, "unlock_promoted_products", added={"prices": inserted.where("kind = 'PRICE'").withColumnRenamed("target", "price_list")},
        replaced={"products": (extended.select("company", "sku"), extended)})


def unlock_promoted_products(spark: SparkSession, location: str) -> DataFrame:
    """Makes every promotion usable for its customers without changing existing prices or entries."""
    return unlock_promoted(Tables(spark, location))[0]


def insert_absent(t: Tables, prices: DataFrame, members: DataFrame, promoted: DataFrame) -> tuple[DataFrame, Tables]:
    """Inserts explicit rows where they are absent: what was inserted, and the next version of the tables.

    ``prices`` has complete price rows, ``members`` products for a portfolio
    (company, sku, portfolio_id) and ``promoted`` SKUs for a promotion (promo_id,
    sku). The first result has one row per insertion: the kind, the SKU and what
    it was added to.
    """
    priced = M.insert_missing(t.prices, prices, ["company", "price_list", "sku", "unit_id"])["inserted"]
    carried = M.insert_members(t.products, members.withColumnRenamed("portfolio_id", "member"), ["company", "sku"], "portfolio_ids")
    listed = M.insert_members(t.promotions, promoted.withColumnRenamed("sku", "member"), ["promo_id"], "skus")

    def report(rows: DataFrame, kind: str, sku: str, to: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.col(sku).alias("sku"), F.col(to).cast("string").alias("added_to"))

    found = report(priced, "price", "sku", "price_list").unionByName(report(carried["inserted"], "portfolio", "sku", "member")).unionByName(
        report(listed["inserted"], "promotion", "member", "promo_id"))
    found = write_and_reload(t.spark, found, new_output_dir(t.spark, "inserted_rows"))
    return found, store_version(t, "insert_absent", added={"prices": priced}, replaced={
        "products": (carried["changed"].select("company", "sku"), carried["changed"]),
        "promotions": (listed["changed"].select("promo_id"), listed["changed"])})


# Reference SQL (DuckDB) used to check the jobs above.
FIND_ORPHAN_LINES_SQL = """
WITH a AS (SELECT cart_id, company FROM carts WHERE upper(trim(status)) = 'ACTIVE'),
p AS (SELECT company, upper(trim(sku)) AS k, max(CASE WHEN upper(trim(active)) = 'S' THEN 1 ELSE 0 END) AS any_active
      FROM products GROUP BY ALL)
SELECT l.cart_id, l.line_id, l.sku, p.any_active IS NULL AS missing
FROM (SELECT DISTINCT ON (cart_id, line_id) * FROM cart_lines) l
JOIN a ON a.cart_id = l.cart_id
LEFT JOIN p ON p.company = a.company AND p.k = upper(trim(l.sku))
WHERE coalesce(p.any_active, 0) = 0
"""

REPAIR_ORPHAN_LINES_SQL = f"""
WITH o AS ({FIND_ORPHAN_LINES_SQL}),
l AS (SELECT DISTINCT ON (cart_id, line_id) * FROM cart_lines),
removed AS (SELECT cart_id, count(*) AS removed_lines FROM o GROUP BY cart_id),
rest AS (SELECT l.* FROM l WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.cart_id = l.cart_id AND o.line_id = l.line_id))
SELECT r.cart_id, r.removed_lines,
       CAST(coalesce(sum(rest.line_subtotal), 0) AS DECIMAL(38,4)) AS subtotal,
       CAST(coalesce(sum(rest.line_discounts), 0) AS DECIMAL(38,4)) AS discounts_total,
       CAST(coalesce(sum(rest.line_total), 0) AS DECIMAL(38,4)) AS total
FROM removed r LEFT JOIN rest ON rest.cart_id = r.cart_id GROUP BY r.cart_id, r.removed_lines
"""

EXTEND_PROMOTIONS_SQL = """
SELECT promo_id, end_date AS old_end,
       CASE WHEN end_date < DATE '2026-12-31' THEN DATE '2026-12-31' ELSE end_date END AS new_end_date,
       coalesce(end_date < DATE '2026-12-31', false) AS changed
FROM promotions WHERE company = 'C01' AND active = 1
"""

BACKFILL_PORTFOLIO_PRICES_SQL = """
WITH m AS (SELECT DISTINCT ON (company, sku) company, sku, unit_id FROM products
           WHERE company = 'C01' AND coalesce(list_contains(portfolio_ids, 1), false)),
have AS (SELECT DISTINCT trim(sku) AS k FROM prices WHERE company = 'C01' AND upper(trim(price_list)) = 'P60'),
src AS (SELECT trim(sku) AS k, price FROM (
          SELECT *, row_number() OVER (PARTITION BY company, price_list, sku
                                       ORDER BY upper(trim(unit_id)), unit_id, price, conversion_factor) AS rn
          FROM (SELECT DISTINCT * FROM prices WHERE company = 'C01' AND upper(trim(price_list)) = 'P1' AND price > 0))
        WHERE rn = 1)
SELECT m.company, 'P60' AS price_list, m.sku, m.unit_id, CAST(src.price AS DECIMAL(18,4)) AS price,
       CAST(1 AS DECIMAL(18,4)) AS conversion_factor
FROM m JOIN src ON src.k = trim(m.sku)
WHERE trim(m.sku) NOT IN (SELECT k FROM have)
"""

CLONE_PRICES_SQL = """
WITH skus AS (SELECT DISTINCT trim(s) AS k FROM (SELECT unnest(skus) AS s FROM promotions WHERE company = 'C01')),
src AS (SELECT DISTINCT ON (trim(sku), unit_id) * FROM prices
        WHERE company = 'C01' AND upper(trim(price_list)) = 'P1' AND price > 0 AND trim(sku) IN (SELECT k FROM skus)),
have AS (SELECT DISTINCT trim(sku) AS k, unit_id FROM prices WHERE company = 'C01' AND upper(trim(price_list)) = 'P7')
SELECT src.company, 'P7' AS price_list, src.sku, src.unit_id, src.price, src.conversion_factor
FROM src WHERE NOT EXISTS (SELECT 1 FROM have WHERE have.k = trim(src.sku) AND have.unit_id = src.unit_id)
"""

ENSURE_PROMOTION_TARGETS_SQL = """
WITH p AS (SELECT * FROM promotions WHERE company = 'C01' AND customer_id IS NULL),
a AS (SELECT promo_id, unnest(assignments) AS asg FROM p),
f AS (SELECT promo_id, min(asg.assignment_id) AS aid FROM a GROUP BY promo_id),
tg AS (SELECT a.promo_id, unnest(a.asg.targets) AS t FROM a JOIN f ON f.promo_id = a.promo_id
       AND f.aid = a.asg.assignment_id),
existing AS (SELECT DISTINCT promo_id, t.node_id AS node_id, t.target_type AS target_type FROM tg),
has AS (SELECT promo_id FROM existing WHERE node_id = 1 AND target_type = 7)
SELECT promo_id, CAST(node_id AS BIGINT) AS node_id, CAST(target_type AS INTEGER) AS target_type, false AS added
FROM existing
UNION ALL
SELECT promo_id, CAST(1 AS BIGINT), CAST(7 AS INTEGER), true FROM p WHERE promo_id NOT IN (SELECT promo_id FROM has)
"""
