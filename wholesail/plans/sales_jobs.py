"""Jobs on orders and sales history: the hand-over to billing, what sells together, next month's demand, and what
promotions bring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wholesail.functions.codes import code, is_yes, not_voided, status_in, ucode, wall_clock
from wholesail.functions.joins import join_null_safe
from wholesail.functions.money import SUM
from wholesail.operators.catalog import stock_on_hand
from wholesail.plans.cart_jobs import change_statuses
from wholesail.plans.catalog_jobs import STOCK_ON_HAND_SQL
from wholesail.plans.promotion_jobs import reprice_active_carts
from wholesail.session import new_output_dir, partitions_for
from wholesail.sources.sinks import write_and_reload
from wholesail.sources.tables import Tables

FORECAST_MONTH = dt.date(2026, 6, 1)
TODAY = dt.date(2026, 6, 30)


def export_orders(spark: SparkSession, location: str) -> DataFrame:
    """Reprices open carts, applies the status changes, and exports every order completed by them."""
    before = Tables(spark, location)
    repriced = before.carts.where(status_in("status", "ACTIVE")).select("cart_id")
    after = change_statuses(reprice_active_carts(before, "export_orders_prices")[1])[1]
    return completed_orders(after, repriced)


def completed_orders(t: Tables, among: DataFrame) -> DataFrame:
    """Lines of the COMPLETED carts ``among`` (cart_id), with their header and stored discount."""
    heads = t.carts.where(status_in("status", "COMPLETED")).join(among, "cart_id", "left_semi").select(
        "cart_id", "company", "customer_id", "store", "price_list", "tax_id", "tx_type", "billing_origin",
        F.col("total").cast(SUM).alias("order_total"))
    ledger = t.cart_discounts.select("cart_id", "line_id", "promo_id", "pct", "amount")
    return (t.unique_cart_lines().join(heads, "cart_id").join(ledger, ["cart_id", "line_id"], "left")
            .select("cart_id", "line_id", *heads.columns[1:], "sku", "line_type", "qty", "unit_price", "line_total",
                    "promo_id", "pct", F.coalesce("amount", F.lit(0)).cast("decimal(18,4)").alias("discount")))


INVOICE = ["store", "till", "invoice_no"]


def _sales(t: Tables) -> DataFrame:
    """Lines of invoices, neither of them voided, with company, customer and time; copies of headers count once."""
    heads = t.invoices.where(not_voided("status")).dropDuplicates(INVOICE).select(
        *INVOICE, "company", "customer_id", "invoiced_at")
    return t.invoice_lines.where(not_voided("status")).withColumn("sku", code("sku")).drop("status").join(heads, INVOICE)


def bought_together(spark: SparkSession, location: str, most: int = 10) -> DataFrame:
    """For every product the ``most`` products that share the most invoices with it.

    Each invoice gives the pairs of its own products, which are few; pairs are
    counted within each task before they are shuffled.
    """
    t = Tables(spark, location)
    with partitions_for(t.invoice_lines) as parts:
        return write_and_reload(spark, _bought_together(spark, _sales(t), most, parts), new_output_dir(spark, "bought_together"))


def _bought_together(spark: SparkSession, sales: DataFrame, most: int, parts: int) -> DataFrame:
    baskets = write_and_reload(spark, sales.where("qty > 0").groupBy("company", *INVOICE).agg(F.collect_set("sku").alias("skus")),
                               new_output_dir(spark, "baskets"))
    single = baskets.select("company", F.explode("skus").alias("sku")).groupBy("company", "sku").agg(F.count("*").alias("invoices"))
    every = baskets.groupBy("company").agg(F.count("*").alias("every"))
    # Stored baskets are small, but a task would count the pairs of far too many.
    pairs = (baskets.repartition(parts, *INVOICE).select("company", "skus", F.explode("skus").alias("sku"))
             .select("company", "sku", F.explode("skus").alias("other_sku")).where("sku <> other_sku"))
    counted = pairs.groupBy("company", "sku", "other_sku").agg(F.count("*").alias("together"))
    order = Window.partitionBy("company", "sku").orderBy(F.desc("together"), "other_sku")
    top = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    share = F.col("together") / F.col("invoices")
    return (top.join(single, ["company", "sku"])
            .join(single.select("company", F.col("sku").alias("other_sku"), F.col("invoices").alias("others")),
                  ["company", "other_sku"]).join(every, "company")
            .select("company", "sku", "rank", "other_sku", "together", share.alias("share"),
                    (share / (F.col("others") / F.col("every"))).alias("lift")))


def forecast_demand(spark: SparkSession, location: str, month: dt.date = FORECAST_MONTH) -> DataFrame:
    """Units of every product expected in ``month``, from the twelve months before it.

    A product's level is the mean of its last three months, steadied by that of
    its last six, which is first brought forward by the company's growth: sales
    of one product are too uneven to show a trend of their own. What was really
    sold and the mean of the last three months stand beside the forecast.
    """
    start = dt.datetime(month.year, month.month, 1)
    age = F.months_between(wall_clock(start), F.trunc("invoiced_at", "month").cast("timestamp_ntz")).cast("int")
    lines = _sales(Tables(spark, location)).dropDuplicates([*INVOICE, "line_no"]).withColumn("age", age)

    def units(newest: int, oldest: int):
        return F.coalesce(F.sum(F.when(F.col("age").between(newest, oldest), F.col("qty"))), F.lit(0)).cast(SUM)

    sums = lines.where(F.col("age").between(0, 12)).groupBy("company", "sku").agg(
        units(0, 0).alias("actual"), units(1, 3).alias("recent"), units(1, 6).alias("half_year"),
        units(7, 12).alias("earlier"), F.count_if(F.col("age") > 0).alias("before"))
    later, earlier = (F.sum(c).cast("double") for c in ("half_year", "earlier"))
    growth = sums.groupBy("company").agg(F.when((later > 0) & (earlier > 0), F.pow(later / earlier, F.lit(1 / 6)))
                                         .otherwise(1.0).alias("growth"))
    recent, half_year = F.col("recent").cast("double") / 3, F.col("half_year").cast("double") / 6
    # The middle of the last six months lies two and a half months before the last one.
    level = (recent + half_year * F.pow("growth", F.lit(2.5))) / 2
    return join_null_safe(sums.where("before > 0"), growth, ["company"]).select(
        "company", "sku", F.greatest(F.lit(0.0), level).alias("forecast"), "actual", recent.alias("recent_mean"))


def allocate_stock(spark: SparkSession, location: str) -> DataFrame:
    """Stock given to the lines of completed orders, oldest order first, and what each line misses.

    Open carts reserve nothing. A line gets what is left of its product in its
    store, if need be only a part; negative or unknown stock counts as none.
    """
    t = Tables(spark, location)
    orders = t.carts.where(status_in("status", "COMPLETED")).select("cart_id", "company", code("store").alias("store"), F.col("created_at").alias("ordered_at"))
    lines = t.unique_cart_lines().where("qty > 0").select("cart_id", "line_id", code("sku").alias("sku"), "qty").join(orders, "cart_id")
    stock = stock_on_hand(t.unique_products()).select("company", "store", "sku", "on_hand")
    earlier = (Window.partitionBy("company", "store", "sku").orderBy("ordered_at", "cart_id", "line_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    zero = F.lit(0).cast(SUM)
    given_before = F.coalesce(F.sum("qty").over(earlier), zero)
    left = F.greatest(zero, F.greatest(zero, F.coalesce("on_hand", zero)) - given_before)
    allocated = F.least(F.col("qty").cast(SUM), left).cast(SUM)
    return (lines.join(stock, ["company", "store", "sku"], "left").withColumn("allocated", allocated)
            .select("cart_id", "line_id", "company", "store", "sku", "qty", "allocated", (F.col("qty") - F.col("allocated")).cast(SUM).alias("missing")))


def overdue_customers(spark: SparkSession, location: str, today: dt.date = TODAY) -> DataFrame:
    """Active customers whose last purchase is longer ago than the median time between their purchases.

    Purchases of one day count as one; customers with fewer than three purchase
    days have no usual time yet. Each has the first phone number on file.
    """
    t = Tables(spark, location)
    day = F.to_date("invoiced_at")
    days = t.invoices.where(not_voided("status")).select("company", "customer_id", day.alias("day")).where(F.col("day") <= F.lit(today)).distinct()
    customers = t.unique_customers().where(is_yes("active")).select("company", "customer_id", F.coalesce("phone1", "phone2", "phone3").alias("phone"))
    before = F.lag("day").over(Window.partitionBy("company", "customer_id").orderBy("day"))
    usual = (days.join(customers.drop("phone"), ["company", "customer_id"]).withColumn("gap", F.date_diff("day", before)).groupBy("company", "customer_id")
             .agg(F.count("*").alias("purchase_days"), F.max("day").alias("last_purchase"), F.median("gap").alias("usual_gap")))
    since = F.date_diff(F.lit(today), "last_purchase")
    return (usual.withColumn("days_since", since).where("purchase_days >= 3 and days_since > usual_gap").join(customers, ["company", "customer_id"])
            .select("company", "customer_id", "phone", "purchase_days", "last_purchase", "usual_gap", "days_since"))


def promotion_lift(spark: SparkSession, location: str, today: dt.date = TODAY) -> DataFrame:
    """Per promotion and product, its share of sales while the promotion ran against that of as many days before.

    Only sales that the promotion could reach count: those of its company and,
    if it names them, of its customer and territory. Sales are first added up
    per day, product and territory, so promotions meet a table that does not
    grow with the number of invoices. Customers named by a promotion keep rows
    of their own.
    """
    t = Tables(spark, location)
    last = F.least(F.coalesce("end_date", F.lit(today)), F.lit(today))
    ran = t.promotions.select(
        "promo_id", "company", code("customer_id").alias("for_customer"), ucode("territory").alias("for_territory"),
        "skus", "start_date", (F.date_diff(last, "start_date") + 1).cast("int").alias("days")).where("days > 0")
    named = ran.where("for_customer is not null").select("company", F.col("for_customer").alias("customer")).distinct()
    homes = t.unique_customers().groupBy("company", code("customer_id").alias("customer")).agg(
        F.max(ucode("territory")).alias("territory"))
    sold = _sales(t).dropDuplicates([*INVOICE, "line_no"]).groupBy(
        "company", code("customer_id").alias("customer"), F.to_date("invoiced_at").alias("day"), "sku").agg(
        F.sum("qty").alias("qty"))
    daily = (sold.join(homes, ["company", "customer"], "left")
             .join(named.withColumn("named", F.col("customer")), ["company", "customer"], "left")
             .groupBy("company", "named", "territory", "day", "sku").agg(F.sum("qty").alias("qty")))
    with partitions_for(t.invoice_lines):
        daily = write_and_reload(spark, daily, new_output_dir(spark, "daily_sales"))

    scope = ["company", "for_customer", "for_territory", "start_date", "days"]
    since = F.date_diff("day", "start_date")
    in_scope = ((F.col("for_customer").isNull() | (F.col("for_customer") == F.col("named")))
                & (F.col("for_territory").isNull() | (F.col("for_territory") == F.col("territory")))
                & (since >= -F.col("days")) & (since < F.col("days")))

    def units(prefix: str) -> list[Column]:
        return [F.sum(F.when(period, F.col("qty"))).alias(f"{prefix}_{name}")
                for name, period in (("before", since < 0), ("during", since >= 0))]

    # Promotions of the same days and customers share these sums.
    everything = (ran.select(*scope).distinct().join(daily.groupBy("company", "named", "territory", "day").agg(
        F.sum("qty").alias("qty")), "company").where(in_scope).groupBy(*scope).agg(*units("all")))
    skus = F.array_distinct(F.transform("skus", lambda sku: F.trim(sku)))
    products = ran.select("promo_id", *scope, F.explode(skus).alias("sku")).where("sku is not null")
    own = products.join(daily, ["company", "sku"]).where(in_scope).groupBy("promo_id", "sku").agg(*units("units"))
    sums = ["units_before", "units_during", "all_before", "all_during"]
    found = join_null_safe(products.join(own, ["promo_id", "sku"], "left"), everything, scope, "left").select(
        "promo_id", "sku", "days", *[F.coalesce(c, F.lit(0)).cast(SUM).alias(c) for c in sums])
    before, during, all_before, all_during = (F.col(c).cast("double") for c in sums)
    return found.withColumn("lift", F.when((before > 0) & (all_before > 0) & (all_during > 0),
                                           (during / all_during) / (before / all_before)))


# Reference SQL (DuckDB) used to check the jobs above.
PROMOTION_LIFT_SQL = """
WITH h AS (SELECT DISTINCT ON (store, till, invoice_no) * FROM invoices WHERE upper(trim(status)) <> 'A'),
l AS (SELECT DISTINCT ON (store, till, invoice_no, line_no) * FROM invoice_lines WHERE upper(trim(status)) <> 'A'),
c AS (SELECT DISTINCT ON (company, trim(customer_id)) company, trim(customer_id) AS customer, upper(trim(territory)) AS territory
      FROM customers),
s AS (SELECT h.company, trim(h.customer_id) AS customer, c.territory, CAST(h.invoiced_at AS DATE) AS day, trim(l.sku) AS sku,
             sum(l.qty) AS qty
      FROM l JOIN h USING (store, till, invoice_no)
      LEFT JOIN c ON c.company = h.company AND c.customer = trim(h.customer_id) GROUP BY ALL),
p AS (SELECT *, CAST(least(coalesce(end_date, DATE '2026-06-30'), DATE '2026-06-30') - start_date + 1 AS INTEGER) AS days
      FROM promotions),
k AS (SELECT DISTINCT promo_id, trim(unnest(skus)) AS sku FROM p WHERE days > 0),
r AS (SELECT p.promo_id, s.sku, s.qty, s.day >= p.start_date AS during
      FROM p JOIN s ON s.company = p.company AND s.day >= p.start_date - days AND s.day < p.start_date + days
       AND (p.customer_id IS NULL OR trim(p.customer_id) = s.customer)
       AND (p.territory IS NULL OR upper(trim(p.territory)) = s.territory)),
a AS (SELECT promo_id, sum(qty) FILTER (NOT during) AS b, sum(qty) FILTER (during) AS d FROM r GROUP BY ALL),
u AS (SELECT promo_id, sku, sum(qty) FILTER (NOT during) AS b, sum(qty) FILTER (during) AS d FROM r GROUP BY ALL),
f AS (SELECT k.promo_id, k.sku, p.days, coalesce(u.b, 0) AS units_before, coalesce(u.d, 0) AS units_during,
             coalesce(a.b, 0) AS all_before, coalesce(a.d, 0) AS all_during
      FROM k JOIN p USING (promo_id) LEFT JOIN a USING (promo_id) LEFT JOIN u ON u.promo_id = k.promo_id AND u.sku = k.sku
      WHERE k.sku IS NOT NULL)
SELECT *, CASE WHEN units_before > 0 AND all_before > 0 AND all_during > 0
               THEN (CAST(units_during AS DOUBLE) / CAST(all_during AS DOUBLE))
                    / (CAST(units_before AS DOUBLE) / CAST(all_before AS DOUBLE)) END AS lift
FROM f
"""

ALLOCATE_STOCK_SQL = f"""
WITH s AS ({STOCK_ON_HAND_SQL}),
l AS (SELECT DISTINCT ON (cart_id, line_id) cart_id, line_id, trim(sku) AS sku, qty FROM cart_lines WHERE qty > 0),
o AS (SELECT l.*, c.company, trim(c.store) AS store, greatest(0, coalesce(s.on_hand, 0)) AS stock,
             coalesce(sum(qty) OVER (PARTITION BY c.company, trim(c.store), l.sku ORDER BY c.created_at, l.cart_id, l.line_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
      FROM l JOIN carts c ON c.cart_id = l.cart_id AND upper(trim(c.status)) = 'COMPLETED'
      LEFT JOIN s ON s.company = c.company AND s.store = trim(c.store) AND s.sku = l.sku)
SELECT cart_id, line_id, company, store, sku, qty, least(qty, greatest(0, stock - earlier)) AS allocated,
       qty - least(qty, greatest(0, stock - earlier)) AS missing
FROM o
"""

OVERDUE_CUSTOMERS_SQL = """
WITH c AS (SELECT DISTINCT ON (company, customer_id) company, customer_id, coalesce(phone1, phone2, phone3) AS phone
           FROM customers WHERE upper(trim(active)) = 'S'),
d AS (SELECT DISTINCT company, customer_id, CAST(invoiced_at AS DATE) AS day FROM invoices
      WHERE upper(trim(status)) <> 'A' AND CAST(invoiced_at AS DATE) <= DATE '2026-06-30'),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY company, customer_id ORDER BY day) AS gap FROM d)
SELECT company, customer_id, phone, count(*) AS purchase_days, max(day) AS last_purchase, CAST(median(gap) AS DOUBLE) AS usual_gap,
       CAST(DATE '2026-06-30' - max(day) AS INTEGER) AS days_since
FROM g JOIN c USING (company, customer_id) GROUP BY company, customer_id, phone
HAVING count(*) >= 3 AND DATE '2026-06-30' - max(day) > median(gap)
"""

BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT store, till, invoice_no, company FROM invoices WHERE upper(trim(status)) <> 'A'),
b AS (SELECT DISTINCT h.company, (l.store, l.till, l.invoice_no) AS inv, trim(l.sku) AS sku
      FROM invoice_lines l JOIN h USING (store, till, invoice_no) WHERE upper(trim(l.status)) <> 'A' AND l.qty > 0),
n AS (SELECT company, sku, count(*) AS n FROM b GROUP BY ALL),
a AS (SELECT company, count(DISTINCT inv) AS n FROM b GROUP BY ALL),
p AS (SELECT x.company, x.sku, y.sku AS other_sku, count(*) AS together
      FROM b x JOIN b y ON x.company = y.company AND x.inv = y.inv AND x.sku <> y.sku GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY company, sku ORDER BY together DESC, other_sku) AS rank FROM p)
SELECT r.company, r.sku, CAST(rank AS INTEGER) AS rank, r.other_sku, together, together / n.n AS share,
       (together / n.n) / (o.n / a.n) AS lift
FROM r JOIN n ON n.company = r.company AND n.sku = r.sku JOIN n o ON o.company = r.company AND o.sku = r.other_sku
JOIN a ON a.company = r.company WHERE rank <= 10
"""
