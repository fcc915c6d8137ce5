"""Laws the jobs must keep on real data: idempotent repricing, balanced
headers, checkout eligibility within display, consistent reach counts."""

from pyspark.sql import functions as F

from wholesail.operators import promotions as P
from wholesail.plans import promotion_jobs
from wholesail.sources.tables import Tables

COLS = ["cart_id", "line_id", "sku", "line_type", "qty", "unit_price", "line_subtotal", "line_discounts",
        "line_total", "bonus_origin_line", "discount_promo_id"]


def test_repricing_twice_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    lines, _, elig = promotion_jobs.pricing_inputs(t)
    first = P.reprice(t.carts, lines, t.promotions, elig)["lines"]
    again_lines = first.drop("discount_promo_id").withColumn("created_at", F.lit(None).cast("timestamp_ntz")) \
        .withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    second = P.reprice(t.carts, again_lines, t.promotions, elig)["lines"]
    a = sorted(map(tuple, first.select(*COLS).collect()))
    b = sorted(map(tuple, second.select(*COLS).collect()))
    assert a and a == b


def test_repriced_headers_balance(spark, sf001):
    t = Tables(spark, sf001)
    lines, _, elig = promotion_jobs.pricing_inputs(t)
    repriced = P.reprice(t.carts, lines, t.promotions, elig)["lines"]
    active = t.carts.join(repriced.select("cart_id").distinct(), "cart_id", "left_semi")
    totals = P.cart_totals(active, repriced)
    off = totals.where(F.col("subtotal") - F.col("discounts_total") != F.col("total"))
    sale_off = repriced.where(F.upper(F.trim("line_type")) == "SALE") \
        .where(F.col("line_subtotal") - F.col("line_discounts") != F.col("line_total"))
    assert sale_off.count() == 0
    # Headers balance whenever every line balances.
    unbalanced = repriced.where(F.col("line_subtotal") - F.col("line_discounts") != F.col("line_total")) \
        .select("cart_id").distinct()
    assert off.join(unbalanced, "cart_id", "left_anti").count() == 0


def test_checkout_rule_within_display_rule_and_reach(spark, sf001):
    t = Tables(spark, sf001)
    cust = t.unique_customers()
    elig = promotion_jobs.eligible_for(t, cust)
    shown = promotion_jobs.displayable_for(t, cust)
    assert elig.count() > 0
    assert elig.join(shown, ["company", "customer_id", "promo_id"], "left_anti").count() == 0
    reach = promotion_jobs.promotion_reach(spark, sf001)
    assert reach.count() == t.promotions.count()
    assert reach.where(F.col("eligible_customers") > F.col("displayed_customers")).count() == 0


def test_no_tenant_leaks_in_eligibility(spark, sf001):
    t = Tables(spark, sf001)
    elig = promotion_jobs.eligible_for(t, t.unique_customers())
    promos = t.promotions.select("promo_id", F.col("company").alias("promo_company"))
    assert elig.join(promos, "promo_id").where(F.col("company") != F.col("promo_company")).count() == 0


def test_repricing_survives_repartitioning(spark, sf001):
    t = Tables(spark, sf001)
    lines, _, elig = promotion_jobs.pricing_inputs(t)
    runs = []
    for n in (1, 16):
        res = P.reprice(t.carts.repartition(n), lines.repartition(n, "sku"), t.promotions, elig.repartition(n))
        runs.append(sorted(map(tuple, res["lines"].select(*COLS).collect())))
    assert runs[0] and runs[0] == runs[1]
