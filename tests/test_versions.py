"""Stored versions: later jobs read what earlier ones changed, and only changes are stored.

Ids, messages and amounts of the built rows are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from builders import cart, line, product, promo, tables
from wholesail.operators import carts as T
from wholesail.operators import catalog as K
from wholesail.operators import maintenance as M
from wholesail.operators import promotions as P
from wholesail.plans import cart_jobs, maintenance_jobs, promotion_jobs
from wholesail.sources import load_jobs
from wholesail.sources.tables import Tables
from wholesail.sources.versions import LONGEST_CHAIN, merge_versions, store_version

T0 = dt.datetime(2026, 3, 1, 8)


def stale_headers(t, touched):
    """Touched carts whose header differs from the sums of their lines."""
    sums = P.cart_totals(t.carts, t.unique_cart_lines()).toDF("cart_id", "s", "d", "x")
    return t.carts.join(touched, "cart_id", "left_semi").join(sums, "cart_id").where(
        "subtotal <> s or discounts_total <> d or total <> x").count()


def test_later_jobs_read_the_repriced_tables(spark, sf001):
    before = Tables(spark, sf001)
    lines, after = promotion_jobs.reprice_active_carts(before)
    active = before.carts.where("upper(trim(status)) = 'ACTIVE'").select("cart_id")
    again = Tables(spark, after.location)
    assert stale_headers(again, active) == 0
    assert again.carts.count() == before.carts.count() and again.cart_lines.dtypes == before.cart_lines.dtypes
    assert again.cart_discounts.count() == lines.where("discount_promo_id is not null").count() > 0
    untouched = before.unique_cart_lines().join(active, "cart_id", "left_anti")
    assert untouched.subtract(again.cart_lines).count() == 0

    removed, later = cart_jobs.remove_requested(again)
    assert stale_headers(later, removed.select("cart_id")) == 0
    assert later.cart_lines.join(removed, ["cart_id", "line_id"]).where("upper(trim(line_type)) = 'SALE'").count() == 0
    report, repaired = maintenance_jobs.remove_orphans(later)
    assert stale_headers(repaired, report.select("cart_id")) == 0
    assert maintenance_jobs.remove_orphans(repaired)[0].count() == 0
    orphan_rows = repaired.cart_discounts.join(repaired.cart_lines, ["cart_id", "line_id"], "left_anti")
    assert orphan_rows.count() == 0
    merged = merge_versions(repaired)
    assert merged.first().location == sf001
    assert merged.carts.subtract(repaired.carts).count() == 0 and merged.carts.count() == repaired.carts.count()


def test_only_changed_carts_are_stored(spark, sf001):
    before = Tables(spark, sf001)
    merged, after = cart_jobs.merge_requests(before)
    touched = merged.select("cart_id").distinct()
    assert after.added("carts").count() == touched.count() < before.carts.count()
    assert stale_headers(after, touched) == 0
    rows = before.prices.limit(3)
    assert store_version(before, "test", added={"prices": rows}).prices.count() == before.prices.count() + 3


def test_a_long_chain_of_versions_is_merged(spark, sf0001):
    t = before = Tables(spark, sf0001)
    first = before.carts.orderBy("cart_id").limit(1)
    for number in range(20):
        changed = first.withColumn("store", F.lit(f"S{number}"))
        t = store_version(t, "chain", added={"prices": before.prices.limit(1)}, replaced={"carts": (first.select("cart_id"), changed)})
        assert t.length() <= LONGEST_CHAIN and t.added("carts").count() == 1
    assert t.first().location == sf0001
    assert t.prices.count() == before.prices.count() + 20 and t.carts.count() == before.carts.count()
    assert t.carts.join(first, "cart_id", "left_semi").first().store == "S19"


def test_rows_are_inserted_once(spark, sf0001):
    t = Tables(spark, sf0001)
    product = t.products.where("portfolio_ids is null").first()
    promotion = t.promotions.first()
    prices = t.prices.limit(3).withColumn("price_list", F.lit("NEW"))
    members = spark.createDataFrame([(product.company, product.sku, 77), (product.company, product.sku, 77), ("C01", "no such", 77)],
                                    "company string, sku string, portfolio_id long")
    promoted = spark.createDataFrame([(promotion.promo_id, " NEWSKU "), (promotion.promo_id, promotion.skus[0]), (promotion.promo_id, None)],
                                     "promo_id long, sku string")
    found, after = maintenance_jobs.insert_absent(t, prices, members, promoted)
    assert sorted((r.kind, r.added_to) for r in found.collect()) == [
        ("portfolio", "77"), *[("price", "NEW")] * 3, ("promotion", str(promotion.promo_id))]
    assert after.promotions.where(F.array_contains("skus", "NEWSKU")).count() == 1
    assert after.products.count() == t.products.count()
    again, _ = maintenance_jobs.insert_absent(after, prices, members, promoted)
    assert again.count() == 0


def test_conformed_copies_can_be_opened(spark, tmp_path, sf0001):
    load_jobs.load_tables(spark, sf0001, str(tmp_path))
    copy, raw = Tables(spark, f"{tmp_path}/conformed"), Tables(spark, sf0001)
    assert K.stock_on_hand(copy.unique_products()).count() == K.stock_on_hand(raw.unique_products()).count()
    yes = "upper(trim(active)) = 'S'"
    assert copy.products.where(yes).count() == raw.products.distinct().where(yes).count() > 0


def test_requests_are_judged_in_order(spark):
    ts = dt.datetime(2026, 6, 1)
    rows = [(1, "K1", "A", 10, 4, 4, ts, False, True), (2, "K1", "A", 10, 4, 3, ts + dt.timedelta(1), False, True),
            (3, "K1", "A", 10, 4, 2, ts + dt.timedelta(2), False, True), (4, "K1", "A", 10, 4, 6, ts + dt.timedelta(3), True, True),
            (5, "K1", "B", 10, 0, 5, ts, False, False), (6, None, "A", 10, 0, 8, ts, False, True),
            (7, None, "A", 10, 0, 8, ts, False, True)]
    checked = spark.createDataFrame(
        [(i, c, s, D(a), D(b), D(r), t, every, ok) for i, c, s, a, b, r, t, every, ok in rows],
        "call_id bigint, cart_id string, sku_key string, stock decimal(38,4), in_cart decimal(38,4), "
        "requested decimal(38,4), issued_at timestamp_ntz, add_all boolean, ok boolean")
    got = {r.call_id: (int(r.in_cart), int(r.requested), r.accepted) for r in T.judge_in_order(checked).collect()}
    assert got == {1: (4, 4, True), 2: (8, 3, False), 3: (8, 2, True), 4: (10, 0, False), 5: (0, 5, False),
                   6: (0, 8, True), 7: (0, 8, True)}


def test_savings_are_rounded_once(spark):
    rows = tables(spark, cart_lines=[line("K1", 1, "A", 1, "25000.00", discount="3124.99"),
                                     line("K1", 2, "A", 1, "200.00", discount="25.00"), line("K1", 3, "A", 1, "0")])
    got = {r.line_id: r.savings_pct for r in T.line_savings(rows.cart_lines).collect()}
    assert got == {1: 12, 2: 13, 3: 0}


def test_benefits_keep_a_tier_without_upper_bound(spark):
    t = tables(spark, promotions=[promo(10, ["A"], [(100, 1, 5, None, False)], [])])
    row = ("C01", "open", "d", None, dt.date(2026, 1, 1), None, None, None, None, D(6), None, None, None, 1, D(5), None,
           None, None, None)
    made = M.create_promotions(t.promotions, spark.createDataFrame([row], M.DEFINITION_COLUMNS))["created"].first()
    assert [b.tier_id for b in made.benefits] == [x.tier_id for x in made.tiers] == [101]


def test_targets_are_added_to_a_missing_list(spark):
    t = tables(spark, promotions=[promo(1, ["A"], [], [], assignments=[(5, 1, [])])])
    no_list = t.promotions.withColumn("assignments", F.transform("assignments", lambda a: a.withField(
        "targets", F.lit(None).cast("array<struct<node_id:bigint,target_type:int>>"))))
    report = M.ensure_promotion_targets(no_list, "C01", 1, 7)["report"].collect()
    assert [tuple(r) for r in report] == [(1, 1, 7, True)]
