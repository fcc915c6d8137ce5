"""Repricing rules: tier matching, best discount, best bonus, idempotency."""

from decimal import Decimal as D

import pytest

from builders import cart, customer, line, node, promo, tables
from wholesail.operators import promotions as P

AS_OF = "2026-06-30"


def reprice(spark, promos, lines, carts=None, customers=None, nodes=None):
    t = tables(spark, promotions=promos, cart_lines=lines, carts=carts or [cart("K1")],
               customers=customers or [customer("0000000001")], hierarchy_nodes=nodes or [node(1)])
    elig = P.eligible_promotions(t.customers, t.promotions, P.hierarchy_ancestors(t.hierarchy_nodes), AS_OF)
    return P.reprice(t.carts, t.cart_lines, t.promotions, elig)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def overlap_promos():
    return [promo(1, ["A"], [(11, 2, 6, None, False)], [(11, 1, 6, None, None)]),
            promo(2, ["A"], [(21, 2, 6, 2, False)], [(21, 2, None, "A", 1)])]


def test_discount_and_bonus_from_two_promotions(spark):
    res = reprice(spark, overlap_promos(), [line("K1", 1, "A", 4)])
    sale = res["lines"].where("line_type = 'SALE'").collect()[0]
    assert sale.line_discounts == D("2.4000") and sale.line_total == D("37.6000")
    bonus = res["lines"].where("line_type = 'BONUS'").collect()
    assert [(b.line_id, b.qty, b.bonus_origin_line, b.unit_price) for b in bonus] == [(2, D("2.0000"), 1, D("0.0000"))]


@pytest.mark.parametrize("qty,discount,free", [(1, None, None), (2, "1.2000", "1.0000"), (6, "3.6000", "3.0000"),
                                               (7, None, None)])
def test_tier_bounds_are_inclusive(spark, qty, discount, free):
    res = reprice(spark, overlap_promos(), [line("K1", 1, "A", qty)])
    d = res["discounts"].collect()
    b = res["bonuses"].collect()
    assert (str(d[0].amount) if d else None) == discount
    assert (str(b[0].qty) if b else None) == free


@pytest.mark.parametrize("qty,free", [(2, None), (7, "2.0000"), (100, None)])
def test_self_bonus_one_per_three(spark, qty, free):
    promos = [promo(3, ["A"], [(31, 1, 99, 3, False)], [(31, 2, None, "A", 1)])]
    b = reprice(spark, promos, [line("K1", 1, "A", qty)])["bonuses"].collect()
    assert (str(b[0].qty) if b else None) == free


def test_bonus_multiples(spark):
    promos = [promo(4, ["A"], [(41, 1, 99, 2, False)], [(41, 2, None, "A", 1)]),
              promo(5, ["B"], [(51, 1, 99, 6, False)], [(51, 2, None, "B", 2)])]
    b = reprice(spark, promos, [line("K1", 1, "A", 5), line("K1", 2, "B", 13)])["bonuses"]
    assert rows(b, "origin_line", "qty") == [(1, D("2.0000")), (2, D("4.0000"))]


def test_bonus_bound_to_unreached_tier_does_not_apply(spark):
    promos = [promo(6, ["A"], [(61, 1, 10, 4, False), (62, 11, 15, 4, False)],
                    [(61, 1, 5, None, None), (62, 2, None, "A", 1)])]
    res = reprice(spark, promos, [line("K1", 1, "A", 8)])
    assert res["bonuses"].count() == 0
    assert res["discounts"].collect()[0].amount == D("4.0000")


def test_highest_percent_wins_without_stacking(spark):
    promos = [promo(7, ["A"], [(71, 1, 10, None, False)], [(71, 1, 12, None, None)]),
              promo(8, ["A"], [(81, 1, 10, None, False)], [(81, 1, 5, None, None)])]
    d = reprice(spark, promos, [line("K1", 1, "A", 10)])["discounts"].collect()
    assert [(r.promo_id, r.amount) for r in d] == [(7, D("12.0000"))]


@pytest.mark.parametrize("qty,amount", [(9, None), (10, "10.0000")])
def test_monetary_tier_uses_subtotal(spark, qty, amount):
    promos = [promo(9, ["A"], [(91, 100, None, None, True)], [(91, 1, 10, None, None)])]
    d = reprice(spark, promos, [line("K1", 1, "A", qty)])["discounts"].collect()
    assert (str(d[0].amount) if d else None) == amount


def test_discount_accepts_any_matching_tier(spark):
    promos = [promo(10, ["A"], [(101, 1, 20, None, False), (102, 10, 20, None, False)],
                    [(101, 1, 8, None, None), (102, 1, 3, None, None)])]
    d = reprice(spark, promos, [line("K1", 1, "A", 12)])["discounts"].collect()
    assert d[0].amount == D("9.6000")


def test_benefit_without_tier_applies_to_any_tier(spark):
    promos = [promo(11, ["A"], [(111, 1, 10, None, False)], [(None, 1, 5, None, None)])]
    d = reprice(spark, promos, [line("K1", 1, "A", 4)])["discounts"].collect()
    assert d[0].amount == D("2.0000")


def test_only_active_carts_and_sale_lines_are_repriced(spark):
    carts = [cart("K1"), cart("K2", status="COMPLETED"), cart("K3", status=" active ")]
    lines = [line("K1", 1, "A", 4), line("K2", 1, "A", 4), line("K3", 1, "A", 4),
             line("K1", 2, "A", 1, price="0", line_type="BONUS", origin=1)]
    res = reprice(spark, overlap_promos(), lines, carts=carts)
    got = rows(res["lines"], "cart_id", "line_id", "line_type")
    assert got == [("K1", 1, "SALE"), ("K1", 2, "BONUS"), ("K3", 1, "SALE"), ("K3", 2, "BONUS")]


def test_bonus_lines_are_numbered_after_last_non_bonus_line(spark):
    promos = [promo(12, ["A", "B"], [(121, 1, 99, 1, False)], [(121, 2, None, "Z", 1)])]
    lines = [line("K1", 3, "B", 2), line("K1", 7, "A", 1), line("K1", 9, "Z", 5, price="0", line_type="BONUS",
                                                                  origin=3)]
    b = reprice(spark, promos, lines)["bonuses"]
    assert rows(b, "line_id", "origin_line", "sku") == [(8, 3, "Z"), (9, 7, "Z")]


def test_repricing_is_idempotent(spark):
    promos = overlap_promos() + [promo(13, ["B"], [(131, 1, 99, 2, False)], [(131, 2, None, "B", 1),
                                                                            (131, 1, 7.5, None, None)])]
    lines = [line("K1", 1, "A", 4), line("K1", 2, "B", 5), line("K1", 3, "C", 1)]
    first = reprice(spark, promos, lines)["lines"]
    cols = ["cart_id", "line_id", "sku", "line_type", "qty", "unit_price", "line_subtotal", "line_discounts",
            "line_total", "bonus_origin_line"]
    again_input = [tuple(r) + (None, None) for r in first.select(*cols).collect()]
    import datetime as dt
    again_input = [r[:10] + (dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 1)) for r in again_input]
    second = reprice(spark, promos, again_input)["lines"]
    assert rows(first, *cols, "discount_promo_id") == rows(second, *cols, "discount_promo_id")


def test_cart_totals_sum_every_line_and_zero_for_empty(spark):
    t = tables(spark, carts=[cart("K1"), cart("K2")],
               cart_lines=[line("K1", 1, "A", 2, discount="1"), line("K1", 2, "B", 1, price="0", line_type="BONUS")])
    got = {r.cart_id: (r.subtotal, r.discounts_total, r.total) for r in P.cart_totals(t.carts, t.cart_lines).collect()}
    assert got == {"K1": (D("20.0000"), D("1.0000"), D("19.0000")), "K2": (D("0.0000"),) * 3}


def test_match_tiers_flags_highest_lower_bound(spark):
    t = tables(spark, carts=[cart("K1")], cart_lines=[line("K1", 1, "A", 12)],
               promotions=[promo(14, ["A"], [(141, 1, 20, None, False), (142, 10, 20, None, False),
                                              (143, 13, None, None, False)], [])])
    got = rows(P.match_tiers(P.sale_lines(t.carts, t.cart_lines, active_only=False), t.promotions),
               "tier_id", "is_top")
    assert got == [(141, False), (142, True)]


def test_previews_show_only_benefits_of_the_top_tier(spark):
    from wholesail.operators import carts as T
    from wholesail.operators import catalog as K
    from builders import product
    promos = [promo(20, ["A"], [(201, 1, 20, None, False), (202, 10, 20, None, False)],
                    [(201, 1, 8, None, None), (202, 1, 3, None, None)]),
              promo(21, ["A"], [(211, 1, 10, None, False)], [(None, 1, 5, None, None)]),
              promo(22, ["A"], [(221, 100, None, None, True)], [(221, 1, 10, None, None)]),
              promo(23, ["A"], [(231, 1, 99, 3, False)], [(231, 2, None, "B", 1)])]
    t = tables(spark, promotions=promos, customers=[customer("0000000001")], hierarchy_nodes=[node(1)],
               products=[product("A"), product("B", name="Bono", images=[("u1", True)])])
    elig = P.eligible_promotions(t.customers, t.promotions, P.hierarchy_ancestors(t.hierarchy_nodes), AS_OF)
    lines = spark.createDataFrame(
        [(1, "C01", "0000000001", "A", "A", D("12"), D("120")), (2, "C01", "0000000001", "A", "A", D("7"), D("0"))],
        "call_id bigint, company string, customer_id string, sku string, sku_key string, qty decimal(18,4), "
        "line_subtotal decimal(18,4)")
    got = T.preview_promotions(lines, t.promotions, elig, t.products, K.product_images(t.products))
    rows = sorted((r.call_id, r.promo_id, r.benefit_type, r.pct, r.discount_amount, r.bonus_qty, r.bonus_name,
                   r.bonus_image) for r in got.collect())
    assert rows == [
        (1, 20, 1, D("3.0000"), D("3.6000"), D("0.0000"), None, None),
        (1, 22, 1, D("10.0000"), D("12.0000"), D("0.0000"), None, None),
        (1, 23, 2, None, D("0.0000"), D("4.0000"), "Bono", "u1"),
        (2, 20, 1, D("8.0000"), D("0.0000"), D("0.0000"), None, None),
        (2, 23, 2, None, D("0.0000"), D("2.0000"), "Bono", "u1")]
