"""Maintenance jobs, cart patches and deletes, templates and the FAQ loader.

Template texts, FAQ lines and ids are made up for the tests.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from builders import cart, line, product, promo, tables
from wholesail.functions.codes import wall_clock
from wholesail.operators import carts as T
from wholesail.operators import maintenance as M
from wholesail.operators import templates as TP
from wholesail.sources import schemas
from wholesail.sources.faq import load_faq

NOW = dt.datetime(2026, 6, 30)


def test_extend_promotions_twice_changes_nothing_more(spark):
    t = tables(spark, promotions=[promo(1, ["A"], [], [], end=dt.date(2026, 5, 1)),
                                  promo(2, ["A"], [], [], end=None), promo(3, ["A"], [], [], end=dt.date(2027, 3, 1))])
    keys = t.promotions.select("promo_id")
    first = M.extend_promotions(t.promotions, keys, dt.date(2026, 12, 31))
    got = {r.promo_id: (r.new_end_date, r.changed) for r in first["report"].collect()}
    assert got == {1: (dt.date(2026, 12, 31), True), 2: (None, False), 3: (dt.date(2027, 3, 1), False)}
    second = M.extend_promotions(first["promotions"], keys, dt.date(2026, 12, 31))
    assert not any(r.changed for r in second["report"].collect())


def test_ensure_targets_adds_once(spark):
    t = tables(spark, promotions=[promo(1, ["A"], [], [], assignments=[(5, 1, [(9, 7)]), (4, 1, [])]),
                                  promo(2, ["A"], [], [], assignments=[]),
                                  promo(3, ["A"], [], [], assignments=[(7, 1, [(1, 7)])]),
                                  promo(4, ["A"], [], [], customer_id="0000000001", assignments=[])])
    first = M.ensure_promotion_targets(t.promotions, "C01", 1, 7)
    rep = sorted(tuple(r) for r in first["report"].collect())
    assert rep == [(1, 1, 7, True), (2, 1, 7, True), (3, 1, 7, False)]
    new_ids = [a.assignment_id for r in first["promotions"].where("promo_id = 2").collect() for a in r.assignments]
    assert new_ids == [8]
    again = M.ensure_promotion_targets(first["promotions"], "C01", 1, 7)
    assert not any(r.added for r in again["report"].collect())


def test_price_backfill_clone_and_insert_missing(spark):
    prices = [("C01", "P1", "A", "UN", D("5"), D("1")), ("C01", "P1", "A", "CJ", D("50"), D("12")),
              ("C01", "P1", "B", "UN", D("7"), D("1")), ("C01", "P60", "B", "CJ", D("70"), D("12")),
              ("C01", "P1", "C", "UN", D("0"), D("1")), ("C01", "P7", "A", "UN", D("6"), D("1"))]
    t = tables(spark, prices=prices, products=[product("A", portfolios=[1]), product("B", portfolios=[1, 2]),
                                               product("C", portfolios=[2])])
    back = M.backfill_portfolio_prices(t.products, t.prices, "C01", 1, "P1", "P60")
    # The source price is the list price (lowest unit code, here CJ); the new row uses the base unit.
    assert sorted(tuple(r) for r in back.collect()) == [("C01", "P60", "A", "UN", D("50.0000"), D("1.0000"))]
    skus = spark.createDataFrame([(" A ",), ("C",)], "sku string")
    cloned = M.clone_prices(t.prices, skus, "C01", "P1", "P7")
    assert sorted((r.sku, r.unit_id) for r in cloned.collect()) == [("A", "CJ")]
    ins = M.insert_missing(t.prices, cloned, ["company", "price_list", "sku", "unit_id"])
    again = M.insert_missing(ins["table"], cloned, ["company", "price_list", "sku", "unit_id"])
    assert ins["inserted"].count() == 1 and again["inserted"].count() == 0


def test_create_promotions_expands_and_skips_existing(spark):
    t = tables(spark, promotions=[promo(10, ["A"], [(100, 1, 5, None, False)], [(100, 1, 5, None, None)],
                                        assignments=[(70, 1, [(1, 7)])])])
    rows = [("C01", "nueva", "d", None, dt.date(2026, 1, 1), dt.date(2026, 12, 31), None, None, "A", D(1), D(9),
             D(3), False, 2, None, "B", 1, 1, 7),
            ("C01", "nueva", "d", None, dt.date(2026, 1, 1), dt.date(2026, 12, 31), None, None, "B", D(1), D(9),
             D(3), False, 1, D(5), "B", None, 5, 13),
            ("C01", "promo 10", "d", None, dt.date(2026, 1, 1), dt.date(2026, 12, 31), None, None, "A", None,
             None, None, None, None, None, None, None, None, None)]
    defs = spark.createDataFrame(rows, M.DEFINITION_COLUMNS)
    res = M.create_promotions(t.promotions, defs)
    made = res["created"].collect()
    assert len(made) == 1
    p = made[0]
    assert p.promo_id == 11 and p.skus == ["A", "B"] and [x.tier_id for x in p.tiers] == [101]
    assert sorted((b.benefit_type, b.bonus_sku) for b in p.benefits) == [(1, None), (2, "B")]
    assert p.assignments[0].assignment_id == 71 and len(p.assignments[0].targets) == 2
    assert M.create_promotions(res["promotions"], defs)["created"].count() == 0


def test_patch_and_delete_carts(spark):
    t = tables(spark, carts=[cart("K1"), cart("K2")], cart_lines=[line("K1", 1, "A", 2), line("K2", 1, "A", 1)])
    cmds = spark.createDataFrame(
        [(1, dt.datetime(2026, 6, 1), "K1", "READY", None), (2, dt.datetime(2026, 6, 2), "K1", None, D("9")),
         (3, dt.datetime(2026, 6, 1), "K9", "READY", None)],
        "call_id bigint, issued_at timestamp_ntz, cart_id string, status string, total decimal(18,4)")
    res = T.patch_carts(t.carts, cmds, wall_clock(NOW))
    k1 = res["carts"].where("cart_id = 'K1'").first()
    assert (k1.status, k1.total) == ("READY", D("9.0000"))
    assert {r.call_id: r.rows_affected for r in res["outcomes"].collect()} == {1: 1, 2: 1, 3: 0}
    lcmd = spark.createDataFrame([(1, dt.datetime(2026, 6, 1), "K1", 1, D("5"))],
                                 "call_id bigint, issued_at timestamp_ntz, cart_id string, line_id int, qty decimal(18,4)")
    pl = T.patch_lines(t.cart_lines, lcmd, wall_clock(NOW))["cart_lines"].where("cart_id = 'K1'").first()
    assert pl.qty == D("5.0000") and pl.line_subtotal == D("20.0000")
    ledger = spark.createDataFrame([("K1", 1, 1, "1", 5, 1, D("1"), D("1"), "5", "n", "P")], schemas.CART_DISCOUNTS)
    dels = spark.createDataFrame([(1, "K1", "C01"), (2, "K2", "C02")], "call_id bigint, cart_id string, company string")
    d = T.delete_carts(t.carts, t.cart_lines, ledger, dels)
    assert [r.cart_id for r in d["carts"].collect()] == ["K2"]
    assert [r.cart_id for r in d["cart_lines"].collect()] == ["K2"] and d["ledger"].count() == 0
    assert {r.call_id: r.rows_affected for r in d["outcomes"].collect()} == {1: 1, 2: 0}


def test_templates_nest_and_flatten(spark):
    tpl = spark.createDataFrame([("C01", 1, "bienvenida", "es", "UTILITY", True, False),
                                 ("C01", 2, "vieja", "es", "UTILITY", True, True)], TP.TEMPLATE_COLUMNS)
    comp = spark.createDataFrame([(1, 10, 2, "BODY", None, "Hola {{1}}"), (1, 11, 1, "HEADER", "IMAGE", None),
                                  (1, 12, 3, "BUTTONS", None, None), (2, 20, 1, "BODY", None, "x")],
                                 TP.COMPONENT_COLUMNS)
    btn = spark.createDataFrame([(12, 2, "URL", "Ver", "https://example.invalid", None),
                                 (12, 1, "QUICK_REPLY", "Si", None, None)], TP.BUTTON_COLUMNS)
    med = spark.createDataFrame([(11, "m2"), (11, "m1")], TP.MEDIA_COLUMNS)
    ex = spark.createDataFrame([(10, 2, "Luis"), (10, 1, "Ana")], TP.EXAMPLE_COLUMNS)
    nested = TP.nest_templates(tpl, comp, btn, med, ex)
    assert [r.template_id for r in nested.collect()] == [1]
    flat = TP.flatten_templates(nested).first()
    assert (flat.header, flat.header_media, flat.body, flat.footer) == (None, "m1", "Hola {{1}}", None)
    assert [b.text for b in flat.buttons] == ["Si", "Ver"] and flat.variables == ["Ana", "Luis"]


def test_faq_splits_at_first_comma(spark):
    folder = tempfile.mkdtemp(prefix="faq-test-")
    with open(os.path.join(folder, "faq.csv"), "w", encoding="utf-8") as f:
        f.write('pregunta,respuesta\nq,one, two\nq2,"x, y"\n\nq3,"dice ""hola"", ya"\n')
    got = [tuple(r) for r in load_faq(spark, folder).collect()]
    assert got == [("q", "one, two"), ("q2", "x, y"), ("q3", 'dice "hola", ya')]
