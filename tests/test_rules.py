"""Eligibility, hierarchy, labels, tax and search text rules on hand-built rows."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from builders import TS, cart, customer, line, node, product, promo, tables
from wholesail.operators import catalog as K
from wholesail.operators import customers as C
from wholesail.operators import labels as L
from wholesail.operators import promotions as P
from wholesail.plans.promotion_jobs import pricing_inputs
from wholesail.sources import schemas

AS_OF = "2026-06-30"


def keyset(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_hierarchy_depth_cap_inactive_break_and_cycle(spark):
    chain = [node(100 + i, parent=(100 + i + 1) if i < 12 else None) for i in range(13)]
    broken = [node(200, parent=201), node(201, parent=202, status=0), node(202)]
    cycle = [node(300, parent=301), node(301, parent=300)]
    t = tables(spark, hierarchy_nodes=chain + broken + cycle)
    got = P.hierarchy_ancestors(t.hierarchy_nodes)
    per = {r.node_id: r.n for r in got.groupBy("node_id").agg(F.count("*").alias("n")).collect()}
    assert per[100] == 11 and per[112] == 1 and per[200] == 1 and per[202] == 1 and per[300] == 11
    assert 201 not in per
    depths = keyset(got.where("node_id = 100"), "depth", "ancestor_id")
    assert depths == [(d, 100 + d) for d in range(11)]
    assert keyset(got.where("node_id = 300 and depth in (0, 1, 2)"), "depth", "ancestor_id") == [
        (0, 300), (1, 301), (2, 300)]


def test_checkout_and_display_rules(spark):
    cust = [customer("0000000001", geo=1, seg=50, territory="T1"), customer("0000000002", geo=1, seg=None)]
    nodes = [node(1), node(50, kind="segmento"), node(51, kind="segmento")]
    promos = [
        # geography matches, segment target does not: displayed, not eligible
        promo(1, ["A"], [], [], assignments=[(10, 1, [(1, 7), (51, 13)])]),
        # names the customer without any assignment: displayed, not eligible
        promo(2, ["A"], [], [], customer_id="0000000001", assignments=[]),
        # ends on the reference date: eligible; the day before: not; no end: not
        promo(3, ["A"], [], [], end=dt.date(2026, 6, 30)),
        promo(4, ["A"], [], [], end=dt.date(2026, 6, 29)),
        promo(5, ["A"], [], [], end=None),
        # segment target among the segment ancestors: eligible
        promo(6, ["A"], [], [], assignments=[(60, 1, [(1, 7), (50, 13)])]),
        # territory must match when set
        promo(7, ["A"], [], [], territory="t1"),
        # names another customer: neither
        promo(8, ["A"], [], [], customer_id="0000000009"),
    ]
    t = tables(spark, customers=cust, hierarchy_nodes=nodes, promotions=promos)
    closure = P.hierarchy_ancestors(t.hierarchy_nodes)
    elig = keyset(P.eligible_promotions(t.customers, t.promotions, closure, AS_OF), "customer_id", "promo_id")
    shown = keyset(P.displayable_promotions(t.customers, t.promotions, closure, AS_OF), "customer_id", "promo_id")
    # Customer 2 has no segment node, so promotion 6's segment target cannot match at checkout.
    assert elig == [("0000000001", 3), ("0000000001", 6), ("0000000001", 7), ("0000000002", 3)]
    assert shown == [("0000000001", 1), ("0000000001", 2), ("0000000001", 3), ("0000000001", 6),
                     ("0000000001", 7), ("0000000002", 1), ("0000000002", 3), ("0000000002", 6)]
    assert set(elig) <= set(shown)


def test_labels_full_and_compact(spark):
    cust = [customer("0000000001")]
    promos = [promo(1, ["A"], [(11, 1, 99999, None, False)], [(11, 1, 12.5, None, None)]),
              promo(2, ["A"], [(21, 1, 99, 3, False), (22, 5, 10, None, True)], [(21, 2, None, "B", 1)]),
              promo(3, ["A"], [(31, 100, None, None, True)], [(31, 1, 5, None, None)])]
    prods = [product("A"), product("B", name="  Agua pura  ")]
    t = tables(spark, customers=cust, promotions=promos, hierarchy_nodes=[node(1)], products=prods)
    shown = P.displayable_promotions(t.customers, t.promotions, P.hierarchy_ancestors(t.hierarchy_nodes), AS_OF)
    full = L.promotion_labels(shown, t.promotions, t.products).collect()
    compact = L.promotion_labels_compact(shown, t.promotions, t.products).collect()
    assert [r.label for r in full] == [
        "Descuentos:\n12.5% (1 o mas u)\nBonus:\npor cada 3 lleva 1 gratis de Agua pura (1-99 u)"]
    assert [r.label for r in compact] == [
        "Descuentos: 13% (1-99999 u), 5%\nBonus: por cada 3 lleva 1 gratis de Agua pura"]


def test_tax_rounding_and_default_rate(spark):
    comp = spark.createDataFrame([("C01", None)], "company string, tax_rate decimal(9,4)")
    df = spark.createDataFrame([(D("22.86"),)], "price decimal(18,4)").crossJoin(comp)
    got = df.select(K.with_tax(F.col("price"), F.coalesce("tax_rate", F.lit(K.DEFAULT_TAX_RATE)))).first()[0]
    assert got == D("25.6000")


def test_customers_who_get_the_same_promotions_are_worked_out_once(spark):
    nodes = [node(1), node(2, 1), node(50, kind="segment")]
    same = [customer(f"{n:010}", geo=2, seg=50, territory=" t1" if n % 2 else "T1") for n in range(1, 21)]
    cust = [*same, customer("0000000030", geo=1), customer("0000000031", active="N", geo=1), customer("0000000032", active=None, geo=2),
            customer("0000000033", geo=None), customer("0000000001", company="C02", geo=2)]
    promos = [promo(1, ["A"], [], [], territory="T1"), promo(2, ["A"], [], [], assignments=[(20, 1, [(1, 7), (50, 13)])]),
              promo(3, ["A"], [], [], customer_id="0000000007"), promo(4, ["A"], [], [], customer_id="0000000031"), promo(5, ["A"], [], [])]
    t = tables(spark, customers=cust, hierarchy_nodes=nodes, promotions=promos)
    closure = P.hierarchy_ancestors(t.hierarchy_nodes)
    for rule in (P.eligible_promotions, P.displayable_promotions):
        asked = []

        def counted(some):
            asked.append(some.count())
            return rule(some, t.promotions, closure, AS_OF)

        shared = P.by_audience(t.customers, t.promotions, counted)
        keys = ("company", "customer_id", "promo_id")
        assert keyset(shared, *keys) == keyset(rule(t.customers, t.promotions, closure, AS_OF), *keys)
        # The twenty alike (one of them named by a promotion), and those that differ from them.
        assert asked == [7]


def test_eligibility_of_named_pairs_is_that_of_all_pairs(spark):
    cust = [customer("0000000001", seg=50), customer("0000000002", territory="T1"), customer("0000000003", active="N")]
    promos = [promo(1, ["A"], [], []), promo(2, ["A"], [], [], assignments=[(20, 1, [(1, 7), (50, 13)])]),
              promo(3, ["A"], [], [], territory="t1"), promo(4, ["A"], [], [], customer_id="0000000003"),
              promo(5, ["A"], [], [], customer_id="0000000001")]
    t = tables(spark, customers=cust, hierarchy_nodes=[node(1), node(50)], promotions=promos)
    closure = P.hierarchy_ancestors(t.hierarchy_nodes)
    every = keyset(P.eligible_promotions(t.customers, t.promotions, closure, AS_OF), "customer_id", "promo_id")
    pairs = [("C01", c[0], p) for c in cust for p in range(1, 5) if (int(c[0]) + p) % 2 == 0]
    only = spark.createDataFrame(pairs, "company string, customer_id string, promo_id long")
    some = keyset(P.eligible_promotions(t.customers, t.promotions, closure, AS_OF, only), "customer_id", "promo_id")
    assert some and some == [x for x in every if ("C01", *x) in pairs]


def test_pricing_judges_only_promotions_that_lines_could_use(spark):
    t = tables(spark, customers=[customer("0000000001")], hierarchy_nodes=[node(1)], carts=[cart("K1")],
               cart_lines=[line("K1", 1, " A", 1)], promotions=[promo(1, ["A"], [], []), promo(2, ["B"], [], []), promo(3, ["C"], [], [])])
    chosen = spark.createDataFrame([("K1", "A", 3)], "cart_id string, sku string, promo_id long")
    assert keyset(pricing_inputs(t)[2], "customer_id", "promo_id") == [("0000000001", 1)]
    assert keyset(pricing_inputs(t, chosen=chosen)[2], "customer_id", "promo_id") == [("0000000001", 1), ("0000000001", 3)]


def test_favourites_are_ranked_without_descriptions(spark):
    invoice = {"company": "C01", "customer_id": "0000000001", "store": "S01", "invoice_no": 7, "invoiced_at": TS, "status": "N"}
    sold = {"store": "S01", "till": "1", "invoice_no": 7, "price": D("2"), "status": "N"}

    def rows(name, *values):
        return [tuple(v.get(c) for c in schemas.RAW_TABLES[name].fieldNames()) for v in values]

    t = tables(spark, customers=[customer("0000000001"), customer("0000000002")], products=[product("A")],
               invoices=rows("invoices", invoice | {"till": "1"}, invoice | {"till": "2"}, invoice | {"till": "3", "invoice_no": 8, "customer_id": "0000000002"}),
               invoice_lines=rows("invoice_lines", sold | {"line_no": 1, "sku": "X", "qty": D("3"), "description": "old name"},
                                  sold | {"line_no": 2, "sku": "X", "qty": D("3"), "description": "own name"},
                                  sold | {"line_no": 3, "sku": "A", "qty": D("5"), "description": "printed"},
                                  sold | {"line_no": 1, "invoice_no": 8, "sku": "X", "qty": D("1"), "description": "some other name"}))
    stored = {}
    found = C.favourite_product(t.customers, t.invoices, t.invoice_lines, t.products, lambda name, df: stored.setdefault(name, df))
    assert keyset(found, "customer_id", "sku", "name", "price", "total_qty") == [("0000000001", "X", "own name", D("2"), D("12")), ("0000000002", "X", "some other name", D("2"), D("1"))]
    assert "description" not in stored["favourites"].columns


def test_only_possible_favourites_travel_to_customers(spark):
    draw = random.Random(3)
    names = schemas.RAW_TABLES
    invoices, lines = [], []
    for till in range(40):  # many tills have an invoice of the same number
        for number in range(1, 5):
            head = {"store": "S01", "till": str(till), "invoice_no": number, "status": "N"}
            invoices.append(head | {"company": "C01", "customer_id": f"{draw.randrange(1, 13):010}", "invoiced_at": TS})
            for n in range(3):
                sku, qty = ("WATER", 9) if n == 0 and number != 4 else (f"P{draw.randrange(60)}", draw.choice([-20, -3, 1, 2, 5, 7]))
                lines.append(head | {"line_no": n, "sku": sku, "qty": D(qty), "price": D(1)})
    rows = {name: [tuple(v.get(c) for c in names[name].fieldNames()) for v in values]
            for name, values in (("invoices", invoices), ("invoice_lines", lines))}
    t = tables(spark, customers=[customer(f"{i:010}") for i in range(1, 13)], products=[product("WATER")], **rows)
    stored = {}
    found = C.favourite_product(t.customers, t.invoices, t.invoice_lines, t.products, lambda name, df: stored.setdefault(name, df))
    totals = {}
    for head in invoices:
        sums = totals.setdefault(head["customer_id"], Counter())
        for x in lines:
            if x["invoice_no"] == head["invoice_no"]:
                sums[x["sku"]] += x["qty"]
    expected = sorted((c, *min(((s, q) for s, q in sums.items()), key=lambda x: (-x[1], x[0]))) for c, sums in totals.items())
    assert keyset(found, "customer_id", "sku", "total_qty") == expected
    skus = {r.customer_id: set(r.skus) for r in stored["possible_favourites"].collect()}
    assert all(sku in skus[c] for c, sku, _ in expected) and sum(map(len, skus.values())) < 60
