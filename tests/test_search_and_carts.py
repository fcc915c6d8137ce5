"""Search rankings against brute force, and cart command rules."""

import datetime as dt
from decimal import Decimal as D
from pyspark.sql import functions as F

from builders import cart, customer, line, product, tables
from wholesail.operators import carts as T
from wholesail.operators import catalog as K


def calls_frame(spark, rows):
    """ADD-style calls: (call_id, issued_at, company, customer_id, store, sku, qty, unit_price, add_all)."""
    return spark.createDataFrame(rows, "call_id bigint, issued_at timestamp_ntz, company string, "
                                       "customer_id string, store string, sku string, qty decimal(18,4), "
                                       "unit_price decimal(18,4), add_all boolean")


def test_stock_check_counts_sale_and_bonus_lines(spark):
    ts = dt.datetime(2026, 6, 1)
    t = tables(spark, carts=[cart("K1")],
               cart_lines=[line("K1", 1, "A", 6), line("K1", 2, "A", 2, price="0", line_type="BONUS", origin=1)],
               products=[product("A", stock=[("S01", D("7")), ("S01", D("3")), ("S02", D("50"))])],
               customers=[customer("0000000001", routes=[(5, "S01", None)])])
    calls = calls_frame(spark, [(1, ts, "C01", "0000000001", "S02", "A", D(3), None, False),
                                (2, ts, "C01", "0000000001", "S02", "A", D(2), None, False),
                                (3, ts, "C01", "0000000001", "S02", "A", None, None, True),
                                (4, ts, "C01", "0000000001", "S02", "A", D(0), None, False)])
    routes = t.customers.select("company", F.col("customer_id").alias("customer_key"),
                                F.lit("S01").alias("route_store"))
    got = {r.call_id: (r.stock, r.in_cart, r.requested, r.accepted) for r in
           T.check_stock(calls, t.carts, t.cart_lines, routes, K.stock_on_hand(t.products)).collect()}
    assert got[1] == (D("10.0000"), D("8.0000"), D("3.0000"), False)
    assert got[2][2:] == (D("2.0000"), True)
    assert got[3][2:] == (D("2.0000"), True)
    assert got[4][2:] == (D("0.0000"), False)


def test_add_lines_merge_and_append(spark):
    ts = dt.datetime(2026, 6, 1)
    lines = [line("K1", 1, "A", 1, price="9.00"), line("K1", 4, "Z", 1, price="0", line_type="BONUS", origin=1)]
    t = tables(spark, carts=[cart("K1")], cart_lines=lines)
    acc = spark.createDataFrame(
        [(1, ts, "K1", "B", D(2), D("10.00")), (2, ts + dt.timedelta(1), "K1", "B", D(3), D("12.00")),
         (3, ts, "K1", "A", D(1), None), (4, ts + dt.timedelta(2), "K1", "C", D(1), None)],
        "call_id bigint, issued_at timestamp_ntz, cart_id string, sku_key string, requested decimal(38,4), "
        "unit_price decimal(18,4)")
    got = sorted((r.line_id, r.sku, r.qty, r.unit_price, r.line_subtotal)
                 for r in T.add_lines(acc, t.cart_lines).collect())
    assert got == [(1, "A", D("2.0000"), D("9.0000"), D("18.00000000")),
                   (5, "B", D("5.0000"), D("12.0000"), D("60.00000000")),
                   (6, "C", D("1.0000"), D("0.0000"), D("0E-8"))]


def test_status_changes_in_order(spark):
    ts = dt.datetime(2026, 6, 1)
    t = tables(spark, carts=[cart("K1", status="ENVIADO_WHATSAPP"), cart("K2", status="ACTIVE"),
                             cart("K3", status="READY")])
    calls = spark.createDataFrame(
        [(1, ts, "K1", "C01", "CANCELLED"),
         (2, ts, "K2", "C01", "cancelled "), (3, ts + dt.timedelta(1), "K2", "C01", "CANCELLED"),
         (4, ts + dt.timedelta(2), "K2", "C01", "ACTIVE"), (5, ts + dt.timedelta(3), "K2", "C01", "CANCELLED"),
         (6, ts, "K3", "C02", "CANCELLED"), (7, ts, "K9", "C01", "READY")],
        "call_id bigint, issued_at timestamp_ntz, cart_id string, company string, status string")
    got = {r.call_id: (r.rows_affected, r.status_after) for r in T.set_cart_status(calls, t.carts).collect()}
    assert got == {1: (0, "ENVIADO_WHATSAPP"), 2: (1, "CANCELLED"), 3: (0, "CANCELLED"), 4: (1, "ACTIVE"),
                   5: (1, "CANCELLED"), 6: (0, None), 7: (0, None)}


def test_get_or_create_reuses_open_cart_and_creates_once(spark):
    ts = dt.datetime(2026, 6, 1)
    t = tables(spark, carts=[cart("K1", status="ENVIADO_WHATSAPP"), cart("K0", status="ACTIVE",
                                                                          created=dt.datetime(2026, 1, 1))],
               customers=[customer("0000000001"), customer("0000000002")])
    calls = spark.createDataFrame(
        [(1, ts, "C01", "0000000001", "S01"), (2, ts, "C01", "0000000002", "S01"),
         (3, ts + dt.timedelta(1), "C01", " 0000000002", "S01")],
        "call_id bigint, issued_at timestamp_ntz, company string, customer_id string, store string")
    lists = t.customers.select("company", F.col("customer_id").alias("customer_key"),
                               F.lit("P1").alias("catalog_list"))
    res = T.start_carts(calls, t.carts, t.customers, lists)
    got = {r.call_id: (r.cart_id, r.is_new) for r in res["outcomes"].collect()}
    assert got[1] == ("K1", False)
    assert got[2][1] is True and got[3] == (got[2][0], False)
    snap = {r.cart_id: r.status for r in T.apply_start(t.carts, res).collect()}
    assert snap["K1"] == "ACTIVE" and snap[got[2][0]] == "ACTIVE" and len(snap) == 3


def test_remove_by_sku_takes_bonus_children(spark):
    lines = [line("K1", 1, "A", 3), line("K1", 2, "B", 1), line("K1", 3, "Z", 1, price="0", line_type="BONUS",
                                                                 origin=1)]
    t = tables(spark, carts=[cart("K1")], cart_lines=lines)
    calls = spark.createDataFrame([(1, "K1", None, " a "), (2, "K1", 2, None), (3, "K1", None, None),
                                   (4, "K9", None, None), (5, None, None, "A")],
                                  "call_id bigint, cart_id string, line_id int, sku string")
    got = sorted(tuple(r) for r in T.remove_lines(calls, t.carts, t.cart_lines).collect())
    assert got == [(1, "K1", 1), (1, "K1", 3), (2, "K1", 2), (3, "K1", 1), (3, "K1", 2), (3, "K1", 3)]


def test_orphan_lines_are_found_and_repaired(spark):
    from wholesail.operators import maintenance as M
    lines = [line("K1", 1, "A", 1), line("K1", 2, "GONE", 2), line("K1", 3, "OFF", 1), line("K2", 1, "GONE", 1)]
    t = tables(spark, carts=[cart("K1"), cart("K2", status="COMPLETED")], cart_lines=lines,
               products=[product("A"), product("OFF", active="N")])
    res = M.repair_orphan_lines(t.carts, t.cart_lines, t.products)
    assert sorted(tuple(r) for r in res["orphans"].select("line_id", "missing").collect()) == [(2, True), (3, False)]
    rep = res["report"].collect()
    assert [(r.cart_id, r.removed_lines, r.total) for r in rep] == [("K1", 2, D("10.0000"))]
    again = M.repair_orphan_lines(t.carts, res["lines"], t.products)["report"]
    assert again.count() == 0
