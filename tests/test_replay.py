"""Replay of command logs in waves. Customers, carts and commands are made up for the tests."""

import datetime as dt
import random

from builders import TS, D, customer, node, product, promo, tables
from wholesail.plans import cart_jobs
from wholesail.sources import schemas
from wholesail.sources.tables import Tables


def call(number, action, customer_id="0000000001", **values):
    row = {"call_id": number, "session_id": "5020000", "issued_at": TS + dt.timedelta(minutes=number), "action": action,
           "company": "C01", "customer_id": customer_id, "store": "S01"} | values
    return tuple(row.get(c) for c in schemas.TOOL_CALLS.fieldNames())


def shop(spark, folder, calls, carts=(), lines=(), customers=("0000000001",)):
    """A shop with 10 units of each product. Two units of A earn one of B, five or more of C a discount, and three of D one more D."""
    route = [(1, "S01", None)]
    every = [promo(1, ["A"], [(1, 1, None, 2, False)], [(1, 2, None, "B", 1)]),
             promo(2, ["C"], [(2, 5, None, None, False)], [(2, 1, 10, None, None)]),
             promo(3, ["D"], [(3, 1, None, 3, False)], [(3, 2, None, "D", 1)]),
             promo(4, ["C"], [(4, 1, None, 1, False)], [(4, 2, None, "A", 1)])]
    t = tables(spark, tool_calls=list(calls), carts=list(carts), cart_lines=list(lines), promotions=every, hierarchy_nodes=[node(1)],
                  customers=[customer(c, routes=route) for c in customers],
                  products=[product(s, stock=[("S01", D("10"))]) for s in "ABCD"], companies=[("C01", "one", "P1", None, [], TS)])
    for name in schemas.RAW_TABLES:
        t.table(name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return Tables(spark, str(folder))


def random_log(dice, length, customers, carts):
    calls = []
    for number in range(length):
        who, named = dice.choice(customers), dice.choice(carts)
        action = dice.choice(["ADD"] * 6 + ["REMOVE"] * 3 + ["SET_STATUS", "SET_STATUS", "CHOOSE_PROMO", "CLEAR_PROMO", "START_CART"])
        sku = dice.choice(["A", "B", "C", "D", " A", None if action != "ADD" else "B"])
        values = {"ADD": {"sku": sku, "qty": D(dice.randrange(5)), "unit_price": D(dice.randrange(1, 4)), "add_all": dice.random() < 0.1},
                  "REMOVE": {"sku": sku, "cart_id": named, "line_id": dice.choice([None, None, 1, 3])},
                  "SET_STATUS": {"cart_id": named, "status": dice.choice(["CANCELLED", "ENVIADO_WHATSAPP", "READY", "ACTIVE"])},
                  "CHOOSE_PROMO": {"sku": sku or "C", "promo_id": dice.choice([2, 4])}, "CLEAR_PROMO": {"sku": sku}}.get(action, {})
        calls.append(call(number, action, who, **values))
    return calls


def test_stored_carts_are_complete(spark, sf0001):
    for job in (cart_jobs.get_or_create_carts, cart_jobs.add_products):
        job(spark, sf0001)
    t = Tables(spark, sf0001)
    _, after = cart_jobs._started(t, t.calls("START_CART").unionByName(t.calls("ADD")), "complete_carts")
    promised = [c for c in after.carts.columns if c not in ("expires_at", "address_id", "delivery_date")]
    assert after.carts.count() > t.carts.count()
    assert after.carts.where(" or ".join(f"{c} is null" for c in promised)).count() == 0
