"""Small hand-built tables for rule tests. Ids, names and codes are invented."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from wholesail.sources import schemas
from wholesail.sources.tables import Tables

D = Decimal
START = dt.date(2026, 1, 1)
END = dt.date(2026, 12, 31)
TS = dt.datetime(2026, 6, 1, 12, 0, 0)


def promo(pid, skus, tiers, benefits, company="C01", customer_id=None, assignments=None, start=START,
          end=END, active=1, territory=None, name=None, public=None):
    """tiers: (tier_id, min, max, per_each, is_monetary); benefits: (tier_id, type, pct, bonus_sku, free_qty)."""
    if assignments is None:
        assignments = [(pid * 10, 1, [(1, 7)])]
    return (pid, company, name or f"promo {pid}", f"internal {pid}", public, start, end, active, territory,
            customer_id, list(skus),
            [(t, D(str(a)), None if b is None else D(str(b)), None if e is None else D(str(e)), m)
             for t, a, b, e, m in tiers],
            [(t, k, None if p is None else D(str(p)), s, q) for t, k, p, s, q in benefits],
            [(a, st, list(tg)) for a, st, tg in assignments])


def customer(cid, company="C01", active="S", geo=1, seg=None, territory=None, routes=None, addresses=None,
             price_list="P1", alt=None, name=None, phones=(None, None, None)):
    return (cid, company, name, f"legal {cid}", phones[0], phones[1], phones[2], active, territory, geo, seg,
            price_list, alt, "addr", "CF", routes or [], addresses or [], TS)


def cart(cid, customer_id="0000000001", company="C01", status="ACTIVE", created=TS, total="0", store="S01"):
    z = D("0")
    return (cid, company, customer_id, store, store, z, z, D(total), status, created, created,
            created + dt.timedelta(days=7), "P1", None, "addr", "CF", "FC", "00001", None)


def line(cart_id, line_id, sku, qty, price="10.00", line_type="SALE", origin=None, discount="0"):
    q, p = D(str(qty)), D(str(price))
    sub = (q * p).quantize(D("0.0001"))
    disc = D(str(discount))
    return (cart_id, line_id, sku, line_type, q, p, sub, disc, sub - disc, origin, TS, TS)


def node(nid, parent=None, status=1, company="C01", kind="pais"):
    return (nid, parent, company, kind, f"node {nid}", status)


def product(sku, company="C01", name=None, active="S", category="Bebidas", brand="Marca", stock=None,
            images=None, portfolios=None, unit_id="UN"):
    return (sku, company, name or f"Producto {sku}", "C1", category, "B1", brand, unit_id, "unidad", active,
            images or [], portfolios, stock or [])


def tables(spark, **rows) -> Tables:
    frames = {name: spark.createDataFrame(data, schemas.RAW_TABLES[name]) for name, data in rows.items()}
    for name, schema in schemas.RAW_TABLES.items():
        frames.setdefault(name, spark.createDataFrame([], schema))
    return Tables.from_frames(spark, **frames)
