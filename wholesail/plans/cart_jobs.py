"""Cart jobs: every cart command of the tool-call log applied as one plan.

Jobs that change carts store the changed ones as the next version of the data
set (see ``wholesail.sources.versions``) and return their outcome rows. Where a
later job goes on from there, a function returns both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.functions.codes import code, status_in, ucode, wall_clock
from wholesail.operators import carts as T
from wholesail.operators import catalog as K
from wholesail.operators import promotions as P
from wholesail.plans.promotion_jobs import eligible_for_lines, reprice_active_carts, store_repricing, storing
from wholesail.session import new_output_dir
from wholesail.sources.sinks import write_and_reload
from wholesail.sources.tables import Tables
from wholesail.sources.versions import store_version

CLOCK = dt.datetime(2026, 6, 30)


def _lists(t: Tables) -> DataFrame:
    return t.customer_lookup().select("company", "customer_key", "catalog_list")


def create_carts(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return T.new_headers(t.calls("START_CART"), t.unique_customers(), _lists(t))


def _started(t: Tables, calls: DataFrame, job: str) -> tuple[DataFrame, Tables]:
    """Outcomes of get-or-create for calls, and the next version with reopened and created carts."""
    started = T.start_carts(calls, t.carts, t.unique_customers(), _lists(t))
    out = new_output_dir(t.spark, job)
    outcomes = write_and_reload(t.spark, started["outcomes"], f"{out}/outcomes")
    changed = write_and_reload(t.spark, T.apply_start(t.carts.join(started["reopened"], "cart_id", "left_semi"), started,
                                                     wall_clock(CLOCK)), f"{out}/changed")
    return outcomes, store_version(t, job, replaced={"carts": (changed.select("cart_id"), changed)})


def get_or_create_carts(spark: SparkSession, location: str) -> DataFrame:
    """Reuse or create a cart per START_CART call; these carts are stored as the next version."""
    t = Tables(spark, location)
    return _started(t, t.calls("START_CART"), "get_or_create_carts")[0]


def read_carts(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    calls = t.calls("SUMMARY").select("call_id", "cart_id", "company")
    known = calls.join(t.carts.select("cart_id", "company"), ["cart_id", "company"])
    return (known.join(t.unique_cart_lines(), "cart_id")
            .select("call_id", "line_id", "sku", "line_type", "qty", "unit_price", "line_subtotal",
                    "line_discounts", "line_total", "bonus_origin_line"))


def change_statuses(t: Tables) -> tuple[DataFrame, Tables]:
    """Outcomes of all SET_STATUS calls, and the next version with the carts' final statuses."""
    steps = write_and_reload(t.spark, T.set_cart_status(t.calls("SET_STATUS"), t.carts),
                             new_output_dir(t.spark, "status_changes"))
    final = (steps.where(F.col("status_after").isNotNull()).groupBy("cart_id")
             .agg(F.max_by("status_after", F.struct("issued_at", "call_id")).alias("status")))
    changed = t.carts.drop("status").join(final, "cart_id")
    return steps.drop("issued_at"), store_version(t, "set_cart_status", replaced={
        "carts": (final.select("cart_id"), changed)})


def set_cart_status(spark: SparkSession, location: str) -> DataFrame:
    """Status changes in call order; the changed carts are stored as the next version."""
    return change_statuses(Tables(spark, location))[0]


def validate_skus(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return T.validate_skus(t.calls("ADD"), t.unique_products())


def _route_stores(t: Tables) -> DataFrame:
    return t.customer_lookup().select("company", "customer_key", "route_store")


def _check(t: Tables, calls: DataFrame) -> DataFrame:
    return T.check_stock(calls, t.carts, t.unique_cart_lines(), _route_stores(t),
                         K.stock_on_hand(t.unique_products()))


def check_stock(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return _check(t, t.calls("ADD")).select("call_id", "stock", "in_cart", "requested", "accepted")


def _merged_lines(t: Tables, calls: DataFrame, checked: DataFrame) -> DataFrame:
    """Lines after the accepted calls of ``checked`` (with a cart and a known SKU) are merged."""
    accepted = (checked.where(F.col("accepted") & F.col("cart_id").isNotNull())
                .join(calls.select("call_id", "issued_at", "unit_price"), "call_id")
                .select("call_id", "issued_at", "cart_id", "sku_key", "requested", "unit_price"))
    return T.add_lines(accepted, t.unique_cart_lines())


def reprice_touched(t: Tables, lines: DataFrame, touched: DataFrame, job: str,
                    chosen: DataFrame | None = None) -> tuple[DataFrame, Tables]:
    """Reprices the ACTIVE carts among ``touched`` over the given lines and stores all of them."""
    carts = t.carts.join(touched, "cart_id", "left_semi")
    owners = carts.where(status_in("status", "ACTIVE")).select("company", "customer_id")
    cust = t.unique_customers().join(owners, ["company", "customer_id"], "left_semi")
    lines = lines.join(touched, "cart_id", "left_semi")
    elig = eligible_for_lines(t, cust, P.sale_lines(carts, lines), chosen)
    result = P.reprice(carts, lines, t.promotions, elig, chosen, storing(t, f"{job}_rules"), wall_clock(CLOCK))
    return store_repricing(t, touched, lines, result, job)


def merge_requests(t: Tables) -> tuple[DataFrame, Tables]:
    """Merged lines of all accepted ADD calls, and the next version with the touched carts repriced."""
    calls = t.calls("ADD")
    ok = T.validate_skus(calls, t.unique_products()).where("ok").select("call_id")
    merged = write_and_reload(t.spark, _merged_lines(t, calls, _check(t, calls).join(ok, "call_id", "left_semi")),
                              new_output_dir(t.spark, "merged_lines"))
    lines = T.merge_lines(t.unique_cart_lines(), merged, wall_clock(CLOCK))
    _, after = reprice_touched(t, lines, merged.select("cart_id").distinct(), "add_lines")
    return merged.drop("is_new"), after


def add_lines(spark: SparkSession, location: str) -> DataFrame:
    """Accepted ADD calls merged into open carts; touched carts repriced and stored."""
    return merge_requests(Tables(spark, location))[0]


def remove_requested(t: Tables) -> tuple[DataFrame, Tables]:
    """Lines that REMOVE calls delete, and the next version without them, with the touched carts repriced."""
    removed = write_and_reload(t.spark, T.remove_lines(t.calls("REMOVE"), t.carts, t.unique_cart_lines()),
                               new_output_dir(t.spark, "removed_lines"))
    lines = t.unique_cart_lines().join(removed.select("cart_id", "line_id").distinct(),
                                       ["cart_id", "line_id"], "left_anti")
    return removed, reprice_touched(t, lines, removed.select("cart_id").distinct(), "remove_lines")[1]


def remove_lines(spark: SparkSession, location: str) -> DataFrame:
    """Lines each REMOVE call deletes; the lines are removed and the carts repriced."""
    return remove_requested(Tables(spark, location))[0]


def resumable_carts(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return T.resumable_carts(t.calls("LINK"), t.carts, wall_clock(CLOCK))


def line_savings(spark: SparkSession, location: str) -> DataFrame:
    return T.line_savings(Tables(spark, location).unique_cart_lines())


def cart_summaries(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return T.cart_summaries(t.calls("SUMMARY"), t.carts, t.unique_cart_lines(), t.unique_customers(),
                            t.unique_products())


def set_chosen_promotions(spark: SparkSession, location: str) -> DataFrame:
    """Final promotion choices; per-call outcomes and repriced carts are stored."""
    t = Tables(spark, location)
    calls = t.calls("CHOOSE_PROMO").unionByName(t.calls("CLEAR_PROMO"))
    res = T.final_choices(calls, t.carts)
    out = new_output_dir(spark, "set_chosen_promotions")
    outcomes = write_and_reload(spark, res["outcomes"], f"{out}/outcomes")
    choices = write_and_reload(spark, res["choices"], f"{out}/choices")
    touched = outcomes.where("found").select("cart_id").distinct()
    reprice_touched(t, t.unique_cart_lines(), touched, "set_chosen_promotions", choices)
    return choices


def apply_chosen_promotions(spark: SparkSession, location: str) -> DataFrame:
    """Repricing of every ACTIVE cart that honours still-eligible promotion choices."""
    t = Tables(spark, location)
    calls = t.calls("CHOOSE_PROMO").unionByName(t.calls("CLEAR_PROMO"))
    return reprice_active_carts(t, "apply_chosen_promotions", T.final_choices(calls, t.carts)["choices"])[0]


def _preview(t: Tables, lines: DataFrame) -> DataFrame:
    cust = (t.unique_customers().withColumn("customer_key", code("customer_id"))
            .join(lines.select("company", F.col("customer_id").alias("customer_key")).distinct(),
                  ["company", "customer_key"], "left_semi").drop("customer_key"))
    sale = lines.withColumnRenamed("customer_id", "customer_key").join(
        cust.select("company", "customer_id", code("customer_id").alias("customer_key")), ["company", "customer_key"])
    elig = eligible_for_lines(t, cust, sale).withColumn("customer_id", code("customer_id"))
    return T.preview_promotions(lines, t.promotions, elig, t.unique_products(),
                                K.product_images(t.unique_products()))


def preview_cart_promotions(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    calls = t.calls("PROMO_CART").select("call_id", "company", code("customer_id").alias("customer_id"),
                                         "cart_id")
    lines = (calls.join(t.unique_cart_lines().where(ucode("line_type") == "SALE")
                        .select("cart_id", "sku", "qty", "line_subtotal"), "cart_id")
             .withColumn("sku_key", code("sku")))
    return _preview(t, lines)


def preview_sku_promotions(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    lines = t.calls("PROMO_SKU").select(
        "call_id", "company", code("customer_id").alias("customer_id"), code("sku").alias("sku"),
        code("sku").alias("sku_key"), F.coalesce("qty", F.lit(0).cast("decimal(18,4)")).alias("qty"),
        F.lit(0).cast("decimal(18,4)").alias("line_subtotal"))
    return _preview(t, lines)


def add_products(spark: SparkSession, location: str) -> DataFrame:
    """Whole add-to-cart job for every ADD call, answered with the cart's summary.

    Each call first gets or reopens its customer's cart (a refused call still
    does). Requests for one SKU of one cart are judged in call order, each
    against the stock left by those accepted before it. Then all accepted
    requests are merged and each touched cart is repriced once.

    One row per call and line of its cart after the job, with the cart's
    totals; a call whose cart has no lines has one row without a line.
    """
    t = Tables(spark, location)
    adds = t.calls("ADD")
    started, t = _started(t, adds, "add_products_carts")
    checked = _check(t, adds).join(T.validate_skus(adds, t.unique_products()), "call_id").join(
        adds.select("call_id", "issued_at", "add_all"), "call_id")
    judged = write_and_reload(spark, T.judge_in_order(checked), new_output_dir(spark, "judged_requests"))
    merged = write_and_reload(spark, _merged_lines(t, adds, judged), new_output_dir(spark, "merged_products"))
    lines = T.merge_lines(t.unique_cart_lines(), merged, wall_clock(CLOCK))
    _, after = reprice_touched(t, lines, merged.select("cart_id").distinct(), "add_products")
    answered = started.join(judged.drop("cart_id", "sku_key", "issued_at", "add_all"), "call_id")
    summary = after.unique_cart_lines().select("cart_id", "line_id", "sku", "line_type", "qty", "unit_price", "line_total")
    asked = after.carts.join(started.select("cart_id").distinct(), "cart_id", "left_semi")
    return answered.join(P.cart_totals(asked, after.unique_cart_lines()), "cart_id", "left").join(summary, "cart_id", "left")


def patch_headers(t: Tables, commands: DataFrame) -> tuple[DataFrame, Tables]:
    """Outcomes of header patches, and the next version with the patched carts."""
    named = commands.select("cart_id").distinct()
    res = T.patch_carts(t.carts.join(named, "cart_id", "left_semi"), commands, wall_clock(CLOCK))
    outcomes = write_and_reload(t.spark, res["outcomes"], new_output_dir(t.spark, "header_patches"))
    return outcomes, store_version(t, "patch_carts", replaced={"carts": (named, res["carts"])})


def patch_stored_lines(t: Tables, commands: DataFrame) -> tuple[DataFrame, Tables]:
    """Outcomes of line patches, and the next version with the patched lines."""
    named = commands.select("cart_id", "line_id").distinct()
    res = T.patch_lines(t.unique_cart_lines().join(named, ["cart_id", "line_id"], "left_semi"), commands, wall_clock(CLOCK))
    outcomes = write_and_reload(t.spark, res["outcomes"], new_output_dir(t.spark, "line_patches"))
    return outcomes, store_version(t, "patch_lines", replaced={"cart_lines": (named, res["cart_lines"])})


def delete_stored_carts(t: Tables, commands: DataFrame) -> tuple[DataFrame, Tables]:
    """Outcomes of delete commands, and the next version without these carts, their lines and ledger rows."""
    res = T.delete_carts(t.carts, t.cart_lines, t.cart_discounts, commands)
    outcomes = write_and_reload(t.spark, res["outcomes"], new_output_dir(t.spark, "deleted_carts"))
    gone = outcomes.where("rows_affected > 0").select("cart_id")
    return outcomes, store_version(t, "delete_carts", replaced={
        name: (gone, t.table(name).limit(0)) for name in ("carts", "cart_lines", "cart_discounts")})


# Reference SQL (DuckDB) used to check the jobs above.
READ_CARTS_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) call_id, cart_id, company FROM tool_calls
           WHERE upper(trim(action)) = 'SUMMARY')
SELECT c.call_id, l.line_id, l.sku, l.line_type, l.qty, l.unit_price, l.line_subtotal, l.line_discounts,
       l.line_total, l.bonus_origin_line
FROM c JOIN carts k ON k.cart_id = c.cart_id AND k.company = c.company
JOIN (SELECT DISTINCT ON (cart_id, line_id) * FROM cart_lines) l ON l.cart_id = c.cart_id
"""

VALIDATE_SKUS_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) call_id, company, sku FROM tool_calls WHERE upper(trim(action)) = 'ADD')
SELECT c.call_id, EXISTS (SELECT 1 FROM products p WHERE p.company = c.company
                          AND upper(trim(p.sku)) = upper(trim(c.sku)) AND upper(trim(p.active)) = 'S') AS ok
FROM c
"""

LINE_SAVINGS_SQL = """
WITH l AS (SELECT DISTINCT ON (cart_id, line_id) * FROM cart_lines),
s AS (SELECT cart_id, line_id, line_type, line_total, CAST(round(qty * unit_price, 2) AS DECIMAL(38,2)) AS subtotal
      FROM l),
v AS (SELECT *, CAST(CASE WHEN upper(trim(line_type)) = 'SALE' THEN round(subtotal - line_total, 2) ELSE 0 END
                     AS DECIMAL(38,2)) AS savings FROM s)
SELECT cart_id, line_id, subtotal, savings,
       CAST(CASE WHEN savings > 0 AND subtotal > 0
                 THEN (200 * CAST(savings * 100 AS HUGEINT) + CAST(subtotal * 100 AS HUGEINT))
                      // (2 * CAST(subtotal * 100 AS HUGEINT))
                 ELSE 0 END AS INTEGER) AS savings_pct
FROM v
"""

RESUMABLE_CARTS_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) call_id, company, customer_id, link FROM tool_calls
           WHERE upper(trim(action)) = 'LINK'),
k AS (SELECT company, trim(customer_id) AS customer_key, cart_id,
             row_number() OVER (PARTITION BY company, trim(customer_id) ORDER BY created_at DESC, cart_id) AS rn
      FROM carts
      WHERE upper(trim(status)) IN ('ACTIVE', 'ENVIADO_WHATSAPP') AND total > 0
        AND (expires_at IS NULL OR expires_at > TIMESTAMP '2026-06-30 00:00:00'))
SELECT c.call_id, k.cart_id, k.cart_id IS NOT NULL AS has_cart,
       CASE WHEN k.cart_id IS NOT NULL AND NOT coalesce(contains(c.link, 'mode='), true)
            THEN c.link || '&mode=modify' ELSE c.link END AS link
FROM c LEFT JOIN k ON k.company = c.company AND k.customer_key = trim(c.customer_id) AND k.rn = 1
"""

CART_SUMMARIES_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) call_id, cart_id, company FROM tool_calls
           WHERE upper(trim(action)) = 'SUMMARY'),
cu AS (SELECT DISTINCT ON (company, customer_id) company, customer_id, addresses FROM customers),
ad AS (SELECT company, customer_id, a FROM (SELECT company, customer_id, unnest(addresses) AS a FROM cu)
       WHERE coalesce(a.active, false)),
adm AS (SELECT company, customer_id, a.zone AS zone, a.neighbourhood AS neighbourhood,
               row_number() OVER (PARTITION BY company, customer_id ORDER BY a.address_id, a.zone,
                                  a.neighbourhood) AS rn FROM ad),
p AS (SELECT DISTINCT ON (company, trim(sku)) company, trim(sku) AS k, name FROM products
      WHERE upper(trim(active)) = 'S'),
l AS (SELECT DISTINCT ON (cart_id, line_id) * FROM cart_lines)
SELECT c.call_id,
       CAST(row_number() OVER (PARTITION BY c.call_id ORDER BY
            CASE WHEN upper(trim(l.line_type)) = 'BONUS' THEN l.bonus_origin_line ELSE l.line_id END ASC NULLS FIRST,
            CASE WHEN upper(trim(l.line_type)) = 'BONUS' THEN 1 ELSE 0 END, l.line_id) AS INTEGER) AS position,
       c.cart_id, h.status, h.subtotal, h.discounts_total, h.total, adm.zone, adm.neighbourhood, l.line_id,
       l.line_type, l.sku, coalesce(p.name, l.sku) AS name, l.qty, l.unit_price, l.line_total
FROM c JOIN carts h ON h.cart_id = c.cart_id AND h.company = c.company
JOIN l ON l.cart_id = c.cart_id
LEFT JOIN adm ON adm.company = h.company AND adm.customer_id = h.customer_id AND adm.rn = 1
LEFT JOIN p ON p.company = h.company AND p.k = trim(l.sku)
"""

CHECK_STOCK_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) * FROM tool_calls WHERE upper(trim(action)) = 'ADD'),
cu AS (SELECT DISTINCT company, customer_id, routes FROM customers),
rt AS (SELECT company, customer_id, unnest(routes) AS r FROM cu),
rs AS (SELECT company, trim(customer_id) AS ck, trim(r.store) AS store,
              row_number() OVER (PARTITION BY company, customer_id ORDER BY r.route_id, trim(r.store)) AS rn
       FROM rt WHERE r.store IS NOT NULL),
prod AS (SELECT DISTINCT ON (company, sku) * FROM products),
st AS (SELECT company, trim(lot.store) AS store, trim(sku) AS k, sum(lot.on_hand) AS on_hand
       FROM (SELECT company, sku, unnest(stock) AS lot FROM prod) GROUP BY ALL),
oc AS (SELECT company, trim(customer_id) AS ck, cart_id,
              row_number() OVER (PARTITION BY company, trim(customer_id) ORDER BY created_at DESC, cart_id) AS rn
       FROM carts WHERE upper(trim(status)) IN ('ACTIVE', 'ENVIADO_WHATSAPP')),
held AS (SELECT cart_id, trim(sku) AS k, sum(qty) AS held
         FROM (SELECT DISTINCT ON (cart_id, line_id) * FROM cart_lines) GROUP BY ALL),
j AS (SELECT c.call_id, c.qty, c.add_all, coalesce(st.on_hand, 0) AS stock, coalesce(held.held, 0) AS in_cart
      FROM c
      LEFT JOIN rs ON rs.company = c.company AND rs.ck = trim(c.customer_id) AND rs.rn = 1
      LEFT JOIN st ON st.company = c.company AND st.store = coalesce(rs.store, trim(c.store)) AND st.k = trim(c.sku)
      LEFT JOIN oc ON oc.company = c.company AND oc.ck = trim(c.customer_id) AND oc.rn = 1
      LEFT JOIN held ON held.cart_id = oc.cart_id AND held.k = trim(c.sku)),
r AS (SELECT *, CASE WHEN coalesce(add_all, false) THEN greatest(0, stock - in_cart) ELSE coalesce(qty, 0) END
                  AS requested FROM j)
SELECT call_id, CAST(stock AS DECIMAL(38,4)) AS stock, CAST(in_cart AS DECIMAL(38,4)) AS in_cart,
       CAST(requested AS DECIMAL(38,4)) AS requested, requested > 0 AND in_cart + requested <= stock AS accepted
FROM r
"""

SET_CHOSEN_PROMOTIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) * FROM tool_calls
           WHERE upper(trim(action)) IN ('CHOOSE_PROMO', 'CLEAR_PROMO')),
tc AS (SELECT company, trim(customer_id) AS ck, cart_id,
              row_number() OVER (PARTITION BY company, trim(customer_id) ORDER BY created_at DESC, cart_id) AS rn
       FROM carts WHERE upper(trim(status)) = 'ACTIVE'),
e AS (SELECT c.call_id, c.issued_at, upper(trim(c.action)) AS action, trim(c.sku) AS k, c.promo_id,
             tc.cart_id AS cart
      FROM c JOIN tc ON tc.company = c.company AND tc.ck = trim(c.customer_id) AND tc.rn = 1),
ch AS (SELECT cart, k, promo_id, issued_at, call_id,
              row_number() OVER (PARTITION BY cart, k ORDER BY issued_at DESC, call_id DESC) AS rn
       FROM e WHERE action = 'CHOOSE_PROMO')
SELECT ch.cart AS cart_id, ch.k AS sku, ch.promo_id, ch.issued_at AS chosen_at
FROM ch
WHERE ch.rn = 1 AND NOT EXISTS (
  SELECT 1 FROM e x WHERE x.action = 'CLEAR_PROMO' AND x.cart = ch.cart AND (x.k IS NULL OR x.k = ch.k)
    AND (x.issued_at > ch.issued_at OR (x.issued_at = ch.issued_at AND x.call_id > ch.call_id)))
"""

SET_CART_STATUS_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT ON (call_id) * FROM tool_calls WHERE upper(trim(action)) = 'SET_STATUS'),
j AS (SELECT c.call_id, c.cart_id, c.company, upper(trim(c.status)) AS new, upper(trim(k.status)) AS initial,
             row_number() OVER (PARTITION BY c.cart_id, c.company ORDER BY c.issued_at, c.call_id) AS step
      FROM c LEFT JOIN carts k ON k.cart_id = c.cart_id AND k.company = c.company),
fold(cart_id, company, initial, step, call_id, affected, status) AS (
  SELECT cart_id, company, initial, step, call_id,
         CASE WHEN initial IS NULL THEN 0 WHEN new <> 'CANCELLED' OR new IS NULL THEN 1
              WHEN initial IN ('ACTIVE', 'READY') THEN 1 ELSE 0 END,
         CASE WHEN initial IS NULL THEN NULL WHEN new <> 'CANCELLED' OR new IS NULL THEN new
              WHEN initial IN ('ACTIVE', 'READY') THEN 'CANCELLED' ELSE initial END
  FROM j WHERE step = 1
  UNION ALL
  SELECT j.cart_id, j.company, j.initial, j.step, j.call_id,
         CASE WHEN j.initial IS NULL THEN 0 WHEN j.new <> 'CANCELLED' OR j.new IS NULL THEN 1
              WHEN f.status IN ('ACTIVE', 'READY') THEN 1 ELSE 0 END,
         CASE WHEN j.initial IS NULL THEN NULL WHEN j.new <> 'CANCELLED' OR j.new IS NULL THEN j.new
              WHEN f.status IN ('ACTIVE', 'READY') THEN 'CANCELLED' ELSE f.status END
  FROM fold f JOIN j ON j.cart_id IS NOT DISTINCT FROM f.cart_id AND j.company IS NOT DISTINCT FROM f.company
   AND j.step = f.step + 1)
SELECT call_id, cart_id, CAST(affected AS INTEGER) AS rows_affected, status AS status_after FROM fold
"""

REMOVE_LINES_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) call_id, cart_id, line_id, upper(trim(sku)) AS k FROM tool_calls
           WHERE upper(trim(action)) = 'REMOVE'),
c2 AS (SELECT * FROM c WHERE cart_id IN (SELECT cart_id FROM carts)),
l AS (SELECT DISTINCT ON (cart_id, line_id) cart_id, line_id, upper(trim(sku)) AS k, bonus_origin_line FROM cart_lines),
direct AS (SELECT c2.call_id, c2.cart_id, l.line_id FROM c2 JOIN l ON l.cart_id = c2.cart_id
           WHERE c2.line_id IS NULL AND c2.k IS NOT NULL AND l.k = c2.k)
SELECT DISTINCT * FROM (
  SELECT c2.call_id, c2.cart_id, l.line_id FROM c2 JOIN l ON l.cart_id = c2.cart_id AND l.line_id = c2.line_id
  UNION ALL SELECT * FROM direct
  UNION ALL SELECT d.call_id, d.cart_id, l.line_id FROM direct d
            JOIN l ON l.cart_id = d.cart_id AND l.bonus_origin_line = d.line_id
  UNION ALL SELECT c2.call_id, c2.cart_id, l.line_id FROM c2 JOIN l ON l.cart_id = c2.cart_id
            WHERE c2.line_id IS NULL AND c2.k IS NULL)
"""


def _preview_sql(lines_cte: str) -> str:
    """Reference SQL of a promotion preview over the lines built by ``lines_cte``
    (call_id, company, ck, sku, qty, line_subtotal)."""
    from wholesail.plans.promotion_jobs import ELIGIBLE_PROMOTIONS_SQL
    return f"""
WITH el AS (SELECT * FROM ({ELIGIBLE_PROMOTIONS_SQL}) AS e),
lines AS ({lines_cte}),
ps AS (SELECT DISTINCT promo_id, company, trim(sku) AS sku
       FROM (SELECT promo_id, company, unnest(skus) AS sku FROM promotions)),
tr AS (SELECT promo_id, unnest(tiers) AS t FROM promotions),
bn AS (SELECT promo_id, unnest(benefits) AS b FROM promotions),
prod AS (SELECT DISTINCT ON (company, sku) * FROM products),
names AS (SELECT DISTINCT ON (company, trim(sku)) company, trim(sku) AS k, name FROM prod),
img AS (SELECT company, trim(sku) AS k, min(i.url) AS url
        FROM (SELECT company, sku, unnest(images) AS i FROM prod)
        WHERE coalesce(i.is_current, false) AND i.url IS NOT NULL GROUP BY ALL),
cand AS (SELECT lines.*, ps.promo_id FROM lines
         JOIN ps ON ps.company = lines.company AND ps.sku = trim(lines.sku)
         JOIN el ON el.company = lines.company AND trim(el.customer_id) = lines.ck AND el.promo_id = ps.promo_id),
tp AS (SELECT cand.*, tr.t.tier_id AS tier_id, tr.t.min_value AS min_value, tr.t.max_value AS max_value,
              tr.t.per_each AS per_each,
              CAST(CASE WHEN coalesce(tr.t.is_monetary, false) THEN cand.line_subtotal ELSE cand.qty END
                   AS DECIMAL(18,4)) AS pv
       FROM cand JOIN tr ON tr.promo_id = cand.promo_id),
tm AS (SELECT *, row_number() OVER (PARTITION BY call_id, sku, qty, line_subtotal, company, promo_id
                                    ORDER BY min_value DESC, tier_id) AS rn
       FROM tp WHERE min_value <= pv AND (max_value IS NULL OR pv <= max_value))
SELECT DISTINCT tm.call_id, tm.sku, CAST(tm.qty AS DECIMAL(18,4)) AS qty, tm.promo_id, p.name AS promo_name,
       coalesce(p.public_description, p.description) AS description, tm.min_value AS range_from,
       tm.max_value AS range_to, tm.per_each, bn.b.benefit_type AS benefit_type, bn.b.pct AS pct,
       bn.b.bonus_sku AS bonus_sku, names.name AS bonus_name, img.url AS bonus_image, bn.b.free_qty AS free_qty,
       CAST(CASE WHEN bn.b.benefit_type = 2 AND tm.per_each > 0
                 THEN (CAST(tm.pv * 10000 AS HUGEINT) // CAST(tm.per_each * 10000 AS HUGEINT)) * bn.b.free_qty
                 ELSE 0 END AS DECIMAL(38,4)) AS bonus_qty,
       CAST(CASE WHEN bn.b.benefit_type = 1 AND tm.line_subtotal > 0
                 THEN round(tm.line_subtotal * bn.b.pct * 0.01, 4) ELSE 0 END AS DECIMAL(18,4)) AS discount_amount
FROM tm JOIN bn ON bn.promo_id = tm.promo_id AND bn.b.tier_id = tm.tier_id
JOIN promotions p ON p.promo_id = tm.promo_id
LEFT JOIN names ON names.company = tm.company AND names.k = trim(bn.b.bonus_sku)
LEFT JOIN img ON img.company = tm.company AND img.k = trim(bn.b.bonus_sku)
WHERE tm.rn = 1
"""


PREVIEW_CART_PROMOTIONS_SQL = _preview_sql("""
  SELECT c.call_id, c.company, trim(c.customer_id) AS ck, l.sku, l.qty, l.line_subtotal
  FROM (SELECT DISTINCT ON (call_id) * FROM tool_calls WHERE upper(trim(action)) = 'PROMO_CART') c
  JOIN (SELECT DISTINCT ON (cart_id, line_id) * FROM cart_lines) l ON l.cart_id = c.cart_id
  WHERE upper(trim(l.line_type)) = 'SALE'""")

PREVIEW_SKU_PROMOTIONS_SQL = _preview_sql("""
  SELECT call_id, company, trim(customer_id) AS ck, trim(sku) AS sku, CAST(coalesce(qty, 0) AS DECIMAL(18,4)) AS qty,
         CAST(0 AS DECIMAL(18,4)) AS line_subtotal
  FROM (SELECT DISTINCT ON (call_id) * FROM tool_calls WHERE upper(trim(action)) = 'PROMO_SKU')""")

CREATE_CARTS_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) * FROM tool_calls WHERE upper(trim(action)) = 'START_CART'),
cu AS (SELECT DISTINCT ON (company, customer_id) * FROM customers),
pl AS (SELECT company, unnest(price_lists) AS l FROM companies),
act AS (SELECT DISTINCT ON (company, upper(trim(l.price_list))) company, upper(trim(l.price_list)) AS k,
               l.price_list AS code FROM pl WHERE l.active = 1),
look AS (SELECT cu.company, trim(cu.customer_id) AS ck, cu.address, cu.tax_id, coalesce(act.code, 'P1') AS clist
         FROM cu LEFT JOIN act ON act.company = cu.company AND act.k = upper(trim(cu.price_list))),
h AS (SELECT c.*, upper(sha256(concat_ws('|', 'cart', c.company, CAST(c.call_id AS VARCHAR)))) AS hx FROM c)
SELECT h.call_id,
       substr(hx, 1, 8) || '-' || substr(hx, 9, 4) || '-' || substr(hx, 13, 4) || '-' || substr(hx, 17, 4) || '-'
         || substr(hx, 21, 12) AS cart_id,
       h.company, trim(h.customer_id) AS customer_id, h.store, h.store AS warehouse, look.clist AS price_list,
       look.address, look.tax_id, CAST(0 AS DECIMAL(18,4)) AS subtotal, CAST(0 AS DECIMAL(18,4)) AS discounts_total,
       CAST(0 AS DECIMAL(18,4)) AS total, 'ACTIVE' AS status, h.issued_at AS created_at,
       h.issued_at + INTERVAL 7 DAY AS expires_at, 'FC' AS tx_type, '00001' AS billing_origin
FROM h LEFT JOIN look ON look.company = h.company AND look.ck = trim(h.customer_id)
"""

GET_OR_CREATE_CARTS_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) * FROM tool_calls WHERE upper(trim(action)) = 'START_CART'),
ex AS (SELECT company, ck, cart_id FROM (
         SELECT company, trim(customer_id) AS ck, cart_id,
                row_number() OVER (PARTITION BY company, trim(customer_id) ORDER BY created_at DESC, cart_id) AS rn
         FROM carts WHERE upper(trim(status)) IN ('ACTIVE', 'ENVIADO_WHATSAPP')) WHERE rn = 1),
f AS (SELECT company, ck, call_id AS first_call FROM (
        SELECT company, trim(customer_id) AS ck, call_id,
               row_number() OVER (PARTITION BY company, trim(customer_id) ORDER BY issued_at, call_id) AS rn
        FROM c) WHERE rn = 1),
n AS (SELECT f.*, upper(sha256(concat_ws('|', 'cart', f.company, CAST(f.first_call AS VARCHAR)))) AS hx FROM f)
SELECT c.call_id,
       coalesce(ex.cart_id, substr(n.hx, 1, 8) || '-' || substr(n.hx, 9, 4) || '-' || substr(n.hx, 13, 4) || '-'
                || substr(n.hx, 17, 4) || '-' || substr(n.hx, 21, 12)) AS cart_id,
       ex.cart_id IS NULL AND c.call_id = n.first_call AS is_new
FROM c JOIN n ON n.company IS NOT DISTINCT FROM c.company AND n.ck IS NOT DISTINCT FROM trim(c.customer_id)
LEFT JOIN ex ON ex.company = c.company AND ex.ck = trim(c.customer_id)
"""

ADD_LINES_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) * FROM tool_calls WHERE upper(trim(action)) = 'ADD'),
okc AS (SELECT c.call_id FROM c WHERE EXISTS (
          SELECT 1 FROM products p WHERE p.company = c.company AND upper(trim(p.sku)) = upper(trim(c.sku))
            AND upper(trim(p.active)) = 'S')),
cu AS (SELECT DISTINCT company, customer_id, routes FROM customers),
rt AS (SELECT company, customer_id, unnest(routes) AS r FROM cu),
rs AS (SELECT company, trim(customer_id) AS ck, trim(r.store) AS store,
              row_number() OVER (PARTITION BY company, customer_id ORDER BY r.route_id, trim(r.store)) AS rn
       FROM rt WHERE r.store IS NOT NULL),
prod AS (SELECT DISTINCT ON (company, sku) * FROM products),
st AS (SELECT company, trim(lot.store) AS store, trim(sku) AS k, sum(lot.on_hand) AS on_hand
       FROM (SELECT company, sku, unnest(stock) AS lot FROM prod) GROUP BY ALL),
oc AS (SELECT company, trim(customer_id) AS ck, cart_id,
              row_number() OVER (PARTITION BY company, trim(customer_id) ORDER BY created_at DESC, cart_id) AS rn
       FROM carts WHERE upper(trim(status)) IN ('ACTIVE', 'ENVIADO_WHATSAPP')),
cl AS (SELECT DISTINCT ON (cart_id, line_id) * FROM cart_lines),
held AS (SELECT cart_id, trim(sku) AS k, sum(qty) AS held FROM cl GROUP BY ALL),
j AS (SELECT c.call_id, c.issued_at, c.unit_price, trim(c.sku) AS k, oc.cart_id, c.qty, c.add_all,
             coalesce(st.on_hand, 0) AS stock, coalesce(held.held, 0) AS in_cart
      FROM c
      LEFT JOIN rs ON rs.company = c.company AND rs.ck = trim(c.customer_id) AND rs.rn = 1
      LEFT JOIN st ON st.company = c.company AND st.store = coalesce(rs.store, trim(c.store)) AND st.k = trim(c.sku)
      LEFT JOIN oc ON oc.company = c.company AND oc.ck = trim(c.customer_id) AND oc.rn = 1
      LEFT JOIN held ON held.cart_id = oc.cart_id AND held.k = trim(c.sku)),
r AS (SELECT *, CASE WHEN coalesce(add_all, false) THEN greatest(0, stock - in_cart) ELSE coalesce(qty, 0) END
                  AS requested FROM j),
acc AS (SELECT * FROM r WHERE requested > 0 AND in_cart + requested <= stock AND cart_id IS NOT NULL
        AND call_id IN (SELECT call_id FROM okc)),
g AS (SELECT cart_id, k, sum(requested) AS add_qty,
             arg_max(unit_price, (issued_at, call_id)) FILTER (WHERE unit_price IS NOT NULL) AS new_price,
             min((issued_at, call_id)) AS first FROM acc GROUP BY ALL),
sale AS (SELECT cart_id, trim(sku) AS k, line_id, sku, qty, unit_price,
                row_number() OVER (PARTITION BY cart_id, trim(sku) ORDER BY line_id) AS rn
         FROM cl WHERE upper(trim(line_type)) = 'SALE'),
lastl AS (SELECT cart_id, max(line_id) AS last_id FROM cl GROUP BY cart_id),
m AS (SELECT g.*, s.line_id AS eline, s.sku AS esku, s.qty AS eqty, s.unit_price AS eprice, lastl.last_id
      FROM g LEFT JOIN sale s ON s.cart_id = g.cart_id AND s.k = g.k AND s.rn = 1
      LEFT JOIN lastl ON lastl.cart_id = g.cart_id),
nr AS (SELECT *, row_number() OVER (PARTITION BY cart_id, eline IS NULL ORDER BY first) AS rk FROM m)
SELECT cart_id, CAST(CASE WHEN eline IS NOT NULL THEN eline ELSE coalesce(last_id, 0) + rk END AS INTEGER) AS line_id,
       coalesce(esku, k) AS sku, CAST(coalesce(eqty, 0) + add_qty AS DECIMAL(38,4)) AS qty,
       CAST(coalesce(new_price, eprice, 0) AS DECIMAL(18,4)) AS unit_price,
       CAST((coalesce(eqty, 0) + add_qty) * coalesce(new_price, eprice, 0) AS DECIMAL(38,4)) AS line_subtotal
FROM nr
"""


def _apply_chosen_sql() -> str:
    from wholesail.plans.promotion_jobs import APPLY_PROMOTIONS_SQL
    plain_cand = """cand AS (SELECT sl.cart_id, sl.line_id, sl.qty, sl.line_subtotal, ps.promo_id
         FROM sl JOIN ps ON ps.company = sl.company AND ps.sku = trim(sl.sku)
         JOIN el ON el.company = sl.company AND el.customer_id = sl.customer_id AND el.promo_id = ps.promo_id),"""
    assert plain_cand in APPLY_PROMOTIONS_SQL
    chosen_cand = f"""ch AS ({SET_CHOSEN_PROMOTIONS_SQL}),
valid AS (SELECT sl.cart_id, sl.line_id, ch.promo_id AS chosen FROM sl
          JOIN ch ON ch.cart_id = sl.cart_id AND ch.sku = trim(sl.sku)
          JOIN el ON el.company = sl.company AND el.customer_id = sl.customer_id AND el.promo_id = ch.promo_id),
cand AS (SELECT sl.cart_id, sl.line_id, sl.qty, sl.line_subtotal, ps.promo_id
         FROM sl JOIN ps ON ps.company = sl.company AND ps.sku = trim(sl.sku)
         JOIN el ON el.company = sl.company AND el.customer_id = sl.customer_id AND el.promo_id = ps.promo_id
         LEFT JOIN valid v ON v.cart_id = sl.cart_id AND v.line_id = sl.line_id
         WHERE v.chosen IS NULL OR ps.promo_id = v.chosen),"""
    return APPLY_PROMOTIONS_SQL.replace(plain_cand, chosen_cand)


APPLY_CHOSEN_PROMOTIONS_SQL = _apply_chosen_sql()
