"""Promotion and repricing jobs over a data set folder.

``REFERENCE_DATE`` is the business day the rules are evaluated on; the
operator functions take it as an argument, so a scheduled run passes its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.functions.codes import status_in, wall_clock
from wholesail.functions.money import SUM
from wholesail.operators import promotions as P
from wholesail.session import new_output_dir
from wholesail.sources.sinks import write_and_reload
from wholesail.sources.tables import Tables
from wholesail.sources.versions import store_version

REFERENCE_DATE = "2026-06-30"


def hierarchy_ancestors(spark: SparkSession, location: str) -> DataFrame:
    return P.hierarchy_ancestors(Tables(spark, location).hierarchy_nodes).select(
        "node_id", "ancestor_id", "depth")


def eligible_for(t: Tables, customers: DataFrame, as_of=REFERENCE_DATE) -> DataFrame:
    return P.by_audience(customers, t.promotions,
                         lambda some: P.eligible_promotions(some, t.promotions, t.closure(), as_of))


def displayable_for(t: Tables, customers: DataFrame, as_of=REFERENCE_DATE) -> DataFrame:
    return P.by_audience(customers, t.promotions,
                         lambda some: P.displayable_promotions(some, t.promotions, t.closure(), as_of))


def eligible_promotions(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return eligible_for(t, t.unique_customers())


def displayable_promotions(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return displayable_for(t, t.unique_customers())


def match_tiers(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    lines = P.sale_lines(t.carts, t.unique_cart_lines(), active_only=False)
    return P.match_tiers(lines, t.promotions).select(
        "cart_id", "line_id", "promo_id", "tier_id", "pivot", "is_top")


def cart_customers(t: Tables) -> DataFrame:
    """Customers that own an ACTIVE cart: the only ones repricing needs rules for."""
    owners = t.carts.where(status_in("status", "ACTIVE")).select("company", "customer_id")
    return t.unique_customers().join(owners, ["company", "customer_id"], "left_semi")


def eligible_for_lines(t: Tables, customers: DataFrame, sale: DataFrame, chosen: DataFrame | None = None,
                       as_of=REFERENCE_DATE) -> DataFrame:
    """Eligibility of ``customers`` for the promotions that their SALE lines or choices bring into question.

    These pairs are stored first, so that the lines are read once. Repeated lines do no harm.
    """
    asked = P.promotions_in_question(sale, P.valid_headers(t.promotions, as_of), chosen)
    asked = write_and_reload(t.spark, asked, new_output_dir(t.spark, "promotions_in_question"))
    return P.eligible_promotions(customers, t.promotions, t.closure(), as_of, asked)


def pricing_inputs(t: Tables, as_of=REFERENCE_DATE, chosen: DataFrame | None = None):
    """Cart lines, SALE lines of ACTIVE carts, and their owners' stored eligibility for what these lines could use."""
    lines = t.unique_cart_lines()
    sale = P.sale_lines(t.carts, lines)
    elig = t.derived("cart_eligibility" if chosen is None else "chosen_eligibility",
                     lambda: eligible_for_lines(t, cart_customers(t), P.sale_lines(t.carts, t.cart_lines), chosen, as_of))
    return lines, sale, elig


def storing(t: Tables, job: str):
    """A ``store`` callback for ``reprice`` that writes each table once and reads it back."""
    out = new_output_dir(t.spark, job)
    return lambda name, df: write_and_reload(t.spark, df, f"{out}/{name}")


def best_discounts(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    _, sale, elig = pricing_inputs(t)
    return P.best_discounts(sale, t.promotions, elig)


def discount_ledger(spark: SparkSession, location: str) -> DataFrame:
    return P.discount_ledger(best_discounts(spark, location))


def best_bonuses(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    lines, sale, elig = pricing_inputs(t)
    kept = lines.join(t.carts.where(status_in("status", "ACTIVE")).select("cart_id"), "cart_id", "left_semi")
    return P.best_bonuses(sale, kept, t.promotions, elig)


def cart_totals(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return P.cart_totals(t.carts, t.unique_cart_lines())


def store_repricing(t: Tables, touched: DataFrame, lines: DataFrame, result: dict[str, DataFrame],
                    job: str) -> tuple[DataFrame, Tables]:
    """Stores the carts of ``touched`` (cart_id) as they are after a repricing.

    ``lines`` are the current lines that ``result`` was made from. Carts that
    are not ACTIVE keep these lines and the ledger rows that belong to them;
    the header of every touched cart gets the sums of its lines. Returns the
    repriced lines and the next version of the tables.
    """
    repriced = write_and_reload(t.spark, result["lines"], new_output_dir(t.spark, f"{job}_lines"))
    headers = t.carts.join(touched, "cart_id", "left_semi")
    idle = headers.where(~status_in("status", "ACTIVE")).select("cart_id")
    idle_lines = lines.join(idle, "cart_id", "left_semi")
    ledger = t.cart_discounts.join(idle_lines, ["cart_id", "line_id"], "left_semi")
    after = repriced.select(*idle_lines.columns).unionByName(idle_lines)
    return repriced.select(*P.REPRICED_COLUMNS), store_version(t, job, replaced={
        "cart_lines": (touched, after), "carts": (touched, P.with_totals(headers, after)),
        "cart_discounts": (touched, result["ledger"].unionByName(ledger))})


def reprice_active_carts(t: Tables, job: str = "apply_promotions", chosen: DataFrame | None = None):
    """Reprices and stores every ACTIVE cart; returns the repriced lines and the next version of the tables."""
    lines, _, elig = pricing_inputs(t, chosen=chosen)
    result = P.reprice(t.carts, lines, t.promotions, elig, chosen, storing(t, f"{job}_rules"), wall_clock(REFERENCE_DATE))
    return store_repricing(t, t.carts.where(status_in("status", "ACTIVE")).select("cart_id"), lines, result, job)


def apply_promotions(spark: SparkSession, location: str) -> DataFrame:
    """Flagship repricing of every ACTIVE cart; lines, ledger and headers are stored as the next version."""
    return reprice_active_carts(Tables(spark, location))[0]


def promotion_cost_report(spark: SparkSession, location: str) -> DataFrame:
    """Discount money and free units each promotion grants across ACTIVE carts."""
    t = Tables(spark, location)
    lines, sale, elig = pricing_inputs(t)
    kept = lines.join(t.carts.where(status_in("status", "ACTIVE")).select("cart_id"), "cart_id", "left_semi")
    disc = P.best_discounts(sale, t.promotions, elig).select(
        "promo_id", "cart_id", F.lit(1).alias("d_line"), F.col("amount").cast(SUM).alias("d_amount"),
        F.lit(0).alias("b_line"), F.lit(0).cast(SUM).alias("b_units"))
    bon = P.best_bonuses(sale, kept, t.promotions, elig).select(
        "promo_id", "cart_id", F.lit(0).alias("d_line"), F.lit(0).cast(SUM).alias("d_amount"),
        F.lit(1).alias("b_line"), F.col("qty").cast(SUM).alias("b_units"))
    both = disc.unionByName(bon)
    agg = both.groupBy("promo_id").agg(
        F.sum("d_line").cast("bigint").alias("discounted_lines"),
        F.sum("d_amount").cast(SUM).alias("discount_amount"),
        F.sum("b_line").cast("bigint").alias("bonus_lines"),
        F.sum("b_units").cast(SUM).alias("bonus_units"),
        F.countDistinct("cart_id").alias("carts"))
    return (agg.join(t.promotions.select("promo_id", "company"), "promo_id", "left")
            .select("promo_id", "company", "discounted_lines", "discount_amount", "bonus_lines",
                    "bonus_units", "carts"))


def promotion_reach(spark: SparkSession, location: str) -> DataFrame:
    """Per promotion, customers who can receive it at checkout and who see it advertised."""
    t = Tables(spark, location)
    cust = t.unique_customers()
    e = eligible_for(t, cust).groupBy("promo_id").agg(F.count(F.lit(1)).alias("e"))
    d = displayable_for(t, cust).groupBy("promo_id").agg(F.count(F.lit(1)).alias("d"))
    return (t.promotions.select("promo_id", "company").join(e, "promo_id", "left").join(d, "promo_id", "left")
            .select("promo_id", "company",
                    F.coalesce("e", F.lit(0)).cast("bigint").alias("eligible_customers"),
                    F.coalesce("d", F.lit(0)).cast("bigint").alias("displayed_customers")))


# Reference SQL (DuckDB) used to check the jobs above.
HIERARCHY_ANCESTORS_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT ON (node_id) * FROM hierarchy_nodes),
walk(node_id, ancestor_id, depth, next_id) AS (
  SELECT node_id, node_id, 0, parent_id FROM n WHERE status = 1
  UNION ALL
  SELECT w.node_id, p.node_id, w.depth + 1, p.parent_id
  FROM walk w JOIN n p ON p.node_id = w.next_id
  WHERE p.status = 1 AND w.depth < 10)
SELECT node_id, ancestor_id, CAST(depth AS INTEGER) AS depth FROM walk
"""

CART_TOTALS_SQL = """
SELECT c.cart_id,
       CAST(coalesce(sum(l.line_subtotal), 0) AS DECIMAL(38,4)) AS subtotal,
       CAST(coalesce(sum(l.line_discounts), 0) AS DECIMAL(38,4)) AS discounts_total,
       CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(38,4)) AS total
FROM carts c LEFT JOIN (SELECT DISTINCT ON (cart_id, line_id) * FROM cart_lines) l ON l.cart_id = c.cart_id
GROUP BY c.cart_id
"""

MATCH_TIERS_SQL = """
WITH l AS (SELECT l.cart_id, l.line_id, l.sku, l.qty, l.line_subtotal, c.company
           FROM (SELECT DISTINCT ON (cart_id, line_id) * FROM cart_lines) l JOIN carts c ON c.cart_id = l.cart_id
           WHERE upper(trim(l.line_type)) = 'SALE'),
s AS (SELECT DISTINCT promo_id, company, trim(sku) AS sku
      FROM (SELECT promo_id, company, unnest(skus) AS sku FROM promotions)),
t AS (SELECT promo_id, unnest(tiers) AS tr FROM promotions),
m AS (SELECT l.cart_id, l.line_id, s.promo_id, t.tr.tier_id AS tier_id, t.tr.min_value AS min_value,
             t.tr.max_value AS max_value,
             CASE WHEN coalesce(t.tr.is_monetary, false) THEN l.line_subtotal ELSE l.qty END AS "pivot"
      FROM l JOIN s ON s.company = l.company AND s.sku = trim(l.sku) JOIN t ON t.promo_id = s.promo_id)
SELECT cart_id, line_id, promo_id, tier_id, CAST("pivot" AS DECIMAL(18,4)) AS pivot,
       row_number() OVER (PARTITION BY cart_id, line_id, promo_id ORDER BY min_value DESC, tier_id) = 1 AS is_top
FROM m WHERE min_value <= "pivot" AND (max_value IS NULL OR "pivot" <= max_value)
"""

ELIGIBLE_PROMOTIONS_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT ON (node_id) * FROM hierarchy_nodes),
walk(node_id, ancestor_id, depth, next_id, ancestor_company) AS (
  SELECT node_id, node_id, 0, parent_id, company FROM n WHERE status = 1
  UNION ALL
  SELECT w.node_id, p.node_id, w.depth + 1, p.parent_id, p.company
  FROM walk w JOIN n p ON p.node_id = w.next_id
  WHERE p.status = 1 AND w.depth < 10),
c AS (SELECT DISTINCT ON (company, customer_id) * FROM customers),
geo AS (SELECT c.company, c.customer_id, w.ancestor_id, w.ancestor_company
        FROM c JOIN walk w ON w.node_id = c.geo_node WHERE upper(trim(c.active)) = 'S'),
seg AS (SELECT c.company, c.customer_id, w.ancestor_id, w.ancestor_company
        FROM c JOIN walk w ON w.node_id = c.segment_node WHERE upper(trim(c.active)) = 'S'),
h AS (SELECT * FROM promotions WHERE active = 1 AND start_date <= DATE '2026-06-30'
      AND end_date IS NOT NULL AND DATE '2026-06-30' <= end_date),
a AS (SELECT h.promo_id, h.company, unnest(h.assignments) AS asg FROM h WHERE h.customer_id IS NULL),
tg AS (SELECT promo_id, company, asg.assignment_id AS assignment_id, unnest(asg.targets) AS tt FROM a),
targets AS (SELECT promo_id, company, assignment_id, tt.node_id AS node_id, tt.target_type AS target_type FROM tg),
by_target AS (
  SELECT DISTINCT g.company, g.customer_id, t.promo_id
  FROM targets t JOIN geo g ON g.company = t.company AND g.ancestor_id = t.node_id AND g.ancestor_company = t.company
  WHERE NOT EXISTS (SELECT 1 FROM targets s WHERE s.promo_id = t.promo_id AND s.assignment_id = t.assignment_id
                    AND s.target_type = 13)
     OR EXISTS (SELECT 1 FROM targets s JOIN seg x ON x.ancestor_id = s.node_id AND x.ancestor_company = s.company
                WHERE s.promo_id = t.promo_id AND s.assignment_id = t.assignment_id AND s.target_type = 13
                  AND x.company = g.company AND x.customer_id = g.customer_id)),
named AS (
  SELECT c.company, c.customer_id, h.promo_id FROM c JOIN h ON h.company = c.company
   AND trim(h.customer_id) = trim(c.customer_id) AND len(h.assignments) > 0
   AND (h.territory IS NULL OR upper(trim(h.territory)) = upper(trim(c.territory)))),
opened AS (
  SELECT b.company, b.customer_id, b.promo_id FROM by_target b
  JOIN h ON h.promo_id = b.promo_id
  JOIN c ON c.company = b.company AND c.customer_id = b.customer_id
  WHERE h.territory IS NULL OR upper(trim(h.territory)) = upper(trim(c.territory)))
SELECT DISTINCT * FROM (SELECT * FROM opened UNION ALL SELECT * FROM named)
"""

_RULE_CTES = """
WITH RECURSIVE n AS (SELECT DISTINCT ON (node_id) * FROM hierarchy_nodes),
walk(node_id, ancestor_id, depth, next_id, ancestor_company) AS (
  SELECT node_id, node_id, 0, parent_id, company FROM n WHERE status = 1
  UNION ALL
  SELECT w.node_id, p.node_id, w.depth + 1, p.parent_id, p.company
  FROM walk w JOIN n p ON p.node_id = w.next_id
  WHERE p.status = 1 AND w.depth < 10),
c AS (SELECT DISTINCT ON (company, customer_id) * FROM customers),
anc AS (SELECT c.company, c.customer_id, w.ancestor_id, w.ancestor_company
        FROM c JOIN walk w ON w.node_id = c.geo_node WHERE upper(trim(c.active)) = 'S'
        UNION ALL
        SELECT c.company, c.customer_id, w.ancestor_id, w.ancestor_company
        FROM c JOIN walk w ON w.node_id = c.segment_node WHERE upper(trim(c.active)) = 'S'),
h AS (SELECT * FROM promotions WHERE active = 1 AND start_date <= DATE '2026-06-30'
      AND end_date IS NOT NULL AND DATE '2026-06-30' <= end_date),
a AS (SELECT h.promo_id, h.company, unnest(h.assignments) AS asg FROM h WHERE h.customer_id IS NULL),
tg AS (SELECT promo_id, company, unnest(asg.targets) AS tt FROM a),
hits AS (SELECT DISTINCT x.company, x.customer_id, tg.promo_id
         FROM tg JOIN anc x ON x.company = tg.company AND x.ancestor_id = tg.tt.node_id
                          AND x.ancestor_company = tg.company),
shown AS (
  SELECT DISTINCT * FROM (
    SELECT hits.company, hits.customer_id, hits.promo_id FROM hits
    JOIN h ON h.promo_id = hits.promo_id
    JOIN c ON c.company = hits.company AND c.customer_id = hits.customer_id
    WHERE h.territory IS NULL OR upper(trim(h.territory)) = upper(trim(c.territory))
    UNION ALL
    SELECT c.company, c.customer_id, h.promo_id FROM c JOIN h ON h.company = c.company
     AND trim(h.customer_id) = trim(c.customer_id)
     AND (h.territory IS NULL OR upper(trim(h.territory)) = upper(trim(c.territory)))))
"""

DISPLAYABLE_PROMOTIONS_SQL = _RULE_CTES + "SELECT company, customer_id, promo_id FROM shown"

PROMOTION_REACH_SQL = f"""
SELECT p.promo_id, p.company, CAST(coalesce(e.n, 0) AS BIGINT) AS eligible_customers,
       CAST(coalesce(d.n, 0) AS BIGINT) AS displayed_customers
FROM promotions p
LEFT JOIN (SELECT promo_id, count(*) AS n FROM ({ELIGIBLE_PROMOTIONS_SQL}) GROUP BY promo_id) e
  ON e.promo_id = p.promo_id
LEFT JOIN (SELECT promo_id, count(*) AS n FROM ({DISPLAYABLE_PROMOTIONS_SQL}) GROUP BY promo_id) d
  ON d.promo_id = p.promo_id
"""

_PRICING_CTES = f"""
WITH el AS (SELECT * FROM ({ELIGIBLE_PROMOTIONS_SQL}) AS e),
al AS (SELECT l.*, k.company, k.customer_id
       FROM (SELECT DISTINCT ON (cart_id, line_id) * FROM cart_lines) l JOIN carts k ON k.cart_id = l.cart_id
       WHERE upper(trim(k.status)) = 'ACTIVE'),
sl AS (SELECT * FROM al WHERE upper(trim(line_type)) = 'SALE'),
ps AS (SELECT DISTINCT promo_id, company, trim(sku) AS sku
       FROM (SELECT promo_id, company, unnest(skus) AS sku FROM promotions)),
tr AS (SELECT promo_id, unnest(tiers) AS t FROM promotions),
bn AS (SELECT promo_id, unnest(benefits) AS b, generate_subscripts(benefits, 1) AS pos FROM promotions),
cand AS (SELECT sl.cart_id, sl.line_id, sl.qty, sl.line_subtotal, ps.promo_id
         FROM sl JOIN ps ON ps.company = sl.company AND ps.sku = trim(sl.sku)
         JOIN el ON el.company = sl.company AND el.customer_id = sl.customer_id AND el.promo_id = ps.promo_id),
tp AS (SELECT cand.*, tr.t.tier_id AS tier_id, tr.t.min_value AS min_value, tr.t.max_value AS max_value,
              tr.t.per_each AS per_each,
              CAST(CASE WHEN coalesce(tr.t.is_monetary, false) THEN cand.line_subtotal ELSE cand.qty END
                   AS DECIMAL(18,4)) AS pv
       FROM cand JOIN tr ON tr.promo_id = cand.promo_id),
tm AS (SELECT * FROM tp WHERE min_value <= pv AND (max_value IS NULL OR pv <= max_value)),
disc AS (SELECT tm.cart_id, tm.line_id, tm.promo_id, bn.b.pct AS pct, tm.line_subtotal
         FROM tm JOIN bn ON bn.promo_id = tm.promo_id
         WHERE bn.b.benefit_type = 1 AND bn.b.pct > 0 AND (bn.b.tier_id IS NULL OR bn.b.tier_id = tm.tier_id)),
bd AS (SELECT *, row_number() OVER (PARTITION BY cart_id, line_id ORDER BY pct DESC, promo_id) AS rn FROM disc),
best_disc AS (SELECT bd.cart_id, bd.line_id, bd.promo_id, p.name AS promo_name, bd.pct,
                     CAST(round(bd.line_subtotal * bd.pct * 0.01, 4) AS DECIMAL(18,4)) AS amount
              FROM bd JOIN promotions p ON p.promo_id = bd.promo_id WHERE bd.rn = 1),
ba AS (SELECT tm.*, bn.pos, bn.b.bonus_sku AS bonus_sku, bn.b.free_qty AS free_qty
       FROM tm JOIN bn ON bn.promo_id = tm.promo_id
       WHERE bn.b.benefit_type = 2 AND bn.b.free_qty > 0 AND (bn.b.tier_id IS NULL OR bn.b.tier_id = tm.tier_id)),
bt AS (SELECT *, row_number() OVER (PARTITION BY cart_id, line_id, promo_id, pos ORDER BY min_value DESC, tier_id)
                 AS rn FROM ba),
bq AS (SELECT cart_id, line_id, promo_id, bonus_sku,
              (CAST(pv * 10000 AS HUGEINT) // CAST(per_each * 10000 AS HUGEINT)) * free_qty AS qty
       FROM bt WHERE rn = 1 AND per_each > 0),
bw AS (SELECT *, row_number() OVER (PARTITION BY cart_id, line_id ORDER BY qty DESC, bonus_sku ASC NULLS FIRST,
                                    promo_id) AS rn
       FROM bq WHERE qty >= 1),
lastl AS (SELECT cart_id, max(line_id) AS last_line FROM al
          WHERE coalesce(upper(trim(line_type)) <> 'BONUS', true) GROUP BY cart_id),
best_bonus AS (SELECT bw.cart_id,
                      CAST(coalesce(lastl.last_line, 0) + row_number() OVER (PARTITION BY bw.cart_id ORDER BY bw.line_id)
                           AS INTEGER) AS line_id,
                      bw.line_id AS origin_line, bw.bonus_sku AS sku, CAST(bw.qty AS DECIMAL(38,4)) AS qty, bw.promo_id
               FROM bw LEFT JOIN lastl ON lastl.cart_id = bw.cart_id WHERE bw.rn = 1)
"""

BEST_DISCOUNTS_SQL = _PRICING_CTES + "SELECT * FROM best_disc"

DISCOUNT_LEDGER_SQL = _PRICING_CTES + """
SELECT cart_id, line_id, 1 AS discount_seq, '1' AS form, promo_id, 1 AS value_type, pct, amount,
       CAST(promo_id AS VARCHAR) AS discount_id, promo_name AS note, 'P' AS state FROM best_disc
"""

BEST_BONUSES_SQL = _PRICING_CTES + "SELECT * FROM best_bonus"

APPLY_PROMOTIONS_SQL = _PRICING_CTES + """
SELECT al.cart_id, al.line_id, al.sku, al.line_type, al.qty, al.unit_price, al.line_subtotal,
       CAST(CASE WHEN upper(trim(al.line_type)) = 'SALE' THEN coalesce(d.amount, 0) ELSE al.line_discounts END
            AS DECIMAL(18,4)) AS line_discounts,
       CAST(CASE WHEN upper(trim(al.line_type)) = 'SALE' THEN al.line_subtotal - coalesce(d.amount, 0)
                 ELSE al.line_total END AS DECIMAL(18,4)) AS line_total,
       al.bonus_origin_line,
       CASE WHEN upper(trim(al.line_type)) = 'SALE' THEN d.promo_id END AS discount_promo_id
FROM al LEFT JOIN best_disc d ON d.cart_id = al.cart_id AND d.line_id = al.line_id
WHERE coalesce(upper(trim(al.line_type)) <> 'BONUS', true)
UNION ALL
SELECT cart_id, line_id, sku, 'BONUS', CAST(qty AS DECIMAL(18,4)), 0, 0, 0, 0, origin_line, NULL FROM best_bonus
"""

PROMOTION_COST_REPORT_SQL = _PRICING_CTES + """
, u AS (SELECT promo_id, cart_id, 1 AS dl, amount AS da, 0 AS bl, 0 AS bu FROM best_disc
        UNION ALL SELECT promo_id, cart_id, 0, 0, 1, qty FROM best_bonus)
SELECT u.promo_id, p.company, CAST(sum(dl) AS BIGINT) AS discounted_lines,
       CAST(sum(da) AS DECIMAL(38,4)) AS discount_amount, CAST(sum(bl) AS BIGINT) AS bonus_lines,
       CAST(sum(bu) AS DECIMAL(38,4)) AS bonus_units, count(DISTINCT u.cart_id) AS carts
FROM u LEFT JOIN promotions p ON p.promo_id = u.promo_id GROUP BY u.promo_id, p.company
"""
