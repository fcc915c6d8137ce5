"""Promotion rules: hierarchy closure, eligibility, tier matching, discounts,
free goods and repricing.

Promotions, their tiers, benefits and targets are master data; they are
flattened once into narrow rule tables. Cart lines reach rules through the
(company, sku) key, eligibility is computed only for the customers that have
something to price, and every "pick the best" step is a grouped max over a
struct, which Spark aggregates map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wholesail.functions.codes import code, is_yes, status_in, ucode
from wholesail.functions.joins import join_null_safe
from wholesail.functions.money import MONEY, SUM, percent_of

MAX_DEPTH = 10
GEOGRAPHY = 7
SEGMENT = 13
PERCENT_DISCOUNT = 1
FREE_GOODS = 2


def _date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of[:10])
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of)


# --------------------------------------------------------------------------- hierarchy

def hierarchy_ancestors(nodes: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Each active node with itself and its active ancestors up to ``max_depth`` hops.

    Pointer doubling: after step k every node holds its chain of up to 2^k
    nodes, and one self-join on the chain's tail appends the parent's chain.
    Four joins cover ten hops. An inactive or missing parent ends a chain; the
    depth cap ends cycles, so a node may reappear as its own ancestor.
    """
    active = (nodes.where(F.col("status") == 1).dropDuplicates(["node_id"])
              .select("node_id", "parent_id", "company"))
    up = active.select(
        "node_id",
        F.array(F.struct(F.col("node_id").alias("a"), F.col("company").alias("c"))).alias("path"),
        F.col("parent_id").alias("tail"))
    span = 1
    while span < max_depth + 1:
        right = up.select(F.col("node_id").alias("r_node"), F.col("path").alias("r_path"),
                          F.col("tail").alias("r_tail"))
        joined = up.join(right, (F.size("path") == span) & (F.col("tail") == F.col("r_node")), "left")
        up = joined.select(
            "node_id",
            F.when(F.col("r_node").isNotNull(), F.concat("path", "r_path")).otherwise(F.col("path"))
            .alias("path"),
            F.when(F.col("r_node").isNotNull(), F.col("r_tail")).alias("tail"))
        span *= 2
    return (up.select("node_id", F.posexplode(F.slice("path", 1, max_depth + 1)).alias("depth", "p"))
            .select("node_id", F.col("p.a").alias("ancestor_id"), F.col("depth").cast("int"),
                    F.col("p.c").alias("ancestor_company")))


def customer_ancestors(customers: DataFrame, closure: DataFrame) -> DataFrame:
    """Geography and segment ancestors of active customers whose start node is active."""
    c = (customers.where(is_yes("active"))
         .select("company", "customer_id",
                 F.explode(F.array(F.struct(F.lit("geo").alias("kind"), F.col("geo_node").alias("node")),
                                   F.struct(F.lit("seg").alias("kind"), F.col("segment_node").alias("node"))))
                 .alias("s"))
         .select("company", "customer_id", F.col("s.kind").alias("kind"), F.col("s.node").alias("node_id"))
         .where(F.col("node_id").isNotNull()))
    return (c.join(closure.select("node_id", "ancestor_id", "ancestor_company"), "node_id")
            .select("company", "customer_id", "kind", "ancestor_id", "ancestor_company"))


# --------------------------------------------------------------------------- rule tables

def valid_headers(promotions: DataFrame, as_of) -> DataFrame:
    """Active promotions whose inclusive validity covers ``as_of`` (NULL end never does)."""
    d = _date(as_of)
    return promotions.where((F.col("active") == 1) & (F.col("start_date") <= d)
                            & F.col("end_date").isNotNull() & (d <= F.col("end_date")))


def promo_skus(promotions: DataFrame) -> DataFrame:
    """(promo_id, company, sku) with trimmed, distinct SKUs."""
    return (promotions.select("promo_id", "company", F.explode("skus").alias("sku"))
            .select("promo_id", "company", code("sku").alias("sku")).dropDuplicates())


def promo_tiers(promotions: DataFrame) -> DataFrame:
    return (promotions.select("promo_id", F.explode("tiers").alias("t"))
            .select("promo_id", "t.tier_id", "t.min_value", "t.max_value", "t.per_each",
                    F.coalesce("t.is_monetary", F.lit(False)).alias("is_monetary")))


def promo_benefits(promotions: DataFrame) -> DataFrame:
    """Benefits with their position, so identical benefit rows stay distinct."""
    return (promotions.select("promo_id", F.posexplode("benefits").alias("benefit_pos", "b"))
            .select("promo_id", "benefit_pos", F.col("b.tier_id").alias("benefit_tier"),
                    "b.benefit_type", "b.pct", "b.bonus_sku", "b.free_qty"))


def promo_targets(promotions: DataFrame) -> DataFrame:
    return (promotions.select("promo_id", "company", F.explode("assignments").alias("a"))
            .select("promo_id", "company", F.col("a.assignment_id").alias("assignment_id"),
                    F.explode("a.targets").alias("t"))
            .select("promo_id", "company", "assignment_id", "t.node_id", "t.target_type"))


def _territory_ok(promo_territory: Column, customer_territory: Column) -> Column:
    return promo_territory.isNull() | F.coalesce(
        ucode(promo_territory) == ucode(customer_territory), F.lit(False))


# --------------------------------------------------------------------------- eligibility

def _customer_facts(customers: DataFrame) -> DataFrame:
    return customers.select("company", "customer_id", "territory",
                            code("customer_id").alias("customer_key"))


def _named(customers: DataFrame, headers: DataFrame, need_assignment: bool) -> DataFrame:
    """Promotions that name the customer."""
    h = headers.where(F.col("customer_id").isNotNull())
    if need_assignment:
        h = h.where(F.size("assignments") > 0)
    h = h.select("promo_id", "company", code("customer_id").alias("customer_key"),
                 F.col("territory").alias("p_territory"))
    return (_customer_facts(customers).join(h, ["company", "customer_key"])
            .where(_territory_ok(F.col("p_territory"), F.col("territory")))
            .select("company", "customer_id", "promo_id"))


def _target_hits(ancestors: DataFrame, targets: DataFrame, kind: str) -> DataFrame:
    """(company, customer_id, promo_id, assignment_id, target_type) where a target
    node is among the customer's ancestors of ``kind`` of the promotion's company.
    Ancestors with a ``promo_id`` are compared with the targets of that promotion only."""
    asked = [c for c in ("promo_id",) if c in ancestors.columns]
    a = ancestors.where(F.col("kind") == kind).select(
        "company", "customer_id", *asked, F.col("ancestor_id").alias("node_id"),
        F.col("ancestor_company").alias("node_company"))
    return (a.join(targets, ["company", "node_id", *asked])
            .where(F.col("node_company") == F.col("company"))
            .select("company", "customer_id", "promo_id", "assignment_id", "target_type"))


def eligible_promotions(customers: DataFrame, promotions: DataFrame, closure: DataFrame,
                        as_of, only: DataFrame | None = None) -> DataFrame:
    """Checkout rule: promotions each customer may receive.

    A promotion of the customer's company, valid on ``as_of``, with a matching
    territory and at least one assignment, is eligible when it names the
    customer, or names nobody and one assignment has a target among the
    customer's geography ancestors and either no segment target or a segment
    target among the segment ancestors. Assignment status is not checked.

    ``only`` (company, customer_id, promo_id) names the pairs to judge. The work
    then grows with these pairs, not with customers times promotions.
    """
    pair = ["company", "customer_id", "promo_id"]
    headers = valid_headers(promotions, as_of)
    open_h = headers.where(F.col("customer_id").isNull()).select(
        "promo_id", F.col("territory").alias("p_territory"))
    targets = promo_targets(headers.where(F.col("customer_id").isNull()))
    anc = customer_ancestors(customers, closure)
    if only is not None:
        only = only.select(*pair)
        anc = anc.join(only, ["company", "customer_id"])
    geo = _target_hits(anc, targets, "geo").select("company", "customer_id", "promo_id",
                                                  "assignment_id").dropDuplicates()
    seg_targets = targets.where(F.col("target_type") == SEGMENT)
    with_seg = seg_targets.select("promo_id", "assignment_id").dropDuplicates()
    seg_hit = (_target_hits(anc, seg_targets, "seg")
               .select("company", "customer_id", "promo_id", "assignment_id").dropDuplicates()
               .withColumn("seg_ok", F.lit(True)))
    by_target = (geo.join(with_seg.withColumn("has_seg", F.lit(True)), ["promo_id", "assignment_id"], "left")
                 .join(seg_hit, ["company", "customer_id", "promo_id", "assignment_id"], "left")
                 .where(F.col("has_seg").isNull() | F.col("seg_ok").isNotNull())
                 .select("company", "customer_id", "promo_id").dropDuplicates())
    by_target = (by_target.join(open_h, "promo_id")
                 .join(_customer_facts(customers).select("company", "customer_id", "territory"),
                       ["company", "customer_id"])
                 .where(_territory_ok(F.col("p_territory"), F.col("territory")))
                 .select("company", "customer_id", "promo_id"))
    named = _named(customers, headers, True)
    if only is not None:
        named = named.join(only, pair, "left_semi")
    return by_target.unionByName(named).dropDuplicates()


def displayable_promotions(customers: DataFrame, promotions: DataFrame, closure: DataFrame,
                           as_of) -> DataFrame:
    """Display rule: looser than checkout, so search may advertise what checkout refuses.

    Names the customer (no assignment needed), or names nobody and any target
    of any assignment is among the customer's geography or segment ancestors.
    """
    headers = valid_headers(promotions, as_of)
    open_h = headers.where(F.col("customer_id").isNull())
    targets = promo_targets(open_h)
    anc = customer_ancestors(customers, closure)
    hits = (_target_hits(anc, targets, "geo").unionByName(_target_hits(anc, targets, "seg"))
            .select("company", "customer_id", "promo_id").dropDuplicates()
            .join(open_h.select("promo_id", F.col("territory").alias("p_territory")), "promo_id")
            .join(_customer_facts(customers).select("company", "customer_id", "territory"),
                  ["company", "customer_id"])
            .where(_territory_ok(F.col("p_territory"), F.col("territory")))
            .select("company", "customer_id", "promo_id"))
    return hits.unionByName(_named(customers, headers, False)).dropDuplicates()


def by_audience(customers: DataFrame, promotions: DataFrame, rule: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``rule`` for all ``customers``, worked out once for those who get the same promotions.

    What a customer gets depends on company, active flag, hierarchy nodes and
    territory, and on the promotions that name the customer. ``rule`` is given
    one customer per combination of these, so its joins do not grow with the
    number of customers; the others get copies of that customer's rows.
    ``customers`` has one row per company and customer_id, and so do the rows
    given to ``rule``, whose result keeps both columns.
    """
    shared = ["company", "active", "geo_node", "segment_node", "territory", "named"]
    named = (promotions.where("customer_id is not null").select("company", code("customer_id").alias("customer_key"))
             .distinct().withColumn("named", F.col("customer_key")))
    active = is_yes("active")
    members = customers.withColumn("customer_key", code("customer_id")).join(named, ["company", "customer_key"], "left").select(
        "company", "customer_id", F.when(active, F.lit("S")).alias("active"), F.when(active, F.col("geo_node")).alias("geo_node"),
        F.when(active, F.col("segment_node")).alias("segment_node"), ucode("territory").alias("territory"), "named")
    audiences = members.groupBy(*shared).agg(F.min("customer_id").alias("first_member"))
    found = rule(audiences.withColumnRenamed("first_member", "customer_id").drop("named"))
    placed = join_null_safe(members, audiences, shared).select("company", "customer_id", "first_member")
    return (found.withColumnRenamed("customer_id", "first_member").join(placed, ["company", "first_member"])
            .select(*found.columns))


# --------------------------------------------------------------------------- pricing

def sale_lines(carts: DataFrame, cart_lines: DataFrame, active_only: bool = True) -> DataFrame:
    """SALE lines with their cart's company and customer (ACTIVE carts by default)."""
    c = carts.select("cart_id", "company", "customer_id", "status")
    if active_only:
        c = c.where(status_in("status", "ACTIVE"))
    return (cart_lines.where(ucode("line_type") == "SALE")
            .join(c.drop("status"), "cart_id")
            .withColumn("sku_key", code("sku")))


def promotions_in_question(sale: DataFrame, promotions: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """(company, customer_id, promo_id): promotions that the lines could use by their SKU, and those chosen for their carts."""
    pair = ["company", "customer_id", "promo_id"]
    by_sku = sale.join(promo_skus(promotions).withColumnRenamed("sku", "sku_key"), ["company", "sku_key"]).select(*pair)
    if chosen is not None:
        by_sku = by_sku.unionByName(sale.join(chosen.select("cart_id", "promo_id"), "cart_id").select(*pair))
    return by_sku.distinct()


def _pivot(is_monetary: Column, subtotal: Column, qty: Column) -> Column:
    return F.when(is_monetary, subtotal).otherwise(qty).cast(MONEY)


def _matches(pivot: Column) -> Column:
    return (F.col("min_value") <= pivot) & (F.col("max_value").isNull() | (pivot <= F.col("max_value")))


def match_tiers(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Range join of lines to the tiers of promotions on their SKU.

    The equi key (company, sku) comes first; the tier range is a residual
    filter, so the join never compares a line with unrelated promotions.
    ``is_top`` flags the matching tier with the highest lower bound.
    """
    skus = promo_skus(promotions).withColumnRenamed("sku", "sku_key")
    tiers = promo_tiers(promotions)
    m = (lines.select("cart_id", "line_id", "company", "sku_key", "qty", "line_subtotal")
         .join(skus, ["company", "sku_key"])
         .join(tiers, "promo_id")
         .withColumn("pivot", _pivot(F.col("is_monetary"), F.col("line_subtotal"), F.col("qty")))
         .where(_matches(F.col("pivot"))))
    w = Window.partitionBy("cart_id", "line_id", "promo_id").orderBy(
        F.col("min_value").desc(), F.col("tier_id"))
    return m.withColumn("is_top", F.row_number().over(w) == 1)


def _eligible_line_promos(lines: DataFrame, promotions: DataFrame, eligible: DataFrame) -> DataFrame:
    """Line x promotion candidates: the promotion lists the SKU and is eligible.

    ``eligible`` is either per customer (company, customer_id, promo_id) or,
    when choices restrict it, per line (cart_id, line_id, promo_id).
    """
    skus = promo_skus(promotions).withColumnRenamed("sku", "sku_key")
    keys = (["cart_id", "line_id", "promo_id"] if "line_id" in eligible.columns
            else ["company", "customer_id", "promo_id"])
    return (lines.join(skus, ["company", "sku_key"])
            .join(eligible.select(*keys), keys, "left_semi"))


def _tier_matches(candidates: DataFrame, promotions: DataFrame) -> DataFrame:
    return (candidates.join(promo_tiers(promotions), "promo_id")
            .withColumn("pivot", _pivot(F.col("is_monetary"), F.col("line_subtotal"), F.col("qty")))
            .where(_matches(F.col("pivot"))))


def line_tier_matches(lines: DataFrame, promotions: DataFrame, eligible: DataFrame) -> DataFrame:
    """Every (line, eligible promotion on its SKU, matching tier) with the pivot.

    Both the discount and the bonus rules start from this range join, so a
    repricing job can store it once and feed it to both.
    """
    return _tier_matches(_eligible_line_promos(lines, promotions, eligible), promotions)


def best_discounts(lines: DataFrame, promotions: DataFrame, eligible: DataFrame,
                   matches: DataFrame | None = None) -> DataFrame:
    """Highest positive percent per SALE line among eligible, tier-matching benefits.

    A benefit bound to a tier needs that tier to match; one without a tier
    accepts any matching tier. Ties go to the smallest promotion id.
    ``matches`` may pass a stored ``line_tier_matches`` result.
    """
    cand = matches if matches is not None else line_tier_matches(lines, promotions, eligible)
    ben = (promo_benefits(promotions)
           .where((F.col("benefit_type") == PERCENT_DISCOUNT) & (F.col("pct") > 0))
           .select("promo_id", "benefit_tier", "pct"))
    hits = (cand.join(ben, "promo_id")
            .where(F.col("benefit_tier").isNull() | (F.col("benefit_tier") == F.col("tier_id"))))
    best = (hits.groupBy("cart_id", "line_id")
            .agg(F.max(F.struct(F.col("pct"), (-F.col("promo_id")).alias("neg"),
                                F.col("promo_id"), F.col("line_subtotal"))).alias("b")))
    names = promotions.select("promo_id", F.col("name").alias("promo_name"))
    return (best.select("cart_id", "line_id", "b.promo_id", "b.pct",
                        percent_of(F.col("b.line_subtotal"), F.col("b.pct")).alias("amount"))
            .join(names, "promo_id", "left")
            .select("cart_id", "line_id", "promo_id", "promo_name", "pct", "amount"))


def discount_ledger(discounts: DataFrame) -> DataFrame:
    """One audit row per discounted line."""
    return discounts.select(
        "cart_id", "line_id", F.lit(1).alias("discount_seq"), F.lit("1").alias("form"),
        "promo_id", F.lit(1).alias("value_type"), "pct", "amount",
        F.col("promo_id").cast("string").alias("discount_id"),
        F.col("promo_name").alias("note"), F.lit("P").alias("state"))


def bonus_winners(lines: DataFrame, promotions: DataFrame, eligible: DataFrame,
                  matches: DataFrame | None = None) -> DataFrame:
    """The single largest free-goods bonus per SALE line.

    Per benefit, the highest matching tier it allows is taken first and only
    then must have ``per_each > 0``; so a bonus bound to a tier the line does
    not reach never applies through a lower tier.
    """
    cand = matches if matches is not None else line_tier_matches(lines, promotions, eligible)
    ben = (promo_benefits(promotions)
           .where((F.col("benefit_type") == FREE_GOODS) & (F.col("free_qty") > 0))
           .select("promo_id", "benefit_pos", "benefit_tier", "bonus_sku", "free_qty"))
    allowed = (cand.join(ben, "promo_id")
               .where(F.col("benefit_tier").isNull() | (F.col("benefit_tier") == F.col("tier_id"))))
    top_tier = (allowed.groupBy("cart_id", "line_id", "promo_id", "benefit_pos")
                .agg(F.max(F.struct(F.col("min_value"), (-F.col("tier_id")).alias("neg"),
                                    F.col("per_each"), F.col("pivot"), F.col("bonus_sku"),
                                    F.col("free_qty"))).alias("t")))
    qty = (F.floor(F.col("t.pivot") / F.col("t.per_each")) * F.col("t.free_qty")).cast(SUM)
    earned = (top_tier.where(F.col("t.per_each") > 0)
              .select("cart_id", "line_id", "promo_id", F.col("t.bonus_sku").alias("bonus_sku"),
                      qty.alias("qty"))
              .where(F.col("qty") >= 1))
    # Largest quantity, then smallest bonus SKU, then smallest promotion id.
    w = Window.partitionBy("cart_id", "line_id").orderBy(
        F.col("qty").desc(), F.col("bonus_sku").asc_nulls_first(), F.col("promo_id"))
    return earned.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")


def best_bonuses(lines: DataFrame, all_lines: DataFrame, promotions: DataFrame,
                 eligible: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Bonus winners as new BONUS lines numbered after the cart's last non-BONUS line."""
    winners = bonus_winners(lines, promotions, eligible, matches)
    last = (all_lines.where(F.coalesce(ucode("line_type") != "BONUS", F.lit(True)))
            .groupBy("cart_id").agg(F.max("line_id").alias("last_line")))
    w = Window.partitionBy("cart_id").orderBy("line_id")
    return (winners.join(last, "cart_id", "left")
            .select("cart_id",
                    (F.coalesce("last_line", F.lit(0)) + F.row_number().over(w)).cast("int").alias("line_id"),
                    F.col("line_id").alias("origin_line"),
                    F.col("bonus_sku").alias("sku"), "qty", "promo_id"))


def cart_totals(carts: DataFrame, cart_lines: DataFrame) -> DataFrame:
    """Header subtotal, discount and total as sums over all lines; 0 when none."""
    sums = (cart_lines.groupBy("cart_id")
            .agg(F.sum("line_subtotal").alias("s"), F.sum("line_discounts").alias("d"),
                 F.sum("line_total").alias("t")))
    zero = F.lit(0).cast(SUM)
    return (carts.select("cart_id").join(sums, "cart_id", "left")
            .select("cart_id", F.coalesce(F.col("s").cast(SUM), zero).alias("subtotal"),
                    F.coalesce(F.col("d").cast(SUM), zero).alias("discounts_total"),
                    F.coalesce(F.col("t").cast(SUM), zero).alias("total")))


def with_totals(carts: DataFrame, cart_lines: DataFrame) -> DataFrame:
    """Complete header rows whose totals are the sums of their lines."""
    sums = cart_totals(carts, cart_lines)
    kept = [c for c in carts.columns if c not in ("subtotal", "discounts_total", "total")]
    rows = carts.select(*kept).join(sums, "cart_id")
    return rows.select(*[F.col(c).cast(carts.schema[c].dataType).alias(c) for c in carts.columns])


REPRICED_COLUMNS = ["cart_id", "line_id", "sku", "line_type", "qty", "unit_price", "line_subtotal",
                    "line_discounts", "line_total", "bonus_origin_line", "discount_promo_id"]


def reprice(carts: DataFrame, cart_lines: DataFrame, promotions: DataFrame, eligible: DataFrame,
            chosen: DataFrame | None = None, store=None, now: Column | None = None) -> dict[str, DataFrame]:
    """Reprices every ACTIVE cart from scratch; idempotent.

    Drops old BONUS lines, resets SALE discounts, applies the best discount
    and appends the best bonus per line. With ``chosen`` (cart_id, sku,
    promo_id), a line whose choice is still eligible may use only that
    promotion. New lines are stamped with the time ``now``. Returns ``lines``
    (repriced lines of these carts), ``discounts`` (best discount rows), ``bonuses`` (new BONUS lines) and ``ledger``.

    ``store(name, df) -> df`` may persist the tier matches and the discount
    and bonus tables (for example by writing and reading them back) so the
    results that use them do not each recompute eligibility and tier matching.
    """
    store = store or (lambda name, df: df)
    active = carts.where(status_in("status", "ACTIVE")).select("cart_id", "company", "customer_id")
    lines = cart_lines.join(active.select("cart_id"), "cart_id", "left_semi")
    kept = lines.where(F.coalesce(ucode("line_type") != "BONUS", F.lit(True)))
    sale = (kept.where(ucode("line_type") == "SALE").join(active, "cart_id")
            .withColumn("sku_key", code("sku")))
    elig = eligible if chosen is None else _apply_choices(sale, promotions, eligible, chosen)
    matches = store("tier_matches", line_tier_matches(sale, promotions, elig))
    discounts = store("discounts", best_discounts(sale, promotions, elig, matches))
    bonuses = store("bonuses", best_bonuses(sale, kept, promotions, elig, matches))
    zero = F.lit(0).cast(MONEY)
    is_sale = ucode("line_type") == "SALE"
    repriced = (kept.join(discounts.select("cart_id", "line_id", F.col("amount").alias("d_amount"),
                                           F.col("promo_id").alias("d_promo")),
                          ["cart_id", "line_id"], "left")
                .select("cart_id", "line_id", "sku", "line_type", "qty", "unit_price", "line_subtotal",
                        F.when(is_sale, F.coalesce("d_amount", zero)).otherwise(F.col("line_discounts"))
                        .cast(MONEY).alias("line_discounts"),
                        F.when(is_sale, (F.col("line_subtotal") - F.coalesce("d_amount", zero)))
                        .otherwise(F.col("line_total")).cast(MONEY).alias("line_total"),
                        "bonus_origin_line",
                        F.when(is_sale, F.col("d_promo")).alias("discount_promo_id"), "created_at", "updated_at"))
    stamp = (F.lit(None) if now is None else now).cast("timestamp_ntz")
    new_bonus = bonuses.select(
        "cart_id", "line_id", "sku", F.lit("BONUS").alias("line_type"),
        F.col("qty").cast(MONEY).alias("qty"), zero.alias("unit_price"), zero.alias("line_subtotal"),
        zero.alias("line_discounts"), zero.alias("line_total"),
        F.col("origin_line").alias("bonus_origin_line"), F.lit(None).cast("bigint").alias("discount_promo_id"),
        stamp.alias("created_at"), stamp.alias("updated_at"))
    return {"lines": repriced.unionByName(new_bonus), "discounts": discounts, "bonuses": bonuses,
            "ledger": discount_ledger(discounts)}


def _apply_choices(sale: DataFrame, promotions: DataFrame, eligible: DataFrame,
                   chosen: DataFrame) -> DataFrame:
    """Per line, the promotions it may use: only a still-eligible chosen one, else all eligible.

    A choice counts when its promotion is eligible for the cart's customer,
    whether or not it lists the SKU; an ineligible choice is ignored.
    """
    e = eligible.select("company", "customer_id", "promo_id")
    ch = chosen.select("cart_id", code("sku").alias("sku_key"), F.col("promo_id").alias("chosen_id"))
    valid = (sale.select("cart_id", "line_id", "company", "customer_id", "sku_key")
             .join(ch, ["cart_id", "sku_key"])
             .join(e.withColumnRenamed("promo_id", "chosen_id"), ["company", "customer_id", "chosen_id"],
                   "left_semi")
             .select("cart_id", "line_id", "chosen_id"))
    cand = _eligible_line_promos(sale, promotions, e).select("cart_id", "line_id", "promo_id")
    return (cand.join(valid, ["cart_id", "line_id"], "left")
            .where(F.col("chosen_id").isNull() | (F.col("promo_id") == F.col("chosen_id")))
            .select("cart_id", "line_id", "promo_id"))
