"""Cart commands as table jobs.

A command DataFrame (tool calls, or any rows with the same columns) is
applied to the current cart tables in one plan. Commands are keyed by
customer or cart; since stock is neither reserved nor decremented by carts,
carts never compete with each other and everything partitions by customer
or cart. Ordered effects (status changes, choices) are reduced with grouped
max-by-order aggregates or running windows per cart instead of loops.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wholesail.functions.codes import code, is_yes, status_in, ucode, wall_clock
from wholesail.functions.joins import join_null_safe
from wholesail.functions.money import MONEY, SUM

OPEN_STATUSES = ("ACTIVE", "ENVIADO_WHATSAPP")
_ORIGIN = datetime.datetime(2000, 1, 1)
CANCELLABLE = ("ACTIVE", "READY")
CART_LIFETIME_DAYS = 7
DEFAULT_TX_TYPE = "FC"
DEFAULT_BILLING_ORIGIN = "00001"


def new_cart_id(*parts: Column) -> Column:
    """A deterministic GUID-shaped id derived from the command key.

    A retried task or job derives the same id, unlike ``uuid()``.
    """
    h = F.upper(F.sha2(F.concat_ws("|", F.lit("cart"), *[p.cast("string") for p in parts]), 256))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def order_key() -> Column:
    """Order in which calls take effect: issue time, then call id."""
    return F.struct(F.col("issued_at"), F.col("call_id"))


def newest_first() -> Column:
    """Order of a customer's carts: latest created_at, then smallest cart_id."""
    # Microseconds since a fixed wall-clock origin: no time zone is involved.
    micros = F.timestamp_diff("MICROSECOND", wall_clock(_ORIGIN), F.col("created_at"))
    return F.struct((-micros).alias("t"), F.col("cart_id").alias("id"))


def latest_cart(carts: DataFrame, statuses: tuple[str, ...]) -> DataFrame:
    """Per (company, trimmed customer_id): the first cart in the order of
    ``newest_first`` that has one of ``statuses``.

    ``min_by`` over that order is a hash aggregate with a map-side partial
    step, so a customer with very many carts is still cheap.
    """
    return (carts.where(status_in("status", *statuses))
            .groupBy("company", code("customer_id").alias("customer_key"))
            .agg(F.min_by("cart_id", newest_first()).alias("cart_id")))


def new_headers(calls: DataFrame, customers: DataFrame, catalog_lists: DataFrame) -> DataFrame:
    """A new ACTIVE header per start call, with list, address and tax id of the customer."""
    cust = customers.select("company", code("customer_id").alias("customer_key"),
                            F.col("address").alias("c_address"), F.col("tax_id").alias("c_tax_id"))
    lists = catalog_lists.select("company", "customer_key", "catalog_list")
    c = (calls.withColumn("customer_key", code("customer_id"))
         .join(cust, ["company", "customer_key"], "left")
         .join(lists, ["company", "customer_key"], "left"))
    zero = F.lit(0).cast(MONEY)
    return c.select(
        "call_id", new_cart_id(F.col("company"), F.col("call_id")).alias("cart_id"), "company",
        F.col("customer_key").alias("customer_id"), "store", F.col("store").alias("warehouse"),
        F.col("catalog_list").alias("price_list"), F.col("c_address").alias("address"),
        F.col("c_tax_id").alias("tax_id"), zero.alias("subtotal"), zero.alias("discounts_total"),
        zero.alias("total"), F.lit("ACTIVE").alias("status"), F.col("issued_at").alias("created_at"),
        F.timestamp_add("DAY", F.lit(CART_LIFETIME_DAYS), F.col("issued_at")).alias("expires_at"),
        F.lit(DEFAULT_TX_TYPE).alias("tx_type"), F.lit(DEFAULT_BILLING_ORIGIN).alias("billing_origin"))


def start_carts(calls: DataFrame, carts: DataFrame, customers: DataFrame, catalog_lists: DataFrame) -> dict:
    """Get-or-create for start calls, taken per customer in call order.

    A customer's newest open cart (ACTIVE or link sent) is reused by all of
    their calls and set ACTIVE; without one, the customer's first call creates
    a cart and the later calls reuse it. Calls without a company or customer
    form their own group. Returns ``outcomes`` (call_id, cart_id, is_new),
    ``created`` headers and ``reopened`` (cart ids).
    """
    key = ["company", "customer_key"]
    c = calls.select("call_id", "issued_at", "company", "customer_id", "store",
                     code("customer_id").alias("customer_key"))
    existing = latest_cart(carts, OPEN_STATUSES)
    firsts = (c.groupBy(*key).agg(F.min(order_key()).alias("first"))
              .select(*key, F.col("first.call_id").alias("first_call")))
    openers = c.join(firsts.select(F.col("first_call").alias("call_id")), "call_id", "left_semi")
    made = new_headers(join_null_safe(openers, existing, key, "left_anti").drop("customer_key"),
                       customers, catalog_lists)
    per_customer = (join_null_safe(firsts, existing, key, "left")
                    .join(made.select(F.col("call_id").alias("first_call"), F.col("cart_id").alias("new_id")),
                          "first_call", "left"))
    outcomes = (join_null_safe(c, per_customer, key)
                .select("call_id", F.coalesce("cart_id", "new_id").alias("cart_id"),
                        (F.col("cart_id").isNull() & (F.col("call_id") == F.col("first_call"))).alias("is_new")))
    reopened = per_customer.where(F.col("cart_id").isNotNull()).select("cart_id").distinct()
    return {"outcomes": outcomes, "created": made, "reopened": reopened}


#: What a stored header holds where neither the call nor the customer says more. CF is the tax id of final consumers.
BLANK_HEADER = {"company": "", "customer_id": "", "store": "", "warehouse": "", "price_list": "", "address": "", "tax_id": "CF"}


def apply_start(carts: DataFrame, started: dict, as_of: Column | None = None) -> DataFrame:
    """Next carts snapshot: reopened carts set ACTIVE at ``as_of`` (or now), complete created headers appended."""
    as_of = F.localtimestamp() if as_of is None else as_of
    reopened = started["reopened"].withColumn("reopen", F.lit(True))
    changes = F.col("reopen") & (F.coalesce(F.col("status"), F.lit("")) != "ACTIVE")
    kept = carts.join(reopened, "cart_id", "left").withColumns(
        {"updated_at": F.when(changes, as_of).otherwise(F.col("updated_at")),
         "status": F.when(F.col("reopen"), F.lit("ACTIVE")).otherwise(F.col("status"))}).drop("reopen")
    created = started["created"].drop("call_id").withColumn("updated_at", F.col("created_at"))
    created = created.withColumns({c: F.coalesce(c, F.lit(blank)) for c, blank in BLANK_HEADER.items()})
    return kept.unionByName(created, allowMissingColumns=True)


def set_cart_status(calls: DataFrame, carts: DataFrame) -> DataFrame:
    """Status changes applied in call order per cart.

    CANCELLED applies only while the cart is ACTIVE or READY; any other status
    always applies. The status after a call is the last non-cancel status so
    far (or the stored one); a cancel changes it only if it is the first
    cancel since then and that status is cancellable. Running windows per cart
    express this without a loop.
    """
    target = carts.select("cart_id", "company", ucode("status").alias("initial"))
    c = (calls.select("call_id", "issued_at", "cart_id", "company", ucode("status").alias("new"))
         .join(target, ["cart_id", "company"], "left"))
    matched = c.where(F.col("initial").isNotNull())
    unmatched = c.where(F.col("initial").isNull()).select(
        "call_id", "cart_id", F.lit(0).alias("rows_affected"), F.lit(None).cast("string").alias("status_after"), "issued_at")
    is_cancel = F.coalesce(F.col("new") == "CANCELLED", F.lit(False))
    w = (Window.partitionBy("cart_id", "company").orderBy("issued_at", "call_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = (matched.withColumn("is_cancel", is_cancel)
             .withColumn("set", F.when(~F.col("is_cancel"), F.struct(F.col("new").alias("v"))))
             .withColumn("segment", F.sum((~F.col("is_cancel")).cast("int")).over(w)))
    w2 = (Window.partitionBy("cart_id", "company", "segment").orderBy("issued_at", "call_id")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = (steps.withColumn("base", F.coalesce(F.last("set", ignorenulls=True).over(w)["v"],
                                                 F.when(F.col("segment") == 0, F.col("initial"))))
             .withColumn("cancel_no", F.sum(F.col("is_cancel").cast("int")).over(w2)))
    base_of_segment = F.when(F.col("segment") == 0, F.col("initial")).otherwise(F.col("base"))
    cancellable = F.coalesce(base_of_segment.isin(*CANCELLABLE), F.lit(False))
    affected = F.when(~F.col("is_cancel"), 1) \
        .when((F.col("cancel_no") == 1) & cancellable, 1).otherwise(0)
    after = F.when(~F.col("is_cancel"), F.col("new")) \
        .when(cancellable, F.lit("CANCELLED")).otherwise(base_of_segment)
    return steps.select("call_id", "cart_id", affected.cast("int").alias("rows_affected"),
                        after.alias("status_after"), "issued_at").unionByName(unmatched)


def validate_skus(calls: DataFrame, products: DataFrame) -> DataFrame:
    """ok when an active product of the call's company has the call's SKU
    (trimmed, any case)."""
    active = (products.where(is_yes("active"))
              .select("company", ucode("sku").alias("sku_key")).distinct()
              .withColumn("ok", F.lit(True)))
    return (calls.select("call_id", "company", ucode("sku").alias("sku_key"))
            .join(active, ["company", "sku_key"], "left")
            .select("call_id", F.coalesce("ok", F.lit(False)).alias("ok")))


def check_stock(calls: DataFrame, carts: DataFrame, cart_lines: DataFrame, route_stores: DataFrame,
                stock: DataFrame) -> DataFrame:
    """Whether store stock covers what the cart holds plus the request, per call alone.

    ``route_stores`` is (company, customer_key, route_store); ``stock`` is
    stock_on_hand. The cart is the customer's newest open cart; its SALE and
    BONUS lines of the SKU count as already held.
    """
    cart = latest_cart(carts, OPEN_STATUSES)
    held = (cart_lines.select("cart_id", code("sku").alias("sku_key"), "qty")
            .groupBy("cart_id", "sku_key").agg(F.sum("qty").cast(SUM).alias("held")))
    st = stock.select("company", "store", F.col("sku").alias("sku_key"), F.col("on_hand"))
    c = (calls.select("call_id", "company", code("customer_id").alias("customer_key"),
                      code("sku").alias("sku_key"), code("store").alias("call_store"), "qty", "add_all")
         .join(route_stores, ["company", "customer_key"], "left")
         .withColumn("store", F.coalesce("route_store", "call_store"))
         .join(st, ["company", "store", "sku_key"], "left")
         .join(cart, ["company", "customer_key"], "left")
         .join(held, ["cart_id", "sku_key"], "left"))
    zero = F.lit(0).cast(SUM)
    stock_v = F.coalesce(F.col("on_hand"), zero).cast(SUM)
    in_cart = F.coalesce(F.col("held"), zero).cast(SUM)
    requested = F.when(F.coalesce(F.col("add_all"), F.lit(False)),
                       F.greatest(zero, stock_v - in_cart)).otherwise(F.coalesce(F.col("qty"), zero)).cast(SUM)
    return c.select("call_id", "cart_id", "sku_key", stock_v.alias("stock"), in_cart.alias("in_cart"),
                    requested.alias("requested"),
                    ((requested > 0) & (in_cart + requested <= stock_v)).alias("accepted"))


def judge_in_order(checked: DataFrame) -> DataFrame:
    """``check_stock`` rows judged one after the other within each cart and SKU.

    ``checked`` also has ``issued_at``, ``add_all`` and ``ok`` (the SKU is sold).
    What earlier requests got counts as held, so together they never exceed the
    stock. A fold over the ordered requests of one cart and SKU, which are few,
    carries the quantity held; calls without a cart are each judged alone.
    """
    held = F.col("in_cart").cast(SUM)
    request = F.struct("issued_at", "call_id", "requested", "add_all", "ok", "in_cart")
    outcome = "array<struct<call_id:bigint,in_cart:decimal(38,4),requested:decimal(38,4),accepted:boolean>>"

    def judge(state: Column, r: Column) -> Column:
        asked = F.when(F.coalesce(r["add_all"], F.lit(False)), F.greatest(F.lit(0).cast(SUM), F.col("stock") - state["held"])) \
            .otherwise(r["requested"]).cast(SUM)
        fits = r["ok"] & (asked > 0) & (state["held"] + asked <= F.col("stock"))
        after = F.when(fits, state["held"] + asked).otherwise(state["held"]).cast(SUM)
        row = F.struct(r["call_id"].alias("call_id"), state["held"].alias("in_cart"), asked.alias("requested"),
                       fits.alias("accepted"))
        return F.struct(after.alias("held"), F.concat(state["rows"], F.array(row)).cast(outcome).alias("rows"))

    alone = F.when(F.col("cart_id").isNull(), F.col("call_id"))
    groups = checked.groupBy("cart_id", "sku_key", alone.alias("alone")).agg(
        F.first("stock").alias("stock"), F.first(held).alias("held"), F.array_sort(F.collect_list(request)).alias("requests"))
    start = F.struct(F.col("held").cast(SUM).alias("held"), F.array().cast(outcome).alias("rows"))
    folded = groups.select("cart_id", "sku_key", "stock", F.explode(F.aggregate("requests", start, judge)["rows"]).alias("r"))
    return folded.select("r.call_id", "cart_id", "sku_key", "stock", "r.in_cart", "r.requested", "r.accepted").join(
        checked.select("call_id", "ok"), "call_id")


def add_lines(accepted: DataFrame, cart_lines: DataFrame) -> DataFrame:
    """Merges accepted requests (call_id, issued_at, cart_id, sku_key, requested,
    unit_price) into cart lines.

    Per (cart, SKU) the requested quantities add to the lowest SALE line of
    the SKU; otherwise a new SALE line is appended after the cart's largest
    line id, new SKUs numbered in the order of their first request. The
    latest request that states a price reprices the whole line.
    """
    last_price = F.max_by(F.col("unit_price"), F.when(F.col("unit_price").isNotNull(), order_key()))
    req = (accepted.groupBy("cart_id", "sku_key")
           .agg(F.sum("requested").cast(SUM).alias("add_qty"), last_price.alias("new_price"),
                F.min(order_key()).alias("first_call")))
    sale = (cart_lines.where(ucode("line_type") == "SALE")
            .select("cart_id", code("sku").alias("sku_key"), "line_id", "sku", "qty", "unit_price"))
    lowest = (sale.groupBy("cart_id", "sku_key")
              .agg(F.min_by(F.struct("line_id", "sku", "qty", "unit_price"), F.col("line_id")).alias("l")))
    last_id = cart_lines.groupBy("cart_id").agg(F.max("line_id").alias("last_id"))
    j = req.join(lowest, ["cart_id", "sku_key"], "left").join(last_id, "cart_id", "left")
    new_rank = F.row_number().over(Window.partitionBy("cart_id", F.col("l").isNull())
                                   .orderBy("first_call"))
    zero = F.lit(0).cast(MONEY)
    line_id = F.when(F.col("l").isNotNull(), F.col("l.line_id")) \
        .otherwise(F.coalesce("last_id", F.lit(0)) + new_rank)
    qty = (F.coalesce(F.col("l.qty"), zero) + F.col("add_qty")).cast(SUM)
    price = F.coalesce(F.col("new_price"), F.col("l.unit_price"), zero).cast(MONEY)
    return j.select("cart_id", line_id.cast("int").alias("line_id"),
                    F.coalesce(F.col("l.sku"), F.col("sku_key")).alias("sku"), qty.alias("qty"),
                    price.alias("unit_price"), (qty * price).cast(SUM).alias("line_subtotal"),
                    F.col("l").isNull().alias("is_new"))


def merge_lines(cart_lines: DataFrame, merged: DataFrame, as_of: Column) -> DataFrame:
    """cart_lines with merged lines replaced or appended (before repricing)."""
    upd = merged.select("cart_id", "line_id", F.col("qty").cast(MONEY).alias("m_qty"),
                        F.col("unit_price").alias("m_price"),
                        F.col("line_subtotal").cast(MONEY).alias("m_sub"), F.col("sku").alias("m_sku"),
                        "is_new")
    kept = (cart_lines.join(upd.where(~F.col("is_new")).drop("is_new", "m_sku"), ["cart_id", "line_id"], "left")
            .select("cart_id", "line_id", "sku", "line_type",
                    F.coalesce("m_qty", "qty").alias("qty"), F.coalesce("m_price", "unit_price").alias("unit_price"),
                    F.coalesce("m_sub", "line_subtotal").alias("line_subtotal"), "line_discounts",
                    F.when(F.col("m_sub").isNotNull(), F.col("m_sub") - F.col("line_discounts"))
                    .otherwise(F.col("line_total")).cast(MONEY).alias("line_total"),
                    "bonus_origin_line", "created_at",
                    F.when(F.col("m_sub").isNotNull(), as_of).otherwise(F.col("updated_at")).alias("updated_at")))
    zero = F.lit(0).cast(MONEY)
    new = upd.where(F.col("is_new")).select(
        "cart_id", "line_id", F.col("m_sku").alias("sku"), F.lit("SALE").alias("line_type"),
        F.col("m_qty").alias("qty"), F.col("m_price").alias("unit_price"), F.col("m_sub").alias("line_subtotal"),
        zero.alias("line_discounts"), F.col("m_sub").alias("line_total"),
        F.lit(None).cast("int").alias("bonus_origin_line"), as_of.alias("created_at"), as_of.alias("updated_at"))
    return kept.unionByName(new)


def remove_lines(calls: DataFrame, carts: DataFrame, cart_lines: DataFrame) -> DataFrame:
    """(call_id, cart_id, line_id) each removal call deletes, judged alone.

    By line id; else by SKU (trimmed, any case) together with lines that
    originate from those; else the whole cart.
    """
    c = (calls.select("call_id", "cart_id", "line_id", ucode("sku").alias("sku_key"))
         .join(carts.select("cart_id").distinct(), "cart_id", "left_semi"))
    lines = cart_lines.select("cart_id", F.col("line_id").alias("l_id"), ucode("sku").alias("l_sku"),
                              "bonus_origin_line")
    by_id = (c.where(F.col("line_id").isNotNull())
             .join(lines, (c.cart_id == lines.cart_id) & (c.line_id == lines.l_id))
             .select(c.call_id, c.cart_id, F.col("l_id").alias("line_id")))
    by_sku_calls = c.where(F.col("line_id").isNull() & F.col("sku_key").isNotNull())
    direct = (by_sku_calls.join(lines, (by_sku_calls.cart_id == lines.cart_id) & (by_sku_calls.sku_key == lines.l_sku))
              .select(by_sku_calls.call_id, by_sku_calls.cart_id, F.col("l_id").alias("origin")))
    children = (direct.join(lines.select(F.col("cart_id").alias("c2"), F.col("l_id").alias("child"),
                                         "bonus_origin_line"),
                            (direct.cart_id == F.col("c2")) & (direct.origin == F.col("bonus_origin_line")))
                .select("call_id", "cart_id", F.col("child").alias("line_id")))
    by_sku = direct.select("call_id", "cart_id", F.col("origin").alias("line_id")).unionByName(children)
    whole_calls = c.where(F.col("line_id").isNull() & F.col("sku_key").isNull())
    whole = (whole_calls.join(lines, whole_calls.cart_id == lines.cart_id)
             .select(whole_calls.call_id, whole_calls.cart_id, F.col("l_id").alias("line_id")))
    return by_id.unionByName(by_sku).unionByName(whole).distinct()


def resumable_carts(calls: DataFrame, carts: DataFrame, clock: Column) -> DataFrame:
    """Newest open cart with a positive total that has not expired, per link call."""
    live = carts.where((F.col("total") > 0) & (F.col("expires_at").isNull() | (F.col("expires_at") > clock)))
    cart = latest_cart(live, OPEN_STATUSES)
    c = (calls.select("call_id", "company", code("customer_id").alias("customer_key"), "link")
         .join(cart, ["company", "customer_key"], "left"))
    has = F.col("cart_id").isNotNull()
    link = F.when(has & ~F.coalesce(F.col("link").contains("mode="), F.lit(True)),
                  F.concat(F.col("link"), F.lit("&mode=modify"))).otherwise(F.col("link"))
    return c.select("call_id", "cart_id", has.alias("has_cart"), link.alias("link"))


def line_savings(cart_lines: DataFrame) -> DataFrame:
    """Display figures per line: rounded subtotal, savings and whole savings percent."""
    sub = F.round(F.col("qty") * F.col("unit_price"), 2).cast("decimal(38,2)")
    sav = F.when(ucode("line_type") == "SALE", F.round(sub - F.col("line_total"), 2)) \
        .otherwise(F.lit(0)).cast("decimal(38,2)")
    # In whole cents, so that the only rounding is the last one: half away from zero.
    paid, saved = ((c * 100).cast("decimal(38,0)") for c in (sub, sav))
    whole = F.call_function("div", (saved * 200 + paid).cast("decimal(38,0)"), (paid * 2).cast("decimal(38,0)"))
    pct = F.when((sav > 0) & (sub > 0), whole).otherwise(F.lit(0)).cast("int")
    return cart_lines.select("cart_id", "line_id", sub.alias("subtotal"), sav.alias("savings"),
                             pct.alias("savings_pct"))


def cart_summaries(calls: DataFrame, carts: DataFrame, cart_lines: DataFrame, customers: DataFrame,
                   products: DataFrame) -> DataFrame:
    """Header, delivery address and ordered lines with product names, per summary call."""
    head = carts.select("cart_id", "company", F.col("customer_id").alias("cart_customer"), "status",
                        "subtotal", "discounts_total", "total")
    c = calls.select("call_id", "cart_id", "company").join(head, ["cart_id", "company"])
    addr = F.array_min(F.transform(F.filter("addresses", lambda a: F.coalesce(a["active"], F.lit(False))),
                                   lambda a: F.struct(a["address_id"].alias("id"), a["zone"].alias("zone"),
                                                      a["neighbourhood"].alias("neighbourhood"))))
    cust = customers.select("company", F.col("customer_id").alias("cart_customer"), addr.alias("a"))
    names = (products.where(is_yes("active"))
             .select("company", code("sku").alias("sku_key"), F.col("name").alias("p_name"))
             .dropDuplicates(["company", "sku_key"]))
    lines = cart_lines.withColumn("sku_key", code("sku"))
    is_bonus = ucode("line_type") == "BONUS"
    origin = F.when(is_bonus, F.col("bonus_origin_line")).otherwise(F.col("line_id"))
    rows = (c.join(cust, ["company", "cart_customer"], "left")
            .join(lines, "cart_id")
            .join(names, ["company", "sku_key"], "left"))
    w = Window.partitionBy("call_id").orderBy(origin.asc_nulls_first(),
                                               F.coalesce(is_bonus, F.lit(False)).cast("int"),
                                               F.col("line_id"))
    return rows.select(
        "call_id", F.row_number().over(w).alias("position"), "cart_id", "status", "subtotal",
        "discounts_total", "total", F.col("a.zone").alias("zone"), F.col("a.neighbourhood").alias("neighbourhood"),
        "line_id", "line_type", "sku", F.coalesce("p_name", "sku").alias("name"), "qty", "unit_price",
        "line_total")


def final_choices(calls: DataFrame, carts: DataFrame) -> dict:
    """Promotion choices and clears applied in call order to each customer's latest ACTIVE cart.

    A (cart, sku) keeps its last choice unless a later clear of that SKU, or
    of the whole cart, follows it. Grouped max-by-order aggregates replace a
    sequential loop. Returns ``choices`` and per-call ``outcomes``.
    """
    target = latest_cart(carts, ("ACTIVE",))
    c = (calls.select("call_id", "issued_at", "company", code("customer_id").alias("customer_key"),
                      ucode("action").alias("action"), code("sku").alias("sku"), "promo_id")
         .join(target, ["company", "customer_key"], "left"))
    outcomes = c.select("call_id", "cart_id", F.col("cart_id").isNotNull().alias("found"))
    return {"choices": last_choices(c.where(F.col("cart_id").isNotNull())).drop("call_id"), "outcomes": outcomes}


def last_choices(hit: DataFrame) -> DataFrame:
    """What remains of choices and clears (call_id, issued_at, action, cart_id, sku, promo_id) in call order."""
    choose = (hit.where(F.col("action") == "CHOOSE_PROMO")
              .groupBy("cart_id", "sku")
              .agg(F.max(F.struct(order_key().alias("o"), F.col("promo_id"))).alias("last")))
    clear_sku = (hit.where((F.col("action") == "CLEAR_PROMO") & F.col("sku").isNotNull())
                 .groupBy("cart_id", "sku").agg(F.max(order_key()).alias("cleared")))
    clear_all = (hit.where((F.col("action") == "CLEAR_PROMO") & F.col("sku").isNull())
                 .groupBy("cart_id").agg(F.max(order_key()).alias("cleared_all")))
    return (choose.join(clear_sku, ["cart_id", "sku"], "left").join(clear_all, "cart_id", "left")
            .where((F.col("cleared").isNull() | (F.col("last.o") > F.col("cleared")))
                   & (F.col("cleared_all").isNull() | (F.col("last.o") > F.col("cleared_all"))))
            .select("cart_id", "sku", F.col("last.promo_id").alias("promo_id"),
                    F.col("last.o.issued_at").alias("chosen_at"), F.col("last.o.call_id").alias("call_id")))


def preview_promotions(lines: DataFrame, promotions: DataFrame, eligible: DataFrame, products: DataFrame,
                       images: DataFrame) -> DataFrame:
    """Every benefit bound to the highest matching tier of each eligible promotion per line.

    ``lines`` has call_id, company, customer_id, sku_key, sku, qty, line_subtotal.
    Benefits without a tier never show; no winner is picked.
    """
    from wholesail.operators import promotions as P

    skus = P.promo_skus(promotions).withColumnRenamed("sku", "sku_key")
    cand = (lines.join(skus, ["company", "sku_key"])
            .join(eligible.select("company", "customer_id", "promo_id"), ["company", "customer_id", "promo_id"],
                  "left_semi")
            .join(P.promo_tiers(promotions), "promo_id")
            .withColumn("pivot", P._pivot(F.col("is_monetary"), F.col("line_subtotal"), F.col("qty")))
            .where(P._matches(F.col("pivot"))))
    top = (cand.groupBy("call_id", "sku", "sku_key", "qty", "line_subtotal", "company", "promo_id")
           .agg(F.max(F.struct(F.col("min_value"), (-F.col("tier_id")).alias("neg"), F.col("tier_id"),
                               F.col("max_value"), F.col("per_each"), F.col("pivot"))).alias("t")))
    ben = P.promo_benefits(promotions).where(F.col("benefit_tier").isNotNull())
    head = promotions.select("promo_id", F.col("name").alias("promo_name"),
                             F.coalesce("public_description", "description").alias("description"))
    names = (products.select("company", code("sku").alias("bonus_key"), F.col("name").alias("bonus_name"))
             .dropDuplicates(["company", "bonus_key"]))
    imgs = images.select("company", code("sku").alias("bonus_key"), F.col("url").alias("bonus_image"))
    rows = (top.join(ben, (top.promo_id == ben.promo_id) & (F.col("t.tier_id") == ben.benefit_tier))
            .drop(ben.promo_id)
            .join(head, "promo_id")
            .withColumn("bonus_key", code("bonus_sku"))
            .join(names, ["company", "bonus_key"], "left")
            .join(imgs, ["company", "bonus_key"], "left"))
    zero4 = F.lit(0).cast(SUM)
    bonus_qty = F.when((F.col("benefit_type") == P.FREE_GOODS) & (F.col("t.per_each") > 0),
                       F.floor(F.col("t.pivot") / F.col("t.per_each")) * F.col("free_qty")).otherwise(zero4)
    disc = F.when((F.col("benefit_type") == P.PERCENT_DISCOUNT) & (F.col("line_subtotal") > 0),
                  F.round(F.col("line_subtotal") * F.col("pct") * F.lit(Decimal("0.01")), 4)) \
        .otherwise(F.lit(0))
    return rows.select(
        "call_id", "sku", F.col("qty").cast(MONEY).alias("qty"), "promo_id", "promo_name", "description",
        F.col("t.min_value").alias("range_from"), F.col("t.max_value").alias("range_to"),
        F.col("t.per_each").alias("per_each"), "benefit_type", "pct", "bonus_sku", "bonus_name", "bonus_image",
        "free_qty", bonus_qty.cast(SUM).alias("bonus_qty"), disc.cast(MONEY).alias("discount_amount")).distinct()


HEADER_PATCH_FIELDS = ("customer_id", "store", "subtotal", "discounts_total", "total", "status", "expires_at")
LINE_PATCH_FIELDS = ("sku", "line_type", "qty", "unit_price", "line_subtotal", "line_discounts", "line_total",
                     "bonus_origin_line")


def _patch(table: DataFrame, commands: DataFrame, keys: list[str], fields: tuple[str, ...], as_of: Column):
    """Overwrites each field with the latest non-NULL command value, in command order."""
    present = [f for f in fields if f in commands.columns]
    latest = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order_key())).alias(f"new_{f}") for f in present]
    per_key = commands.groupBy(*keys).agg(F.count(F.lit(1)).alias("commands"), *latest)
    joined = table.join(per_key, keys, "left")
    cols = []
    for f in table.columns:
        if f in present:
            cols.append(F.coalesce(F.col(f"new_{f}"), F.col(f)).cast(table.schema[f].dataType).alias(f))
        elif f == "updated_at":
            cols.append(F.when(F.col("commands").isNotNull(), as_of).otherwise(F.col(f)).alias(f))
        else:
            cols.append(F.col(f))
    outcomes = (commands.select("call_id", *keys)
                .join(table.select(*keys).withColumn("hit", F.lit(1)), keys, "left")
                .select("call_id", *keys, F.coalesce("hit", F.lit(0)).alias("rows_affected")))
    return joined.select(*cols), outcomes


def patch_carts(carts: DataFrame, commands: DataFrame, as_of: Column) -> dict[str, DataFrame]:
    """Header fields overwritten where the command value is not NULL.

    ``commands`` has call_id, issued_at, cart_id and any of the patchable
    fields. Returns the next ``carts`` and one outcome row per command.
    """
    nxt, outcomes = _patch(carts, commands, ["cart_id"], HEADER_PATCH_FIELDS, as_of)
    return {"carts": nxt, "outcomes": outcomes}


def patch_lines(cart_lines: DataFrame, commands: DataFrame, as_of: Column) -> dict[str, DataFrame]:
    """Line fields overwritten where the command value is not NULL; nothing is
    recomputed (not the subtotal, the header or the promotions)."""
    nxt, outcomes = _patch(cart_lines, commands, ["cart_id", "line_id"], LINE_PATCH_FIELDS, as_of)
    return {"cart_lines": nxt, "outcomes": outcomes}


def delete_carts(carts: DataFrame, cart_lines: DataFrame, ledger: DataFrame, commands: DataFrame) -> dict:
    """Removes carts named by (cart_id, company) together with their lines and
    ledger rows. A command whose company does not own the cart removes nothing."""
    hit = commands.select("call_id", "cart_id", "company").join(
        carts.select("cart_id", "company"), ["cart_id", "company"], "left_semi")
    gone = hit.select("cart_id").distinct()
    outcomes = (commands.select("call_id", "cart_id")
                .join(hit.select("call_id", F.lit(1).alias("rows_affected")), "call_id", "left")
                .select("call_id", "cart_id", F.coalesce("rows_affected", F.lit(0)).alias("rows_affected")))
    return {"carts": carts.join(gone, "cart_id", "left_anti"),
            "cart_lines": cart_lines.join(gone, "cart_id", "left_anti"),
            "ledger": ledger.join(gone, "cart_id", "left_anti"),
            "outcomes": outcomes}
