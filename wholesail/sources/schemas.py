"""Declared schemas of the raw tables. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
RATE = T.DecimalType(9, 4)
S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


def _struct(*fields):
    return T.StructType([_f(n, t) for n, t in fields])


COMPANIES = _struct(
    ("company", S), ("name", S), ("base_list", S), ("tax_rate", RATE),
    ("price_lists", T.ArrayType(_struct(("price_list", S), ("active", I)))),
    ("updated_at", TS),
)

CUSTOMERS = _struct(
    ("customer_id", S), ("company", S), ("name", S), ("legal_name", S),
    ("phone1", S), ("phone2", S), ("phone3", S), ("active", S), ("territory", S),
    ("geo_node", L), ("segment_node", L), ("price_list", S), ("alt_price_list", S),
    ("address", S), ("tax_id", S),
    ("routes", T.ArrayType(_struct(("route_id", L), ("store", S), ("portfolio_id", L)))),
    ("addresses", T.ArrayType(_struct(
        ("address_id", L), ("address", S), ("zone", S), ("neighbourhood", S),
        ("active", T.BooleanType())))),
    ("updated_at", TS),
)

HIERARCHY_NODES = _struct(
    ("node_id", L), ("parent_id", L), ("company", S), ("level_kind", S), ("name", S),
    ("status", I),
)

PRODUCTS = _struct(
    ("sku", S), ("company", S), ("name", S), ("category_id", S), ("category", S),
    ("brand_id", S), ("brand", S), ("unit_id", S), ("unit", S), ("active", S),
    ("images", T.ArrayType(_struct(("url", S), ("is_current", T.BooleanType())))),
    ("portfolio_ids", T.ArrayType(L)),
    ("stock", T.ArrayType(_struct(("store", S), ("on_hand", MONEY)))),
)

PRICES = _struct(
    ("company", S), ("price_list", S), ("sku", S), ("unit_id", S), ("price", MONEY),
    ("conversion_factor", MONEY),
)

TIER = _struct(
    ("tier_id", L), ("min_value", MONEY), ("max_value", MONEY), ("per_each", MONEY),
    ("is_monetary", T.BooleanType()),
)
BENEFIT = _struct(
    ("tier_id", L), ("benefit_type", I), ("pct", RATE), ("bonus_sku", S), ("free_qty", I),
)
TARGET = _struct(("node_id", L), ("target_type", I))
ASSIGNMENT = _struct(("assignment_id", L), ("status", I), ("targets", T.ArrayType(TARGET)))

PROMOTIONS = _struct(
    ("promo_id", L), ("company", S), ("name", S), ("description", S),
    ("public_description", S), ("start_date", T.DateType()), ("end_date", T.DateType()),
    ("active", I), ("territory", S), ("customer_id", S), ("skus", T.ArrayType(S)),
    ("tiers", T.ArrayType(TIER)), ("benefits", T.ArrayType(BENEFIT)),
    ("assignments", T.ArrayType(ASSIGNMENT)),
)

INVOICES = _struct(
    ("store", S), ("till", S), ("invoice_no", L), ("company", S), ("customer_id", S),
    ("invoiced_at", TS), ("status", S),
)

INVOICE_LINES = _struct(
    ("store", S), ("till", S), ("invoice_no", L), ("line_no", I), ("sku", S),
    ("qty", MONEY), ("price", MONEY), ("description", S), ("status", S),
)

CARTS = _struct(
    ("cart_id", S), ("company", S), ("customer_id", S), ("store", S), ("warehouse", S),
    ("subtotal", MONEY), ("discounts_total", MONEY), ("total", MONEY), ("status", S),
    ("created_at", TS), ("updated_at", TS), ("expires_at", TS), ("price_list", S),
    ("address_id", L), ("address", S), ("tax_id", S), ("tx_type", S),
    ("billing_origin", S), ("delivery_date", TS),
)

CART_LINES = _struct(
    ("cart_id", S), ("line_id", I), ("sku", S), ("line_type", S), ("qty", MONEY),
    ("unit_price", MONEY), ("line_subtotal", MONEY), ("line_discounts", MONEY),
    ("line_total", MONEY), ("bonus_origin_line", I), ("created_at", TS), ("updated_at", TS),
)

TOOL_CALLS = _struct(
    ("call_id", L), ("session_id", S), ("issued_at", TS), ("action", S), ("company", S),
    ("store", S), ("customer_id", S), ("identifier", S), ("query", S), ("page", S),
    ("cart_id", S), ("sku", S), ("qty", MONEY), ("unit_price", MONEY),
    ("add_all", T.BooleanType()), ("status", S), ("promo_id", L), ("line_id", I),
    ("top_n", I), ("months", I), ("link", S), ("reply", S), ("customer_name", S),
    ("contact_reason", S),
)

WEBHOOK_EVENTS = _struct(("delivery_id", S), ("received_at", TS), ("payload", S))

# Discount ledger rows written by repricing (one per discounted line).
CART_DISCOUNTS = _struct(
    ("cart_id", S), ("line_id", I), ("discount_seq", I), ("form", S), ("promo_id", L),
    ("value_type", I), ("pct", RATE), ("amount", MONEY), ("discount_id", S), ("note", S),
    ("state", S),
)

RAW_TABLES = {
    "companies": COMPANIES,
    "customers": CUSTOMERS,
    "hierarchy_nodes": HIERARCHY_NODES,
    "products": PRODUCTS,
    "prices": PRICES,
    "promotions": PROMOTIONS,
    "invoices": INVOICES,
    "invoice_lines": INVOICE_LINES,
    "carts": CARTS,
    "cart_lines": CART_LINES,
    "tool_calls": TOOL_CALLS,
    "webhook_events": WEBHOOK_EVENTS,
}

# Message templates of the chat channel, and question-and-answer files by line.
CHAT_TABLES = {
    "templates": _struct(
        ("template_id", L), ("company", S), ("name", S), ("language", S), ("content_type", S), ("parameter_format", S),
        ("meta_template_id", S), ("active", I), ("is_deleted", I)),
    "template_components": _struct(
        ("component_id", L), ("template_id", L), ("company", S), ("component_type", S), ("component_format", S),
        ("text_content", S), ("sort_order", I)),
    "template_items": _struct(
        ("item_id", L), ("component_id", L), ("item_type", S), ("button_type", S), ("button_text", S),
        ("button_url", S), ("button_phone", S), ("sort_order", I), ("media_identifier", S), ("parameter_name", S),
        ("example_value", S)),
    "faq_lines": _struct(("file_id", L), ("company", S), ("line_no", L), ("text", S)),
}
TABLES = {**RAW_TABLES, **CHAT_TABLES, "cart_discounts": CART_DISCOUNTS}

# Text code columns that conforming trims, per table.
CODE_COLUMNS = ("company", "customer_id", "sku", "store", "price_list", "status",
                "line_type", "action")
# Raw 'S'/'N' flags that conforming turns into booleans.
FLAG_COLUMNS = {"customers": ("active",), "products": ("active",)}
