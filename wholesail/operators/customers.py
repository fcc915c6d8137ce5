"""Customer lookups: serving store, price list, portfolio, identification and
purchase statistics.

Every lookup is a per-row expression over the customer row (routes are a
nested list, so no explode or shuffle is needed) or an aggregation that Spark
combines map-side before shuffling, so a very active customer does not pile up
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wholesail.functions.codes import code, is_yes, not_voided, ucode
from wholesail.sources.tables import Tables

CATALOG_FALLBACK_LIST = "P1"


def _route_store() -> Column:
    best = F.array_min(F.transform(
        F.filter("routes", lambda r: r["store"].isNotNull()),
        lambda r: F.struct(r["route_id"].alias("route_id"), F.trim(r["store"]).alias("store"))))
    return best["store"]


def _route_portfolio() -> Column:
    lowest = F.array_min(F.transform("routes", lambda r: r["route_id"]))
    return F.array_min(F.transform(
        F.filter("routes", lambda r: (r["route_id"] == lowest) & r["portfolio_id"].isNotNull()),
        lambda r: r["portfolio_id"]))


def resolve_store(customers: DataFrame) -> DataFrame:
    """Store of the customer's lowest-numbered route that has a store.

    Among entries of that route the smallest trimmed store code wins; NULL
    when no route entry carries a store. One row per (company, customer_id).
    """
    return customers.select("company", "customer_id", _route_store().alias("store"))


def resolve_portfolio(customers: DataFrame) -> DataFrame:
    """Portfolio of the customer's lowest-numbered route (NULL = no restriction).

    When that route appears more than once, the smallest non-NULL portfolio.
    """
    return customers.select("company", "customer_id", _route_portfolio().alias("portfolio_id"))


def _company_lists(companies: DataFrame) -> DataFrame:
    """One row per (company, list code) with the list's active value."""
    return (companies
            .select("company", "base_list", F.explode("price_lists").alias("pl"))
            .select("company", "base_list",
                    F.col("pl.price_list").alias("list_code"),
                    ucode("pl.price_list").alias("list_key"),
                    F.col("pl.active").alias("list_active")))


def _list_columns(customers: DataFrame, companies: DataFrame, fallback: str) -> DataFrame:
    """Adds ``catalog_list`` and ``history_list`` to each customer row.

    Company settings are a few rows, which Spark broadcasts by itself, so that
    customer rows are not shuffled.
    """
    lists = _company_lists(companies).dropDuplicates(["company", "list_key"])
    cat = (lists.where(F.col("list_active") == 1)
           .select("company", F.col("list_key").alias("cat_key"), F.col("list_code").alias("cat_code")))
    hist = (lists.where(F.coalesce(F.col("list_active") == 1, F.lit(True)))
            .select("company", F.col("list_key").alias("hist_key"), F.col("list_code").alias("hist_code")))
    bases = companies.select("company", "base_list").dropDuplicates(["company"])
    joined = (customers.withColumn("cat_key", ucode("price_list"))
              .withColumn("hist_key", ucode("alt_price_list"))
              .join(cat, ["company", "cat_key"], "left")
              .join(hist, ["company", "hist_key"], "left")
              .join(bases, "company", "left"))
    history = F.when(is_yes("active") & F.col("hist_code").isNotNull(), F.col("hist_code")) \
        .otherwise(F.col("base_list"))
    return (joined.withColumn("catalog_list", F.coalesce(F.col("cat_code"), F.lit(fallback)))
            .withColumn("history_list", history)
            .drop("cat_key", "hist_key", "cat_code", "hist_code"))


def resolve_price_list(customers: DataFrame, companies: DataFrame,
                       fallback: str = CATALOG_FALLBACK_LIST) -> DataFrame:
    """Price list per customer under the 'catalog' and 'history' rules.

    catalog: the customer's list when it names an active list of its company,
    else ``fallback``. history: for an active customer, the alternate list when
    it names a list of the company whose status is active or unset, else the
    company's base list. List codes compare trimmed and in any case.
    """
    rows = _list_columns(customers.select("company", "customer_id", "price_list", "alt_price_list", "active"),
                         companies, fallback)
    return (rows.select("company", "customer_id",
                        F.array(F.struct(F.lit("catalog").alias("rule"), F.col("catalog_list").alias("price_list")),
                                F.struct(F.lit("history").alias("rule"), F.col("history_list").alias("price_list")))
                        .alias("r"))
            .select("company", "customer_id", F.inline("r")))


def customer_lookup(t: Tables, fallback: str = CATALOG_FALLBACK_LIST) -> DataFrame:
    """Per customer: serving store, catalog and history lists and portfolio.

    One narrow row per (company, customer_id), keyed by the trimmed id, built
    in a single pass over the customers, that request-level jobs join to.
    """
    cust = t.unique_customers()
    rows = _list_columns(cust, t.companies, fallback)
    return rows.select("company", "customer_id", code("customer_id").alias("customer_key"),
                       _route_store().alias("route_store"), _route_portfolio().alias("portfolio_id"),
                       "catalog_list", "history_list")


def identify_customers(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """Match each identification call to at most one customer of its company.

    The OR over code and three phones becomes an equi-join on an exploded
    (company, key) column, so no nested-loop join is needed. A code match
    wins, then the smallest customer_id.
    """
    keys = (customers
            .select("company", "customer_id", "name", "legal_name", "phone1", "phone2", "phone3",
                    F.explode(F.array(
                        F.struct(F.lit(0).alias("kind"), F.trim("customer_id").alias("key")),
                        F.struct(F.lit(1).alias("kind"), F.trim("phone1").alias("key")),
                        F.struct(F.lit(1).alias("kind"), F.trim("phone2").alias("key")),
                        F.struct(F.lit(1).alias("kind"), F.trim("phone3").alias("key")))).alias("k"))
            .where(F.col("k.key").isNotNull())
            .select("company", "customer_id", "name", "legal_name", "phone1", "phone2", "phone3",
                    F.col("k.kind").alias("kind"), F.col("k.key").alias("key")))
    req = calls.select("call_id", "company", F.trim("identifier").alias("key"))
    matched = req.join(keys, ["company", "key"], "inner")
    w = Window.partitionBy("call_id").orderBy("kind", "customer_id")
    best = (matched.withColumn("rn", F.row_number().over(w)).where("rn = 1")
            .select("call_id", "customer_id",
                    F.coalesce("name", "legal_name").alias("name"),
                    F.coalesce("phone1", "phone2", "phone3").alias("phone"),
                    F.col("company").alias("match_company")))
    return (calls.select("call_id").join(best, "call_id", "left")
            .select("call_id", F.col("customer_id").isNotNull().alias("found"),
                    "customer_id", "name", "phone"))


def purchase_stats(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Count of non-voided invoice rows and latest invoice time per customer."""
    agg = (invoices.where(not_voided("status"))
           .groupBy("company", "customer_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.max("invoiced_at").alias("last_purchase")))
    return (customers.select("company", "customer_id")
            .join(agg, ["company", "customer_id"], "left")
            .select("company", "customer_id",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    "last_purchase"))


#: Longer lists of SKUs are not searched for every line.
LONG_LIST = 100


def _possible_favourites(inv: DataFrame, per_number: DataFrame) -> DataFrame:
    """(company, customer_id, skus): the SKUs that can have a customer's largest quantity.

    The best-selling SKU of a customer's invoice numbers gives a quantity that
    the favourite reaches at least. Over ``numbers`` invoices, it does so only
    if one of them has the same share of that quantity or more. Each number's
    largest quantity (``top``) and its largest return (``low``) are enough for
    this, so long lists are not sent to every customer.
    """
    number, customer = ["store", "invoice_no"], ["company", "customer_id"]
    low = F.col("low").cast("double")
    tops = inv.join(per_number.select(*number, "top", "low"), number).groupBy(*customer, "top.sku").agg(
        F.sum(F.col("top.qty").cast("double") - low).alias("gain"), F.sum(low).alias("low"), F.count("*").alias("numbers"))
    # A little less than the sum, for what doubles round off.
    reached = F.max("gain") * (1 - 1e-9) + F.sum("low") * (1 + 1e-9)
    least = tops.groupBy(*customer).agg(reached.alias("reached"), F.sum("numbers").alias("numbers"))

    def can_win(line: Column) -> Column:
        qty = line["qty"].cast("double")
        enough = F.when(F.col("reached") > 0, qty * F.col("numbers") >= F.col("reached")).otherwise(qty >= F.col("reached"))
        return F.coalesce(enough, F.col("reached").isNull())

    skus = F.transform(F.filter("lines", can_win), lambda x: F.coalesce(x["sku"], F.lit("")))
    return (inv.join(least, customer).join(per_number.select(*number, "lines"), number)
            .select(*customer, F.explode(skus).alias("sku")).groupBy(*customer).agg(F.collect_set("sku").alias("skus")))


def favourite_product(customers: DataFrame, invoices: DataFrame, invoice_lines: DataFrame,
                      products: DataFrame, store=None) -> DataFrame:
    """Each customer's most bought SKU over non-voided sales.

    Invoices join lines on store and invoice number only, so a line joins every
    till's invoice with that number and counts once per join. The lines of a
    number travel to the customers as one compact list per invoice, with only
    the SKUs that can be the customer's favourite (see ``_possible_favourites``).
    Descriptions are long and name only favourites that are no product, so they
    are looked up for those alone.

    ``store(name, df) -> df`` may persist the invoices, the lists, the
    favourites and the invoices of those without a name, so that they are not
    worked out once per use.
    """
    store = store or (lambda name, df: df)
    number, customer = ["store", "invoice_no"], ["company", "customer_id"]
    inv = store("purchases", invoices.where(not_voided("status")).select(*number, *customer, "invoiced_at")
                .join(customers.select(*customer).dropDuplicates(), customer, "left_semi"))
    lines = invoice_lines.where(not_voided("status"))
    # Copies of a line are added up first, which bounds a list by the number of SKUs.
    per_number = store("number_lines", lines.select(*number, "sku", "qty", "price").repartition(*number)
                       .groupBy(*number, "sku").agg(F.sum("qty").alias("qty"), F.max("price").alias("price"))
                       .groupBy(*number).agg(F.collect_list(F.struct("sku", "qty", "price")).alias("lines"),
                                             F.max(F.struct("qty", "sku")).alias("top"),
                                             F.least(F.lit(0), F.min("qty")).alias("low")))
    possible = store("possible_favourites", _possible_favourites(inv, per_number))
    wanted = F.when(F.size("skus") > LONG_LIST, F.col("lines")).otherwise(
        F.filter("lines", lambda x: F.array_contains("skus", F.coalesce(x["sku"], F.lit("")))))
    bought = (inv.join(possible, customer).join(per_number.select(*number, "lines"), number)
              .select(*customer, "invoiced_at", wanted.alias("lines")).where(F.size("lines") > 0).repartition(*customer))
    per_sku = (bought.select(*customer, "invoiced_at", F.inline("lines")).groupBy(*customer, "sku")
               .agg(F.sum("qty").alias("total_qty"), F.max("invoiced_at").alias("last"), F.max("price").alias("price")))
    w = Window.partitionBy(*customer).orderBy(F.col("total_qty").desc(), F.col("last").desc(), F.col("sku"))
    prod = (products.groupBy("company", "sku")
            .agg(F.max("name").alias("product_name"), F.max("category").alias("category")))
    top = store("favourites", per_sku.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn", "last")
                .join(prod, ["company", "sku"], "left"))
    unnamed = store("unnamed", top.where("product_name is null").select(*customer, "sku"))
    sales = store("unnamed_sales", inv.join(unnamed, customer).select(*number, *customer, "sku").distinct())
    described = (lines.select(*number, "sku", "description").join(sales, [*number, "sku"])
                 .groupBy(*customer, "sku").agg(F.max("description").alias("description")))
    return (top.join(described, [*customer, "sku"], "left")
            .select(*customer, "sku", F.coalesce("product_name", "description").alias("name"),
                    F.col("price").cast("decimal(18,4)").alias("price"), "category",
                    F.col("total_qty").cast("decimal(38,4)").alias("total_qty")))
