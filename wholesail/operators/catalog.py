"""Catalog building blocks: stock, list prices, taxed prices, images, and the
sellable catalog of each (company, store, price list, portfolio) key.

A catalog depends only on that key, never on the customer, so it is built once
per distinct key of the requests and joined back; products, prices and
promotions are master data whose size does not grow with customers or sales.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.functions.codes import code, is_yes, ucode
from wholesail.functions.money import SUM

DEFAULT_TAX_RATE = Decimal("0.12")

# A catalog depends only on these columns of a request.
KEY_COLUMNS = ("company", "store", "price_list", "portfolio_id")


def stock_on_hand(products: DataFrame, positive_only: bool = False) -> DataFrame:
    """Stock summed over lots per (company, store, sku); nothing is reserved.

    Listings pass ``positive_only`` to keep sums above zero; the cart check
    keeps every row and treats a missing one as zero.
    """
    lots = (products.select("company", F.trim("sku").alias("sku"), F.explode("stock").alias("lot"))
            .select("company", F.trim("lot.store").alias("store"), "sku",
                    F.col("lot.on_hand").alias("on_hand")))
    out = (lots.groupBy("company", "store", "sku")
           .agg(F.sum("on_hand").cast(SUM).alias("on_hand")))
    if positive_only:
        out = out.where(F.col("on_hand") > 0)
    return out


def list_prices(prices: DataFrame) -> DataFrame:
    """One price per (company, list, sku): the lowest unit code with a positive price.

    A grouped ``min`` over a struct is a hash aggregate with a map-side
    partial step, cheaper than a ranking window and safe under skew.
    """
    best = F.min(F.struct(ucode("unit_id").alias("k"), F.col("unit_id").alias("unit_id"),
                          F.col("price").alias("price"),
                          F.col("conversion_factor").alias("conversion_factor")))
    return (prices.where(F.col("price") > 0)
            .groupBy("company", "price_list", "sku").agg(best.alias("b"))
            .select("company", "price_list", "sku", "b.unit_id", "b.price", "b.conversion_factor"))


def tax_rates(companies: DataFrame) -> DataFrame:
    """Company tax rate, 12% when none is stated. One row per company."""
    rate = F.coalesce("tax_rate", F.lit(DEFAULT_TAX_RATE).cast("decimal(9,4)"))
    return companies.select("company", rate.alias("rate")).dropDuplicates(["company"])


def with_tax(price: F.Column, rate: F.Column) -> F.Column:
    """price * (1 + rate), rounded half away from zero to cents, kept at scale 4."""
    return F.round(price * (F.lit(Decimal("1")) + rate), 2).cast("decimal(18,4)")


def prices_with_tax(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Tax-inclusive selling price of every list price."""
    return (list_prices(prices).join(tax_rates(companies), "company", "left")
            .select("company", "price_list", "sku", "price",
                    with_tax(F.col("price"), F.col("rate")).alias("price_with_tax")))


def product_images(products: DataFrame) -> DataFrame:
    """The smallest current image url per product (NULL flags are not current)."""
    url = F.array_min(F.transform(F.filter("images", lambda i: F.coalesce(i["is_current"], F.lit(False))),
                                  lambda i: i["url"]))
    return (products.select("company", "sku", url.alias("url"))
            .where(F.col("url").isNotNull())
            .groupBy("company", "sku").agg(F.min("url").alias("url")))


def sellable_products(products: DataFrame, need_brand: bool = True) -> DataFrame:
    """Active products with a category name (and a brand unless told otherwise)."""
    cond = is_yes("active") & F.col("category").isNotNull()
    if need_brand:
        cond = cond & F.col("brand").isNotNull()
    return (products.where(cond).dropDuplicates(["company", "sku"])
            .withColumn("sku_key", code("sku")))


def customer_catalog(keys: DataFrame, products: DataFrame, prices: DataFrame,
                     companies: DataFrame) -> DataFrame:
    """Sellable catalog of each distinct (company, store, price_list, portfolio_id).

    Joins start from stock at the key's store, the most selective step, then
    reach products and the key's price list through the SKU.
    """
    k = (keys.select("company", "store", "price_list", "portfolio_id").dropDuplicates()
         .withColumn("list_key", ucode("price_list")))
    stock = stock_on_hand(products, positive_only=True).withColumnRenamed("sku", "sku_key") \
        .withColumnRenamed("on_hand", "stock")
    prod = sellable_products(products).select(
        "company", "sku_key", "sku", "name", "category", "brand", "portfolio_ids")
    price = (list_prices(prices).join(tax_rates(companies), "company", "left")
             .select("company", ucode("price_list").alias("list_key"), code("sku").alias("sku_key"),
                     "unit_id", with_tax(F.col("price"), F.col("rate")).alias("price_with_tax")))
    images = product_images(products).select("company", code("sku").alias("sku_key"),
                                             F.col("url").alias("image"))
    rows = (k.join(stock, ["company", "store"])
            .join(prod, ["company", "sku_key"])
            .where(F.col("portfolio_id").isNull()
                   | F.coalesce(F.array_contains("portfolio_ids", F.col("portfolio_id")), F.lit(False)))
            .join(price, ["company", "list_key", "sku_key"])
            .join(images, ["company", "sku_key"], "left"))
    return rows.select(
        "company", "store", "price_list", "portfolio_id", "sku", "name", "category", "brand",
        "unit_id", "price_with_tax", "stock", "image",
        F.lower(F.concat_ws(" ", "name", "category", "brand")).alias("search_text"))


def category_summary(keys: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """Per catalog key and category: price rows, lowest and highest pre-tax price.

    Every positive price row of the list counts (all units), brand is not
    required, and the rank orders categories by count, then name.
    """
    k = (keys.select("company", "store", "price_list", "portfolio_id").dropDuplicates()
         .withColumn("list_key", ucode("price_list")))
    stock = stock_on_hand(products, positive_only=True).withColumnRenamed("sku", "sku_key")
    prod = sellable_products(products, need_brand=False).select(
        "company", "sku_key", "category", "portfolio_ids")
    price = (prices.where(F.col("price") > 0)
             .select("company", ucode("price_list").alias("list_key"), code("sku").alias("sku_key"),
                     "price"))
    rows = (k.join(stock.select("company", "store", "sku_key"), ["company", "store"])
            .join(prod, ["company", "sku_key"])
            .where(F.col("portfolio_id").isNull()
                   | F.coalesce(F.array_contains("portfolio_ids", F.col("portfolio_id")), F.lit(False)))
            .join(price, ["company", "list_key", "sku_key"]))
    return (rows.groupBy("company", "store", "price_list", "portfolio_id", "category")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.min("price").cast("decimal(18,4)").alias("price_from"),
                 F.max("price").cast("decimal(18,4)").alias("price_to")))
