"""Reading the raw tables with declared schemas.

``Tables`` is the bundle every job receives. Each attribute is a lazy
DataFrame over ``<location>/<name>.parquet``; Catalyst prunes columns and
pushes filters into each scan, so a job that touches two columns of
``invoice_lines`` reads only those two.

A folder named ``version`` holds what a job changed on top of another folder
(see ``versions``); ``Tables`` reads both and returns the current rows.

The raw tables may hold exact repeats (the ``unique_*`` helpers drop them by
their natural key, where rows equal in the key are copies by construction)
and dirty codes, which each operator normalises where its rule compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from wholesail.functions.codes import ucode
from wholesail.sources import schemas


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One table, read with its declared schema.

    A folder named ``conformed`` holds flags as booleans; they are read as the
    raw tables have them, S and N.
    """
    location, declared = location.rstrip("/"), schemas.TABLES[name]
    flags = schemas.FLAG_COLUMNS.get(name, ()) if location.endswith("/conformed") else ()
    stored = StructType([StructField(f.name, BooleanType() if f.name in flags else f.dataType) for f in declared])
    rows = spark.read.schema(stored).parquet(f"{location}/{name}.parquet")
    return rows.withColumns({f: F.when(F.col(f), "S").when(~F.col(f), "N") for f in flags}) if flags else rows


class Tables:
    """Lazily read raw tables of one data set."""

    def __init__(self, spark: SparkSession, location: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self._overrides = dict(overrides or {})
        self._derived: dict[str, DataFrame] = {}
        self._depends: dict[str, frozenset[str] | None] = {}
        self._previous: Tables | None = None
        self._kinds: dict[str, str] = {}
        if location.rstrip("/").endswith("/version"):
            before = spark.read.parquet(f"{location.rstrip('/')}/previous.parquet").first()
            self._previous, self._kinds = Tables(spark, before.location), before.kinds

    def derived(self, name: str, build, depends: tuple[str, ...] | None = None) -> DataFrame:
        """A derived table computed once per bundle and stored in the work folder.

        Jobs that read the same intermediate result from several branches
        (hierarchy closure, customer lookups, catalogs) read it back from
        storage instead of planning and computing its lineage once per branch.
        ``depends`` names the raw tables it is built from; a bundle made by
        ``replace`` keeps it when none of those tables was swapped.
        """
        if name not in self._derived:
            from wholesail.session import new_output_dir
            from wholesail.sources.sinks import write_and_reload
            self._derived[name] = write_and_reload(self.spark, build(), new_output_dir(self.spark, name))
            self._depends[name] = frozenset(depends) if depends is not None else None
        return self._derived[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """A bundle built from in-memory DataFrames (tests, or already loaded data)."""
        return cls(spark, "", frames)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy of this bundle where some tables are swapped for new snapshots."""
        merged = dict(self._overrides)
        merged.update(frames)
        nxt = Tables(self.spark, self.location, merged)
        for name, df in self._derived.items():
            deps = self._depends.get(name)
            if deps is not None and not deps & set(frames):
                nxt._derived[name] = df
                nxt._depends[name] = deps
        return nxt

    def closure(self) -> DataFrame:
        """Ancestor closure of the hierarchy (stored once per bundle)."""
        from wholesail.operators.promotions import hierarchy_ancestors
        return self.derived("hierarchy_closure", lambda: hierarchy_ancestors(self.hierarchy_nodes),
                            depends=("hierarchy_nodes",))

    def customer_lookup(self) -> DataFrame:
        """Per-customer store, lists and portfolio (stored once per bundle)."""
        from wholesail.operators.customers import customer_lookup
        return self.derived("customer_lookup", lambda: customer_lookup(self), depends=("customers", "companies"))

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if self._previous is None:
            if name == "cart_discounts":  # only repricing writes a ledger
                return self.spark.createDataFrame([], schemas.CART_DISCOUNTS)
            return read_table(self.spark, self.location, name)
        if name not in self._kinds:
            return self._previous.table(name)
        rows = read_table(self.spark, self.location, name)
        if self._kinds[name] == "whole":
            return rows
        before = self._previous.table(name)
        if self._kinds[name] == "replaced":
            keys = self.spark.read.parquet(f"{self.location.rstrip('/')}/{name}.replaced.parquet")
            before = before.join(keys, keys.columns, "left_anti").select(*rows.columns)
        return before.unionByName(rows)

    def added(self, name: str) -> DataFrame:
        """The rows of a table that this version itself stores."""
        return read_table(self.spark, self.location, name)

    def changed(self) -> set[str]:
        """Names of the tables that this version or one before it changed."""
        return set(self._kinds) | (self._previous.changed() if self._previous else set())

    def length(self) -> int:
        """How many versions lie on top of the data set that the first one was built on."""
        return self._previous.length() + 1 if self._previous else 0

    def first(self) -> "Tables":
        """The data set that the first version was built on."""
        return self._previous.first() if self._previous else self

    companies = property(lambda self: self.table("companies"))
    customers = property(lambda self: self.table("customers"))
    hierarchy_nodes = property(lambda self: self.table("hierarchy_nodes"))
    products = property(lambda self: self.table("products"))
    prices = property(lambda self: self.table("prices"))
    promotions = property(lambda self: self.table("promotions"))
    invoices = property(lambda self: self.table("invoices"))
    invoice_lines = property(lambda self: self.table("invoice_lines"))
    carts = property(lambda self: self.table("carts"))
    cart_lines = property(lambda self: self.table("cart_lines"))
    cart_discounts = property(lambda self: self.table("cart_discounts"))
    templates = property(lambda self: self.table("templates"))
    template_components = property(lambda self: self.table("template_components"))
    template_items = property(lambda self: self.table("template_items"))
    faq_lines = property(lambda self: self.table("faq_lines"))
    tool_calls = property(lambda self: self.table("tool_calls"))
    webhook_events = property(lambda self: self.table("webhook_events"))

    def unique_customers(self) -> DataFrame:
        return self.customers.dropDuplicates(["company", "customer_id"])

    def unique_products(self) -> DataFrame:
        return self.products.dropDuplicates(["company", "sku"])

    def unique_prices(self) -> DataFrame:
        return self.prices.dropDuplicates(["company", "price_list", "sku", "unit_id"])

    def unique_cart_lines(self) -> DataFrame:
        return self.cart_lines.dropDuplicates(["cart_id", "line_id"])

    def calls(self, action: str) -> DataFrame:
        """Tool calls of one action, each call once (retries are identical copies)."""
        return (self.tool_calls.where(ucode("action") == F.lit(action))
                .dropDuplicates(["call_id"]))
