"""The marketplace table bundle.

A `Marketplace` holds the seven tables as DataFrames and hands out the
deduplicated, column-pruned projections the analyses start from. In these tables
every row that repeats a key is a copy of the other rows with that key (the
loaders in `mercata.sources.loading` quarantine any key that breaks this), so the
distinct rows of a projection that includes the key are exactly the projections
of the distinct rows, and only the columns a query reads are shuffled.

Orders, items, payments and reviews are made distinct after hash-partitioning
on order_id. The distinct keys contain order_id, so that partitioning satisfies
the aggregate, and later joins and per-order aggregates on order_id reuse it:
one shuffle per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw table names as stored, and the key that names one row of each.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "shop_customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "products": ("product_id",),
    "order_reviews": ("review_id", "order_id"),
    "category_translation": ("product_category_name",),
}

DELIVERED = "delivered"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


_FIELDS = {
    "orders": "shop_orders",
    "customers": "shop_customers",
    "items": "order_items",
    "payments": "order_payments",
    "products": "products",
    "reviews": "order_reviews",
    "translation": "category_translation",
}


class Marketplace:
    """The seven tables, given as DataFrames or read lazily from a folder."""

    def __init__(
        self,
        orders: DataFrame | None = None,
        customers: DataFrame | None = None,
        items: DataFrame | None = None,
        payments: DataFrame | None = None,
        products: DataFrame | None = None,
        reviews: DataFrame | None = None,
        translation: DataFrame | None = None,
        *,
        spark: SparkSession | None = None,
        root: str | None = None,
    ) -> None:
        given = dict(
            orders=orders, customers=customers, items=items, payments=payments,
            products=products, reviews=reviews, translation=translation,
        )
        self._frames = {k: v for k, v in given.items() if v is not None}
        self._spark, self._root = spark, root

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Marketplace":
        """Bundle of the raw tables stored as `<root>/<table>.parquet`; each is read on first use."""
        return cls(spark=spark, root=root)

    def _table(self, field: str) -> DataFrame | None:
        if field not in self._frames and self._root is not None:
            self._frames[field] = read_table(self._spark, self._root, _FIELDS[field])
        return self._frames.get(field)

    orders = property(lambda self: self._table("orders"))
    customers = property(lambda self: self._table("customers"))
    items = property(lambda self: self._table("items"))
    payments = property(lambda self: self._table("payments"))
    products = property(lambda self: self._table("products"))
    reviews = property(lambda self: self._table("reviews"))
    translation = property(lambda self: self._table("translation"))

    @property
    def spark(self) -> SparkSession:
        return self._spark or next(iter(self._frames.values())).sparkSession

    # ---- deduplicated projections -------------------------------------------------

    def order_rows(self, *cols: str, status: str | None = None) -> DataFrame:
        """One row per order_id with the requested columns, optionally of one status."""
        df = self.orders
        if status is not None:
            df = df.where(F.col("order_status") == F.lit(status))
        keep = ["order_id", *[c for c in cols if c != "order_id"]]
        return df.select(*keep).repartition("order_id").distinct()

    def delivered_orders(self, *cols: str) -> DataFrame:
        return self.order_rows(*cols, status=DELIVERED)

    def item_rows(self, *cols: str) -> DataFrame:
        """Distinct item rows (one per order_id, order_item_id), hash-partitioned on order_id."""
        keep = ["order_id", "order_item_id", *[c for c in cols if c not in ("order_id", "order_item_id")]]
        return self.items.select(*keep).repartition("order_id").distinct()

    def payment_rows(self, *cols: str) -> DataFrame:
        """Distinct payment rows (one per order_id, payment_sequential), hash-partitioned on order_id."""
        keep = ["order_id", "payment_sequential", *[c for c in cols if c not in ("order_id", "payment_sequential")]]
        return self.payments.select(*keep).repartition("order_id").distinct()

    def review_rows(self, *cols: str) -> DataFrame:
        """Distinct review rows (one per review_id, order_id), hash-partitioned on order_id."""
        keep = ["review_id", "order_id", *[c for c in cols if c not in ("review_id", "order_id")]]
        return self.reviews.select(*keep).repartition("order_id").distinct()

    def customer_rows(self, *cols: str) -> DataFrame:
        """Customer records; customer_id is unique in the table."""
        keep = ["customer_id", *[c for c in cols if c != "customer_id"]]
        return self.customers.select(*keep)

    def product_rows(self, *cols: str) -> DataFrame:
        """Products; product_id is unique in the table."""
        keep = ["product_id", *[c for c in cols if c != "product_id"]]
        return self.products.select(*keep)

    # ---- shared joins --------------------------------------------------------------

    def person_orders(self, *cols: str, status: str | None = DELIVERED) -> DataFrame:
        """Orders with the person (customer_unique_id) who placed them.

        Orders without a customer record drop out.
        """
        o = self.order_rows("customer_id", *cols, status=status)
        c = self.customer_rows("customer_unique_id")
        return o.join(c, "customer_id").drop("customer_id") if "customer_id" not in cols else o.join(c, "customer_id")
