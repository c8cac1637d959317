"""Privacy requests: persons' identities, addresses and review texts leave the stored tables, while their orders and revenue still count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.sources.tables import Marketplace
from mercata.sources.versions import write_and_read

ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")
REVIEW_TEXTS = ("review_comment_title", "review_comment_message")


def any_filled(columns: tuple[str, ...]) -> Column:
    return F.coalesce(*[F.col(c).cast("string") for c in columns]).isNotNull()


def blanked(rows: DataFrame, ids: DataFrame, values: dict[str, Column]) -> DataFrame:
    """`rows`, with the given values in those whose key is among `ids`, a table of one column of that name."""
    key = ids.columns[0]
    marked = rows.join(ids.select(F.col(key).alias("__id")).distinct(), F.col(key) == F.col("__id"), "left")
    return marked.select(*[F.when(F.col("__id").isNotNull(), values[c]).otherwise(F.col(c)).alias(c) if c in values else c for c in rows.columns])


def erase_persons(t: Marketplace, persons: DataFrame, target: str) -> DataFrame:
    """Stores cleaned customers and reviews under `target` and returns the log: how many different rows of each record changed.

    `persons` (customer_unique_id) may repeat and hold unknown ids. Each record of such a person becomes a person of its own without an
    address. A review loses its texts wherever it stands if one of its orders is by such a person. All other values stay, rows that repeat
    exactly are stored once, and asking again for the same persons changes nothing. The tables that were read, and earlier
    versions under `target`, still hold the old values until their owner deletes them.
    """
    persons = persons.select("customer_unique_id").where(F.col("customer_unique_id").isNotNull()).distinct()
    customers, reviews = t.customers.distinct(), t.reviews.distinct()
    own = t.customers.join(persons, "customer_unique_id", "left_semi").select(t.customers.columns).distinct()
    orders = t.orders.select("order_id", "customer_id").join(own, "customer_id", "left_semi").select("order_id")
    told = t.reviews.select("review_id", "order_id").join(orders, "order_id", "left_semi").select("review_id").distinct()

    nothing = F.lit(None)
    cleaned = write_and_read(blanked(customers, persons, {"customer_unique_id": F.col("customer_id")} | {c: nothing for c in ADDRESS}), f"{target}/shop_customers")
    write_and_read(blanked(reviews, told, {c: nothing for c in REVIEW_TEXTS}), f"{target}/order_reviews")
    named = ~F.col("customer_unique_id").eqNullSafe(F.col("customer_id"))
    if not cleaned.where(named).join(persons, "customer_unique_id", "left_semi").isEmpty():
        raise RuntimeError(f"persons who asked to be erased are still in {target}/shop_customers")

    def log(table: str, changed: DataFrame, key: str) -> DataFrame:
        return changed.groupBy(F.lit(table).alias("table_name"), F.col(key).alias("record_id")).agg(F.count(F.lit(1)).alias("erased_rows"))

    texts = t.reviews.where(any_filled(REVIEW_TEXTS)).join(told, "review_id", "left_semi").distinct()
    return log("shop_customers", own.where(named | any_filled(ADDRESS)), "customer_id").union(log("order_reviews", texts, "review_id"))
