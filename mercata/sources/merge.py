"""Upserting order versions into the orders table.

Orders change as they move through their lifecycle, and batches may deliver an
older version after a newer one. Each order keeps its most advanced version:
the one whose latest non-null lifecycle time (approved, handed to carrier,
delivered) is greatest, then the one with more of those times filled in, then
a fixed order over all columns so the choice never depends on arrival. Because
the choice is a maximum under one total order, merging batches in any order,
merging a batch twice, or merging everything at once gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.sources.loading import typed
from mercata.sources.versions import read_newest, write_and_read

LIFECYCLE = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")


def most_advanced(orders: DataFrame) -> DataFrame:
    """One row per order_id: its most advanced version."""
    cols = orders.columns
    progress = F.struct(
        F.greatest(*[F.col(c) for c in LIFECYCLE]).alias("latest"),
        sum(F.col(c).isNotNull().cast("int") for c in LIFECYCLE).alias("filled"),
        F.struct(*[F.col(c) for c in cols]).alias("row"),
    )
    return orders.groupBy("order_id").agg(F.max(progress).alias("__best")).select("__best.row.*")


def merge_orders(spark: SparkSession, target: str, batch: DataFrame) -> DataFrame:
    """Merge `batch` into the orders table at `target` and return the new table.

    The merge reads the newest version of the table and writes the result as
    the next version, so it never reads files it is replacing, and a stop
    part-way leaves the previous version current.
    """
    incoming = typed(batch, "shop_orders")
    current = read_newest(spark, target)
    combined = incoming if current is None else current.unionByName(incoming)
    return write_and_read(most_advanced(combined), target)
