"""The reporting table: one wide row per order, stored by purchase month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.expressions import MONEY, days_between, exact_avg, month_key
from mercata.functions.sql import DISTINCT_TABLES, half_up, month
from mercata.plans.delivery import sla_status
from mercata.sources.tables import DELIVERED, Marketplace
from mercata.sources.versions import write_and_read

TS = "order_purchase_timestamp"


def order_facts(t: Marketplace) -> DataFrame:
    """One row per order with its buyer, items, payments, reviews and delivery outcome.

    Items, payments and reviews are added up per order before they are joined, so none of them
    multiplies the others. All of these joins are on order_id and share its partitioning.
    """
    orders = t.order_rows("customer_id", "order_status", TS, "order_delivered_customer_date", "order_estimated_delivery_date")
    items = t.item_rows("seller_id", "price", "freight_value").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("seller_id").alias("sellers"),
        F.sum("price").alias("item_revenue"), F.sum("freight_value").alias("freight_total"),
    )
    payments = t.payment_rows("payment_value").groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("paid_total"))
    reviews = t.review_rows("review_score").groupBy("order_id").agg(exact_avg("review_score", 2).cast("double").alias("avg_review_score"))
    wide = orders.join(items, "order_id", "left").join(payments, "order_id", "left").join(reviews, "order_id", "left")
    wide = wide.join(t.customer_rows("customer_unique_id", "customer_state"), "customer_id", "left")
    delivered = F.col("order_status") == DELIVERED
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    total = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY).alias(c)
    return wide.withColumn("delay_days", F.when(delivered, days_between("order_delivered_customer_date", "order_estimated_delivery_date"))).select(
        "order_id", month_key(TS).alias("order_month"), "order_status", "customer_unique_id", "customer_state",
        count("items"), count("sellers"), total("item_revenue"), total("freight_total"), count("payments"), total("paid_total"),
        "avg_review_score", "delay_days", F.when(delivered, sla_status()).alias("sla_status"),
    )


def build_order_facts(t: Marketplace, target: str) -> DataFrame:
    """Stores order_facts() at `target` with a folder for each purchase month; a rerun replaces what readers see."""
    return write_and_read(order_facts(t).repartition("order_month", F.pmod(F.xxhash64("order_id"), F.lit(8))), target, by="order_month")


BUILD_ORDER_FACTS_SQL = f"""
WITH {DISTINCT_TABLES},
fi AS (SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers, sum(price) AS item_revenue, sum(freight_value) AS freight_total FROM i GROUP BY 1),
fp AS (SELECT order_id, count(*) AS payments, sum(payment_value) AS paid_total FROM p GROUP BY 1),
fr AS (SELECT order_id, {half_up('sum(review_score)', 'count(review_score)', 2)} AS avg_review_score FROM r GROUP BY 1),
d AS (SELECT *, CASE WHEN order_status = 'delivered' THEN
                date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE) END AS delay_days FROM o)
SELECT order_id, {month('order_purchase_timestamp')} AS order_month, order_status, customer_unique_id, customer_state,
       coalesce(items, 0) AS items, coalesce(sellers, 0) AS sellers, coalesce(item_revenue, 0) AS item_revenue, coalesce(freight_total, 0) AS freight_total,
       coalesce(payments, 0) AS payments, coalesce(paid_total, 0) AS paid_total, avg_review_score, delay_days,
       CASE WHEN order_status <> 'delivered' THEN NULL WHEN delay_days IS NULL THEN 'Unknown' WHEN delay_days > 0 THEN 'Late' ELSE 'On Time' END AS sla_status
FROM d LEFT JOIN fi USING (order_id) LEFT JOIN fp USING (order_id) LEFT JOIN fr USING (order_id) LEFT JOIN c USING (customer_id)
"""
