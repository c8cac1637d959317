"""Fulfilment operations: how far orders get, how fast reviews are answered,
and what shipping costs relative to the goods.

All three aggregate per order (or per review) inside the order_id partitioning
of the deduplicated projections and only then group by a small key (month,
score, state), so the final shuffle carries partial aggregates, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.expressions import MONEY, month_key, pct, ratio
from mercata.functions.sql import DISTINCT_TABLES, half_up, month
from mercata.sources.tables import DELIVERED, Marketplace

# Statuses of orders that will never ship.
CLOSED_UNSHIPPED = ("canceled", "unavailable")

_DAY_SECONDS = 86400


def order_status_funnel(t: Marketplace) -> DataFrame:
    """Per purchase month: orders placed and how many were approved, handed to a
    carrier, delivered, or closed without shipping, with each as a share of the
    month's orders."""
    o = t.order_rows("order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date")
    status = F.col("order_status")
    g = o.groupBy(month_key("order_purchase_timestamp").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_approved_at").alias("approved_orders"),
        F.count("order_delivered_carrier_date").alias("carrier_orders"),
        F.count(F.when(status == DELIVERED, 1)).alias("delivered_orders"),
        F.count(F.when(status.isin(*CLOSED_UNSHIPPED), 1)).alias("closed_unshipped_orders"),
    )
    return g.select(
        "*",
        *[
            pct(f"{stage}_orders", "orders", 2).cast("double").alias(f"{stage}_pct")
            for stage in ("approved", "carrier", "delivered", "closed_unshipped")
        ],
    ).orderBy("order_month")


def daily_order_backlog(t: Marketplace) -> DataFrame:
    """Per calendar day, orders placed and delivered, and how many were open, with the carrier or overdue at its end.

    An order enters a state on one day and leaves it when it is delivered. Both are added up per
    day, and running sums over the days give the number in each state, so the work doesn't grow with how long orders are open.
    Orders that were closed unshipped or delivered at an unknown time are left out.
    """
    o = t.order_rows("order_status", "order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
    o = o.where(~F.col("order_status").isin(*CLOSED_UNSHIPPED) & ((F.col("order_status") != DELIVERED) | F.col("order_delivered_customer_date").isNotNull()))
    bought, end = F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date")
    begins = {
        "open_orders": bought,
        "with_carrier": F.when(F.col("order_delivered_carrier_date").isNotNull(), F.greatest(bought, F.to_date("order_delivered_carrier_date"))),
        "overdue_orders": F.greatest(bought, F.date_add(F.to_date("order_estimated_delivery_date"), 1)),
    }
    states = ("purchased_orders", "delivered_orders", *begins)
    change = lambda day, state, n: F.struct(day.alias("backlog_date"), *[F.lit(n if s == state else 0).alias(s) for s in states])
    changes = [change(bought, "purchased_orders", 1), change(end, "delivered_orders", 1)]
    for state, begin in begins.items():
        lasts = begin.isNotNull() & F.coalesce(end > begin, F.lit(True))
        changes += [F.when(lasts, change(begin, state, 1)), F.when(lasts, change(end, state, -1))]
    days = o.select(F.inline(F.array_compact(F.array(*changes)))).groupBy("backlog_date").agg(*[F.sum(s).alias(s) for s in states])
    first, last = F.min(F.when(F.col("purchased_orders") > 0, F.col("backlog_date"))), F.max(F.when(F.col("purchased_orders") > 0, F.col("backlog_date")))
    calendar = days.agg(first.alias("first"), last.alias("last")).where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("backlog_date"))
    so_far = Window.orderBy("backlog_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = calendar.join(days, "backlog_date", "left").fillna(0, list(states))
    return filled.select("backlog_date", "purchased_orders", "delivered_orders", *[F.sum(s).over(so_far).alias(s) for s in begins])


DAILY_ORDER_BACKLOG_SQL = f"""
WITH {DISTINCT_TABLES},
k AS (SELECT order_purchase_timestamp::DATE AS p, order_delivered_customer_date::DATE AS d, order_delivered_carrier_date::DATE AS c, order_estimated_delivery_date::DATE AS e
      FROM o WHERE order_status NOT IN ('canceled', 'unavailable') AND (order_status <> 'delivered' OR order_delivered_customer_date IS NOT NULL)),
days AS (SELECT unnest(generate_series(min(p), max(p), INTERVAL 1 DAY))::DATE AS day FROM k),
b AS (SELECT day, count(*) FILTER (d IS NULL OR d > day) AS open_orders, count(*) FILTER ((d IS NULL OR d > day) AND c <= day) AS with_carrier,
             count(*) FILTER ((d IS NULL OR d > day) AND e < day) AS overdue_orders FROM days JOIN k ON p <= day GROUP BY 1)
SELECT day AS backlog_date, (SELECT count(*) FROM k WHERE p = day) AS purchased_orders, (SELECT count(*) FROM k WHERE d = day) AS delivered_orders,
       open_orders, with_carrier, overdue_orders FROM b
"""


def installment_cash_flow(t: Marketplace) -> DataFrame:
    """Per month, the parts of payments that fall due, their sum, and what of all earlier purchases is yet to fall due.

    Equal payments of a month are counted before they are cut into parts.
    """
    o = t.delivered_orders("order_purchase_timestamp")
    p = t.payment_rows("payment_installments", "payment_value")
    month = (F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp") - 1).alias("month")
    n = F.greatest(F.coalesce("payment_installments", F.lit(1)), F.lit(1)).alias("n")
    equal = o.join(p, "order_id").groupBy(month, n, "payment_value").agg(F.count(F.lit(1)).alias("payments"))
    parts = equal.select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("k"))
    until = lambda k: F.round(F.col("payment_value") * k / F.col("n"), 2)
    part = (until(F.col("k")) - until(F.col("k") - 1)) * F.col("payments")
    sold = F.when(F.col("k") == 1, F.col("payment_value") * F.col("payments"))
    due = parts.groupBy((F.col("month") + F.col("k") - 1).alias("due")).agg(F.sum("payments").alias("parts"), F.sum(part).alias("amount"), F.sum(sold).alias("sold"))
    so_far = Window.orderBy("due").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return due.select(
        F.format_string("%04d-%02d", F.floor(F.col("due") / 12), F.col("due") % 12 + 1).alias("due_month"),
        "parts",
        F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount_due"),
        (F.coalesce(F.sum("sold").over(so_far), F.lit(0)) - F.coalesce(F.sum("amount").over(so_far), F.lit(0))).cast(MONEY).alias("amount_outstanding"),
    )


INSTALLMENT_CASH_FLOW_SQL = f"""
WITH {DISTINCT_TABLES},
q AS (SELECT year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m, greatest(payment_installments, 1) AS n, (payment_value * 100)::BIGINT AS v
      FROM o JOIN p USING (order_id) WHERE order_status = 'delivered'),
x AS (SELECT m, v, m + k - 1 AS due, (2 * v * k + n) // (2 * n) - (2 * v * (k - 1) + n) // (2 * n) AS part FROM (SELECT *, unnest(range(1, n + 1)) AS k FROM q)),
g AS (SELECT due, count(*) AS parts, sum(part) AS amount FROM x GROUP BY 1)
SELECT format('{{:04d}}-{{:02d}}', due // 12, due % 12 + 1) AS due_month, parts, amount / 100 AS amount_due,
       coalesce((SELECT sum(part) FROM x WHERE x.due > g.due AND x.m <= g.due), 0) / 100 AS amount_outstanding FROM g
"""


def review_response_time(t: Marketplace) -> DataFrame:
    """Per survey month and review score: reviews filed, how many were answered,
    the exact mean hours from survey to answer and the share answered within a day.

    Hours are measured between the two wall-clock times, independent of any zone.
    """
    r = t.review_rows("review_score", "review_creation_date", "review_answer_timestamp").withColumn(
        "__seconds", F.timestamp_diff("SECOND", F.col("review_creation_date"), F.col("review_answer_timestamp"))
    )
    secs = F.col("__seconds")
    g = r.groupBy(month_key("review_creation_date").alias("review_month"), "review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(secs).alias("answered_reviews"),
        F.sum(secs).alias("__total_seconds"),
        F.count(F.when(secs <= _DAY_SECONDS, 1)).alias("__within_day"),
    )
    return g.select(
        "review_month",
        "review_score",
        "reviews",
        "answered_reviews",
        ratio("__total_seconds", F.col("answered_reviews") * F.lit(3600), 2).cast("double").alias("avg_response_hours"),
        pct("__within_day", "answered_reviews", 2).cast("double").alias("answered_within_day_pct"),
    ).orderBy("review_month", "review_score")


def freight_share_by_state(t: Marketplace) -> DataFrame:
    """Per customer state: items sold (orders of any status), their value, the
    freight charged, freight as a percentage of value and mean freight per unit.

    Items are summed per order first, inside the items' order_id partitioning, so
    only one row per order reaches the joins with orders and buyer records.
    """
    per_order = t.item_rows("price", "freight_value").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("__items"),
        F.sum("price").alias("__value"),
        F.sum("freight_value").alias("__freight"),
        F.count("freight_value").alias("__freight_items"),
    )
    o = t.order_rows("customer_id")
    c = t.customer_rows("customer_state")
    g = (
        per_order.join(o, "order_id")
        .join(c, "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("__items").alias("items"),
            F.sum("__value").cast(MONEY).alias("item_value"),
            F.sum("__freight").cast(MONEY).alias("freight_value"),
            F.sum("__freight_items").alias("__freight_items"),
        )
    )
    return g.select(
        "customer_state",
        "orders",
        "items",
        "item_value",
        "freight_value",
        pct("freight_value", "item_value", 2).cast("double").alias("freight_pct"),
        ratio("freight_value", "__freight_items", 2).cast("double").alias("avg_freight_per_item"),
    ).orderBy("customer_state")


# ---- DuckDB statements of the same results, over the raw tables --------------------------

ORDER_STATUS_FUNNEL_SQL = f"""
WITH {DISTINCT_TABLES},
g AS (SELECT {month('order_purchase_timestamp')} AS order_month, count(*) AS orders,
             count(order_approved_at) AS approved_orders,
             count(order_delivered_carrier_date) AS carrier_orders,
             count(*) FILTER (order_status = 'delivered') AS delivered_orders,
             count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS closed_unshipped_orders
      FROM o GROUP BY 1)
SELECT *, {half_up('approved_orders * 100', 'orders', 2)} AS approved_pct,
       {half_up('carrier_orders * 100', 'orders', 2)} AS carrier_pct,
       {half_up('delivered_orders * 100', 'orders', 2)} AS delivered_pct,
       {half_up('closed_unshipped_orders * 100', 'orders', 2)} AS closed_unshipped_pct
FROM g ORDER BY order_month
"""

REVIEW_RESPONSE_TIME_SQL = f"""
WITH {DISTINCT_TABLES},
rr AS (SELECT DISTINCT review_id, order_id, review_score, review_creation_date,
              date_diff('second', review_creation_date, review_answer_timestamp) AS secs
       FROM r),
g AS (SELECT {month('review_creation_date')} AS review_month, review_score, count(*) AS reviews,
             count(secs) AS answered_reviews, sum(secs) AS total_secs,
             count(*) FILTER (secs <= {_DAY_SECONDS}) AS within_day
      FROM rr GROUP BY 1, 2)
SELECT review_month, review_score, reviews, answered_reviews,
       {half_up('total_secs', 'answered_reviews * 3600', 2)} AS avg_response_hours,
       {half_up('within_day * 100', 'answered_reviews', 2)} AS answered_within_day_pct
FROM g ORDER BY review_month, review_score
"""

FREIGHT_SHARE_BY_STATE_SQL = f"""
WITH {DISTINCT_TABLES},
g AS (SELECT c.customer_state, count(DISTINCT i.order_id) AS orders, count(*) AS items,
             sum(i.price)::DECIMAL(20,2) AS item_value, sum(i.freight_value)::DECIMAL(20,2) AS freight_value,
             count(i.freight_value) AS freight_items
      FROM i JOIN o ON i.order_id = o.order_id JOIN c ON o.customer_id = c.customer_id
      GROUP BY 1)
SELECT customer_state, orders, items, item_value, freight_value,
       {half_up('(freight_value * 100)::HUGEINT * 100', '(item_value * 100)::HUGEINT', 2)} AS freight_pct,
       {half_up('(freight_value * 100)::HUGEINT', 'freight_items * 100', 2)} AS avg_freight_per_item
FROM g ORDER BY customer_state
"""
