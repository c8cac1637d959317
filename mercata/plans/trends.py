"""Monthly and weekday trends of delivered orders and their payments.

Paid revenue is the sum of payment_value over delivered orders that have at
least one payment. Every monthly series here starts from `paid_orders`: one row
per delivered paid order with its purchase time and its paid total. That row is
built by joining deduplicated orders and payments on order_id and summing per
order, which runs in the partitions of the join itself, so a month's distinct
order count is a plain count of these rows instead of a distinct aggregate.

Month and weekday tables have a bounded number of rows (a few dozen months, seven
days), so their window functions run without a partition key by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.expressions import (
    MONEY,
    month_key,
    pct,
    pct_change,
    ratio,
    weekday_name,
    weekday_number,
)
from mercata.functions.sql import DISTINCT_TABLES, cents, half_up, month
from mercata.plans.delivery import sla_frame
from mercata.sources.tables import Marketplace

TS = "order_purchase_timestamp"


def delivered_payments(t: Marketplace, *order_cols: str) -> DataFrame:
    """Payment rows of delivered orders, with the requested order columns."""
    o = t.delivered_orders(TS, *order_cols)
    p = t.payment_rows("payment_type", "payment_installments", "payment_value")
    return o.join(p, "order_id")


def paid_orders(t: Marketplace, *order_cols: str) -> DataFrame:
    """One row per delivered order with a payment: paid total and payment rows."""
    keys = ["order_id", TS, *order_cols]
    return delivered_payments(t, *order_cols).groupBy(*keys).agg(
        F.sum("payment_value").alias("paid"),
        F.count(F.lit(1)).alias("payment_rows"),
    )


def monthly_paid_revenue(t: Marketplace) -> DataFrame:
    """order_month, total_orders (distinct paid delivered orders), total_revenue."""
    return (
        paid_orders(t)
        .groupBy(month_key(TS).alias("order_month"))
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("paid").cast(MONEY).alias("total_revenue"))
    )


def _by_month() -> Window:
    return Window.orderBy("order_month")


def monthly_revenue_growth(t: Marketplace) -> DataFrame:
    """Monthly paid orders and revenue with the previous month and growth in percent."""
    m = monthly_paid_revenue(t)
    prev = F.lag("total_revenue").over(_by_month())
    return (
        m.withColumn("prev_month_revenue", prev)
        .withColumn("mom_growth_pct", pct_change("total_revenue", "prev_month_revenue", 1).cast("double"))
        .select("order_month", "total_orders", "total_revenue", "prev_month_revenue", "mom_growth_pct")
        .orderBy("order_month")
    )


def cumulative_revenue(t: Marketplace) -> DataFrame:
    """Running total of monthly paid revenue over the whole period."""
    w = _by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly_paid_revenue(t)
        .select("order_month", "total_revenue", F.sum("total_revenue").over(w).cast(MONEY).alias("cumulative_revenue"))
        .orderBy("order_month")
    )


def rolling_revenue(t: Marketplace, periods: int = 3) -> DataFrame:
    """Trailing mean and maximum of monthly paid revenue over `periods` rows."""
    w = _by_month().rowsBetween(-(periods - 1), Window.currentRow)
    return (
        monthly_paid_revenue(t)
        .select(
            "order_month",
            "total_revenue",
            ratio(F.sum("total_revenue").over(w), F.count("total_revenue").over(w), 2)
            .cast(MONEY)
            .alias("rolling_3month_avg"),
            F.max("total_revenue").over(w).cast(MONEY).alias("rolling_3month_max"),
        )
        .orderBy("order_month")
    )


def peak_revenue_months(t: Marketplace) -> DataFrame:
    """Month(s) of highest paid revenue in each calendar year, ties kept."""
    m = monthly_paid_revenue(t).withColumn("order_year", F.substring("order_month", 1, 4).cast("int"))
    best = F.max("total_revenue").over(Window.partitionBy("order_year"))
    return (
        m.withColumn("__best", best)
        .where(F.col("total_revenue") == F.col("__best"))
        .select("order_year", "order_month", "total_revenue")
        .orderBy("order_month")
    )


def monthly_order_momentum(t: Marketplace) -> DataFrame:
    """Delivered orders per month (paid or not) beside the neighbouring months."""
    m = (
        t.delivered_orders(TS)
        .groupBy(month_key(TS).alias("order_month"))
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )
    w = _by_month()
    return (
        m.withColumn("prev_month_orders", F.lag("total_orders").over(w))
        .withColumn("next_month_orders", F.lead("total_orders").over(w))
        .withColumn("mom_growth_pct", pct_change("total_orders", "prev_month_orders", 1).cast("double"))
        .orderBy("order_month")
    )


def _weekday_table(rows: DataFrame, count_col: str) -> DataFrame:
    g = rows.groupBy(weekday_name(TS).alias("day_of_week"), weekday_number(TS).alias("day_number")).agg(
        F.sum(count_col).cast("bigint").alias("total_orders"),
        F.sum("paid").cast(MONEY).alias("total_revenue"),
    )
    rank = F.rank().over(Window.orderBy(F.desc("total_orders"))).cast("bigint")
    return g.withColumn("order_volume_rank", rank).orderBy("day_number")


def weekday_demand(t: Marketplace) -> DataFrame:
    """Payment rows and paid revenue of delivered orders by purchase weekday.

    total_orders counts joined payment rows, so an order paid in two parts
    counts twice; `weekday_order_counts` counts each order once.
    """
    return _weekday_table(paid_orders(t), "payment_rows")


def weekday_order_counts(t: Marketplace) -> DataFrame:
    """Distinct paid delivered orders and paid revenue by purchase weekday."""
    return _weekday_table(paid_orders(t).withColumn("__one", F.lit(1)), "__one")


def weekend_demand(t: Marketplace) -> DataFrame:
    """Delivered orders on weekend days versus weekdays, total and per day."""
    is_weekend = weekday_number(TS).isin(1, 7)
    g = (
        t.delivered_orders(TS)
        .groupBy(F.when(is_weekend, "weekend").otherwise("weekday").alias("day_type"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    kinds = t.spark.createDataFrame([("weekend", 2), ("weekday", 5)], "day_type string, days int")
    return (
        F.broadcast(kinds)
        .join(g, "day_type", "left")
        .select(
            "day_type",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            ratio(F.coalesce("orders", F.lit(0)), "days", 2).cast("double").alias("orders_per_day"),
        )
    )


def payment_type_monthly_share(t: Marketplace) -> DataFrame:
    """Per month and payment type: payment rows, paid revenue and revenue share."""
    g = (
        delivered_payments(t)
        .groupBy(month_key(TS).alias("order_month"), "payment_type")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast(MONEY).alias("revenue"))
    )
    month_total = F.sum("revenue").over(Window.partitionBy("order_month"))
    return g.withColumn("revenue_pct", pct("revenue", month_total, 2).cast("double")).orderBy(
        "order_month", "payment_type"
    )


def state_monthly_revenue(t: Marketplace) -> DataFrame:
    """Paid revenue and orders of delivered orders per customer state and month."""
    po = paid_orders(t, "customer_id")
    c = t.customer_rows("customer_state")
    return (
        po.join(c, "customer_id")
        .groupBy("customer_state", month_key(TS).alias("order_month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("paid").cast(MONEY).alias("total_revenue"))
        .orderBy("customer_state", "order_month")
    )


def monthly_kpi_summary(t: Marketplace) -> DataFrame:
    """One monthly report: delivered and paid orders, revenue, running and rolling
    revenue, growth and late share."""
    sla = sla_frame(t, TS).withColumn("order_month", month_key(TS))
    delivered = sla.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(F.col("sla_status") == "Late", 1)).alias("__late"),
        F.count(F.when(F.col("sla_status") == "On Time", 1)).alias("__on_time"),
    )
    paid = monthly_paid_revenue(t).withColumnRenamed("total_orders", "paid_orders")
    w = _by_month()
    paid = (
        paid.withColumn(
            "cumulative_revenue",
            F.sum("total_revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MONEY),
        )
        .withColumn(
            "rolling_3month_avg",
            ratio(
                F.sum("total_revenue").over(w.rowsBetween(-2, Window.currentRow)),
                F.count("total_revenue").over(w.rowsBetween(-2, Window.currentRow)),
                2,
            ).cast(MONEY),
        )
        .withColumn("mom_growth_pct", pct_change("total_revenue", F.lag("total_revenue").over(w), 1).cast("double"))
    )
    return (
        delivered.join(paid, "order_month", "left")
        .select(
            "order_month",
            "delivered_orders",
            F.coalesce("paid_orders", F.lit(0)).cast("bigint").alias("paid_orders"),
            "total_revenue",
            "cumulative_revenue",
            "rolling_3month_avg",
            "mom_growth_pct",
            pct("__late", F.col("__late") + F.col("__on_time"), 2).cast("double").alias("late_pct"),
        )
        .orderBy("order_month")
    )


# ---- DuckDB statements of the same results, over the raw tables --------------------------

_PAID_MONTHS = f"""
WITH {DISTINCT_TABLES},
m AS (
  SELECT {month('o.order_purchase_timestamp')} AS order_month,
         count(DISTINCT o.order_id) AS total_orders,
         sum(p.payment_value) AS total_revenue
  FROM o JOIN p ON o.order_id = p.order_id
  WHERE o.order_status = 'delivered'
  GROUP BY 1
)"""

MONTHLY_REVENUE_GROWTH_SQL = f"""{_PAID_MONTHS},
g AS (SELECT *, lag(total_revenue) OVER (ORDER BY order_month) AS prev_month_revenue FROM m)
SELECT order_month, total_orders, total_revenue, prev_month_revenue,
       {half_up(cents('total_revenue - prev_month_revenue') + ' * 100', cents('prev_month_revenue'), 1)} AS mom_growth_pct
FROM g ORDER BY order_month
"""

CUMULATIVE_REVENUE_SQL = f"""{_PAID_MONTHS}
SELECT order_month, total_revenue,
       sum(total_revenue) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM m ORDER BY order_month
"""

ROLLING_REVENUE_SQL = f"""{_PAID_MONTHS}
SELECT order_month, total_revenue,
       {half_up("sum(" + cents('total_revenue') + ") OVER w", "100 * count(*) OVER w", 2)}::DECIMAL(20,2) AS rolling_3month_avg,
       max(total_revenue) OVER w AS rolling_3month_max
FROM m WINDOW w AS (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
ORDER BY order_month
"""

PEAK_REVENUE_MONTHS_SQL = f"""{_PAID_MONTHS}
SELECT CAST(substr(order_month, 1, 4) AS INTEGER) AS order_year, order_month, total_revenue
FROM m QUALIFY total_revenue = max(total_revenue) OVER (PARTITION BY substr(order_month, 1, 4))
ORDER BY order_month
"""

MONTHLY_ORDER_MOMENTUM_SQL = f"""
WITH {DISTINCT_TABLES},
m AS (SELECT {month('order_purchase_timestamp')} AS order_month, count(DISTINCT order_id) AS total_orders
      FROM o WHERE order_status = 'delivered' GROUP BY 1),
g AS (SELECT *, lag(total_orders) OVER (ORDER BY order_month) AS prev_month_orders,
             lead(total_orders) OVER (ORDER BY order_month) AS next_month_orders FROM m)
SELECT order_month, total_orders, prev_month_orders, next_month_orders,
       {half_up('(total_orders - prev_month_orders) * 100', 'prev_month_orders', 1)} AS mom_growth_pct
FROM g ORDER BY order_month
"""

_WEEKDAYS = f"""
WITH {DISTINCT_TABLES},
j AS (SELECT o.order_id, o.order_purchase_timestamp AS ts, p.payment_value
      FROM o JOIN p ON o.order_id = p.order_id WHERE o.order_status = 'delivered')"""

WEEKDAY_DEMAND_SQL = f"""{_WEEKDAYS},
g AS (SELECT dayname(ts) AS day_of_week, CAST(dayofweek(ts) + 1 AS INTEGER) AS day_number,
             count(*) AS total_orders, sum(payment_value) AS total_revenue FROM j GROUP BY 1, 2)
SELECT *, rank() OVER (ORDER BY total_orders DESC) AS order_volume_rank FROM g ORDER BY day_number
"""

WEEKDAY_ORDER_COUNTS_SQL = f"""{_WEEKDAYS},
g AS (SELECT dayname(ts) AS day_of_week, CAST(dayofweek(ts) + 1 AS INTEGER) AS day_number,
             count(DISTINCT order_id) AS total_orders, sum(payment_value) AS total_revenue FROM j GROUP BY 1, 2)
SELECT *, rank() OVER (ORDER BY total_orders DESC) AS order_volume_rank FROM g ORDER BY day_number
"""

WEEKEND_DEMAND_SQL = f"""
WITH {DISTINCT_TABLES},
k AS (SELECT * FROM (VALUES ('weekend', 2), ('weekday', 5)) AS k(day_type, days)),
g AS (SELECT CASE WHEN dayofweek(order_purchase_timestamp) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
             count(DISTINCT order_id) AS orders
      FROM o WHERE order_status = 'delivered' GROUP BY 1)
SELECT k.day_type, coalesce(g.orders, 0) AS orders, {half_up('coalesce(g.orders, 0)', 'k.days', 2)} AS orders_per_day
FROM k LEFT JOIN g USING (day_type)
"""

PAYMENT_TYPE_MONTHLY_SHARE_SQL = f"""
WITH {DISTINCT_TABLES},
g AS (SELECT {month('o.order_purchase_timestamp')} AS order_month, p.payment_type,
             count(*) AS payments, sum(p.payment_value) AS revenue
      FROM o JOIN p ON o.order_id = p.order_id WHERE o.order_status = 'delivered' GROUP BY 1, 2)
SELECT order_month, payment_type, payments, revenue,
       {half_up(cents('revenue') + ' * 100', 'sum(' + cents('revenue') + ') OVER (PARTITION BY order_month)', 2)} AS revenue_pct
FROM g ORDER BY order_month, payment_type
"""

STATE_MONTHLY_REVENUE_SQL = f"""
WITH {DISTINCT_TABLES}
SELECT c.customer_state, {month('o.order_purchase_timestamp')} AS order_month,
       count(DISTINCT o.order_id) AS orders, sum(p.payment_value) AS total_revenue
FROM o JOIN p ON o.order_id = p.order_id JOIN c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_KPI_SUMMARY_SQL = f"""
WITH {DISTINCT_TABLES},
d AS (SELECT {month('order_purchase_timestamp')} AS order_month, count(*) AS delivered_orders,
             count(*) FILTER (date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) > 0) AS late,
             count(*) FILTER (date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) <= 0) AS ontime
      FROM o WHERE order_status = 'delivered' GROUP BY 1),
m AS (SELECT {month('o.order_purchase_timestamp')} AS order_month, count(DISTINCT o.order_id) AS paid_orders,
             sum(p.payment_value) AS total_revenue
      FROM o JOIN p ON o.order_id = p.order_id WHERE o.order_status = 'delivered' GROUP BY 1),
w AS (SELECT *, sum(total_revenue) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
             {half_up("sum(" + cents('total_revenue') + ") OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)",
                      "100 * count(*) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)", 2)}::DECIMAL(20,2) AS rolling_3month_avg,
             lag(total_revenue) OVER (ORDER BY order_month) AS prev FROM m)
SELECT d.order_month, d.delivered_orders, coalesce(w.paid_orders, 0) AS paid_orders, w.total_revenue, w.cumulative_revenue,
       w.rolling_3month_avg, {half_up(cents('w.total_revenue - w.prev') + ' * 100', cents('w.prev'), 1)} AS mom_growth_pct,
       {half_up('d.late * 100', 'd.late + d.ontime', 2)} AS late_pct
FROM d LEFT JOIN w USING (order_month)
"""
