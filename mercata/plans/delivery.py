"""Delivery performance: service-level status of delivered orders and its effects.

An order is late when the calendar date of its delivery falls after the date it
was promised; any hour of the promised day is on time. Without a delivery date
the status is Unknown, and rates leave Unknown out of their denominators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.expressions import calendar_date, days_between, exact_avg, full_zip, pct, ratio
from mercata.functions.sql import DISTINCT_TABLES, half_up
from mercata.sources.tables import Marketplace

LATE, ON_TIME, UNKNOWN = "Late", "On Time", "Unknown"

_DELIVERED_AT = "order_delivered_customer_date"
_PROMISED = "order_estimated_delivery_date"
_PURCHASED = "order_purchase_timestamp"


def sla_status(delay_days: str = "delay_days", grace_days: int = 0):
    d = F.col(delay_days)
    return F.when(d.isNull(), UNKNOWN).when(d > grace_days, LATE).otherwise(ON_TIME)


def sla_frame(t: Marketplace, *cols: str, grace_days: int = 0) -> DataFrame:
    """Delivered orders with delivery_days, delay_days and sla_status, plus `cols`."""
    extra = [c for c in cols if c not in (_DELIVERED_AT, _PROMISED, _PURCHASED)]
    o = t.delivered_orders(_PURCHASED, _DELIVERED_AT, _PROMISED, *extra)
    return (
        o.withColumn("delivery_days", days_between(_DELIVERED_AT, _PURCHASED))
        .withColumn("delay_days", days_between(_DELIVERED_AT, _PROMISED))
        .withColumn("sla_status", sla_status(grace_days=grace_days))
    )


def delivery_sla(t: Marketplace, grace_days: int = 0) -> DataFrame:
    """One row per delivered order: days to deliver, days late and status."""
    return sla_frame(t, grace_days=grace_days).select("order_id", "delivery_days", "delay_days", "sla_status")


def _status_counts() -> list:
    return [
        F.count(F.when(F.col("sla_status") == LATE, 1)).alias("late_orders"),
        F.count(F.when(F.col("sla_status") == ON_TIME, 1)).alias("on_time_orders"),
        F.count(F.when(F.col("sla_status") == UNKNOWN, 1)).alias("unknown_orders"),
    ]


def late_delivery_rate(t: Marketplace) -> DataFrame:
    """Share of delivered orders that arrived after the promised date."""
    return (
        sla_frame(t)
        .agg(F.count(F.lit(1)).alias("delivered_orders"), *_status_counts())
        .withColumn("late_pct", pct("late_orders", F.col("late_orders") + F.col("on_time_orders"), 2).cast("double"))
    )


def delay_review_impact(t: Marketplace) -> DataFrame:
    """Mean review score by delivery status, and the delay-score correlation.

    Each reviewed delivered order contributes the mean of its distinct review
    scores. The Pearson correlation is computed from population moments with a
    guarded division, so a constant series gives null instead of an error.
    """
    scores = (
        t.review_rows("review_score")
        .where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(
            (F.sum("review_score").cast("decimal(20,0)") / F.count("review_score").cast("decimal(20,0)")).alias(
                "order_score"
            )
        )
    )
    rated = sla_frame(t).join(scores, "order_id")
    per_status = rated.groupBy("sla_status").agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        F.round(F.sum("order_score") / F.count("order_score"), 2).cast("double").alias("__avg"),
    )
    x, y = F.col("delay_days").cast("double"), F.col("order_score").cast("double")
    both = rated.where(F.col("delay_days").isNotNull())
    corr = both.agg(
        F.when(
            F.count(F.lit(1)) >= 2,
            F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
        ).alias("r")
    )
    # At most three status rows and one correlation row: a window over them
    # copies the correlation to every status row.
    stacked = per_status.unionByName(corr, allowMissingColumns=True)
    spread = F.max("r").over(Window.partitionBy(F.lit(1)))
    return (
        stacked.withColumn("r", spread)
        .where(F.col("sla_status").isNotNull())
        .select(
            "sla_status",
            "reviewed_orders",
            F.col("__avg").alias("avg_review_score"),
            F.when(F.col("r").isNaN(), None).otherwise(F.round("r", 6)).alias("delay_score_correlation"),
        )
        .orderBy("sla_status")
    )


def zip_delay_hotspots(t: Marketplace) -> DataFrame:
    """Late rate and mean delay per customer zip prefix, densely ranked by late rate.

    Zip prefixes are five-digit codes, so the ranked table is bounded in size and
    one sorted window over it is cheap.
    """
    s = sla_frame(t, "customer_id").join(t.customer_rows("customer_zip_code_prefix"), "customer_id")
    g = s.groupBy("customer_zip_code_prefix").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        *_status_counts()[:2],
        exact_avg("delay_days", 2).alias("__avg_delay"),
    )
    g = g.withColumn("late_pct", pct("late_orders", F.col("late_orders") + F.col("on_time_orders"), 2).cast("double"))
    rank = F.dense_rank().over(Window.orderBy(F.col("late_pct").desc_nulls_last())).cast("bigint")
    return g.select(
        "customer_zip_code_prefix",
        "delivered_orders",
        "late_orders",
        "late_pct",
        F.col("__avg_delay").cast("double").alias("avg_delay_days"),
        rank.alias("hotspot_rank"),
    )


def seller_delivery(t: Marketplace) -> DataFrame:
    """Distinct (seller, delivered order) pairs with the order's delivery status."""
    pairs = t.item_rows("seller_id").select("order_id", "seller_id").distinct()
    return pairs.join(sla_frame(t).select("order_id", "sla_status"), "order_id")


def seller_on_time_rate(t: Marketplace) -> DataFrame:
    """On-time share of each seller's distinct delivered orders."""
    return (
        seller_delivery(t)
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), *_status_counts()[:2])
        .withColumn(
            "on_time_pct",
            pct("on_time_orders", F.col("on_time_orders") + F.col("late_orders"), 2).cast("double"),
        )
    )


def delivery_days_by_state(t: Marketplace) -> DataFrame:
    """Delivery time and late share of delivered orders per customer state."""
    s = sla_frame(t, "customer_id").join(t.customer_rows("customer_state"), "customer_id")
    return (
        s.groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            exact_avg("delivery_days", 2).cast("double").alias("avg_delivery_days"),
            F.max("delivery_days").alias("max_delivery_days"),
            *_status_counts()[:2],
        )
        .select(
            "customer_state",
            "delivered_orders",
            "avg_delivery_days",
            "max_delivery_days",
            pct("late_orders", F.col("late_orders") + F.col("on_time_orders"), 2).cast("double").alias("late_pct"),
        )
    )


# Lifecycle rules: (name, stage that should come later, stage that should come first).
TIMELINE_RULES = (
    ("approved_before_purchase", "order_approved_at", "order_purchase_timestamp"),
    ("carrier_before_approved", "order_delivered_carrier_date", "order_approved_at"),
    ("delivered_before_carrier", "order_delivered_customer_date", "order_delivered_carrier_date"),
    ("delivered_before_purchase", "order_delivered_customer_date", "order_purchase_timestamp"),
)


def order_timeline_anomalies(t: Marketplace) -> DataFrame:
    """Orders whose lifecycle timestamps run backwards, one row per broken rule."""
    cols = sorted({c for _, a, b in TIMELINE_RULES for c in (a, b)})
    o = t.order_rows(*cols)
    checks = [
        F.when(
            F.col(later) < F.col(earlier),
            F.struct(
                F.lit(name).alias("anomaly"),
                F.timestamp_diff("HOUR", F.col(later), F.col(earlier)).cast("bigint").alias("hours_backwards"),
            ),
        )
        for name, later, earlier in TIMELINE_RULES
    ]
    return (
        o.select("order_id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("a"))
        .select("order_id", "a.anomaly", "a.hours_backwards")
    )


def late_order_alerts(orders: DataFrame) -> DataFrame:
    """Late delivered orders of an order frame: order_id, customer_id, purchase date, delay."""
    delay = days_between(_DELIVERED_AT, _PROMISED)
    return orders.where((F.col("order_status") == "delivered") & (delay > 0)).select(
        "order_id",
        "customer_id",
        calendar_date(_PURCHASED).alias("purchase_date"),
        delay.alias("delay_days"),
    )


# ---- DuckDB statements of the same results, over the raw tables --------------------------

_SLA = f"""
WITH {DISTINCT_TABLES},
s AS (SELECT order_id, customer_id, order_purchase_timestamp,
             date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delivery_days,
             date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delay_days
      FROM o WHERE order_status = 'delivered'),
t AS (SELECT *, CASE WHEN delay_days IS NULL THEN 'Unknown' WHEN delay_days > 0 THEN 'Late' ELSE 'On Time' END AS sla_status FROM s)"""

DELIVERY_SLA_SQL = f"""{_SLA}
SELECT order_id, delivery_days, delay_days, sla_status FROM t
"""

LATE_DELIVERY_RATE_SQL = f"""{_SLA},
g AS (SELECT count(*) AS delivered_orders, count(*) FILTER (sla_status = 'Late') AS late_orders,
             count(*) FILTER (sla_status = 'On Time') AS on_time_orders,
             count(*) FILTER (sla_status = 'Unknown') AS unknown_orders FROM t)
SELECT *, {half_up('late_orders * 100', 'late_orders + on_time_orders', 2)} AS late_pct FROM g
"""

DELIVERY_DAYS_BY_STATE_SQL = f"""{_SLA},
g AS (SELECT c.customer_state, count(*) AS delivered_orders, sum(delivery_days) AS sd, count(delivery_days) AS nd,
             max(delivery_days) AS max_delivery_days,
             count(*) FILTER (sla_status = 'Late') AS late, count(*) FILTER (sla_status = 'On Time') AS ontime
      FROM t JOIN c ON t.customer_id = c.customer_id GROUP BY 1)
SELECT customer_state, delivered_orders, {half_up('sd', 'nd', 2)} AS avg_delivery_days, max_delivery_days,
       {half_up('late * 100', 'late + ontime', 2)} AS late_pct
FROM g
"""

SELLER_ON_TIME_RATE_SQL = f"""{_SLA},
g AS (SELECT x.seller_id, count(*) AS delivered_orders, count(*) FILTER (sla_status = 'Late') AS late_orders,
             count(*) FILTER (sla_status = 'On Time') AS on_time_orders
      FROM (SELECT DISTINCT seller_id, order_id FROM i) x JOIN t ON x.order_id = t.order_id GROUP BY 1)
SELECT *, {half_up('on_time_orders * 100', 'on_time_orders + late_orders', 2)} AS on_time_pct FROM g
"""

ZIP_DELAY_HOTSPOTS_SQL = f"""{_SLA},
g AS (SELECT c.customer_zip_code_prefix, count(*) AS delivered_orders, count(*) FILTER (sla_status = 'Late') AS late_orders,
             count(*) FILTER (sla_status = 'On Time') AS ontime, sum(delay_days) AS sd, count(delay_days) AS nd
      FROM t JOIN c ON t.customer_id = c.customer_id GROUP BY 1),
h AS (SELECT *, {half_up('late_orders * 100', 'late_orders + ontime', 2)} AS late_pct FROM g)
SELECT customer_zip_code_prefix, delivered_orders, late_orders, late_pct, {half_up('sd', 'nd', 2)} AS avg_delay_days,
       dense_rank() OVER (ORDER BY late_pct DESC NULLS LAST) AS hotspot_rank
FROM h
"""

ORDER_TIMELINE_ANOMALIES_SQL = f"""
WITH {DISTINCT_TABLES},
x AS (
  SELECT order_id, 'approved_before_purchase' AS anomaly, order_approved_at AS later, order_purchase_timestamp AS earlier FROM o
  UNION ALL SELECT order_id, 'carrier_before_approved', order_delivered_carrier_date, order_approved_at FROM o
  UNION ALL SELECT order_id, 'delivered_before_carrier', order_delivered_customer_date, order_delivered_carrier_date FROM o
  UNION ALL SELECT order_id, 'delivered_before_purchase', order_delivered_customer_date, order_purchase_timestamp FROM o)
SELECT DISTINCT order_id, anomaly, CAST(floor(epoch_us(earlier - later) / 3600000000) AS BIGINT) AS hours_backwards
FROM x WHERE later < earlier
"""

DELAY_REVIEW_IMPACT_SQL = f"""{_SLA},
sc AS (SELECT order_id, avg(review_score) AS s FROM (SELECT DISTINCT review_id, order_id, review_score FROM r WHERE review_score IS NOT NULL) GROUP BY 1),
j AS (SELECT t.sla_status, t.delay_days, sc.s FROM t JOIN sc ON t.order_id = sc.order_id),
k AS (SELECT CASE WHEN count(*) >= 2 AND stddev_pop(delay_days) > 0 AND stddev_pop(s) > 0
                  THEN round(covar_pop(delay_days, s) / (stddev_pop(delay_days) * stddev_pop(s)), 6) END AS r
      FROM j WHERE delay_days IS NOT NULL)
SELECT sla_status, count(*) AS reviewed_orders, round(avg(s), 2) AS avg_review_score, (SELECT r FROM k) AS delay_score_correlation
FROM j GROUP BY 1
"""


def zip_region_delivery_promises(t: Marketplace, share: int = 95) -> DataFrame:
    """Per postal region, the time promised and the days within which `share` percent of its orders arrived.

    Orders are counted per region and number of days first. A region's percentile then comes from at
    most a few thousand counts, however many orders it has.
    """
    region = F.substring(full_zip("customer_zip_code_prefix"), 1, 2).alias("zip_region")
    orders = sla_frame(t, "customer_id").where(F.col(_DELIVERED_AT).isNotNull()).join(t.customer_rows("customer_zip_code_prefix"), "customer_id")
    by_days = orders.groupBy(region, "delivery_days").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("delay_days") > 0, 1)).alias("late"), F.sum(days_between(_PROMISED, _PURCHASED)).alias("promised")
    )
    whole = Window.partitionBy("zip_region")
    reached = F.sum("n").over(whole.orderBy("delivery_days")) * 100 >= F.sum("n").over(whole) * share
    regions = by_days.withColumn("kept", F.when(reached, F.col("delivery_days"))).groupBy("zip_region").agg(
        F.sum("n").alias("delivered_orders"), F.sum("late").alias("late"), F.sum("promised").alias("promised"), F.min("kept").alias("required_days")
    )
    return regions.select(
        "zip_region",
        "delivered_orders",
        pct("late", "delivered_orders", 2).cast("double").alias("late_pct"),
        ratio("promised", "delivered_orders", 2).cast("double").alias("avg_promised_days"),
        "required_days",
    )


ZIP_REGION_DELIVERY_PROMISES_SQL = f"""
WITH {DISTINCT_TABLES},
d AS (SELECT left(CASE WHEN length(trim(customer_zip_code_prefix)) < 5 THEN lpad(trim(customer_zip_code_prefix), 5, '0') ELSE trim(customer_zip_code_prefix) END, 2) AS zip_region,
             date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE) AS days,
             date_diff('day', order_purchase_timestamp::DATE, order_estimated_delivery_date::DATE) AS promised
      FROM o JOIN c USING (customer_id) WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
SELECT zip_region, count(*) AS delivered_orders, {half_up('100 * count(*) FILTER (days > promised)', 'count(*)', 2)} AS late_pct,
       {half_up('sum(promised)', 'count(*)', 2)} AS avg_promised_days, quantile_disc(days, 0.95) AS required_days
FROM d GROUP BY 1
"""


def late_delivery_causes(t: Marketplace) -> DataFrame:
    """Every late order with the days that each stage took, and whether the seller handed it over too late or the carrier was slow."""
    late = sla_frame(t, "order_approved_at", "order_delivered_carrier_date").where(F.col("sla_status") == LATE)
    limits = t.item_rows("shipping_limit_date").groupBy("order_id").agg(F.max("shipping_limit_date").alias("limit"))
    handed = F.col("order_delivered_carrier_date")
    return late.join(limits, "order_id", "left").select(
        "order_id",
        "delay_days",
        days_between("order_approved_at", _PURCHASED).alias("approval_days"),
        days_between("order_delivered_carrier_date", "order_approved_at").alias("handling_days"),
        days_between(_DELIVERED_AT, "order_delivered_carrier_date").alias("transit_days"),
        F.when(handed.isNull() | F.col("limit").isNull(), "unknown").when(handed > F.col("limit"), "seller").otherwise("carrier").alias("cause"),
    )


LATE_DELIVERY_CAUSES_SQL = f"""
WITH {DISTINCT_TABLES},
l AS (SELECT order_id, max(shipping_limit_date) AS hand_over FROM i GROUP BY 1)
SELECT order_id, date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE) AS delay_days,
       date_diff('day', order_purchase_timestamp::DATE, order_approved_at::DATE) AS approval_days,
       date_diff('day', order_approved_at::DATE, order_delivered_carrier_date::DATE) AS handling_days,
       date_diff('day', order_delivered_carrier_date::DATE, order_delivered_customer_date::DATE) AS transit_days,
       CASE WHEN order_delivered_carrier_date IS NULL OR hand_over IS NULL THEN 'unknown' WHEN order_delivered_carrier_date > hand_over THEN 'seller' ELSE 'carrier' END AS cause
FROM o LEFT JOIN l USING (order_id)
WHERE order_status = 'delivered' AND order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE
"""
