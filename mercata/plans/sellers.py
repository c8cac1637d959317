"""Seller rankings, scorecards and monthly seller revenue.

Sellers appear only as seller_id on order items. Item revenue counts items of
orders in any status. The classic scorecard joins items to reviews by order, so
an order with k reviews counts each of its items k times; that multiplication is
applied as a per-order weight after reviews are aggregated per order, so no
many-to-many join is materialised. The deduplicated scorecard counts each item
and each review once.

Seller ranks run over all sellers with the distributed ranking in
`mercata.operators.ranking`; one seller holding a tenth of all items is one row
of the seller table and never a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.expressions import MONEY, month_key, pct, ratio, weighted_rank_score
from mercata.functions.sql import DISTINCT_TABLES, half_up
from mercata.operators.ranking import numbered_rows, ranks_desc
from mercata.plans.delivery import LATE, ON_TIME, seller_delivery
from mercata.sources.tables import Marketplace

SELLER = "seller_id"
WEIGHTS = (50, 30, 20)


def _review_per_order(t: Marketplace) -> DataFrame:
    """Per reviewed order: review rows, and sum and count of non-null scores."""
    return t.review_rows("review_score").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
    )


def _seller_products(t: Marketplace) -> DataFrame:
    return (
        t.item_rows(SELLER, "product_id")
        .select(SELLER, "product_id")
        .distinct()
        .groupBy(SELLER)
        .agg(F.count(F.lit(1)).alias("unique_products"))
    )


def _rank_all(stats: DataFrame, weights: tuple[int, int, int] = WEIGHTS) -> DataFrame:
    r = ranks_desc(
        stats,
        [("total_revenue", "revenue_rank"), ("total_orders", "volume_rank"), ("avg_review_score", "review_rank")],
    )
    return r.withColumn(
        "composite_rank_score",
        weighted_rank_score(["revenue_rank", "volume_rank", "review_rank"], list(weights)),
    ).select(
        SELLER,
        "total_orders",
        "total_revenue",
        F.col("avg_review_score").cast("double").alias("avg_review_score"),
        "unique_products",
        "revenue_rank",
        "volume_rank",
        "review_rank",
        "composite_rank_score",
    )


def seller_stats(t: Marketplace, review_fanout: bool = True) -> DataFrame:
    """Per seller: total_orders, total_revenue, avg_review_score (2 places), unique_products."""
    items = t.item_rows(SELLER, "product_id", "price")
    reviews = _review_per_order(t)
    if review_fanout:
        j = items.join(reviews, "order_id", "left")
        w = F.coalesce("k", F.lit(1))
        per_order = j.groupBy(SELLER, "order_id").agg(
            F.sum(F.col("price") * w).alias("rev"),
            F.sum("score_sum").alias("ss"),
            F.sum("score_n").alias("sn"),
        )
    else:
        per_order = (
            items.groupBy(SELLER, "order_id")
            .agg(F.sum("price").alias("rev"))
            .join(reviews, "order_id", "left")
            .select(SELLER, "order_id", "rev", F.col("score_sum").alias("ss"), F.col("score_n").alias("sn"))
        )
    stats = per_order.groupBy(SELLER).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("rev").cast(MONEY).alias("total_revenue"),
        ratio(F.sum("ss"), F.sum("sn"), 2).alias("avg_review_score"),
    )
    return stats.join(_seller_products(t), SELLER)


def seller_scorecard(
    t: Marketplace, weights: tuple[int, int, int] = WEIGHTS, top: int | None = 20, review_fanout: bool = True
) -> DataFrame:
    """Blend revenue, volume and review ranks; the `top` lowest blended scores.

    Weights are in hundredths; the defaults weigh revenue 0.5, volume 0.3 and
    reviews 0.2. Scores round half up before sorting.
    """
    r = _rank_all(seller_stats(t, review_fanout), weights).orderBy("composite_rank_score", SELLER)
    return r.limit(top) if top is not None else r


def seller_scorecard_deduplicated(t: Marketplace) -> DataFrame:
    """Scorecard over all sellers where each item and each review counts once."""
    return seller_scorecard(t, top=None, review_fanout=False)


def seller_rank_divergence(t: Marketplace) -> DataFrame:
    """Review rank minus revenue rank of every reviewed seller (fan-out scorecard ranks)."""
    return (
        seller_scorecard(t, top=None)
        .where(F.col("avg_review_score").isNotNull())
        .select(
            SELLER,
            "revenue_rank",
            "review_rank",
            (F.col("review_rank") - F.col("revenue_rank")).alias("rank_divergence"),
        )
    )


def seller_monthly_revenue(t: Marketplace) -> DataFrame:
    """Item revenue, orders and items per seller and purchase month, ranked within the month.

    All rows are numbered in one distributed sort by month and revenue. A rank is
    the first number of its revenue, counted from the first number of its month,
    so no task has to hold all sellers of a month.
    """
    items = t.item_rows(SELLER, "price")
    orders = t.order_rows("order_purchase_timestamp")
    j = items.join(orders, "order_id").withColumn("order_month", month_key("order_purchase_timestamp"))
    per_order = j.groupBy(SELLER, "order_month", "order_id").agg(
        F.count(F.lit(1)).alias("i"), F.sum("price").alias("r")
    )
    g = per_order.groupBy(SELLER, "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("i").cast("bigint").alias("items"),
        F.sum("r").cast(MONEY).alias("item_revenue"),
    )
    numbered, _ = numbered_rows(g, [F.col("order_month"), F.desc("item_revenue"), F.col(SELLER)], "__at")
    first = numbered.groupBy("order_month", "item_revenue").agg(F.min("__at").alias("__first"))
    month = numbered.groupBy(F.col("order_month").alias("__month")).agg(F.min("__at").alias("__start"))
    same = F.col("__m").eqNullSafe(F.col("order_month")) & F.col("__r").eqNullSafe(F.col("item_revenue"))
    first = first.withColumnsRenamed({"order_month": "__m", "item_revenue": "__r"})
    ranked = numbered.join(first, same).join(month, F.col("__month").eqNullSafe(F.col("order_month")))
    return ranked.select(*g.columns, (F.col("__first") - F.col("__start") + 1).cast("bigint").alias("month_rank"))


def seller_performance_report(t: Marketplace) -> DataFrame:
    """Per seller: items, orders, revenue, freight, products, punctuality and reviews."""
    items = t.item_rows(SELLER, "product_id", "price", "freight_value")
    per_order = items.groupBy(SELLER, "order_id").agg(
        F.count(F.lit(1)).alias("i"), F.sum("price").alias("r"), F.sum("freight_value").alias("f")
    )
    sales = per_order.groupBy(SELLER).agg(
        F.sum("i").cast("bigint").alias("items"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("r").cast(MONEY).alias("item_revenue"),
        F.coalesce(F.sum("f"), F.lit(0)).cast(MONEY).alias("freight_total"),
    )
    punctual = seller_delivery(t).groupBy(SELLER).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(F.col("sla_status") == ON_TIME, 1)).alias("__on"),
        F.count(F.when(F.col("sla_status") == LATE, 1)).alias("__late"),
    )
    reviews = (
        t.review_rows("review_score")
        .where(F.col("review_score").isNotNull())
        .join(per_order.select(SELLER, "order_id"), "order_id")
        .groupBy(SELLER)
        .agg(F.count(F.lit(1)).alias("review_count"), F.sum("review_score").alias("__ss"))
    )
    return (
        sales.join(_seller_products(t), SELLER)
        .join(punctual, SELLER, "left")
        .join(reviews, SELLER, "left")
        .select(
            SELLER,
            "items",
            "total_orders",
            "item_revenue",
            "freight_total",
            "unique_products",
            F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
            pct("__on", F.col("__on") + F.col("__late"), 2).cast("double").alias("on_time_pct"),
            F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
            ratio("__ss", "review_count", 2).cast("double").alias("avg_review_score"),
        )
    )


# ---- DuckDB statements of the same results, over the raw tables --------------------------

SELLER_SCORECARD_DEDUPLICATED_SQL = f"""
WITH {DISTINCT_TABLES},
ri AS (SELECT DISTINCT review_id, order_id, review_score FROM r),
so AS (SELECT DISTINCT seller_id, order_id FROM i),
rv AS (SELECT so.seller_id, sum(ri.review_score) AS ss, count(ri.review_score) AS sn
       FROM so JOIN ri ON so.order_id = ri.order_id GROUP BY 1),
g AS (SELECT seller_id, count(DISTINCT order_id) AS total_orders, sum(price) AS total_revenue,
             count(DISTINCT product_id) AS unique_products FROM i GROUP BY 1),
s AS (SELECT g.*, {half_up('rv.ss * 100', 'rv.sn * 100', 2)} AS avg_review_score FROM g LEFT JOIN rv USING (seller_id)),
k AS (SELECT *, rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
             rank() OVER (ORDER BY total_orders DESC) AS volume_rank,
             rank() OVER (ORDER BY avg_review_score DESC NULLS LAST) AS review_rank FROM s)
SELECT seller_id, total_orders, total_revenue, avg_review_score, unique_products, revenue_rank, volume_rank, review_rank,
       (50 * revenue_rank + 30 * volume_rank + 20 * review_rank + 50) // 100 AS composite_rank_score
FROM k
"""

SELLER_RANK_DIVERGENCE_SQL = f"""
WITH {DISTINCT_TABLES},
ri AS (SELECT DISTINCT review_id, order_id, review_score FROM r),
j AS (SELECT i.seller_id, i.order_id, i.price, ri.review_score FROM i LEFT JOIN ri ON i.order_id = ri.order_id),
s AS (SELECT seller_id, sum(price) AS total_revenue,
             {half_up('sum(review_score) * 100', 'count(review_score) * 100', 2)} AS avg_review_score FROM j GROUP BY 1),
k AS (SELECT *, rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
             rank() OVER (ORDER BY avg_review_score DESC NULLS LAST) AS review_rank FROM s)
SELECT seller_id, revenue_rank, review_rank, review_rank - revenue_rank AS rank_divergence
FROM k WHERE avg_review_score IS NOT NULL
"""

SELLER_MONTHLY_REVENUE_SQL = f"""
WITH {DISTINCT_TABLES},
g AS (SELECT i.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month, count(DISTINCT i.order_id) AS orders,
             count(*) AS items, sum(i.price) AS item_revenue
      FROM i JOIN o ON i.order_id = o.order_id GROUP BY 1, 2)
SELECT *, rank() OVER (PARTITION BY order_month ORDER BY item_revenue DESC) AS month_rank FROM g
"""

SELLER_PERFORMANCE_REPORT_SQL = f"""
WITH {DISTINCT_TABLES},
s AS (SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS total_orders, sum(price) AS item_revenue,
             coalesce(sum(freight_value), 0) AS freight_total, count(DISTINCT product_id) AS unique_products FROM i GROUP BY 1),
so AS (SELECT DISTINCT seller_id, order_id FROM i),
dl AS (SELECT so.seller_id, count(*) AS delivered_orders,
              count(*) FILTER (date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) <= 0) AS ontime,
              count(*) FILTER (date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) > 0) AS late
       FROM so JOIN o ON so.order_id = o.order_id WHERE o.order_status = 'delivered' GROUP BY 1),
rv AS (SELECT so.seller_id, count(*) AS review_count, sum(x.review_score) AS ss
       FROM so JOIN (SELECT DISTINCT review_id, order_id, review_score FROM r WHERE review_score IS NOT NULL) x ON so.order_id = x.order_id GROUP BY 1)
SELECT s.seller_id, items, total_orders, item_revenue, freight_total, unique_products, coalesce(delivered_orders, 0) AS delivered_orders,
       {half_up('ontime * 100', 'ontime + late', 2)} AS on_time_pct, coalesce(review_count, 0) AS review_count,
       {half_up('ss', 'review_count', 2)} AS avg_review_score
FROM s LEFT JOIN dl USING (seller_id) LEFT JOIN rv USING (seller_id)
"""
