"""Product categories: item revenue, rank, share, concentration and English names.

Item revenue is the sum of price over order items of any order status, freight
excluded, for items whose product is known and has a category. Category names
are compared exactly as stored. The number of categories is bounded by the
catalogue's taxonomy, so ranking them in one window is cheap; the English lookup
is a small fixed table and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.expressions import MONEY, month_key, pct
from mercata.functions.sql import DISTINCT_TABLES, cents, half_up, month
from mercata.session import ensure_checkpoint_dir
from mercata.sources.tables import Marketplace

CATEGORY = "product_category_name"


def categorised_items(t: Marketplace, *item_cols: str) -> DataFrame:
    """Item rows joined to products with a non-null category, as `category`."""
    items = t.item_rows("product_id", "price", *item_cols)
    products = t.product_rows(CATEGORY).where(F.col(CATEGORY).isNotNull())
    return items.join(products, "product_id").withColumnRenamed(CATEGORY, "category")


def category_revenue(t: Marketplace) -> DataFrame:
    """category, total_orders, total_revenue for every category."""
    per_order = categorised_items(t).groupBy("category", "order_id").agg(F.sum("price").alias("r"))
    return per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("r").cast(MONEY).alias("total_revenue")
    )


def _ranked(cat: DataFrame) -> DataFrame:
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return cat.withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.desc("total_revenue"))).cast("bigint")
    ).withColumn("pct_of_total", pct("total_revenue", F.sum("total_revenue").over(everything), 2).cast("double"))


def category_revenue_share(t: Marketplace, top: int | None = 15) -> DataFrame:
    """The `top` categories by item revenue, with rank and share of all categorised revenue."""
    r = _ranked(category_revenue(t)).select("category", "total_orders", "total_revenue", "revenue_rank", "pct_of_total")
    r = r.orderBy("revenue_rank", "category")
    return r.limit(top) if top is not None else r


def english_name(t: Marketplace, name_col: str = CATEGORY) -> tuple[DataFrame, Column]:
    lookup = F.broadcast(t.translation.select(F.col(CATEGORY).alias("__pt"), "product_category_name_english"))
    return lookup, F.coalesce(F.col("product_category_name_english"), F.col(name_col))


def category_revenue_all(t: Marketplace) -> DataFrame:
    """Every category's item revenue, orders, rank, share and English name."""
    lookup, english = english_name(t, "category")
    r = _ranked(category_revenue(t))
    return (
        r.join(lookup, r["category"] == lookup["__pt"], "left")
        .select("category", english.alias("category_english"), "total_orders", "total_revenue", "revenue_rank", "pct_of_total")
        .orderBy("revenue_rank", "category")
    )


def category_concentration(t: Marketplace, head: int = 3) -> DataFrame:
    """Share of item revenue held by the top `head` categories and by the bottom half."""
    cat = category_revenue(t)
    desc = Window.orderBy(F.desc("total_revenue"), F.asc("category"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    r = cat.withColumn("pos", F.row_number().over(desc)).withColumn("n", F.count(F.lit(1)).over(everything))
    return r.agg(
        F.count(F.lit(1)).alias("category_count"),
        F.sum("total_revenue").alias("__t"),
        F.sum(F.when(F.col("pos") <= head, F.col("total_revenue"))).alias("__top"),
        F.sum(F.when(F.col("pos") > F.col("n") - F.floor(F.col("n") / 2), F.col("total_revenue"))).alias("__bottom"),
    ).select(
        "category_count",
        pct(F.coalesce("__top", F.lit(0)), "__t", 2).cast("double").alias("top3_pct"),
        pct(F.coalesce("__bottom", F.lit(0)), "__t", 2).cast("double").alias("bottom_half_pct"),
    )


def products_english_category(t: Marketplace) -> DataFrame:
    """Each product with its English category name, falling back to the stored name."""
    lookup, english = english_name(t)
    p = t.product_rows(CATEGORY)
    return p.join(lookup, p[CATEGORY] == lookup["__pt"], "left").select(
        "product_id", CATEGORY, english.alias("category_english")
    )


def category_monthly_revenue(t: Marketplace) -> DataFrame:
    """Item revenue, orders and items per category and purchase month."""
    items = categorised_items(t)
    orders = t.order_rows("order_purchase_timestamp")
    j = items.join(orders, "order_id").withColumn("order_month", month_key("order_purchase_timestamp"))
    per_order = j.groupBy("category", "order_month", "order_id").agg(
        F.count(F.lit(1)).alias("i"), F.sum("price").alias("r")
    )
    return per_order.groupBy("category", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("i").cast("bigint").alias("items"),
        F.sum("r").cast(MONEY).alias("total_revenue"),
    ).orderBy("category", "order_month")


# ---- DuckDB statements of the same results, over the raw tables --------------------------

_CATEGORY_REVENUE = f"""
WITH {DISTINCT_TABLES},
g AS (SELECT pr.product_category_name AS category, count(DISTINCT i.order_id) AS total_orders, sum(i.price) AS total_revenue
      FROM i JOIN pr ON i.product_id = pr.product_id WHERE pr.product_category_name IS NOT NULL GROUP BY 1)"""

CATEGORY_REVENUE_ALL_SQL = f"""{_CATEGORY_REVENUE}
SELECT g.category, coalesce(ct.product_category_name_english, g.category) AS category_english, total_orders, total_revenue,
       rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
       {half_up(cents('total_revenue') + ' * 100', 'sum(' + cents('total_revenue') + ') OVER ()', 2)} AS pct_of_total
FROM g LEFT JOIN ct ON g.category = ct.product_category_name
"""

CATEGORY_CONCENTRATION_SQL = f"""{_CATEGORY_REVENUE},
n AS (SELECT *, row_number() OVER (ORDER BY total_revenue DESC, category) AS pos, count(*) OVER () AS n FROM g)
SELECT count(*) AS category_count,
       {half_up("coalesce(sum(" + cents('total_revenue') + ") FILTER (pos <= 3), 0) * 100", 'sum(' + cents('total_revenue') + ')', 2)} AS top3_pct,
       {half_up("coalesce(sum(" + cents('total_revenue') + ") FILTER (pos > n - n // 2), 0) * 100", 'sum(' + cents('total_revenue') + ')', 2)} AS bottom_half_pct
FROM n
"""

PRODUCTS_ENGLISH_CATEGORY_SQL = f"""
WITH {DISTINCT_TABLES}
SELECT pr.product_id, pr.product_category_name, coalesce(ct.product_category_name_english, pr.product_category_name) AS category_english
FROM pr LEFT JOIN ct ON pr.product_category_name = ct.product_category_name
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH {DISTINCT_TABLES}
SELECT pr.product_category_name AS category, strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
       count(DISTINCT i.order_id) AS orders, count(*) AS items, sum(i.price) AS total_revenue
FROM i JOIN pr ON i.product_id = pr.product_id JOIN o ON i.order_id = o.order_id
WHERE pr.product_category_name IS NOT NULL GROUP BY 1, 2
"""


def revenue_growth_causes(t: Marketplace) -> DataFrame:
    """Per month and category, the change in item revenue since the preceding month with sales, split into more items and higher prices."""
    items = t.item_rows("product_id", "price").join(t.product_rows("product_category_name").where(F.col("product_category_name").isNotNull()), "product_id")
    sales = items.join(t.order_rows("order_purchase_timestamp"), "order_id").groupBy(
        month_key("order_purchase_timestamp").alias("order_month"), F.col("product_category_name").alias("category")
    ).agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    ensure_checkpoint_dir(t.spark)
    sales = sales.checkpoint(eager=True)
    months = sales.groupBy("order_month").agg(F.sum("revenue").alias("all_before"))
    months = months.withColumn("next_month", F.lead("order_month").over(Window.orderBy("order_month"))).where(F.col("next_month").isNotNull())
    before = sales.join(months, "order_month").select(F.col("next_month").alias("order_month"), "category", F.col("items").alias("items_before"), F.col("revenue").alias("revenue_before"))
    both = sales.join(before, ["order_month", "category"], "full_outer").join(months.select(F.col("next_month").alias("order_month"), "all_before"), "order_month")
    now, then = F.coalesce("revenue", F.lit(0)).cast(MONEY), F.coalesce("revenue_before", F.lit(0)).cast(MONEY)
    change = (now - then).cast(MONEY)
    more = (F.col("items") - F.col("items_before")).cast("decimal(12,0)") * F.col("revenue_before").cast("decimal(16,2)")
    volume = F.coalesce(F.round(F.try_divide(more, F.col("items_before").cast("decimal(10,0)")), 2).cast(MONEY), change)
    return both.select(
        "order_month", "category", change.alias("revenue_change"), volume.alias("volume_effect"), (change - volume).cast(MONEY).alias("price_effect"),
        pct(change, "all_before", 2).cast("double").alias("growth_points"),
    )


REVENUE_GROWTH_CAUSES_SQL = f"""
WITH {DISTINCT_TABLES},
s AS (SELECT {month('order_purchase_timestamp')} AS m, product_category_name AS category, count(*) AS n, (sum(price) * 100)::BIGINT AS v
      FROM i JOIN pr USING (product_id) JOIN o USING (order_id) WHERE product_category_name IS NOT NULL GROUP BY 1, 2),
t AS (SELECT m, lag(m) OVER (ORDER BY m) AS before, lag(v) OVER (ORDER BY m) AS total FROM (SELECT m, sum(v) AS v FROM s GROUP BY 1)),
j AS (SELECT t.m, c.category, total, a.n AS n, coalesce(a.v, 0) AS v, b.n AS n0, coalesce(b.v, 0) AS v0
      FROM t CROSS JOIN (SELECT DISTINCT category FROM s) c LEFT JOIN s a ON a.m = t.m AND a.category = c.category
      LEFT JOIN s b ON b.m = before AND b.category = c.category WHERE before IS NOT NULL AND (a.n > 0 OR b.n > 0)),
e AS (SELECT *, CASE WHEN n IS NULL OR n0 IS NULL THEN v - v0 ELSE sign(n - n0) * ((2 * abs(n - n0) * v0 + n0) // (2 * n0)) END AS volume FROM j)
SELECT m AS order_month, category, (v - v0) / 100 AS revenue_change, volume / 100 AS volume_effect, (v - v0 - volume) / 100 AS price_effect,
       {half_up('(v - v0) * 100', 'total', 2)} AS growth_points FROM e
"""
