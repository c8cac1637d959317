"""What products sell together, and which of them make most of the revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.expressions import MONEY, pct
from mercata.functions.sql import DISTINCT_TABLES, cents, half_up
from mercata.operators.ranking import running_total
from mercata.sources.tables import Marketplace


def products_bought_together(t: Marketplace, block: int = 500) -> DataFrame:
    """Every pair of products that share an order, with how often they do and how much more often than by chance.

    An order's pairs grow with the square of its products. Orders of more than `block`
    products are therefore laid out as a grid of blocks, and each cell of the grid
    finds its own pairs, so that a single huge order is spread over many tasks.
    Every pair of products meets in exactly one cell.
    """
    held = t.items.select("order_id", "product_id").distinct()
    orders = held.select("order_id").distinct().count()
    large = held.groupBy("order_id").count().where(F.col("count") > block)
    large = large.select("order_id", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    placed = held.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own, other = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = placed.select("order_id", F.col("product_id").alias("product_a"), own.alias("row"), other.alias("column"))
    b = placed.select("order_id", F.col("product_id").alias("product_b"), other.alias("row"), own.alias("column"))
    met = a.join(b, ["order_id", "row", "column"]).where(F.col("product_a") < F.col("product_b"))
    pairs = met.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    sold = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in "ab":
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", (F.col("orders_together") * F.lit(float(orders)) / expected).alias("lift")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_items),
s AS (SELECT product_id, count(*) AS n FROM h GROUP BY 1),
p AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, p.n AS orders_together, x.n AS orders_a, y.n AS orders_b,
       p.n * (SELECT count(DISTINCT order_id) FROM h)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM p JOIN s x ON x.product_id = a JOIN s y ON y.product_id = b
"""


def product_revenue_classes(t: Marketplace, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Class A, B or C of every product sold, by the share of revenue that better-selling products already make.

    Products of equal revenue share a class, so the running total is taken over the
    different revenues, ordered across the cluster, and joined back to the products.
    """
    sold = t.item_rows("product_id", "price").groupBy("product_id").agg(F.count(F.lit(1)).alias("items"), F.sum("price").cast(MONEY).alias("item_revenue"))
    levels = sold.groupBy(F.col("item_revenue").alias("level")).agg((F.count(F.lit(1)) * F.col("item_revenue") * 100).cast("long").alias("own"))
    ranked, total = running_total(levels, [F.desc_nulls_last("level")], F.coalesce("own", F.lit(0)), "reached")
    above = F.col("reached") - F.coalesce("own", F.lit(0))
    whole = F.lit(total).cast("decimal(20,0)")
    kind = F.when(above * F.lit(100).cast("decimal(3,0)") < whole * a_pct, "A").when(above * F.lit(100).cast("decimal(3,0)") < whole * b_pct, "B").otherwise("C")
    ranked = ranked.select("level", pct("reached", F.lit(total), 2).cast("double").alias("cumulative_pct"), kind.alias("revenue_class"))
    return sold.join(ranked, F.col("item_revenue").eqNullSafe(F.col("level"))).select("product_id", "items", "item_revenue", "cumulative_pct", "revenue_class")


PRODUCT_REVENUE_CLASSES_SQL = f"""
WITH {DISTINCT_TABLES},
s AS (SELECT product_id, count(*) AS items, sum(price) AS item_revenue FROM i GROUP BY 1),
w AS (SELECT *, {cents('sum(item_revenue) OVER (ORDER BY item_revenue DESC RANGE UNBOUNDED PRECEDING)')} AS reached,
             {cents('sum(item_revenue) OVER (PARTITION BY item_revenue)')} AS own, {cents('sum(item_revenue) OVER ()')} AS total FROM s)
SELECT product_id, items, item_revenue, {half_up('reached * 100', 'total', 2)} AS cumulative_pct,
       CASE WHEN (reached - own) * 100 < total * 80 THEN 'A' WHEN (reached - own) * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM w
"""
