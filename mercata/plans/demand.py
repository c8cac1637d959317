"""Forecasts of each product category's item sales, one month ahead.

A single category sells few items a month, so its own last month says little. All categories together are steadier: their last month,
carried on by half of the mean monthly change before it, is the expected total, and each category gets the part of it that it had of all sales in
the last year. Every past month is forecast in the same way from the months before it, which shows how far such forecasts can be trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.plans.trends import TS
from mercata.sources.tables import Marketplace

#: Months whose sales tell the categories' parts.
PARTS_FROM = 12
#: Months over which the change of the total is measured, and how much of the mean change is expected to go on.
CHANGE_OVER, CARRIED_ON = 6, 0.5


def category_months(t: Marketplace) -> DataFrame:
    """Items sold per category and month, counting months from year 0: rows (category, month, items).

    Items are counted per product first, so that no product's many sales meet in the join with the catalogue.
    """
    months = t.order_rows(TS).select("order_id", (F.year(TS) * 12 + F.month(TS) - 1).alias("month")).where(F.col("month").isNotNull())
    sold = t.item_rows("product_id").join(months, "order_id").groupBy("product_id", "month").agg(F.count(F.lit(1)).alias("items"))
    category = t.product_rows("product_category_name").distinct().where(F.col("product_category_name").isNotNull())
    return sold.join(category, "product_id").groupBy(F.col("product_category_name").alias("category"), "month").agg(F.sum("items").alias("items"))


def category_demand_forecast(t: Marketplace) -> DataFrame:
    """Sales and forecast of each category from the month after its first sale to the month after the last sale of all.

    Months without sales count as 0; those of the coming month are null. No order of a month or later has a part in the month's forecast.
    Everything after the first aggregate has one row per category and month.
    """
    everything = Window.partitionBy()
    history = category_months(t).groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "items"))).alias("sold"), F.min("month").alias("first"), F.max("month").alias("last")
    )
    coming = F.max("last").over(everything) + 1
    months = history.select("category", "sold", "first", coming.alias("coming")).withColumn("month", F.explode(F.sequence("first", "coming")))
    months = months.withColumn("items", F.coalesce(F.try_element_at("sold", "month"), F.lit(0)))

    def sales(start: int, end: int, *keys: str):
        return F.coalesce(F.sum("items").over(Window.partitionBy(*keys).orderBy("month").rangeBetween(start, end)), F.lit(0))

    change = (sales(-1, -1) - sales(-1 - CHANGE_OVER, -1 - CHANGE_OVER)) / CHANGE_OVER
    total = F.greatest(sales(-1, -1) + CARRIED_ON * change, F.lit(0.0))
    part = F.coalesce(F.try_divide(sales(-PARTS_FROM, -1, "category"), sales(-PARTS_FROM, -1)), F.lit(0.0))
    return months.withColumn("items_forecast", total * part).where(F.col("month") > F.col("first")).select(
        "category",
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("order_month"),
        F.when(F.col("month") < F.col("coming"), F.col("items")).alias("items_sold"),
        "items_forecast",
    )
