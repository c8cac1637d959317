"""Next-month forecast of delivered order volume from the monthly history.

The monthly series is small (one row per month). A least-squares line goes
through all complete months; a month is complete when the records reach its last
day and nearly all of its orders are closed: delivered, canceled or unavailable. Where the history covers two years or more, the forecast is scaled
by how the same calendar month stood to the line in earlier years. The last
value and a three-month mean stand beside it for comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.plans.operations import CLOSED_UNSHIPPED
from mercata.plans.trends import TS
from mercata.sources.tables import DELIVERED, Marketplace

#: Percent of a month's orders that may still be open. A few stay so for ever.
OPEN_PCT = 10


def monthly_delivered_orders(t: Marketplace) -> DataFrame:
    """Per purchase month, its delivered orders and whether few enough of all its orders are open."""
    closed = F.count_if(F.col("order_status").isin(DELIVERED, *CLOSED_UNSHIPPED))
    months = t.order_rows("order_status", TS).groupBy(F.year(TS).alias("y"), F.month(TS).alias("m"))
    counts = months.agg(F.count_if(F.col("order_status") == DELIVERED).alias("orders"), (closed * 100 >= F.count(F.lit(1)) * (100 - OPEN_PCT)).alias("settled"))
    return counts.where(F.col("orders") > 0).withColumn("mi", F.col("y") * 12 + F.col("m") - 1)


def monthly_order_forecast(t: Marketplace) -> DataFrame:
    """One row: the month after the last complete one, the months used, and three forecasts of its orders.

    Without a complete month there is no row; a single one is its own forecast.
    """
    covered = t.orders.agg(F.to_date(F.max(F.greatest(TS, "order_delivered_customer_date"))).alias("last_day"))
    complete = F.col("settled") & (F.last_day(F.make_date(F.col("y"), F.col("m"), F.lit(1))) <= F.col("last_day"))
    m = monthly_delivered_orders(t).join(F.broadcast(covered), complete)
    everything = Window.orderBy("mi").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    line = {
        "slope": F.coalesce(F.regr_slope("orders", "mi").over(everything), F.lit(0.0)),
        "mean": F.avg("orders").over(everything),
        "middle": F.avg("mi").over(everything),
        "target": F.max("mi").over(everything) + 1,
        "months": F.count("mi").over(everything),
    }
    m = m.withColumns(line).withColumn("on_line", F.col("mean") + F.col("slope") * (F.col("mi") - F.col("middle")))
    same_month = (F.col("mi") % 12 == F.col("target") % 12) & (F.col("on_line") > 0)
    fit = m.groupBy("target", "months", "slope", "mean", "middle").agg(
        F.max_by("orders", "mi").alias("last_orders"),
        F.avg(F.when(F.col("mi") >= F.col("target") - 3, F.col("orders"))).alias("avg3"),
        F.avg(F.when(same_month, F.col("orders") / F.col("on_line"))).alias("season"),
    )
    season = F.when(F.col("months") >= 24, F.coalesce("season", F.lit(1.0))).otherwise(1.0)
    trend = (F.col("mean") + F.col("slope") * (F.col("target") - F.col("middle"))) * season
    return fit.select(
        F.format_string("%04d-%02d", F.floor(F.col("target") / 12), F.col("target") % 12 + 1).alias("forecast_month"),
        F.col("months").cast("bigint").alias("months_used"),
        F.col("last_orders").cast("bigint").alias("last_month_orders"),
        F.round("avg3", 1).alias("moving_avg_3_orders"),
        F.round(F.greatest(trend, F.lit(0.0)), 1).alias("trend_forecast_orders"),
    )
