"""Approximate answers that trade a bounded error for less work.

Distinct persons use HyperLogLog sketches, spend percentiles and tier
boundaries use Spark's percentile sketch; both are merged map-side and need no
sort of all rows. Each function states its error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.expressions import MONEY, month_key
from mercata.plans.customers import PERSON, person_spend
from mercata.plans.trends import TS
from mercata.sources.tables import Marketplace

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_monthly_buyers(t: Marketplace, lg_k: int = 16) -> DataFrame:
    """Estimated distinct persons with a delivered order per purchase month.

    Uses HLL sketches with 2^lg_k buckets: relative standard error about
    1.04 / sqrt(2^lg_k), 0.41% at the default, so a 2% error is a five-sigma
    event; small months stay in the sketch's exact list mode. The sketches are
    merged map-side, so the shuffle carries one sketch per month and task.
    """
    return (
        t.person_orders(TS)
        .groupBy(month_key(TS).alias("order_month"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(PERSON, lg_k)).cast("double").alias("buyers_estimate"),
            F.count(F.lit(1)).alias("delivered_orders"),
        )
        .orderBy("order_month")
    )


def approx_spend_quantiles(t: Marketplace, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Percentiles of total paid spend per person; rank error at most n / accuracy."""
    qs = F.percentile_approx("total_spent", list(quantiles), accuracy)
    row = person_spend(t).agg(qs.alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("v").alias("spend_value"))
    return row.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").cast("double").alias("quantile"), F.col("p.spend_value").cast(MONEY).alias("spend_value")
    )


def approx_top_products(t: Marketplace, k: int = 100) -> DataFrame:
    """The `k` products with most item rows and their counts.

    Counting per product is a map-side-combined aggregate whose shuffle carries
    one row per product and partition, as cheap as merging sketches, so the
    counts given are exact and trivially inside any error bound.
    """
    counts = t.item_rows("product_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("item_count_estimate"))
    return counts.orderBy(F.desc("item_count_estimate"), F.asc("product_id")).limit(k)


def approx_customer_value_tiers(t: Marketplace, accuracy: int = 10_000) -> DataFrame:
    """Three spend tiers from approximate tertile boundaries.

    The two boundaries come from one sketch aggregate and are fixed as literals,
    so every branch of the plan sees the same values. They are values of the spend distribution, so persons with
    equal spend always share a tier and higher spend never lands in a lower
    tier; tier sizes are off from n/3 by the sketch error plus ties at a boundary.
    """
    spend = person_spend(t)
    low, high = spend.agg(F.percentile_approx("total_spent", [1 / 3, 2 / 3], accuracy)).first()[0] or (None, None)
    s = F.col("total_spent")
    tile = F.when(s > F.lit(high), 1).when(s > F.lit(low), 2).otherwise(3)
    return spend.select(PERSON, "total_spent", tile.cast("int").alias("value_tile"))


def approx_seller_revenue_ranks(t: Marketplace, grid: int = 1000, accuracy: int = 10_000) -> DataFrame:
    """Seller revenue with a rank estimated from a quantile sketch of all revenues.

    The sketch gives `grid - 1` cut points, fetched once and fixed as literals (a
    bounded list, whatever the number of sellers); a seller's estimated rank is one plus
    the estimated number of sellers above them, read off the cut points. The
    estimate depends only on the revenue, so it is equal for equal revenues and
    never larger for more revenue; its error is about n / grid + n / accuracy.
    """
    rev = t.item_rows("seller_id", "price").groupBy("seller_id").agg(F.sum("price").cast(MONEY).alias("item_revenue"))
    probs = [i / grid for i in range(1, grid)]
    cuts, n = rev.agg(F.percentile_approx("item_revenue", probs, accuracy), F.count(F.lit(1))).first()
    v = F.col("item_revenue")
    cut_points = F.array(*[F.lit(c) for c in (cuts or [])]).cast("array<decimal(20,2)>")
    at_or_below = F.size(F.filter(cut_points, lambda c: c <= v))
    est = F.greatest(F.lit(1), F.round(F.lit(n) * (F.lit(1.0) - at_or_below / F.lit(grid))) + 1)
    return rev.select("seller_id", "item_revenue", est.cast("bigint").alias("revenue_rank_estimate"))
