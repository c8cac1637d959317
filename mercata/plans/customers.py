"""Customer value, tiers, repeat purchasing and purchase cadence.

A person is customer_unique_id: every order gets its own customer_id record, and
records of one person share customer_unique_id. Orders reach persons through
the customer records; orders without one drop out.

Spend tiers split all paying persons into three equal-count tiles by total
spend, largest first, with the person id breaking ties. The tiling numbers every
person globally with `mercata.operators.ranking`, which never sorts all persons
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.expressions import MONEY, calendar_date, days_between, month_key, pct, ratio
from mercata.functions.sql import DISTINCT_TABLES, cents, half_up
from mercata.operators.ranking import equal_tiles_desc, lag_in_sequence, tile_of
from mercata.plans.trends import TS, paid_orders
from mercata.session import ensure_checkpoint_dir
from mercata.sources.tables import Marketplace

PERSON = "customer_unique_id"
TIER_NAMES = ("High Value", "Mid Value", "Low Value")


def tier_label(tile: str = "value_tile", leading_space: bool = False, tiles: int = 3):
    """Label of a spend tile; with other than three tiles, 'Tier n'."""
    prefix = " " if leading_space else ""
    if tiles != 3:
        return F.concat(F.lit(prefix + "Tier "), F.col(tile).cast("string"))
    expr = None
    for i, name in enumerate(TIER_NAMES, start=1):
        expr = (F.when if expr is None else expr.when)(F.col(tile) == i, F.lit(prefix + name))
    return expr


def person_paid_orders(t: Marketplace) -> DataFrame:
    """Delivered paid orders with their person: order_id, ts, customer_unique_id, paid, payment_rows."""
    po = paid_orders(t, "customer_id")
    c = t.customer_rows(PERSON)
    return po.join(c, "customer_id").drop("customer_id")


def person_spend(t: Marketplace) -> DataFrame:
    """Per paying person: total_orders (distinct delivered paid orders) and total_spent."""
    return person_paid_orders(t).groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("paid").cast(MONEY).alias("total_spent"),
    )


def person_tiers(t: Marketplace, tiles: int = 3) -> DataFrame:
    """Every paying person with total_orders, total_spent and value_tile."""
    return equal_tiles_desc(person_spend(t), "total_spent", PERSON, tiles, "value_tile")


def customer_value_tiers_all(t: Marketplace, tiles: int = 3) -> DataFrame:
    """Every paying person with orders, spend, equal-count tier and tier label."""
    return person_tiers(t, tiles).select(
        PERSON,
        "total_orders",
        "total_spent",
        "value_tile",
        tier_label(leading_space=True, tiles=tiles).alias("customer_segment"),
    )


def customer_value_segments(t: Marketplace, tiles: int = 3, top: int = 30) -> DataFrame:
    """The `top` biggest spenders with their spend tier.

    A person's tier depends only on their position in the spend order and the
    number of paying persons, so the report needs the first `top` positions
    (a distributed top-k) and one count, not a sort of every person. Both read the
    checkpointed spend of persons, so orders and payments are joined once.
    """
    ensure_checkpoint_dir(t.spark)
    spend = person_spend(t).checkpoint(eager=True)
    n = spend.count()
    head = spend.orderBy(F.desc("total_spent"), F.asc(PERSON)).limit(top)
    pos = F.row_number().over(Window.orderBy(F.desc("total_spent"), F.asc(PERSON)))
    return (
        head.withColumn("value_tile", tile_of(pos, F.lit(n), tiles))
        .withColumn("customer_segment", tier_label(leading_space=True, tiles=tiles))
        .select(PERSON, "total_orders", "total_spent", "value_tile", "customer_segment")
        .orderBy(F.desc("total_spent"), F.asc(PERSON))
    )


def tiered_payments(t: Marketplace, tiles: int = 3) -> DataFrame:
    """What persons of each tier paid with: payment rows by tier label (no leading space), payment type and installments.

    Payments are added up per person, type and installments first. Both the tiers and the
    counts come from these sums, so the large tables are joined once.
    """
    ensure_checkpoint_dir(t.spark)
    orders = t.delivered_orders("customer_id").join(t.customer_rows(PERSON), "customer_id")
    paid = orders.join(t.payment_rows("payment_type", "payment_installments", "payment_value"), "order_id")
    sums = paid.groupBy(PERSON, "payment_type", "payment_installments").agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("paid"))
    sums = sums.checkpoint(eager=True)
    spend = sums.groupBy(PERSON).agg(F.sum("paid").cast(MONEY).alias("total_spent"))
    tiers = equal_tiles_desc(spend, "total_spent", PERSON, tiles, "value_tile").select(PERSON, tier_label(tiles=tiles).alias("segment"))
    return sums.join(tiers, PERSON).groupBy("segment", "payment_type", "payment_installments").agg(F.sum("payments").alias("payments"))


def segment_payment_mix(t: Marketplace, tiles: int = 3) -> DataFrame:
    """Payment-type usage, rank and share within each spend tier."""
    g = tiered_payments(t, tiles).groupBy("segment", "payment_type").agg(F.sum("payments").alias("usage_count"))
    by_segment = Window.partitionBy("segment")
    return (
        g.withColumn(
            "rank_within_segment",
            F.rank().over(by_segment.orderBy(F.desc("usage_count"))).cast("bigint"),
        )
        .withColumn(
            "pct_within_segment",
            pct("usage_count", F.sum("usage_count").over(by_segment), 1).cast("double"),
        )
        .orderBy("segment", "rank_within_segment", "payment_type")
    )


def segment_installments(t: Marketplace, tiles: int = 3) -> DataFrame:
    """Credit-card installment use per spend tier."""
    card = tiered_payments(t, tiles).where(F.col("payment_type") == "credit_card")
    return (
        card.groupBy("segment")
        .agg(
            F.sum("payments").alias("card_payments"),
            F.sum(F.col("payment_installments") * F.col("payments")).alias("__inst"),
            F.coalesce(F.sum(F.when(F.col("payment_installments") > 1, F.col("payments"))), F.lit(0)).alias("__multi"),
        )
        .select(
            "segment",
            "card_payments",
            ratio("__inst", "card_payments", 2).cast("double").alias("avg_installments"),
            pct("__multi", "card_payments", 2).cast("double").alias("multi_installment_pct"),
        )
        .orderBy("segment")
    )


def segment_order_value(t: Marketplace, tiles: int = 3) -> DataFrame:
    """Spend per order in each spend tier and its ratio to the lowest tier."""
    tiers = person_tiers(t, tiles).withColumn("segment", tier_label(tiles=tiles))
    g = tiers.groupBy("segment", "value_tile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_orders").cast("bigint").alias("orders"),
        F.sum("total_spent").cast(MONEY).alias("total_spent"),
    )
    g = g.withColumn("__spo", ratio("total_spent", "orders", 2))
    low = F.last("__spo").over(Window.orderBy("value_tile").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return g.select(
        "segment",
        "customers",
        "orders",
        "total_spent",
        F.col("__spo").cast("double").alias("spend_per_order"),
        ratio("__spo", low, 2).cast("double").alias("ratio_to_low"),
    ).orderBy("segment")


def repeat_purchase_rate(t: Marketplace) -> DataFrame:
    """Count, share and mean spend of one-time and repeat buyers among paying persons."""
    spend = person_spend(t).withColumn(
        "buyer_type", F.when(F.col("total_orders") >= 2, "repeat").otherwise("one_time")
    )
    g = spend.groupBy("buyer_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spent").alias("__spent"),
    )
    kinds = t.spark.createDataFrame([("one_time",), ("repeat",)], "buyer_type string")
    all_persons = F.sum("customers").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (
        F.broadcast(kinds)
        .join(g, "buyer_type", "left")
        .withColumn("customers", F.coalesce("customers", F.lit(0)).cast("bigint"))
        .select(
            "buyer_type",
            "customers",
            pct("customers", all_persons, 2).cast("double").alias("pct_of_customers"),
            ratio("__spent", "customers", 2).cast("double").alias("avg_spent"),
        )
    )


def purchase_gaps(t: Marketplace) -> DataFrame:
    """Days between each delivered purchase of a person and their previous one.

    The previous purchase is found with a range-partitioned lag, so a person
    with a very large share of all orders is spread over many tasks.
    """
    o = t.person_orders(TS).withColumn("purchase_date", calendar_date(TS))
    return (
        lag_in_sequence(o, [PERSON], [TS, "order_id"], "purchase_date", "prev_purchase_date")
        .select(
            PERSON,
            "order_id",
            "purchase_date",
            "prev_purchase_date",
            days_between("purchase_date", "prev_purchase_date").alias("gap_days"),
        )
    )


def purchase_gap_summary(t: Marketplace) -> DataFrame:
    """Count, mean, minimum and maximum of non-null purchase gaps."""
    g = purchase_gaps(t).where(F.col("gap_days").isNotNull())
    return g.agg(
        F.count(F.lit(1)).alias("gap_count"),
        ratio(F.sum("gap_days"), F.count("gap_days"), 2).cast("double").alias("avg_gap_days"),
        F.min("gap_days").alias("min_gap_days"),
        F.max("gap_days").alias("max_gap_days"),
    )


def repeat_customer_lifespan(t: Marketplace, min_orders: int = 2, top: int | None = 30) -> DataFrame:
    """First and latest purchase, lifespan and mean gap of persons with repeat delivered orders."""
    o = t.person_orders(TS).withColumn("d", calendar_date(TS))
    g = (
        o.groupBy(PERSON)
        .agg(
            F.min("d").alias("first_purchase_date"),
            F.max("d").alias("latest_purchase_date"),
            F.count(F.lit(1)).alias("total_purchases"),
        )
        .where(F.col("total_purchases") >= min_orders)
        .withColumn("customer_lifespan_days", days_between("latest_purchase_date", "first_purchase_date"))
        .withColumn(
            "avg_days_between_purchases",
            ratio("customer_lifespan_days", F.col("total_purchases") - 1, 0).cast("bigint"),
        )
    )
    g = g.orderBy(F.desc("customer_lifespan_days"), F.asc(PERSON))
    return g.limit(top) if top is not None else g


def first_purchase_cohorts(t: Marketplace) -> DataFrame:
    """Share of each first-purchase month's persons active in each later month."""
    o = t.person_orders(TS).select(PERSON, F.year(TS).alias("y"), F.month(TS).alias("m")).distinct()
    o = o.withColumn("mi", F.col("y") * 12 + F.col("m") - 1)
    first = o.groupBy(PERSON).agg(F.min("mi").alias("cohort_mi"))
    sizes = first.groupBy("cohort_mi").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        o.join(first, PERSON)
        .groupBy("cohort_mi", (F.col("mi") - F.col("cohort_mi")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    key = F.format_string("%04d-%02d", F.floor(F.col("cohort_mi") / 12), F.col("cohort_mi") % 12 + 1)
    return (
        active.join(F.broadcast(sizes), "cohort_mi")
        .select(
            key.alias("cohort_month"),
            F.col("months_since").cast("int"),
            "cohort_size",
            "active_customers",
            pct("active_customers", "cohort_size", 2).cast("double").alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since")
    )


def customer_profile(t: Marketplace) -> DataFrame:
    """Per person: records, orders, delivered orders, paid spend, purchase span,
    main payment method and mean review score."""
    recs = t.customer_rows(PERSON)
    o = t.order_rows("customer_id", "order_status", TS).join(recs, "customer_id")
    pay = t.payment_rows("payment_type", "payment_value")
    spend = (
        o.where(F.col("order_status") == "delivered")
        .join(pay, "order_id")
        .groupBy(PERSON)
        .agg(F.sum("payment_value").alias("__spent"))
    )
    type_counts = o.select("order_id", PERSON).join(pay, "order_id").groupBy(PERSON, "payment_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    main_type = type_counts.groupBy(PERSON).agg(
        F.max_by("payment_type", F.struct(F.col("n"), F.col("payment_type"))).alias("main_payment_type")
    )
    reviews = (
        t.review_rows("review_score")
        .where(F.col("review_score").isNotNull())
        .join(o.select("order_id", PERSON), "order_id")
        .groupBy(PERSON)
        .agg(ratio(F.sum("review_score"), F.count("review_score"), 2).cast("double").alias("avg_review_score"))
    )
    orders = o.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("order_status") == "delivered", 1)).alias("delivered_orders"),
        F.min(TS).alias("first_purchase"),
        F.max(TS).alias("latest_purchase"),
    )
    people = recs.groupBy(PERSON).agg(F.count(F.lit(1)).alias("customer_records"))
    return (
        people.join(orders, PERSON, "left")
        .join(spend, PERSON, "left")
        .join(main_type, PERSON, "left")
        .join(reviews, PERSON, "left")
        .select(
            PERSON,
            "customer_records",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
            F.coalesce("__spent", F.lit(0)).cast(MONEY).alias("total_spent"),
            "first_purchase",
            "latest_purchase",
            "main_payment_type",
            "avg_review_score",
        )
    )


def monthly_buyers_exact(t: Marketplace) -> DataFrame:
    """Exact distinct persons and delivered orders per purchase month."""
    return (
        t.person_orders(TS)
        .groupBy(month_key(TS).alias("order_month"))
        .agg(F.count_distinct(PERSON).alias("buyers"), F.count(F.lit(1)).alias("delivered_orders"))
    )


# ---- DuckDB statements of the same results, over the raw tables --------------------------

_PERSON_SPEND = f"""
WITH {DISTINCT_TABLES},
po AS (SELECT o.order_id, c.customer_unique_id, p.payment_type, p.payment_installments, p.payment_value
       FROM o JOIN c ON o.customer_id = c.customer_id JOIN p ON o.order_id = p.order_id
       WHERE o.order_status = 'delivered'),
s AS (SELECT customer_unique_id, count(DISTINCT order_id) AS total_orders, sum(payment_value) AS total_spent
      FROM po GROUP BY 1),
t AS (SELECT *, CAST(ntile(3) OVER (ORDER BY total_spent DESC, customer_unique_id) AS INTEGER) AS value_tile FROM s)"""

CUSTOMER_VALUE_TIERS_ALL_SQL = f"""{_PERSON_SPEND}
SELECT customer_unique_id, total_orders, total_spent, value_tile,
       CASE value_tile WHEN 1 THEN ' High Value' WHEN 2 THEN ' Mid Value' WHEN 3 THEN ' Low Value' END AS customer_segment
FROM t
"""

SEGMENT_PAYMENT_MIX_SQL = f"""{_PERSON_SPEND},
g AS (SELECT CASE value_tile WHEN 1 THEN 'High Value' WHEN 2 THEN 'Mid Value' WHEN 3 THEN 'Low Value' END AS segment,
             payment_type, count(*) AS usage_count
      FROM po JOIN t USING (customer_unique_id) GROUP BY 1, 2)
SELECT segment, payment_type, usage_count,
       rank() OVER (PARTITION BY segment ORDER BY usage_count DESC) AS rank_within_segment,
       {half_up('usage_count * 100', 'sum(usage_count) OVER (PARTITION BY segment)', 1)} AS pct_within_segment
FROM g
"""

REPEAT_PURCHASE_RATE_SQL = f"""{_PERSON_SPEND},
k AS (SELECT * FROM (VALUES ('one_time'), ('repeat')) AS k(buyer_type)),
g AS (SELECT CASE WHEN total_orders >= 2 THEN 'repeat' ELSE 'one_time' END AS buyer_type,
             count(*) AS customers, sum({cents('total_spent')}) AS spent FROM s GROUP BY 1)
SELECT k.buyer_type, coalesce(g.customers, 0) AS customers,
       {half_up('coalesce(g.customers, 0) * 100', '(SELECT count(*) FROM s)', 2)} AS pct_of_customers,
       {half_up('g.spent', 'g.customers * 100', 2)} AS avg_spent
FROM k LEFT JOIN g USING (buyer_type)
"""

_GAPS = f"""
WITH {DISTINCT_TABLES},
d AS (SELECT c.customer_unique_id, o.order_id, CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, o.order_purchase_timestamp AS ts
      FROM o JOIN c ON o.customer_id = c.customer_id WHERE o.order_status = 'delivered'),
g AS (SELECT *, lag(purchase_date) OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS prev_purchase_date FROM d)"""

PURCHASE_GAPS_SQL = f"""{_GAPS}
SELECT customer_unique_id, order_id, purchase_date, prev_purchase_date,
       date_diff('day', prev_purchase_date, purchase_date) AS gap_days
FROM g
"""

PURCHASE_GAP_SUMMARY_SQL = f"""{_GAPS},
x AS (SELECT date_diff('day', prev_purchase_date, purchase_date) AS gap FROM g WHERE prev_purchase_date IS NOT NULL)
SELECT count(*) AS gap_count, {half_up('sum(gap)', 'count(gap)', 2)} AS avg_gap_days, min(gap) AS min_gap_days, max(gap) AS max_gap_days
FROM x
"""

FIRST_PURCHASE_COHORTS_SQL = f"""
WITH {DISTINCT_TABLES},
a AS (SELECT DISTINCT c.customer_unique_id AS person,
             year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) - 1 AS mi
      FROM o JOIN c ON o.customer_id = c.customer_id WHERE o.order_status = 'delivered'),
f AS (SELECT person, min(mi) AS cmi FROM a GROUP BY 1),
z AS (SELECT cmi, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT f.cmi, a.mi - f.cmi AS months_since, count(*) AS active_customers FROM a JOIN f USING (person) GROUP BY 1, 2)
SELECT printf('%04d-%02d', g.cmi // 12, g.cmi % 12 + 1) AS cohort_month, CAST(months_since AS INTEGER) AS months_since,
       cohort_size, active_customers, {half_up('active_customers * 100', 'cohort_size', 2)} AS retention_pct
FROM g JOIN z USING (cmi)
"""

CUSTOMER_PROFILE_SQL = f"""
WITH {DISTINCT_TABLES},
po AS (SELECT c.customer_unique_id AS u, o.* FROM o JOIN c ON o.customer_id = c.customer_id),
people AS (SELECT customer_unique_id AS u, count(DISTINCT customer_id) AS customer_records FROM c GROUP BY 1),
ords AS (SELECT u, count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (order_status = 'delivered') AS delivered_orders,
                min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS latest_purchase FROM po GROUP BY 1),
sp AS (SELECT u, sum(p.payment_value) AS spent FROM po JOIN p ON po.order_id = p.order_id WHERE po.order_status = 'delivered' GROUP BY 1),
pt AS (SELECT u, payment_type, count(*) AS n FROM po JOIN p ON po.order_id = p.order_id GROUP BY 1, 2),
mt AS (SELECT u, payment_type AS main_payment_type FROM pt QUALIFY row_number() OVER (PARTITION BY u ORDER BY n DESC, payment_type DESC) = 1),
rv AS (SELECT u, sum(x.review_score) AS ss, count(*) AS rn
       FROM po JOIN (SELECT DISTINCT review_id, order_id, review_score FROM r WHERE review_score IS NOT NULL) x ON po.order_id = x.order_id GROUP BY 1)
SELECT people.u AS customer_unique_id, customer_records, coalesce(orders, 0) AS orders, coalesce(delivered_orders, 0) AS delivered_orders,
       coalesce(spent, 0)::DECIMAL(20,2) AS total_spent, first_purchase, latest_purchase, main_payment_type,
       {half_up('ss', 'rn', 2)} AS avg_review_score
FROM people LEFT JOIN ords USING (u) LEFT JOIN sp USING (u) LEFT JOIN mt USING (u) LEFT JOIN rv USING (u)
"""

SEGMENT_ORDER_VALUE_SQL = f"""{_PERSON_SPEND},
g AS (SELECT value_tile, CASE value_tile WHEN 1 THEN 'High Value' WHEN 2 THEN 'Mid Value' WHEN 3 THEN 'Low Value' END AS segment,
             count(*) AS customers, sum(total_orders) AS orders, sum(total_spent) AS total_spent FROM t GROUP BY 1, 2),
h AS (SELECT *, (sign({cents('total_spent')}) * ((2 * abs({cents('total_spent')}) + orders) // (2 * orders))) AS spo_cents FROM g)
SELECT segment, customers, orders, total_spent, spo_cents::DOUBLE / 100 AS spend_per_order,
       {half_up('spo_cents', 'max(spo_cents) FILTER (value_tile = 3) OVER ()', 2)} AS ratio_to_low
FROM h
"""

SEGMENT_INSTALLMENTS_SQL = f"""{_PERSON_SPEND}
SELECT CASE value_tile WHEN 1 THEN 'High Value' WHEN 2 THEN 'Mid Value' WHEN 3 THEN 'Low Value' END AS segment,
       count(*) AS card_payments, {half_up('sum(payment_installments)', 'count(*)', 2)} AS avg_installments,
       {half_up('count(*) FILTER (payment_installments > 1) * 100', 'count(*)', 2)} AS multi_installment_pct
FROM po JOIN t USING (customer_unique_id) WHERE payment_type = 'credit_card' GROUP BY value_tile
"""
