"""Where persons lived when: a dated history from the addresses of their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.expressions import full_zip
from mercata.functions.sql import DISTINCT_TABLES
from mercata.operators.ranking import lag_in_sequence, running_total
from mercata.sources.tables import Marketplace
from mercata.sources.versions import write_and_read

PERSON, TS = "customer_unique_id", "order_purchase_timestamp"
PLACE = ("zip_code_prefix", "city", "state")


def located_orders(t: Marketplace) -> DataFrame:
    """Orders of any status with the buyer's cleaned address. Those that lack a part of it are left out."""
    parts = [f"customer_{part}" for part in PLACE]
    known = t.customer_rows(PERSON, *parts)
    for part in parts:
        known = known.where(F.trim(part) != "")
    buyers = known.select(
        "customer_id",
        PERSON,
        full_zip("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.lower(F.trim("customer_city")).alias("city"),
        F.regexp_replace(F.upper(F.trim("customer_state")), " - BR$", "").alias("state"),
    )
    return t.order_rows("customer_id", TS).join(buyers, "customer_id").drop("customer_id")


def customer_location_history(t: Marketplace, target: str) -> DataFrame:
    """One row for each stretch of a person's orders from one place, stored at `target`.

    Orders are sorted across the cluster by person and time. An order whose place
    differs from that of the person's order before it begins a stretch, and the
    running count of such orders numbers the person's stretches. So a person with
    very many orders is spread over tasks like everybody else.
    """
    orders = located_orders(t).where(F.col(PERSON).isNotNull()).select(PERSON, TS, "order_id", F.struct(*PLACE).alias("place"))
    orders = lag_in_sequence(orders, [PERSON], [TS, "order_id"], "place", "before")
    moved = F.when(F.col("before").isNull() | (F.col("before") != F.col("place")), 1).otherwise(0)
    orders = orders.select(PERSON, TS, "order_id", "place", moved.alias("moved"))
    numbered, _ = running_total(orders, [F.col(PERSON), F.col(TS), F.col("order_id")], F.col("moved"), "stretch", keys=[PERSON])
    # An order counts for its own stretch, and its time also ends the stretch before.
    stretch = F.col("stretch")
    dated = numbered.withColumn("location_number", F.explode(F.when(stretch > 1, F.array(stretch - 1, stretch)).otherwise(F.array(stretch))))
    own = F.col("location_number") == stretch
    history = dated.groupBy(PERSON, "location_number").agg(
        F.max(F.when(own, F.col("place"))).alias("place"),
        F.min(F.when(own, F.col(TS))).alias("valid_from"),
        F.min(F.when(~own, F.col(TS))).alias("valid_to"),
        F.count(F.when(own, 1)).alias("orders"),
    )
    return write_and_read(
        history.select(PERSON, F.col("location_number").cast("int"), *[f"place.{part}" for part in PLACE], "valid_from", "valid_to", "orders"), target
    )


CUSTOMER_LOCATION_HISTORY_SQL = f"""
WITH {DISTINCT_TABLES},
l AS (SELECT customer_unique_id, order_id, order_purchase_timestamp AS ts,
             CASE WHEN length(trim(customer_zip_code_prefix)) < 5 THEN lpad(trim(customer_zip_code_prefix), 5, '0') ELSE trim(customer_zip_code_prefix) END AS zip,
             lower(trim(customer_city)) AS city, regexp_replace(upper(trim(customer_state)), ' - BR$', '') AS state
      FROM o JOIN c USING (customer_id)
      WHERE trim(customer_zip_code_prefix) <> '' AND trim(customer_city) <> '' AND trim(customer_state) <> ''),
m AS (SELECT *, (lag((zip, city, state)) OVER w IS DISTINCT FROM (zip, city, state))::INT AS moved
      FROM l WINDOW w AS (PARTITION BY customer_unique_id ORDER BY ts, order_id)),
n AS (SELECT *, sum(moved) OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id ROWS UNBOUNDED PRECEDING) AS k FROM m),
g AS (SELECT customer_unique_id, k::INT AS location_number, zip AS zip_code_prefix, city, state, min(ts) AS valid_from, count(*) AS orders
      FROM n GROUP BY ALL)
SELECT customer_unique_id, location_number, zip_code_prefix, city, state, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY location_number) AS valid_to, orders
FROM g
"""
