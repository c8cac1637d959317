"""Who will buy again: the chance that a delivered order is soon followed by another.

Features describe the order and what its buyer had done before it; nothing that
happened later enters them. The label looks ahead: it is 1 if the same person makes
another delivered purchase within the window. Orders too recent for the whole window
to have passed have no label yet, but are scored like the others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.operators.ranking import POSITION, lag_in_sequence, numbered_rows
from mercata.session import ensure_checkpoint_dir
from mercata.sources.tables import DELIVERED, Marketplace

PERSON, TS = "customer_unique_id", "order_purchase_timestamp"
FEATURES = (
    "earlier_orders", "bought_before", "days_since_last", "days_since_first", "items", "products", "basket_value", "freight", "installments", "voucher_paid",
    "month_sin", "month_cos",
)


def buyer_orders(t: Marketplace) -> DataFrame:
    """Orders of any status with their person, the number of that person's earlier orders, and the days since the last and the first of them."""
    orders = lag_in_sequence(t.person_orders("order_status", TS, status=None), [PERSON], [TS, "order_id"], TS, "last")
    numbered, _ = numbered_rows(orders, [F.col(PERSON), F.col(TS), F.col("order_id")])
    first = numbered.groupBy(PERSON).agg(F.min(POSITION).alias("begin"), F.min(TS).alias("first"))
    days = lambda since: F.log1p(F.coalesce(F.datediff(TS, since), F.lit(0)).cast("double"))
    return numbered.join(first, PERSON).select(
        "order_id", "order_status", PERSON, TS,
        F.log1p((F.col(POSITION) - F.col("begin")).cast("double")).alias("earlier_orders"),
        F.col("last").isNotNull().cast("double").alias("bought_before"),
        days("last").alias("days_since_last"),
        days("first").alias("days_since_first"),
    )


def purchase_features(t: Marketplace) -> DataFrame:
    """One row per delivered order with its person, time and features, all known when it was placed."""
    items = t.item_rows("product_id", "price", "freight_value").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("product_id").alias("products"),
        F.sum("price").alias("basket_value"), F.sum("freight_value").alias("freight"),
    )
    pays = t.payment_rows("payment_type", "payment_installments").groupBy("order_id").agg(
        F.max("payment_installments").alias("installments"), F.max((F.col("payment_type") == "voucher").cast("int")).alias("voucher_paid")
    )
    orders = buyer_orders(t).where(F.col("order_status") == DELIVERED)
    size = {c: F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("double")) for c in ("items", "products", "basket_value", "freight", "installments")}
    angle = F.month(TS) * (2 * 3.141592653589793 / 12)
    return (
        orders.join(items, "order_id", "left").join(pays, "order_id", "left").withColumns(size)
        .withColumns({"voucher_paid": F.coalesce("voucher_paid", F.lit(0)).cast("double"), "month_sin": F.sin(angle), "month_cos": F.cos(angle)})
        .select("order_id", PERSON, TS, *FEATURES)
    )


def repurchase_labels(orders: DataFrame, days: int) -> DataFrame:
    """1 for each order (order_id, person, time) that the same person follows with a later one within `days`, else 0; orders from the last `days` are left out."""
    last = orders.agg(F.max(TS).alias("end"))
    times = lag_in_sequence(orders.select(PERSON, TS).distinct(), [PERSON], [TS], TS, "next", ahead=True)
    soon = F.coalesce(F.col("next") <= F.col(TS) + F.make_dt_interval(F.lit(days)), F.lit(False))
    known = times.join(F.broadcast(last)).where(F.col(TS) + F.make_dt_interval(F.lit(days)) <= F.col("end"))
    return orders.select("order_id", PERSON, TS).join(known.select(PERSON, TS, soon.cast("double").alias("label")), [PERSON, TS]).select("order_id", "label")


def repeat_purchase_model(t: Marketplace, days: int = 180) -> DataFrame:
    """For every delivered order, the chance that its buyer makes another delivered purchase within `days`.

    While no order has a whole window behind it there is nothing to learn from, and every chance is one half.
    """
    ensure_checkpoint_dir(t.spark)
    features = purchase_features(t).checkpoint(eager=True)
    labelled = features.join(repurchase_labels(features, days), "order_id")
    if labelled.isEmpty():
        return features.select("order_id", F.lit(0.5).alias("repeat_probability"))
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = Pipeline(stages=[assemble, LogisticRegression(regParam=0.001, maxIter=60)]).fit(labelled)
    return model.transform(features).select("order_id", vector_to_array("probability")[1].alias("repeat_probability"))
