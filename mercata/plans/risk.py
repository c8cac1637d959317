"""Low-review risk: learn which delivered orders will get a low review score.

Features describe the order as the shop sees it before any review: delivery
time against the promise, basket size and value, freight share, sellers per
order, payment split and installments, and whether the buyer has ordered
before. They are built with joins and aggregates on order_id and fed to a
Spark ML logistic regression, which trains with distributed gradient steps, so
neither training nor scoring leaves the cluster. The label of a reviewed order
is 1 when its lowest score is 1 or 2.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions.expressions import days_between
from mercata.plans.delivery import sla_frame
from mercata.session import ensure_checkpoint_dir
from mercata.sources.tables import Marketplace

FEATURES = (
    "delay_days",
    "is_late",
    "delivery_unknown",
    "delivery_days",
    "promised_days",
    "approval_hours",
    "items",
    "sellers",
    "products",
    "basket_value",
    "freight_share",
    "payments",
    "max_installments",
    "voucher_paid",
    "repeat_buyer",
)


def signed_log(c: str | Column) -> Column:
    """Times as the logarithm of their size with their sign, so that a few extreme ones keep their order without ruling the fit; null is 0."""
    x = F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)).cast("double")
    return F.signum(x) * F.log1p(F.abs(x))


def order_features(t: Marketplace) -> DataFrame:
    """One row per delivered order with numeric features and no nulls."""
    o = sla_frame(t, "customer_id", "order_approved_at").withColumn(
        "promised_days", days_between("order_estimated_delivery_date", "order_purchase_timestamp")
    )
    items = t.item_rows("product_id", "seller_id", "price", "freight_value").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("seller_id").alias("sellers"),
        F.count_distinct("product_id").alias("products"),
        F.sum("price").cast("double").alias("basket_value"),
        F.sum("freight_value").cast("double").alias("freight"),
    )
    pays = t.payment_rows("payment_type", "payment_installments", "payment_value").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.max("payment_installments").alias("max_installments"),
        F.max(F.when(F.col("payment_type") == "voucher", 1).otherwise(0)).alias("voucher_paid"),
    )
    person = t.customer_rows("customer_unique_id")
    o = o.join(person, "customer_id", "left")
    first = (
        o.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.min(F.struct("order_purchase_timestamp", "order_id")).alias("__first"))
    )
    o = o.join(first, "customer_unique_id", "left").withColumn(
        "repeat_buyer",
        F.coalesce((F.struct("order_purchase_timestamp", "order_id") > F.col("__first")).cast("int"), F.lit(0)),
    )
    hours = F.timestamp_diff("HOUR", F.col("order_purchase_timestamp"), F.col("order_approved_at"))
    f = (
        o.join(items, "order_id", "left")
        .join(pays, "order_id", "left")
        .select(
            "order_id",
            signed_log("delay_days").alias("delay_days"),
            (F.col("sla_status") == "Late").cast("double").alias("is_late"),
            (F.col("sla_status") == "Unknown").cast("double").alias("delivery_unknown"),
            signed_log("delivery_days").alias("delivery_days"),
            F.coalesce("promised_days", F.lit(0)).cast("double").alias("promised_days"),
            signed_log(hours).alias("approval_hours"),
            F.coalesce("items", F.lit(0)).cast("double").alias("items"),
            F.coalesce("sellers", F.lit(0)).cast("double").alias("sellers"),
            F.coalesce("products", F.lit(0)).cast("double").alias("products"),
            F.log1p(F.coalesce("basket_value", F.lit(0.0))).alias("basket_value"),
            F.coalesce(F.try_divide("freight", F.col("basket_value") + F.col("freight")), F.lit(0.0)).alias("freight_share"),
            F.coalesce("payments", F.lit(0)).cast("double").alias("payments"),
            F.coalesce("max_installments", F.lit(0)).cast("double").alias("max_installments"),
            F.coalesce("voucher_paid", F.lit(0)).cast("double").alias("voucher_paid"),
            F.col("repeat_buyer").cast("double").alias("repeat_buyer"),
        )
    )
    return f


def review_labels(t: Marketplace) -> DataFrame:
    """1 when a reviewed order's lowest score is 1 or 2, else 0."""
    return (
        t.review_rows("review_score")
        .where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg((F.min("review_score") <= 2).cast("double").alias("label"))
    )


def train_risk_model(train: DataFrame, reg: float = 0.01, max_iter: int = 20) -> PipelineModel:
    """Fit the feature assembly and logistic regression on rows with a `label`."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter),
        ]
    )
    return pipeline.fit(train)


def score_orders(model: PipelineModel, features: DataFrame) -> DataFrame:
    """order_id and the model's probability of a low review."""
    scored = model.transform(features)
    return scored.select("order_id", vector_to_array("probability")[1].alias("low_review_probability"))


def low_review_risk_model(t: Marketplace, reg: float = 0.01, max_iter: int = 20) -> DataFrame:
    """Probability of a low review for every delivered order, reviewed or not.

    The feature table is checkpointed once: training passes over it many times
    and scoring reads it again, and none of them should redo its joins.
    """
    ensure_checkpoint_dir(t.spark)
    features = order_features(t).checkpoint(eager=True)
    model = train_risk_model(features.join(review_labels(t), "order_id"), reg, max_iter)
    return score_orders(model, features)
