"""Approximate analyses stay inside their stated error bounds."""

from pyspark.sql import functions as F

from mercata.plans import approx, customers, risk
from mercata.sources.tables import Marketplace


def test_monthly_buyers_within_two_percent(spark, sf001):
    t = Marketplace.read(spark, sf001)
    exact = {r[0]: r[1] for r in customers.monthly_buyers_exact(t).select("order_month", "buyers").collect()}
    for r in approx.approx_monthly_buyers(t).collect():
        assert abs(r["buyers_estimate"] - exact[r["order_month"]]) <= 0.02 * exact[r["order_month"]]


def test_spend_quantiles_rank_error(spark, sf001):
    t = Marketplace.read(spark, sf001)
    spend = sorted(float(r[0]) for r in customers.person_spend(t).select("total_spent").collect())
    n = len(spend)
    prev = None
    for r in approx.approx_spend_quantiles(t).orderBy("quantile").collect():
        v = float(r["spend_value"])
        lo, hi = sum(1 for s in spend if s < v), sum(1 for s in spend if s <= v)
        target = r["quantile"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert prev is None or v >= prev
        prev = v


def test_seller_rank_estimates(spark, sf001):
    t = Marketplace.read(spark, sf001)
    rows = approx.approx_seller_revenue_ranks(t).collect()
    n = len(rows)
    revs = [r["item_revenue"] for r in rows]
    for r in rows:
        exact = 1 + sum(1 for x in revs if x > r["item_revenue"])
        assert abs(r["revenue_rank_estimate"] - exact) <= 0.01 * n + 1e-9


def test_approx_tiers_ordered_and_balanced(spark, sf001):
    rows = approx.approx_customer_value_tiers(Marketplace.read(spark, sf001)).collect()
    n = len(rows)
    by_tile = {k: [r["total_spent"] for r in rows if r["value_tile"] == k] for k in (1, 2, 3)}
    assert min(by_tile[1]) > max(by_tile[2]) and min(by_tile[2]) > max(by_tile[3])
    assert all(abs(len(v) - n / 3) <= 0.01 * n for v in by_tile.values()), {k: len(v) for k, v in by_tile.items()}


def test_top_products_are_exact_counts(spark, sf001):
    t = Marketplace.read(spark, sf001)
    exact = t.items.distinct().groupBy("product_id").count()
    got = approx.approx_top_products(t).join(exact, "product_id")
    assert got.where(F.col("count") != F.col("item_count_estimate")).count() == 0


def test_low_review_model_auc(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    t = Marketplace.read(spark, sf001)
    scored = risk.low_review_risk_model(t).join(risk.review_labels(t), "order_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="low_review_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.6


def test_low_review_model_auc_on_held_out_orders(spark, sf01):
    """Trained on about four fifths of the orders, scored on at least 5,000 it never saw."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    t = Marketplace.read(spark, sf01)
    labelled = risk.order_features(t).join(risk.review_labels(t), "order_id")
    held_out = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    model = risk.train_risk_model(labelled.where(~held_out))
    test = labelled.where(held_out)
    scored = risk.score_orders(model, test.drop("label")).join(test.select("order_id", "label"), "order_id")
    assert scored.count() >= 5000
    auc = BinaryClassificationEvaluator(rawPredictionCol="low_review_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.6
