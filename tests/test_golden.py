"""The analyses on the nine-order fixture, against rows worked out by hand."""

import datetime as dt

import pytest

from fixture import marketplace
from helpers import rows_of
from mercata.plans import categories, customers, delivery, sellers, trends

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def t(spark):
    return marketplace(spark)


def check(df, expected):
    assert rows_of(df.collect()) == rows_of(expected)


def test_monthly_revenue_growth(t):
    check(trends.monthly_revenue_growth(t), [
        ("2017-01", 3, 200.00, None, None),
        ("2017-02", 2, 150.10, 200.00, -25.0),
        ("2017-04", 1, 150.55, 150.10, 0.3),
        ("2017-05", 1, 30.00, 150.55, -80.1),
    ])


def test_cumulative_revenue(t):
    check(trends.cumulative_revenue(t), [
        ("2017-01", 200.00, 200.00), ("2017-02", 150.10, 350.10),
        ("2017-04", 150.55, 500.65), ("2017-05", 30.00, 530.65),
    ])


def test_category_revenue_share(t):
    check(categories.category_revenue_share(t), [
        ("sem_traducao", 2, 165.00, 1, 45.21),
        ("automotivo", 2, 100.00, 2, 27.40),
        ("beleza_saude", 2, 100.00, 2, 27.40),
    ])


def test_customer_value_segments(t):
    check(customers.customer_value_segments(t), [
        ("uA", 3, 300.65, 1, " High Value"),
        ("uB", 2, 100.00, 1, " High Value"),
        ("uC", 1, 100.00, 2, " Mid Value"),
        ("uD", 1, 30.00, 3, " Low Value"),
    ])


def test_all_tiers_agree_with_top_report(t):
    check(customers.customer_value_tiers_all(t), customers.customer_value_segments(t).collect())


def test_weekday_demand(t):
    check(trends.weekday_demand(t), [
        ("Sunday", 1, 1, 100.00, 3), ("Monday", 2, 3, 150.10, 1), ("Tuesday", 3, 2, 100.00, 2),
        ("Wednesday", 4, 1, 150.55, 3), ("Saturday", 7, 1, 30.00, 3),
    ])


def test_monthly_order_momentum(t):
    check(trends.monthly_order_momentum(t), [
        ("2017-01", 3, None, 2, None), ("2017-02", 2, 3, 1, -33.3),
        ("2017-04", 1, 2, 2, -50.0), ("2017-05", 2, 1, None, 100.0),
    ])


def test_repeat_customer_lifespan(t):
    check(customers.repeat_customer_lifespan(t), [
        ("uA", D("2017-01-02"), D("2017-04-05"), 3, 93, 47),
        ("uB", D("2017-01-03"), D("2017-01-03"), 2, 0, 0),
    ])


def test_rolling_revenue(t):
    check(trends.rolling_revenue(t), [
        ("2017-01", 200.00, 200.00, 200.00), ("2017-02", 150.10, 175.05, 200.00),
        ("2017-04", 150.55, 166.88, 200.00), ("2017-05", 30.00, 110.22, 150.55),
    ])


def test_segment_payment_mix(t):
    check(customers.segment_payment_mix(t), [
        ("High Value", "credit_card", 3, 1, 50.0), ("High Value", "boleto", 2, 2, 33.3),
        ("High Value", "voucher", 1, 3, 16.7), ("Low Value", "debit_card", 1, 1, 100.0),
        ("Mid Value", "credit_card", 1, 1, 100.0),
    ])


def test_delivery_sla(t):
    check(delivery.delivery_sla(t), [
        ("o1", 8, -5, "On Time"), ("o2", 14, 0, "On Time"), ("o3", 20, 5, "Late"), ("o4", 9, -8, "On Time"),
        ("o5", None, None, "Unknown"), ("o6", 11, 1, "Late"), ("o7", 4, -10, "On Time"), ("o9", 5, -8, "On Time"),
    ])


def test_seller_scorecard(t):
    check(sellers.seller_scorecard(t), [
        ("s1", 3, 320.00, 3.33, 2, 1, 1, 1, 1),
        ("s2", 3, 190.00, 3.33, 2, 2, 1, 1, 2),
        ("s3", 1, 35.00, None, 1, 3, 3, 3, 3),
        ("s4", 1, 25.00, None, 1, 4, 3, 3, 4),
    ])


def test_purchase_gaps(t):
    check(customers.purchase_gaps(t), [
        ("uA", "o1", D("2017-01-02"), None, None), ("uA", "o2", D("2017-02-06"), D("2017-01-02"), 35),
        ("uA", "o3", D("2017-04-05"), D("2017-02-06"), 58), ("uB", "o4", D("2017-01-03"), None, None),
        ("uB", "o5", D("2017-01-03"), D("2017-01-03"), 0), ("uC", "o6", D("2017-02-05"), None, None),
        ("uD", "o7", D("2017-05-06"), None, None), ("uF", "o9", D("2017-05-07"), None, None),
    ])


def test_gaps_add_up_to_lifespan(t):
    gaps = {r[0]: r[1] for r in customers.purchase_gaps(t).groupBy("customer_unique_id").sum("gap_days").collect()}
    for r in customers.repeat_customer_lifespan(t, top=None).collect():
        assert gaps[r["customer_unique_id"]] == r["customer_lifespan_days"]


def test_deduplicated_scorecard_counts_each_item_once(t):
    rows = {r["seller_id"]: r for r in sellers.seller_scorecard_deduplicated(t).collect()}
    assert float(rows["s1"]["total_revenue"]) == 240.00
    assert rows["s1"]["avg_review_score"] == 2.75  # reviews 5 and 4 of o1, 1 of o3, 1 of o8


def test_products_english_category(t):
    check(categories.products_english_category(t), [
        ("p1", "beleza_saude", "health_beauty"), ("p2", "automotivo", "auto"),
        ("p3", "sem_traducao", "sem_traducao"), ("p4", None, None),
    ])


def test_late_delivery_rate(t):
    check(delivery.late_delivery_rate(t), [(8, 2, 5, 1, 28.57)])


def test_weekend_demand(t):
    check(trends.weekend_demand(t), [("weekend", 3, 1.5), ("weekday", 5, 1.0)])
