"""A nine-order marketplace invented for the tests.

It covers a person with several customer records, a split payment, a delivered
but unpaid order, a canceled order with items, a month without delivered
orders, negative and positive halves in rounding, equal spend across a tier
boundary, identical purchase times, deliveries on and one minute after the
promised day, a null category, an unknown product, tied categories, an order
with two reviews and sellers without reviews.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercata.sources.schemas import ddl
from mercata.sources.tables import Marketplace


def ts(s: str | None):
    return dt.datetime.fromisoformat(s) if s else None


def money(s: str | None):
    return Decimal(s) if s is not None else None


CUSTOMERS = [
    ("c1", "uA"), ("c2", "uA"), ("c3", "uA"), ("c4", "uB"), ("c5", "uB"),
    ("c6", "uC"), ("c7", "uD"), ("c8", "uE"), ("c9", "uF"),
]

# order_id, customer_id, status, purchased, delivered, promised
ORDERS = [
    ("o1", "c1", "delivered", "2017-01-02 10:00:00", "2017-01-10 12:00:00", "2017-01-15 00:00:00"),
    ("o2", "c2", "delivered", "2017-02-06 23:59:00", "2017-02-20 18:00:00", "2017-02-20 00:00:00"),
    ("o3", "c3", "delivered", "2017-04-05 00:01:00", "2017-04-25 08:00:00", "2017-04-20 00:00:00"),
    ("o4", "c4", "delivered", "2017-01-03 09:00:00", "2017-01-12 09:00:00", "2017-01-20 00:00:00"),
    ("o5", "c5", "delivered", "2017-01-03 09:00:00", None, "2017-01-20 00:00:00"),
    ("o6", "c6", "delivered", "2017-02-05 15:00:00", "2017-02-16 00:01:00", "2017-02-15 00:00:00"),
    ("o7", "c7", "delivered", "2017-05-06 11:00:00", "2017-05-10 11:00:00", "2017-05-20 00:00:00"),
    ("o8", "c8", "canceled", "2017-03-01 08:00:00", None, "2017-03-15 00:00:00"),
    ("o9", "c9", "delivered", "2017-05-07 12:00:00", "2017-05-12 12:00:00", "2017-05-20 00:00:00"),
]

PAYMENTS = [
    ("o1", 1, "credit_card", "80.00"), ("o1", 2, "voucher", "20.00"), ("o2", 1, "credit_card", "50.10"),
    ("o3", 1, "credit_card", "150.55"), ("o4", 1, "boleto", "60.00"), ("o5", 1, "boleto", "40.00"),
    ("o6", 1, "credit_card", "100.00"), ("o7", 1, "debit_card", "30.00"), ("o8", 1, "credit_card", "999.00"),
]

ITEMS = [
    ("o1", 1, "p1", "s1", "40.00"), ("o1", 2, "p1", "s1", "40.00"), ("o2", 1, "p2", "s2", "45.00"),
    ("o3", 1, "p3", "s1", "140.00"), ("o4", 1, "p2", "s2", "55.00"), ("o5", 1, "p4", "s3", "35.00"),
    ("o6", 1, "p5", "s2", "90.00"), ("o7", 1, "p3", "s4", "25.00"), ("o8", 1, "p1", "s1", "20.00"),
]

PRODUCTS = [("p1", "beleza_saude"), ("p2", "automotivo"), ("p3", "sem_traducao"), ("p4", None)]

REVIEWS = [("r1", "o1", 5), ("r2", "o1", 4), ("r3", "o2", 3), ("r4", "o3", 1), ("r5", "o4", 5), ("r6", "o6", 2), ("r7", "o8", 1)]


def marketplace(spark) -> Marketplace:
    orders = spark.createDataFrame(
        [(o, c, s, ts(p), None, None, ts(d), ts(e)) for o, c, s, p, d, e in ORDERS], ddl("shop_orders")
    )
    customers = spark.createDataFrame([(c, u, None, None, None) for c, u in CUSTOMERS], ddl("shop_customers"))
    items = spark.createDataFrame(
        [(o, n, p, s, None, money(v), None) for o, n, p, s, v in ITEMS], ddl("order_items")
    )
    payments = spark.createDataFrame([(o, n, k, 1, money(v)) for o, n, k, v in PAYMENTS], ddl("order_payments"))
    products = spark.createDataFrame(PRODUCTS, "product_id string, product_category_name string")
    reviews = spark.createDataFrame(
        [(r, o, s, ts("2017-06-01 00:00:00")) for r, o, s in REVIEWS],
        "review_id string, order_id string, review_score int, review_creation_date timestamp_ntz",
    )
    translation = spark.createDataFrame(
        [("beleza_saude", "health_beauty"), ("automotivo", "auto")],
        "product_category_name string, product_category_name_english string",
    )
    return Marketplace(orders, customers, items, payments, products, reviews, translation)
