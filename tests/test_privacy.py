"""Erasing persons on a few records made up for the test."""

from mercata.plans.privacy import erase_persons
from mercata.sources.tables import Marketplace
from mercata.sources.versions import read_newest

CUSTOMERS = [
    ("c1", "anna", "01000", "sao paulo", "SP"), ("c2", "anna", None, None, None), ("c3", "ben", "02000", "rio", "RJ"), ("c3", "ben", "02000", "rio", "RJ"),
    ("c4", "cleo", "03000", "recife", "PE"), ("c5", "c5", None, None, None), ("c6", None, "04000", None, None),
]
ORDERS = [("o1", "c1"), ("o1", "c1"), ("o2", "c2"), ("o3", "c3"), ("o4", "c4"), ("o5", None)]
REVIEWS = [
    ("r1", "o1", 5, "good", "thanks"), ("r1", "o1", 5, "good", "thanks"), ("r1", "o3", 5, "good", "thanks"), ("r2", "o2", 1, None, None),
    ("r3", "o3", 4, None, "fine"), ("r4", "o4", 2, "bad", None), ("r5", "o9", 3, "lost", None),
]


def market(spark, customers, reviews):
    return Marketplace(customers=customers, reviews=reviews, orders=spark.createDataFrame(ORDERS, "order_id string, customer_id string"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_persons_and_their_texts_go_and_all_else_stays(spark, scratch):
    names = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
    customers = spark.createDataFrame(CUSTOMERS, names)
    reviews = spark.createDataFrame(REVIEWS, "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string")
    persons = spark.createDataFrame([("anna",), ("anna",), ("c5",), ("nobody",), (None,)], "customer_unique_id string")
    target = f"{scratch}/erased"

    # c5 is already a person of its own, so asking for it changes nothing that could be told apart.
    t = market(spark, customers, reviews)
    log = erase_persons(t, persons.where("customer_unique_id <> 'c5'"), target)
    assert rows(log) == [("order_reviews", "r1", 2), ("shop_customers", "c1", 1), ("shop_customers", "c2", 1)]
    cleaned = read_newest(spark, f"{target}/shop_customers"), read_newest(spark, f"{target}/order_reviews")
    assert rows(cleaned[0]) == sorted([("c1", "c1", None, None, None), ("c2", "c2", None, None, None), *set(CUSTOMERS[2:])], key=str)
    assert rows(cleaned[1]) == sorted([("r1", "o1", 5, None, None), ("r1", "o3", 5, None, None), *REVIEWS[3:]], key=str)
    assert cleaned[0].columns == customers.columns and cleaned[1].columns == reviews.columns

    again = erase_persons(market(spark, *cleaned), persons, f"{scratch}/erased-again")
    assert rows(again) == []
    assert rows(read_newest(spark, f"{scratch}/erased-again/shop_customers")) == rows(cleaned[0])
    assert rows(read_newest(spark, f"{scratch}/erased-again/order_reviews")) == rows(cleaned[1])
