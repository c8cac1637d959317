"""Behaviour groups, addresses over time and repeat purchases of persons."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np

from mercata import jobs
from mercata.plans.behaviour import SCALED, best_centres, customer_behaviour_groups, person_measures, scaled_measures, summary
from mercata.plans.complaints import low_review_words
from mercata.plans.locations import customer_location_history
from mercata.plans.repurchase import FEATURES, purchase_features, repurchase_labels
from mercata.sources.schemas import ddl
from mercata.sources.tables import Marketplace


def day(n):
    return dt.datetime(2017, 1, 1) + dt.timedelta(days=n)


def shop(spark, orders, places=None):
    """A marketplace with an order for each (person, day); places gives the address of each."""
    places = places or [("01234", "x", "SP")] * len(orders)
    return Marketplace(
        orders=spark.createDataFrame([(f"o{k:03}", f"c{k}", "delivered", day(d), None, None, None, day(d + 9)) for k, (_, d) in enumerate(orders)], ddl("shop_orders")),
        customers=spark.createDataFrame([(f"c{k}", p, *places[k]) for k, (p, _) in enumerate(orders)], ddl("shop_customers")),
        items=spark.createDataFrame([(f"o{k:03}", 1, "p", "s", None, Decimal(5 + k), Decimal(1)) for k in range(len(orders))], ddl("order_items")),
        payments=spark.createDataFrame([(f"o{k:03}", 1, "boleto", 1, Decimal(5 + k)) for k in range(len(orders))], ddl("order_payments")),
    )


def test_groups_are_nearly_as_tight_as_they_can_be(spark, sf001):
    persons = scaled_measures(person_measures(Marketplace.read(spark, sf001)))
    scaled = {r[0]: np.array(r[1:]) for r in persons.select("customer_unique_id", *SCALED).collect()}
    points = np.array(list(scaled.values()))
    found = {r.customer_unique_id: r for r in jobs.customer_behaviour_groups(spark, sf001).collect()}
    group = np.array([found[p].behaviour_group for p in scaled])
    means = np.array([points[group == k].mean(0) for k in (1, 2, 3, 4)])
    error = ((points - means[group - 1]) ** 2).sum()
    everybody = np.column_stack((np.ones(len(points)), points))
    best = ((points[:, None] - best_centres(everybody, 4, starts=60)) ** 2).sum(2).min(1).sum()
    assert error <= 1.02 * best
    assert (((points[:, None] - means) ** 2).sum(2).argmin(1) + 1 != group).mean() <= 0.01
    spent = [np.mean([float(r.total_spent) for r in found.values() if r.behaviour_group == k]) for k in (1, 2, 3, 4)]
    assert spent == sorted(spent, reverse=True)
    alike = {}
    for r in found.values():
        assert alike.setdefault(tuple(r)[1:4], r.behaviour_group) == r.behaviour_group
    assert len(summary(persons, 100)) <= 100


def test_few_different_persons_give_few_groups(spark):
    t = shop(spark, [("a", 1), ("b", 1)])
    assert len({r.behaviour_group for r in customer_behaviour_groups(t).collect()}) == 2


def test_moves_and_returns_are_dated(spark, scratch):
    home, spelled, away = ("01234", "são paulo", "SP"), (" 1234", " São Paulo ", "sp - BR"), ("99999", "rio", "RJ")
    orders = [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", 5), ("b", 1), ("c", 1)]
    t = shop(spark, orders, [home, spelled, away, (None, "rio", "RJ"), home, away, ("  ", "x", "SP")])
    found = sorted(tuple(r) for r in customer_location_history(t, f"{scratch}/locations").collect())
    assert found == [
        ("a", 1, *home, day(1), day(3), 2), ("a", 2, *away, day(3), day(5), 1), ("a", 3, *home, day(5), None, 1), ("b", 1, *away, day(1), None, 1),
    ]


def test_histories_of_busy_and_undated_buyers(spark, scratch):
    rng = random.Random(5)
    places = [("01234", "x", "SP"), ("99999", "rio", "RJ"), ("55555", "y", "MG")]
    persons = ["busy"] * 300 + [None] * 20 + [f"p{rng.randrange(60)}" for _ in range(200)]
    rows = [(f"o{k:03}", p, None if rng.random() < 0.2 else day(rng.randrange(90)), rng.choice(places)) for k, p in enumerate(persons)]
    t = Marketplace(
        orders=spark.createDataFrame([(o, f"c{o}", None, d, None, None, None, None) for o, _, d, _ in rows * 2], ddl("shop_orders")),
        customers=spark.createDataFrame([(f"c{o}", p, *place) for o, p, _, place in rows], ddl("shop_customers")),
    )
    expected = []
    for person in {p for _, p, _, _ in rows if p}:
        stretches = []
        for _, date, place in sorted(((o, d, x) for o, p, d, x in rows if p == person), key=lambda r: (r[1] or day(-1), r[0])):
            if not stretches or stretches[-1][0] != place:
                stretches.append((place, []))
            stretches[-1][1].append(date)
        begins = [min((d for d in dates if d), default=None) for _, dates in stretches] + [None]
        expected += [(person, k + 1, *place, begins[k], begins[k + 1], len(dates)) for k, (place, dates) in enumerate(stretches)]
    found = customer_location_history(t, f"{scratch}/busy")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_later_events_change_no_feature(spark):
    rng = random.Random(3)
    orders = [(f"p{rng.randrange(8)}", k) for k in range(60)]
    early, late = (purchase_features(shop(spark, orders[:n])).select("order_id", *FEATURES).collect() for n in (30, 60))
    late = {r.order_id: r for r in late}
    assert len(early) == 30 and all(late[r.order_id] == r for r in early)


def test_labels_look_ahead_for_the_whole_window(spark):
    features = purchase_features(shop(spark, [("a", 0), ("a", 180), ("b", 0), ("b", 181), ("c", 5), ("c", 5), ("d", 400)]))
    assert sorted(tuple(r) for r in repurchase_labels(features, 180).collect()) == [
        ("o000", 1), ("o001", 0), ("o002", 0), ("o003", 0), ("o004", 0), ("o005", 0),
    ]


def test_words_end_at_all_but_letters_and_marks(spark):
    texts = [("Não", "não2veio\r\nCAFÉ cafe\u0301 👎ruim"), (None, "veio"), ("é", None), ("!", "12"), (None, None)]
    rows = [(f"r{k}", f"o{k}", 1 if k == 0 else 5, title, text, None, None) for k, (title, text) in enumerate(texts)]
    names = "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"
    found = {r.word: (r.reviews, r.low_reviews, r.lift) for r in low_review_words(Marketplace(reviews=spark.createDataFrame(rows + rows[:1], names))).collect()}
    assert found == {"não": (1, 1, 3), "veio": (2, 1, 1.5), "café": (1, 1, 3), "cafe\u0301": (1, 1, 3), "ruim": (1, 1, 3), "é": (1, 0, 0)}
