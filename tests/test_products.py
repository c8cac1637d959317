"""Products sold together and their revenue classes, with huge orders and many ties."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from mercata.plans.products import product_revenue_classes, products_bought_together
from mercata.sources.schemas import ddl
from mercata.sources.tables import Marketplace


def items(spark, rows):
    full = [(order, k, product, "s", None, Decimal(price), None) for k, (order, product, price) in enumerate(rows)]
    return Marketplace(items=spark.createDataFrame(full + full[:3], ddl("order_items")))


@pytest.mark.parametrize("block", [7, 1000])
def test_every_pair_is_found_once(spark, block):
    rng = random.Random(1)
    baskets = {"huge": [f"p{k}" for k in range(90)]} | {f"o{k}": [f"p{rng.randrange(60)}" for _ in range(rng.randrange(1, 12))] for k in range(80)}
    found = products_bought_together(items(spark, [(o, p, "1") for o, ps in baskets.items() for p in ps]), block).collect()
    sold = Counter(p for ps in baskets.values() for p in set(ps))
    pairs = Counter(x for ps in baskets.values() for x in combinations(sorted(set(ps)), 2))
    assert len(found) == len(pairs)
    for r in found:
        a, b = r.product_a, r.product_b
        assert (r.orders_together, r.orders_a, r.orders_b) == (pairs[a, b], sold[a], sold[b])
        assert r.lift == pytest.approx(pairs[a, b] * len(baskets) / (sold[a] * sold[b]))


def test_products_of_equal_revenue_share_a_class(spark):
    rng = random.Random(2)
    rows = [("o", f"p{k}", str(rng.choice([0, 1, 1, 1, 5, 20]))) for k in range(300)]
    found = {r.product_id: r for r in product_revenue_classes(items(spark, rows)).collect()}
    revenue = {p: int(price) for _, p, price in rows}
    total = sum(revenue.values())
    for p, r in revenue.items():
        above, reached = (sum(x for x in revenue.values() if test(x)) for test in (lambda x: x > r, lambda x: x >= r))
        assert found[p].revenue_class == ("A" if above * 100 < total * 80 else "B" if above * 100 < total * 95 else "C")
        assert found[p].cumulative_pct == pytest.approx(reached * 100 / total, abs=0.0051)


def test_products_without_revenue(spark):
    rows = product_revenue_classes(items(spark, [("o", "p", "0"), ("o", "q", "0")])).collect()
    assert {(r.product_id, r.cumulative_pct, r.revenue_class) for r in rows} == {("p", None, "C"), ("q", None, "C")}
    assert product_revenue_classes(Marketplace(items=spark.createDataFrame([], ddl("order_items")))).count() == 0
