"""Forecasts of orders on series with known answers, and of categories' demand against later sales."""

import datetime as dt

from mercata.plans.demand import category_demand_forecast
from mercata.plans.forecast import monthly_order_forecast
from mercata.sources.schemas import ddl
from mercata.sources.tables import Marketplace


def forecast(spark, counts, last_day=28, more=()):
    """Forecast from counts of orders per month from January 2017 on, the last month's ending on `last_day`, and `more` rows of orders."""
    rows = []
    for k, n in enumerate(counts):
        year, month = 2017 + k // 12, k % 12 + 1
        end = dt.datetime(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)
        day = end.replace(day=last_day) if k == len(counts) - 1 and last_day else end
        rows += [(f"{k}-{i}", "c", "delivered", day, None, None, None, None) for i in range(n)]
    orders = spark.createDataFrame([*rows, *more], ddl("shop_orders"))
    return [tuple(r) for r in monthly_order_forecast(Marketplace(orders=orders)).collect()]


def test_line_through_all_complete_months(spark):
    assert forecast(spark, [10, 12, 14, 16, 18, 20, 22, 24, 3], last_day=5) == [("2017-09", 8, 24, 22.0, 26.0)]


def test_a_real_fall_counts(spark):
    assert forecast(spark, [20, 20, 5], last_day=None)[0][:3] == ("2017-04", 3, 5)


def test_short_histories(spark):
    assert forecast(spark, [7], last_day=None) == [("2017-02", 1, 7, 7.0, 7.0)]
    assert forecast(spark, []) == []


def test_single_orders_remove_no_month(spark):
    far = dt.datetime(2030, 1, 1)
    late = [(f"late{k}", "c", status, dt.datetime(2017, k, 3), None, None, None, far) for k, status in ((1, "delivered"), (2, "shipped"), (3, "delivered"))]
    assert forecast(spark, [19, 20, 19], last_day=None, more=late) == [("2017-04", 3, 20, 20.0, 20.0)]


def test_a_month_with_many_open_orders_waits(spark):
    opened = [(f"open{k}", "c", "shipped", dt.datetime(2017, 3, 3), None, None, None, None) for k in range(5)]
    assert forecast(spark, [20, 20, 20], last_day=None, more=opened)[0][:3] == ("2017-03", 2, 20)


def test_demand_is_forecast_better_than_by_repeating_the_last_month(spark, sf01):
    found = {(r.category, r.order_month): r for r in category_demand_forecast(Marketplace.read(spark, sf01)).collect()}
    months = sorted({month for _, month in found})
    before = dict(zip(months[1:], months))
    known = [(c, m) for c, m in found if (c, before.get(m)) in found and found[c, m].items_sold is not None]
    error = sum(abs(found[k].items_sold - found[k].items_forecast) for k in known)
    repeated = sum(abs(found[c, m].items_sold - found[c, before[m]].items_sold) for c, m in known)
    assert 0 < error <= 0.92 * repeated
    assert all(r.items_forecast >= 0 and (r.items_sold is None) == (r.order_month == months[-1]) for r in found.values())


def test_later_orders_change_no_forecast_of_demand(spark, sf001):
    t = Marketplace.read(spark, sf001)
    early = Marketplace(orders=t.orders.where("order_purchase_timestamp < '2018-02-01'"), items=t.items, products=t.products)
    whole = {(r.category, r.order_month): r.items_forecast for r in category_demand_forecast(t).collect()}
    part = {(r.category, r.order_month): r.items_forecast for r in category_demand_forecast(early).collect()}
    assert part == {k: v for k, v in whole.items() if k in part} and max(m for _, m in part) == "2018-02"


def test_months_without_sales_count_as_nothing(spark):
    at = lambda year, month: dt.datetime(year, month, 9)
    orders = [("a", "c", "canceled", at(2017, 11), None, None, None, None), ("b", "c", "delivered", at(2018, 2), None, None, None, None)]
    items = [("a", 1, "p"), ("a", 1, "p"), ("a", 2, "p"), ("b", 1, "q"), ("b", 2, "none"), ("b", 3, "unknown")]
    t = Marketplace(
        orders=spark.createDataFrame(orders, ddl("shop_orders")), items=spark.createDataFrame(items, "order_id string, order_item_id int, product_id string"),
        products=spark.createDataFrame([("p", "toys"), ("q", "Garden "), ("none", None)], "product_id string, product_category_name string"),
    )
    found = {(r.category, r.order_month): r.items_sold for r in category_demand_forecast(t).collect()}
    assert found == {("toys", "2017-12"): 0, ("toys", "2018-01"): 0, ("toys", "2018-02"): 0, ("toys", "2018-03"): None, ("Garden ", "2018-03"): None}
    nothing = Marketplace(orders=t.orders.limit(0), items=t.items, products=t.products)
    assert category_demand_forecast(nothing).count() == 0
