"""Values of text exports that don't fit their declared types."""

from mercata.plans.exports import audit_uncastable_values, compare_exports, compare_table
from mercata.sources.versions import read_newest


def test_counts_and_lists_what_does_not_fit(spark, scratch):
    # Deliberately malformed for the test.
    numbers = ["1", "+7", "2147483648", "1.0", " 1", "x", "", None, "9" * 40, "١"]
    money = ["1.5", "-3", "99999999.99", "100000000.00", "1.234", "1e2", "1,5", None, "NaN", "."]
    times = ["2017-02-28 23:59:59", "2016-02-29 00:00:00", "2017-02-29 00:00:00", "2017-02-30 10:00:00", "2017-13-01 00:00:00", "2017-01-01", "2017-01-01 24:00:00", None, "now", "2017-01-01 00:00:00x"]
    rows = [(f"o{k}", n, "p", "s", t, m, m) for k, (n, m, t) in enumerate(zip(numbers, money, times))]
    names = "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, price string, freight_value string"
    found = audit_uncastable_values({"order_items": spark.createDataFrame(rows, names)}, f"{scratch}/uncastable").collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        ("freight_value", "decimal(10,2)", 9, 6), ("order_item_id", "int", 9, 7), ("price", "decimal(10,2)", 9, 6), ("shipping_limit_date", "timestamp", 9, 7),
    ]
    listed = {(r.order_id, r.value) for r in read_newest(spark, f"{scratch}/uncastable").collect() if r.column_name == "order_item_id"}
    assert listed == {(f"o{k}", n) for k, n in enumerate(numbers) if k > 1 and n is not None}


def test_changes_between_exports(spark, scratch):
    old = [("a", 1, "x", 1), ("a", 1, "x", 1), ("a", 2, None, 2), ("b", 1, "y", 3), ("c", 1, "Z", None), ("d", 1, None, None)]
    new = [("d", 1, None, None), ("a", 1, "x", 1), ("a", 2, "n", 5), ("c", 1, "z", None), ("e", 1, None, None)]
    a, b = ({"order_payments": spark.createDataFrame(rows, "order_id string, payment_sequential int, payment_type string, payment_installments int")} for rows in (old, new))
    found = {tuple(r) for r in compare_exports(a, b, f"{scratch}/changes").collect()}
    assert found == {
        ("order_payments", "a|2", "changed", "payment_installments,payment_type"), ("order_payments", "b|1", "removed", None),
        ("order_payments", "c|1", "changed", "payment_type"), ("order_payments", "e|1", "added", None),
    }
    swap = {"added": "removed", "removed": "added"}
    assert {tuple(r) for r in compare_exports(b, a).collect()} == {(t, k, swap.get(c, c), names) for t, k, c, names in found}
    assert {(r.change, r["count"]) for r in read_newest(spark, f"{scratch}/changes").collect()} == {("added", 1), ("removed", 1), ("changed", 2), ("unchanged", 2)}


def test_shuffles_each_export_once_and_stores_what_it_lists(spark, scratch):
    old = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y"), ("b", 1, "y")], "order_id string, payment_sequential int, payment_type string")
    new = old.where("order_id = 'b'").union(old.where("order_id = 'b'").selectExpr("order_id", "2", "payment_type"))
    plan = compare_table(old, new, ("order_id", "payment_sequential"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    found = compare_exports({"order_payments": old}, {"order_payments": new}, f"{scratch}/changes")
    assert {(r.record_key, r.change) for r in found.collect()} == {("a|1", "removed"), ("b|2", "added")}
    stored = read_newest(spark, f"{scratch}/changes_records").collect()
    assert {(r.record_key, r.change) for r in stored} == {("a|1", "removed"), ("b|2", "added"), (None, "unchanged")} and len(stored) == 3
