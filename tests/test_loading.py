"""Typed loads, quarantine of conflicting keys, the snapshot and order merging."""

import datetime as dt
import os
import tempfile

import pytest

from mercata import jobs
from mercata.sources import loading, merge, versions
from mercata.sources.schemas import ddl

T = dt.datetime.fromisoformat


def order(oid, status="delivered", approved=None, carrier=None, delivered=None, customer="c1"):
    return (oid, customer, status, T("2017-01-01 10:00:00"), approved and T(approved), carrier and T(carrier),
            delivered and T(delivered), T("2017-01-20 00:00:00"))


def test_load_orders_quarantines_conflicts(spark, scratch):
    rows = [order("a"), order("a"), order("b"), order("b", status="shipped"), order("c")]
    raw = spark.createDataFrame(rows, ddl("shop_orders"))
    target = tempfile.mkdtemp(dir=scratch) + "/orders"
    written = loading.load_keyed(spark, raw, "shop_orders", ["order_id"], target)
    assert sorted(r[0] for r in written.select("order_id").collect()) == ["a", "c"]
    quarantined = spark.read.parquet(target + "_quarantine")
    assert sorted(r[0] for r in quarantined.select("order_id").collect()) == ["b", "b"]
    again = loading.load_keyed(spark, raw, "shop_orders", ["order_id"], target)
    assert again.count() == 2


def test_missing_required_column_fails(spark):
    raw = spark.createDataFrame([("p1",)], "product_id string")
    with pytest.raises(loading.LoadError):
        loading.typed(raw, "products")


def test_translation_csv_with_bom_and_crlf(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "lookup.csv")
    with open(path, "wb") as f:
        f.write("﻿product_category_name,product_category_name_english\r\nbeleza_saude,health_beauty\r\n"
                "fashio_feminina,fashio_female_clothing".encode("utf-8"))
    out = loading.load_category_translation(spark, path, path + ".out")
    assert sorted(tuple(r) for r in out.collect()) == [
        ("beleza_saude", "health_beauty"), ("fashio_feminina", "fashio_female_clothing")]


def test_translation_clash_fails(spark, scratch):
    raw = spark.createDataFrame([("a", "x"), ("a", "y")], ddl("category_translation"))
    with pytest.raises(loading.LoadError):
        loading.load_category_translation(spark, raw, tempfile.mkdtemp(dir=scratch) + "/t")


def test_merge_laws(spark, scratch):
    early = [order("a", status="approved", approved="2017-01-01 11:00:00"), order("b", status="created")]
    late = [order("a", approved="2017-01-01 11:00:00", carrier="2017-01-03 09:00:00", delivered="2017-01-09 09:00:00"),
            order("b", status="approved", approved="2017-01-02 08:00:00")]
    b1, b2 = spark.createDataFrame(early, ddl("shop_orders")), spark.createDataFrame(late, ddl("shop_orders"))

    def run(*batches):
        target = tempfile.mkdtemp(dir=scratch) + "/orders"
        for b in batches:
            out = merge.merge_orders(spark, target, b)
        return sorted(tuple(r) for r in out.collect())

    forward, backward, twice, once = run(b1, b2), run(b2, b1), run(b1, b2, b2), run(b1.unionByName(b2))
    assert forward == backward == twice == once
    assert {r[0]: r[2] for r in forward} == {"a": "delivered", "b": "approved"}


def test_snapshot_rerun_replaces(spark, sf0001):
    first = {r[0]: r[1] for r in jobs.refresh_marketplace_snapshot(spark, sf0001, "snap_test").collect()}
    second = {r[0]: r[1] for r in jobs.refresh_marketplace_snapshot(spark, sf0001, "snap_test").collect()}
    assert first == second and len(first) == 7
    raw = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    assert first["shop_orders"] == raw.distinct().count() <= raw.count()


def test_reload_adds_a_version_and_deletes_nothing(spark, scratch):
    raw = spark.createDataFrame([order("a"), order("c")], ddl("shop_orders"))
    target = tempfile.mkdtemp(dir=scratch) + "/orders"
    loading.load_keyed(spark, raw, "shop_orders", ["order_id"], target)
    first = sorted(os.listdir(target))
    latest = loading.load_keyed(spark, raw.limit(1), "shop_orders", ["order_id"], target)
    assert set(first) < set(os.listdir(target))
    assert latest.count() == 1


def test_rows_without_a_key_are_quarantined(spark, scratch):
    raw = spark.createDataFrame([order("a"), order(None), order(None, status="shipped")], ddl("shop_orders"))
    target = tempfile.mkdtemp(dir=scratch) + "/orders"
    assert [r.order_id for r in loading.load_keyed(spark, raw, "shop_orders", ["order_id"], target).collect()] == ["a"]
    held = spark.read.parquet(target + "_quarantine").collect()
    assert [(r.order_id, r.quarantine_reason) for r in held] == [(None, loading.NO_KEY_REASON)] * 2


def test_review_csv_keeps_comments(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    comment = 'bom "mesmo", gostei\r\nmuito'
    quoted = comment.replace('"', '""')
    with open(f"{folder}/reviews.csv", "wb") as f:
        f.write(
            "review_id,order_id,review_score,review_comment_message,review_creation_date\r\n"
            f'r1,o1,5,"{quoted}",2018-01-02 00:00:00\r\nr2,o2,1,,2018-01-03 00:00:00\r\n'.encode()
        )
    got = loading.load_reviews(spark, f"{folder}/reviews.csv", f"{folder}/out").orderBy("review_id").collect()
    assert [tuple(r) for r in got] == [("r1", "o1", 5, T("2018-01-02 00:00:00")), ("r2", "o2", 1, T("2018-01-03 00:00:00"))]
    stored = versions.read_newest(spark, f"{folder}/out").where("review_id = 'r1'").first()
    assert stored.review_comment_message == comment


@pytest.mark.parametrize("table", ["customers", "order_items", "order_payments", "products"])
def test_loads_keep_one_row_per_key(spark, sf0001, table):
    raw = spark.read.parquet(f"{sf0001}/{'shop_customers' if table == 'customers' else table}.parquet")
    assert getattr(jobs, f"load_{table}")(spark, sf0001).count() == raw.distinct().count()


def test_merges_of_two_folders_stay_apart(spark, sf0001, sf001):
    for folder in (sf001, sf0001, sf0001):
        ids = spark.read.parquet(f"{folder}/shop_orders.parquet").select("order_id").distinct()
        assert jobs.merge_order_updates(spark, folder).count() == ids.count()


def test_half_written_versions_are_ignored(spark, scratch):
    target = tempfile.mkdtemp(dir=scratch) + "/orders"
    batch = spark.createDataFrame([order("a"), order("b")], ddl("shop_orders"))
    merge.merge_orders(spark, target, batch)
    batch.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/version=9-later")
    assert merge.merge_orders(spark, target, batch.limit(1)).count() == 2
