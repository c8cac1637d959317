"""Stream jobs: files arriving in several batches, repeats across batches, restarts."""

import os
import subprocess
import sys
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from mercata import jobs
from mercata.plans import delivery, trends
from mercata.sources.tables import Marketplace
from mercata.streaming import streams


def land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_order_ingest_resumes_without_repeats(spark, scratch, sf001):
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    early = orders.where(F.col("order_purchase_timestamp") < "2017-09-01")
    late = orders.where(F.col("order_purchase_timestamp") >= "2017-09-01")
    base = tempfile.mkdtemp(dir=scratch)
    src, out, progress = f"{base}/in", f"{base}/out", f"{base}/progress"
    land(early, src, "part1")
    first = streams.ingest_orders(spark, src, out, progress).count()
    # The second file repeats some already written orders and brings the rest.
    land(late.unionByName(early.limit(50)), src, "part2")
    streams.ingest_orders(spark, src, out, progress)
    result = streams.ingest_orders(spark, src, out, progress)
    assert first == early.distinct().count()
    assert result.count() == result.select("order_id").distinct().count() == orders.select("order_id").distinct().count()


def test_monthly_stream_equals_batch(spark, scratch, sf001):
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    payments = spark.read.parquet(f"{sf001}/order_payments.parquet")
    base = tempfile.mkdtemp(dir=scratch)
    o_dir, p_dir = f"{base}/orders", f"{base}/payments"
    # Payments of late orders land before those orders do.
    land(orders.where("order_purchase_timestamp < '2018-01-01'"), o_dir, "a")
    land(payments, p_dir, "a")
    streams.monthly_revenue_stream(spark, o_dir, p_dir, f"{base}/monthly", f"{base}/progress")
    land(orders.where("order_purchase_timestamp >= '2018-01-01'"), o_dir, "b")
    land(payments.limit(100), p_dir, "b")
    got = streams.monthly_revenue_stream(spark, o_dir, p_dir, f"{base}/monthly", f"{base}/progress")
    want = trends.monthly_revenue_growth(Marketplace.read(spark, sf001)).select("order_month", "total_orders", "total_revenue")
    assert sorted(got.collect()) == sorted(want.collect())


def test_monthly_stream_places_payments_on_either_side_of_their_order(spark, scratch, sf0001):
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    payments = spark.read.parquet(f"{sf0001}/order_payments.parquet")
    cut = "order_purchase_timestamp < '2017-07-01'"
    early_ids = orders.where(cut).select("order_id")
    base = tempfile.mkdtemp(dir=scratch)
    o_dir, p_dir = f"{base}/orders", f"{base}/payments"
    target, progress = f"{base}/monthly", f"{base}/progress"
    # First batch: early orders, and payments whose orders have not arrived yet.
    land(orders.where(cut), o_dir, "a")
    land(payments.join(early_ids, "order_id", "left_anti"), p_dir, "a")
    streams.monthly_revenue_stream(spark, o_dir, p_dir, target, progress)
    # Second batch: the remaining orders, and payments of orders stored before.
    land(orders.where(f"not ({cut}) or order_purchase_timestamp is null"), o_dir, "b")
    land(payments.join(early_ids, "order_id", "left_semi"), p_dir, "b")
    got = streams.monthly_revenue_stream(spark, o_dir, p_dir, target, progress)
    want = trends.monthly_revenue_growth(Marketplace.read(spark, sf0001)).select("order_month", "total_orders", "total_revenue")
    assert sorted(got.collect()) == sorted(want.collect())
    stored = spark.read.parquet(f"{target}_events").where(F.col("order_month") == "2017-03")
    assert "PartitionFilters: [isnotnull(order_month" in stored._jdf.queryExecution().executedPlan().toString()


def test_registered_streams_rerun_stably(spark, sf0001):
    for job in (jobs.stream_seller_daily_sales, jobs.stream_late_delivery_alerts):
        first = sorted(job(spark, sf0001).collect())
        assert first == sorted(job(spark, sf0001).collect())


def test_seller_daily_stream_totals(spark, sf0001):
    got = jobs.stream_seller_daily_sales(spark, sf0001)
    items = spark.read.parquet(f"{sf0001}/order_items.parquet").distinct()
    assert got.agg(F.sum("items")).first()[0] == items.count()
    assert got.agg(F.sum("item_revenue")).first()[0] == items.agg(F.sum("price")).first()[0]


def test_seller_daily_stream_over_batches_equals_batch(spark, scratch, sf001):
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    base = tempfile.mkdtemp(dir=scratch)
    src = f"{base}/items"
    # Items of one order are split across files by item number, so an order's
    # seller-day gains rows in both batches; the second file also repeats rows.
    land(items.where("order_item_id = 1"), src, "a")
    streams.seller_daily_sales_stream(spark, src, f"{base}/daily", f"{base}/progress")
    land(items.where("order_item_id > 1").unionByName(items.limit(200)), src, "b")
    got = streams.seller_daily_sales_stream(spark, src, f"{base}/daily", f"{base}/progress")
    d = items.distinct()
    want = d.groupBy("seller_id", F.to_date("shipping_limit_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast("decimal(20,2)").alias("item_revenue"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast("decimal(20,2)").alias("freight_total"),
    )
    cols = ["seller_id", "sale_date", "items", "orders", "item_revenue", "freight_total"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_jobs_go_on_in_another_session(spark, scratch, sf0001):
    names = ("shop_orders", "order_payments", "order_items")
    tables = {n: spark.read.parquet(f"{sf0001}/{n}.parquet").distinct() for n in names}
    base = tempfile.mkdtemp(dir=scratch)
    root = f"{base}/data"
    rows = []
    for part in (0, 1):
        # Tables are folders here, and the second session finds more files in them.
        for name, df in tables.items():
            df.where(F.pmod(F.crc32("order_id"), F.lit(2)) == part).write.mode("append").parquet(f"{root}/{name}.parquet")
        run = subprocess.run(
            [sys.executable, Path(__file__).with_name("restart_streams.py"), root, base],
            env=os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}, capture_output=True, text=True, timeout=600,
        )
        rows.append([int(x) for x in run.stdout.split("rows")[-1].split()])
    late = delivery.delivery_sla(Marketplace.read(spark, sf0001)).where("sla_status = 'Late'").count()
    paid = trends.monthly_revenue_growth(Marketplace.read(spark, sf0001)).agg(F.sum("total_orders")).first()[0]
    assert rows[1] == [tables["shop_orders"].count(), late, paid, tables["order_items"].count()]
    assert all(0 < a < b for a, b in zip(*rows))


def test_half_written_batches_are_ignored(spark, scratch, sf0001):
    items = spark.read.parquet(f"{sf0001}/order_items.parquet").distinct()
    base = tempfile.mkdtemp(dir=scratch)
    # What a stop while part files are moved into place leaves behind: some rows and no marker.
    items.limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{base}/daily_items/batch_id=0/attempt=0")
    land(items, f"{base}/items", "a")
    got = streams.seller_daily_sales_stream(spark, f"{base}/items", f"{base}/daily", f"{base}/progress")
    assert got.agg(F.sum("items")).first()[0] == items.count()


def test_many_batches_touch_only_their_months(spark, scratch, sf001):
    items = spark.read.parquet(f"{sf001}/order_items.parquet").distinct().where("shipping_limit_date >= '2018-01-01' AND shipping_limit_date < '2018-04-01'")
    base = tempfile.mkdtemp(dir=scratch)
    for k in range(streams.PARTS + 2):
        # Only the first batch has items of other months than March.
        part = F.pmod(F.crc32("order_id"), F.lit(streams.PARTS + 2)) == k
        land(items.where((F.col("shipping_limit_date") < "2018-03-01") if k == 0 else part & (F.col("shipping_limit_date") >= "2018-03-01")), f"{base}/in", f"{k}")
        days = streams.seller_daily_sales_stream(spark, f"{base}/in", f"{base}/daily", f"{base}/progress")
    landed = spark.read.option("recursiveFileLookup", "true").parquet(f"{base}/in")
    assert days.agg(F.sum("items"), F.sum("item_revenue")).first() == landed.agg(F.count("*"), F.sum("price")).first()
    written = {p.name for p in Path(f"{base}/daily/batch_id={streams.PARTS}").glob("*/sale_month=*")}
    assert written == {"sale_month=2018-03"}
    # The batch after the last that fits has brought the month's items together.
    index = spark.read.parquet(f"{base}/daily_items_index/batch_id={streams.PARTS + 1}")
    assert {r.month: r["count"] for r in index.groupBy("month").count().collect()} == {"sale_month=2018-01": 1, "sale_month=2018-02": 1, "sale_month=2018-03": 1}
