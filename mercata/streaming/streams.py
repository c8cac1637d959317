"""Structured Streaming jobs over arriving table files.

Every job reads Parquet files as they land in a folder or its subfolders, keeps its progress in a checkpoint folder, and can be
stopped and restarted without losing or repeating rows:

- Exact repeats are removed with streaming `dropDuplicates` on the row key, whose
  state remembers every key ever seen, so a copy is skipped however late it
  arrives. `mercata.session.RECOMMENDED_CONF` keeps that state in RocksDB, on disk.
- Row streams (ingest, alerts) append to a Parquet file sink, whose commit log
  makes each micro-batch's output appear exactly once.
- Aggregate tables (monthly revenue, seller-day sales) are maintained with
  `foreachBatch`: each micro-batch stores its new rows by month under its batch id, then
  recomputes only the keys that it touched and writes the months of the table that
  hold them. An index beside each table says where every month lies after a batch, so a batch
  looks at no folder of earlier ones but those of its own months. A replayed batch finds its committed folders
  and keeps them, so a restart never counts a row twice and nothing is
  overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions.expressions import MONEY, calendar_date, month_key
from mercata.plans.delivery import late_order_alerts
from mercata.sources.schemas import ddl
from mercata.sources.versions import complete_folders, folders, new_version_name

VERSION = "batch_id"
ATTEMPT = "attempt"
#: As many folders may hold rows of one month. The next batch that adds to it writes all of them together.
PARTS = 8


def read_stream(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Stream of the declared table's rows from the file at `path`, or from files landing in that folder or its subfolders."""
    # Streams take a single file only by a pattern, so the last letter becomes one.
    return spark.readStream.schema(ddl(table)).option("recursiveFileLookup", "true").parquet(f"{path[:-1]}[{path[-1]}]")


def _run(writer, available_now: bool) -> None:
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()


def ingest_orders(
    spark: SparkSession, folder: str, target: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Append each new order once to the orders table at `target`."""
    s = read_stream(spark, "shop_orders", folder).dropDuplicates(["order_id"])
    w = s.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    _run(w.outputMode("append"), available_now)
    return spark.read.schema(ddl("shop_orders")).parquet(target)


def late_delivery_alerts(
    spark: SparkSession, folder: str, target: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Emit one alert per late delivered order to `target`, however many copies arrive."""
    s = late_order_alerts(read_stream(spark, "shop_orders", folder)).dropDuplicates(["order_id"])
    w = s.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    _run(w.outputMode("append"), available_now)
    return spark.read.parquet(target)


# ---- aggregate tables stored by month --------------------------------------------------------

# Folders below a table, by the name of the month's folder in them.
Months = dict[str, list[str]]


def _complete(spark: SparkSession, table: str, batch_id: int) -> str | None:
    """The folder below `table` that holds what a batch wrote, or None if no attempt came to its end."""
    batch = f"{VERSION}={batch_id}"
    attempts = complete_folders(spark, f"{table}/{batch}", ATTEMPT)
    return f"{batch}/{attempts[0]}" if attempts else None


def _write_once(df: DataFrame, table: str, batch_id: int, *partitions: str) -> str:
    """Write the rows of one batch unless a complete attempt already holds them, and return their folder below `table`.

    A replayed micro-batch carries the same rows, so a complete attempt is kept
    as it is; one that was cut off is ignored by readers, and a fresh attempt
    folder is written beside it. Rows of one storage partition are brought
    together first, so the number of files follows the data; a partition too
    large for one task is split.
    """
    folder = _complete(df.sparkSession, table, batch_id)
    if folder is None:
        folder = f"{VERSION}={batch_id}/{ATTEMPT}={new_version_name()}"
        rows = df.hint("rebalance", *partitions) if partitions else df.coalesce(1)
        rows.write.mode("errorifexists").parquet(f"{table}/{folder}", partitionBy=list(partitions) or None)
    return folder


def _month_folders(df: DataFrame, month: str) -> set[str]:
    """Names of the folders that Spark gives to the months in a column; one for each calendar month, however many rows there are."""
    values = [r[0] for r in df.select(month).distinct().collect()]
    return {f"{month}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values}


def _months_after(spark: SparkSession, table: str, batch_id: int) -> Months:
    """Where the rows of each month lie after a batch; nothing before the first one."""
    found: Months = {}
    if batch_id >= 0:
        index = _complete(spark, f"{table}_index", batch_id)
        if index is None:
            raise RuntimeError(f"{table} does not know batch {batch_id}, which its stream has finished; start it anew with an empty table and checkpoint")
        for r in spark.read.parquet(f"{table}_index/{index}").collect():
            found.setdefault(r.month, []).append(r.folder)
    return found


def _keep_months(spark: SparkSession, table: str, batch_id: int, months: Months) -> None:
    rows = [(month, folder) for month, folders_of in months.items() for folder in folders_of]
    _write_once(spark.createDataFrame(rows, "month string, folder string"), f"{table}_index", batch_id)


def _read_months(spark: SparkSession, table: str, months: Months) -> DataFrame | None:
    """All rows of the given months, or None if there are none."""
    paths = [f"{table}/{folder}/{month}" for month, folders_of in months.items() for folder in folders_of]
    return spark.read.option("basePath", table).parquet(*paths).drop(VERSION, ATTEMPT) if paths else None


def latest_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of a table maintained by `refresh_months`, or None if it has none."""
    batches = sorted((int(name.partition("=")[2]) for name in folders(spark, f"{table}_index", VERSION)), reverse=True)
    newest = next((k for k in batches if _complete(spark, f"{table}_index", k)), -1)
    return _read_months(spark, table, _months_after(spark, table, newest))


def _store_rows(rows: DataFrame, batch_id: int, table: str, month: str, *subpartitions: str) -> Months:
    """Add the rows of a batch to a table and say where each month lies from then on."""
    spark = rows.sparkSession
    months = _months_after(spark, table, batch_id - 1)
    crowded = {name: parts for name, parts in months.items() if len(parts) >= PARTS}
    if crowded:
        crowded = {name: crowded[name] for name in _month_folders(rows, month) & crowded.keys()}
    earlier = _read_months(spark, table, crowded)
    folder = _write_once(rows if earlier is None else rows.unionByName(earlier), table, batch_id, month, *subpartitions)
    for name in folders(spark, f"{table}/{folder}", month):
        months[name] = [folder] if name in crowded else [*months.get(name, ()), folder]
    _keep_months(spark, table, batch_id, months)
    return months


def refresh_months(
    batch_rows: DataFrame,
    batch_id: int,
    seen: str,
    table: str,
    month: str,
    keys_of: Callable[[DataFrame], DataFrame],
    recompute: Callable[[DataFrame, DataFrame], DataFrame],
    *subpartitions: str,
) -> None:
    """Store a micro-batch's new rows in `seen` and bring an aggregate table up to date.

    `keys_of(batch)` gives the table keys the batch touches; `recompute(seen_rows,
    keys)` gives the table rows for those keys from the rows seen so far. Batch rows, keys and table rows all carry
    the column `month`, a calendar month. Both tables are stored by it, so a batch reads and writes only the months of the keys that it
    touched. More rows never make a key vanish from the table. `subpartitions` are further storage levels of `seen`.
    """
    spark = batch_rows.sparkSession
    stored = _store_rows(batch_rows, batch_id, seen, month, *subpartitions)
    months = _months_after(spark, table, batch_id - 1)
    touched = keys_of(batch_rows).distinct()
    names = _month_folders(touched, month)
    seen_rows = _read_months(spark, seen, {name: stored[name] for name in names})
    if seen_rows is not None:
        rows = recompute(seen_rows, touched)
        before = _read_months(spark, table, {name: months[name] for name in names if name in months})
        if before is not None:
            same = [before[k].eqNullSafe(touched[k]) for k in touched.columns]
            rows = before.join(touched, same, "left_anti").unionByName(rows)
        folder = _write_once(rows, table, batch_id, month)
        months |= {name: [folder] for name in folders(spark, f"{table}/{folder}", month)}
    _keep_months(spark, table, batch_id, months)


# Stored events of the monthly stream are partitioned by their order's month and by a
# hash bucket of the order id: a batch's payments find their orders by reading only
# the buckets of their order ids, and a recompute reads only the touched months.
ORDER_BUCKETS = 8


def _event_stream(spark: SparkSession, orders_folder: str, payments_folder: str):
    """Orders and payments as one stream of keyed events, exact repeats removed."""
    o = read_stream(spark, "shop_orders", orders_folder).select(
        F.lit("o").alias("kind"),
        "order_id",
        F.lit(0).alias("seq"),
        "order_status",
        "order_purchase_timestamp",
        F.lit(None).cast("decimal(10,2)").alias("payment_value"),
    )
    p = read_stream(spark, "order_payments", payments_folder).select(
        F.lit("p").alias("kind"),
        "order_id",
        F.col("payment_sequential").alias("seq"),
        F.lit(None).cast("string").alias("order_status"),
        F.lit(None).cast("timestamp_ntz").alias("order_purchase_timestamp"),
        "payment_value",
    )
    events = o.unionByName(p).dropDuplicates(["kind", "order_id", "seq"])
    return events.withColumn("order_bucket", F.pmod(F.xxhash64("order_id"), F.lit(ORDER_BUCKETS)).cast("int"))


def _place_events(batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The batch's events with the month of their order, ready to store.

    Orders carry their purchase month. A payment takes its order's month when the
    order is in this batch or an earlier one (`placed`); otherwise it is stored
    unplaced, and when its order arrives later a placed copy is stored with that
    order. Earlier events are read only from the order-id buckets of this batch;
    the bucket numbers (at most ORDER_BUCKETS) go to the driver as a filter.
    """
    spark = batch.sparkSession
    orders = batch.where(F.col("kind") == "o").withColumn("order_month", month_key("order_purchase_timestamp"))
    pays = batch.where(F.col("kind") == "p")
    months = orders.select("order_id", "order_month")
    earlier = _read_months(spark, seen, _months_after(spark, seen, batch_id - 1))
    claimed = None
    if earlier is not None:
        buckets = [r[0] for r in batch.select("order_bucket").distinct().collect()]
        near = earlier.where(F.col("order_bucket").isin(buckets))
        months = months.unionByName(near.where(F.col("kind") == "o").select("order_id", "order_month"))
        claimed = (
            near.where((F.col("kind") == "p") & ~F.col("placed"))
            .drop("order_month", "placed")
            .join(orders.select("order_id", "order_month"), "order_id")
        )
    known = months.dropDuplicates(["order_id"]).withColumn("placed", F.lit(True))
    placed = pays.join(known, "order_id", "left").withColumn("placed", F.coalesce("placed", F.lit(False)))
    rows = orders.withColumn("placed", F.lit(True)).unionByName(placed)
    if claimed is not None:
        rows = rows.unionByName(claimed.withColumn("placed", F.lit(True)))
    return rows


def _monthly_keys(placed: DataFrame) -> DataFrame:
    """Months whose revenue the stored rows can change: delivered orders and placed payments."""
    delivered = (F.col("kind") == "o") & (F.col("order_status") == "delivered")
    return placed.where(delivered | ((F.col("kind") == "p") & F.col("placed"))).select("order_month")


def _monthly_recompute(seen_rows: DataFrame, months: DataFrame) -> DataFrame:
    orders = (
        seen_rows.where((F.col("kind") == "o") & (F.col("order_status") == "delivered"))
        .join(F.broadcast(months), "order_month", "left_semi")
        .select("order_id", "order_month")
        .dropDuplicates(["order_id"])
    )
    pays = seen_rows.where(F.col("kind") == "p").select("order_id", "seq", "payment_value").dropDuplicates(["order_id", "seq"])
    per_order = orders.join(pays, "order_id").groupBy("order_month", "order_id").agg(F.sum("payment_value").alias("paid"))
    return per_order.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("paid").cast(MONEY).alias("total_revenue")
    )


def monthly_revenue_stream(
    spark: SparkSession,
    orders_folder: str,
    payments_folder: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> DataFrame | None:
    """Keep monthly paid orders and revenue of delivered orders up to date.

    An order and its payments may arrive in any order and any batch; each batch
    recomputes the months of the orders it touches, reading back only the stored
    events of those months.
    """
    events = _event_stream(spark, orders_folder, payments_folder)
    seen = f"{target}_events"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        placed = _place_events(batch, seen, batch_id).persist()
        refresh_months(placed, batch_id, seen, target, "order_month", _monthly_keys, _monthly_recompute, "order_bucket")
        placed.unpersist()
        batch.unpersist()

    w = events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    _run(w, available_now)
    months = latest_version(spark, target)
    return months and months.select("order_month", "total_orders", "total_revenue")


def _seller_day_recompute(seen_rows: DataFrame, keys: DataFrame) -> DataFrame:
    items = seen_rows.join(keys.select("seller_id", "sale_date").distinct(), ["seller_id", "sale_date"], "left_semi")
    per_order = items.groupBy("seller_id", "sale_month", "sale_date", "order_id").agg(
        F.count(F.lit(1)).alias("i"), F.sum("price").alias("r"), F.sum("freight_value").alias("f")
    )
    return per_order.groupBy("seller_id", "sale_month", "sale_date").agg(
        F.sum("i").cast("bigint").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("r").cast(MONEY).alias("item_revenue"),
        F.coalesce(F.sum("f"), F.lit(0)).cast(MONEY).alias("freight_total"),
    )


def seller_daily_sales_stream(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> DataFrame | None:
    """Keep per-seller daily item sales up to date as order items arrive.

    Seen items are stored by month of sale, so a batch re-reads only the months
    it brought items for.
    """
    items = (
        read_stream(spark, "order_items", folder)
        .dropDuplicates(["order_id", "order_item_id"])
        .withColumn("sale_date", calendar_date("shipping_limit_date"))
        .withColumn("sale_month", month_key("shipping_limit_date"))
    )
    seen = f"{target}_items"

    def keys_of(batch: DataFrame) -> DataFrame:
        return batch.select("seller_id", "sale_date", "sale_month")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        refresh_months(batch, batch_id, seen, target, "sale_month", keys_of, _seller_day_recompute)
        batch.unpersist()

    w = items.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    _run(w, available_now)
    days = latest_version(spark, target)
    return days and days.drop("sale_month")
