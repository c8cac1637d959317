"""Runnable jobs: one function per analysis, taking a session and a data folder.

Each job reads the marketplace tables stored as `<root>/<table>.parquet` and
returns its result as a DataFrame. Jobs that write tables
put them under the session's warehouse folder (`spark.sql.warehouse.dir`)
unless a target is given.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from mercata.plans import (
    approx, audits, behaviour, categories, complaints, customers, delivery, demand, facts, forecast, locations, operations, products, repurchase, risk, sellers, trends,
)
from mercata.sources import catalog, loading, merge
from mercata.streaming import streams
from mercata.sources.tables import TABLE_KEYS, Marketplace, read_table


def _t(spark: SparkSession, root: str) -> Marketplace:
    return Marketplace.read(spark, root)


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _tag(root: str) -> str:
    """A short name for a data folder, which keeps what comes from different folders apart."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def _src(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


# ---- loads and snapshots ---------------------------------------------------------------


def refresh_marketplace_snapshot(spark: SparkSession, root: str, namespace: str = "marketplace") -> DataFrame:
    """Store all seven tables, typed and without exact repeats, in one namespace."""
    sources = {name: _src(root, name) for name in TABLE_KEYS}
    return catalog.refresh_snapshot(spark, sources, namespace, _warehouse(spark))


def load_orders(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or f"{_warehouse(spark)}/loaded/orders"
    return loading.load_keyed(spark, _src(root, "shop_orders"), "shop_orders", ["order_id"], target)


def load_customers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or f"{_warehouse(spark)}/loaded/customers"
    return loading.load_keyed(spark, _src(root, "shop_customers"), "shop_customers", ["customer_id"], target)


def load_order_items(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or f"{_warehouse(spark)}/loaded/order_items"
    return loading.load_keyed(
        spark, _src(root, "order_items"), "order_items", ["order_id", "order_item_id"], target
    )


def load_order_payments(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or f"{_warehouse(spark)}/loaded/order_payments"
    return loading.load_keyed(
        spark, _src(root, "order_payments"), "order_payments", ["order_id", "payment_sequential"], target
    )


def load_products(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or f"{_warehouse(spark)}/loaded/products"
    return loading.load_keyed(
        spark, _src(root, "products"), "products", ["product_id"], target, ["product_id", "product_category_name"]
    )


def load_order_reviews(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or f"{_warehouse(spark)}/loaded/order_reviews"
    return loading.load_reviews(spark, _src(root, "order_reviews"), target)


def load_category_translation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or f"{_warehouse(spark)}/loaded/category_translation"
    return loading.load_category_translation(spark, _src(root, "category_translation"), target)


def merge_order_updates(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the stored order rows into the orders table, keeping each order's most advanced version."""
    target = target or f"{_warehouse(spark)}/merged/orders-{_tag(root)}"
    return merge.merge_orders(spark, target, read_table(spark, root, "shop_orders"))


# ---- analyses -----------------------------------------------------------------------------


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return audits.table_row_counts(_t(spark, root))


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_revenue_growth(_t(spark, root))


def cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    return trends.cumulative_revenue(_t(spark, root))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_revenue_share(_t(spark, root))


def customer_value_segments(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_value_segments(_t(spark, root))


def weekday_demand(spark: SparkSession, root: str) -> DataFrame:
    return trends.weekday_demand(_t(spark, root))


def monthly_order_momentum(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_order_momentum(_t(spark, root))


def repeat_customer_lifespan(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_customer_lifespan(_t(spark, root))


def rolling_revenue(spark: SparkSession, root: str) -> DataFrame:
    return trends.rolling_revenue(_t(spark, root))


def segment_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return customers.segment_payment_mix(_t(spark, root))


def delivery_sla(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_sla(_t(spark, root))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_scorecard(_t(spark, root))


def purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return customers.purchase_gaps(_t(spark, root))


def peak_revenue_months(spark: SparkSession, root: str) -> DataFrame:
    return trends.peak_revenue_months(_t(spark, root))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_purchase_rate(_t(spark, root))


def purchase_gap_summary(spark: SparkSession, root: str) -> DataFrame:
    return customers.purchase_gap_summary(_t(spark, root))


def category_concentration(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_concentration(_t(spark, root))


def segment_order_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.segment_order_value(_t(spark, root))


def late_delivery_rate(spark: SparkSession, root: str) -> DataFrame:
    return delivery.late_delivery_rate(_t(spark, root))


def delay_review_impact(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delay_review_impact(_t(spark, root))


def zip_delay_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return delivery.zip_delay_hotspots(_t(spark, root))


def seller_on_time_rate(spark: SparkSession, root: str) -> DataFrame:
    return delivery.seller_on_time_rate(_t(spark, root))


def weekend_demand(spark: SparkSession, root: str) -> DataFrame:
    return trends.weekend_demand(_t(spark, root))


def seller_rank_divergence(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_rank_divergence(_t(spark, root))


def audit_duplicate_keys(spark: SparkSession, root: str, side_table: str | None = None) -> DataFrame:
    side_table = side_table or f"{_warehouse(spark)}/audits/duplicate_keys"
    return audits.audit_duplicate_keys(_t(spark, root), side_table)


def audit_foreign_keys(spark: SparkSession, root: str, side_table: str | None = None) -> DataFrame:
    side_table = side_table or f"{_warehouse(spark)}/audits/orphan_keys"
    return audits.audit_foreign_keys(_t(spark, root), side_table)


def audit_column_values(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_column_values(_t(spark, root))


def order_timeline_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return delivery.order_timeline_anomalies(_t(spark, root))


def products_english_category(spark: SparkSession, root: str) -> DataFrame:
    return categories.products_english_category(_t(spark, root))


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return audits.order_payment_reconciliation(_t(spark, root))


def weekday_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return trends.weekday_order_counts(_t(spark, root))


def seller_scorecard_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_scorecard_deduplicated(_t(spark, root))


def customer_value_tiers_all(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_value_tiers_all(_t(spark, root))


def category_revenue_all(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_revenue_all(_t(spark, root))


def monthly_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_kpi_summary(_t(spark, root))


def seller_performance_report(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_performance_report(_t(spark, root))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_profile(_t(spark, root))


def state_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return trends.state_monthly_revenue(_t(spark, root))


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_monthly_revenue(_t(spark, root))


def segment_installments(spark: SparkSession, root: str) -> DataFrame:
    return customers.segment_installments(_t(spark, root))


def first_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customers.first_purchase_cohorts(_t(spark, root))


def duplicate_review_filings(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_review_filings(_t(spark, root))


def seller_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_monthly_revenue(_t(spark, root))


def delivery_days_by_state(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_days_by_state(_t(spark, root))


def payment_type_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    return trends.payment_type_monthly_share(_t(spark, root))


def approx_monthly_buyers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_monthly_buyers(_t(spark, root))


def approx_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_spend_quantiles(_t(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products(_t(spark, root))


def approx_customer_value_tiers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_customer_value_tiers(_t(spark, root))


def approx_seller_revenue_ranks(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_seller_revenue_ranks(_t(spark, root))


def low_review_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return risk.low_review_risk_model(_t(spark, root))


def monthly_order_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.monthly_order_forecast(_t(spark, root))


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return demand.category_demand_forecast(_t(spark, root))


# ---- streams ---------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    """Output table and progress folder of a stream job reading `root`.

    Both lie in the warehouse, so that a later session finds the progress that
    belongs to the table and goes on from there.
    """
    target = f"{_warehouse(spark)}/streams/{name}-{_tag(root)}"
    return target, f"{target}-progress"


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


def stream_order_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the orders file of `root` as a stream into an orders table, each order once."""
    target, progress = _stream_dirs(spark, "order_ingest", root)
    return streams.ingest_orders(spark, _src(root, "shop_orders"), target, progress)


def stream_late_delivery_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream late-delivery alerts from the orders file of `root`, one per late order."""
    target, progress = _stream_dirs(spark, "late_delivery_alerts", root)
    return streams.late_delivery_alerts(spark, _src(root, "shop_orders"), target, progress)


def stream_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Maintain monthly paid revenue from the orders and payments files of `root` as streams."""
    target, progress = _stream_dirs(spark, "monthly_paid_revenue", root)
    df = streams.monthly_revenue_stream(spark, _src(root, "shop_orders"), _src(root, "order_payments"), target, progress)
    return _or_empty(spark, df, "order_month string, total_orders bigint, total_revenue decimal(20,2)")


def stream_seller_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Maintain per-seller daily sales from the order items file of `root` as a stream."""
    target, progress = _stream_dirs(spark, "seller_daily_sales", root)
    df = streams.seller_daily_sales_stream(spark, _src(root, "order_items"), target, progress)
    return _or_empty(
        spark,
        df,
        "seller_id string, sale_date date, items bigint, orders bigint, item_revenue decimal(20,2), freight_total decimal(20,2)",
    )


# ---- fulfilment operations -------------------------------------------------------------


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    return operations.order_status_funnel(_t(spark, root))


def review_response_time(spark: SparkSession, root: str) -> DataFrame:
    return operations.review_response_time(_t(spark, root))


def freight_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    return operations.freight_share_by_state(_t(spark, root))


def zip_region_delivery_promises(spark: SparkSession, root: str) -> DataFrame:
    return delivery.zip_region_delivery_promises(_t(spark, root))


# ---- products, buyers and reviews ------------------------------------------------------


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return products.products_bought_together(_t(spark, root))


def product_revenue_classes(spark: SparkSession, root: str) -> DataFrame:
    return products.product_revenue_classes(_t(spark, root))


def customer_behaviour_groups(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.customer_behaviour_groups(_t(spark, root))


def customer_location_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the dated history of where each person lived."""
    return locations.customer_location_history(_t(spark, root), target or f"{_warehouse(spark)}/history/customer_locations-{_tag(root)}")


def repeat_purchase_model(spark: SparkSession, root: str) -> DataFrame:
    return repurchase.repeat_purchase_model(_t(spark, root))


def low_review_words(spark: SparkSession, root: str) -> DataFrame:
    return complaints.low_review_words(_t(spark, root))


def build_order_facts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the reporting table of orders, stored by purchase month."""
    return facts.build_order_facts(_t(spark, root), target or f"{_warehouse(spark)}/reports/order_facts-{_tag(root)}")


# ---- planning -----------------------------------------------------------------------------


def late_delivery_causes(spark: SparkSession, root: str) -> DataFrame:
    return delivery.late_delivery_causes(_t(spark, root))


def daily_order_backlog(spark: SparkSession, root: str) -> DataFrame:
    return operations.daily_order_backlog(_t(spark, root))


def installment_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    return operations.installment_cash_flow(_t(spark, root))


def revenue_growth_causes(spark: SparkSession, root: str) -> DataFrame:
    return categories.revenue_growth_causes(_t(spark, root))
