"""Each analysis against its DuckDB statement over the same raw tables."""

import pytest

from helpers import duckdb_rows, spark_rows
from mercata import jobs
from mercata.plans import audits, categories, complaints, customers, delivery, facts, locations, operations, products, sellers, trends

CASES = {
    "monthly_revenue_growth": (jobs.monthly_revenue_growth, trends.MONTHLY_REVENUE_GROWTH_SQL),
    "cumulative_revenue": (jobs.cumulative_revenue, trends.CUMULATIVE_REVENUE_SQL),
    "rolling_revenue": (jobs.rolling_revenue, trends.ROLLING_REVENUE_SQL),
    "peak_revenue_months": (jobs.peak_revenue_months, trends.PEAK_REVENUE_MONTHS_SQL),
    "monthly_order_momentum": (jobs.monthly_order_momentum, trends.MONTHLY_ORDER_MOMENTUM_SQL),
    "weekday_demand": (jobs.weekday_demand, trends.WEEKDAY_DEMAND_SQL),
    "weekday_order_counts": (jobs.weekday_order_counts, trends.WEEKDAY_ORDER_COUNTS_SQL),
    "weekend_demand": (jobs.weekend_demand, trends.WEEKEND_DEMAND_SQL),
    "payment_type_monthly_share": (jobs.payment_type_monthly_share, trends.PAYMENT_TYPE_MONTHLY_SHARE_SQL),
    "state_monthly_revenue": (jobs.state_monthly_revenue, trends.STATE_MONTHLY_REVENUE_SQL),
    "delivery_sla": (jobs.delivery_sla, delivery.DELIVERY_SLA_SQL),
    "late_delivery_rate": (jobs.late_delivery_rate, delivery.LATE_DELIVERY_RATE_SQL),
    "delivery_days_by_state": (jobs.delivery_days_by_state, delivery.DELIVERY_DAYS_BY_STATE_SQL),
    "seller_on_time_rate": (jobs.seller_on_time_rate, delivery.SELLER_ON_TIME_RATE_SQL),
    "zip_delay_hotspots": (jobs.zip_delay_hotspots, delivery.ZIP_DELAY_HOTSPOTS_SQL),
    "order_timeline_anomalies": (jobs.order_timeline_anomalies, delivery.ORDER_TIMELINE_ANOMALIES_SQL),
    "category_revenue_all": (jobs.category_revenue_all, categories.CATEGORY_REVENUE_ALL_SQL),
    "category_concentration": (jobs.category_concentration, categories.CATEGORY_CONCENTRATION_SQL),
    "products_english_category": (jobs.products_english_category, categories.PRODUCTS_ENGLISH_CATEGORY_SQL),
    "category_monthly_revenue": (jobs.category_monthly_revenue, categories.CATEGORY_MONTHLY_REVENUE_SQL),
    "customer_value_tiers_all": (jobs.customer_value_tiers_all, customers.CUSTOMER_VALUE_TIERS_ALL_SQL),
    "segment_payment_mix": (jobs.segment_payment_mix, customers.SEGMENT_PAYMENT_MIX_SQL),
    "repeat_purchase_rate": (jobs.repeat_purchase_rate, customers.REPEAT_PURCHASE_RATE_SQL),
    "purchase_gaps": (jobs.purchase_gaps, customers.PURCHASE_GAPS_SQL),
    "purchase_gap_summary": (jobs.purchase_gap_summary, customers.PURCHASE_GAP_SUMMARY_SQL),
    "first_purchase_cohorts": (jobs.first_purchase_cohorts, customers.FIRST_PURCHASE_COHORTS_SQL),
    "seller_scorecard_deduplicated": (jobs.seller_scorecard_deduplicated, sellers.SELLER_SCORECARD_DEDUPLICATED_SQL),
    "seller_rank_divergence": (jobs.seller_rank_divergence, sellers.SELLER_RANK_DIVERGENCE_SQL),
    "seller_monthly_revenue": (jobs.seller_monthly_revenue, sellers.SELLER_MONTHLY_REVENUE_SQL),
    "table_row_counts": (jobs.table_row_counts, audits.TABLE_ROW_COUNTS_SQL),
    "order_payment_reconciliation": (jobs.order_payment_reconciliation, audits.ORDER_PAYMENT_RECONCILIATION_SQL),
    "duplicate_review_filings": (jobs.duplicate_review_filings, audits.DUPLICATE_REVIEW_FILINGS_SQL),
    "monthly_kpi_summary": (jobs.monthly_kpi_summary, trends.MONTHLY_KPI_SUMMARY_SQL),
    "seller_performance_report": (jobs.seller_performance_report, sellers.SELLER_PERFORMANCE_REPORT_SQL),
    "customer_profile": (jobs.customer_profile, customers.CUSTOMER_PROFILE_SQL),
    "segment_order_value": (jobs.segment_order_value, customers.SEGMENT_ORDER_VALUE_SQL),
    "segment_installments": (jobs.segment_installments, customers.SEGMENT_INSTALLMENTS_SQL),
    "delay_review_impact": (jobs.delay_review_impact, delivery.DELAY_REVIEW_IMPACT_SQL),
    "audit_column_values": (jobs.audit_column_values, audits.AUDIT_COLUMN_VALUES_SQL),
    "audit_foreign_keys": (jobs.audit_foreign_keys, audits.AUDIT_FOREIGN_KEYS_SQL),
    "audit_duplicate_keys": (jobs.audit_duplicate_keys, audits.AUDIT_DUPLICATE_KEYS_SQL),
    "order_status_funnel": (jobs.order_status_funnel, operations.ORDER_STATUS_FUNNEL_SQL),
    "review_response_time": (jobs.review_response_time, operations.REVIEW_RESPONSE_TIME_SQL),
    "freight_share_by_state": (jobs.freight_share_by_state, operations.FREIGHT_SHARE_BY_STATE_SQL),
    "products_bought_together": (jobs.products_bought_together, products.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "product_revenue_classes": (jobs.product_revenue_classes, products.PRODUCT_REVENUE_CLASSES_SQL),
    "customer_location_history": (jobs.customer_location_history, locations.CUSTOMER_LOCATION_HISTORY_SQL),
    "zip_region_delivery_promises": (jobs.zip_region_delivery_promises, delivery.ZIP_REGION_DELIVERY_PROMISES_SQL),
    "low_review_words": (jobs.low_review_words, complaints.LOW_REVIEW_WORDS_SQL),
    "build_order_facts": (jobs.build_order_facts, facts.BUILD_ORDER_FACTS_SQL),
    "late_delivery_causes": (jobs.late_delivery_causes, delivery.LATE_DELIVERY_CAUSES_SQL),
    "daily_order_backlog": (jobs.daily_order_backlog, operations.DAILY_ORDER_BACKLOG_SQL),
    "installment_cash_flow": (jobs.installment_cash_flow, operations.INSTALLMENT_CASH_FLOW_SQL),
    "revenue_growth_causes": (jobs.revenue_growth_causes, categories.REVENUE_GROWTH_CAUSES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    got_cols, got = spark_rows(job(spark, sf001))
    want_cols, want = duckdb_rows(sf001, sql)
    assert got_cols == want_cols
    assert len(got) == len(want)
    diff = [r for r in got if r not in set(want)][:5]
    assert got == want, f"first differing rows: {diff} vs {[r for r in want if r not in set(got)][:5]}"
