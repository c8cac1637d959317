"""Declared column types of the marketplace tables.

The four declared tables have fixed types; products and reviews are read with
a few required columns and let every other column pass through as stored.
"""

from __future__ import annotations

# Declared (column, Spark SQL type) pairs per table, in stored order.
DECLARED: dict[str, list[tuple[str, str]]] = {
    "shop_customers": [
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "string"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ],
    "shop_orders": [
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "timestamp_ntz"),
        ("order_approved_at", "timestamp_ntz"),
        ("order_delivered_carrier_date", "timestamp_ntz"),
        ("order_delivered_customer_date", "timestamp_ntz"),
        ("order_estimated_delivery_date", "timestamp_ntz"),
    ],
    "order_items": [
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "timestamp_ntz"),
        ("price", "decimal(10,2)"),
        ("freight_value", "decimal(10,2)"),
    ],
    "order_payments": [
        ("order_id", "string"),
        ("payment_sequential", "int"),
        ("payment_type", "string"),
        ("payment_installments", "int"),
        ("payment_value", "decimal(10,2)"),
    ],
    "category_translation": [
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ],
}

# Tables read by required columns only: (column, type) pairs that must exist.
REQUIRED: dict[str, list[tuple[str, str]]] = {
    "products": [("product_id", "string"), ("product_category_name", "string")],
    "order_reviews": [("order_id", "string"), ("review_score", "int")],
}

# Declared text widths in characters, for the column-value audit.
TEXT_WIDTHS: dict[str, list[tuple[str, int]]] = {
    "shop_customers": [
        ("customer_id", 50),
        ("customer_unique_id", 50),
        ("customer_zip_code_prefix", 10),
        ("customer_city", 100),
        ("customer_state", 5),
    ],
    "shop_orders": [("order_id", 50), ("customer_id", 50), ("order_status", 30)],
    "order_items": [("order_id", 50), ("product_id", 50), ("seller_id", 50)],
    "order_payments": [("order_id", 50), ("payment_type", 30)],
}


def ddl(table: str) -> str:
    """DDL schema string of a declared table, for file readers."""
    return ", ".join(f"{c} {t}" for c, t in DECLARED[table])
