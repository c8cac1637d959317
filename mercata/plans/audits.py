"""Data-quality audits: row counts, key integrity, references, text widths and
payment reconciliation.

Parquet enforces no keys, so the keys and references the tables are meant to
have are checked here and reported as counts, with the offending keys written
as a new version of a side table when one is given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.expressions import MONEY
from mercata.functions.sql import DISTINCT_TABLES
from mercata.sources.schemas import TEXT_WIDTHS
from mercata.sources.tables import TABLE_KEYS, Marketplace
from mercata.sources.versions import write_version

# Labels of the load check: (reported name, stored table attribute).
ROW_COUNT_TABLES = (
    ("customers", "customers"),
    ("orders", "orders"),
    ("order_items", "items"),
    ("order_payments", "payments"),
)

_ATTR = {
    "shop_orders": "orders",
    "shop_customers": "customers",
    "order_items": "items",
    "order_payments": "payments",
    "products": "products",
    "order_reviews": "reviews",
    "category_translation": "translation",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _one_row(*rows: DataFrame) -> DataFrame:
    """Side-by-side columns of several one-row aggregates, as one row."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def table_row_counts(t: Marketplace) -> DataFrame:
    """Labelled count of all stored rows of the four declared tables."""
    return _union(
        [
            getattr(t, attr).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(label).alias("table_name"), "row_count"
            )
            for label, attr in ROW_COUNT_TABLES
        ]
    )


def duplicate_key_report(df: DataFrame, table: str, key: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """(summary row, offending keys) for one table.

    Rows are first reduced to distinct rows with their multiplicity; the per-key
    figures then come from one aggregate over those, so no key is ever gathered
    into one task beyond its partial aggregates.
    """
    k = list(key)
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in k])
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = rows.groupBy(*k).agg(
        F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__versions")
    )
    summary_rows = rows.agg(
        F.sum("__copies").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("__copies"))), F.lit(0)).alias("null_keys"),
    )
    summary_keys = per_key.agg(
        F.count(F.when(F.col("__rows") >= 2, 1)).alias("repeated_keys"),
        F.count(F.when(F.col("__versions") >= 2, 1)).alias("conflicting_keys"),
    )
    summary = _one_row(summary_rows, summary_keys).select(
        F.lit(table).alias("table_name"),
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        "distinct_rows",
        F.col("null_keys").cast("bigint").alias("null_keys"),
        "repeated_keys",
        "conflicting_keys",
    )
    offenders = per_key.where(F.col("__rows") >= 2).select(
        F.lit(table).alias("table_name"),
        F.to_json(F.struct(*k)).alias("key"),
        F.col("__rows").alias("rows"),
        F.col("__versions").alias("versions"),
    )
    return summary, offenders


def audit_duplicate_keys(t: Marketplace, side_table: str | None = None) -> DataFrame:
    """Per table: rows, distinct rows, null keys, repeated keys and conflicting keys."""
    parts = [
        duplicate_key_report(getattr(t, _ATTR[name]), name, key)
        for name, key in TABLE_KEYS.items()
        if getattr(t, _ATTR[name]) is not None
    ]
    if side_table:
        write_version(_union([o for _, o in parts]), side_table)
    return _union([s for s, _ in parts])


# Relationships: (name, child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("orders_customers", "orders", "customer_id", "customers", "customer_id"),
    ("items_orders", "items", "order_id", "orders", "order_id"),
    ("items_products", "items", "product_id", "products", "product_id"),
    ("payments_orders", "payments", "order_id", "orders", "order_id"),
    ("reviews_orders", "reviews", "order_id", "orders", "order_id"),
    ("products_categories", "products", "product_category_name", "translation", "product_category_name"),
)


def audit_foreign_keys(t: Marketplace, side_table: str | None = None) -> DataFrame:
    """Per relationship: distinct child rows with a reference, orphans and orphan keys."""
    summaries, orphans = [], []
    keys = {attr: TABLE_KEYS[table] for table, attr in _ATTR.items()}
    for name, child, ccol, parent, pcol in RELATIONSHIPS:
        # Rows that share a key are copies, so the key and the reference tell distinct rows apart.
        c = getattr(t, child).where(F.col(ccol).isNotNull()).select(*{*keys[child], ccol}).distinct()
        p = getattr(t, parent).select(F.col(pcol).alias("__k")).distinct().withColumn("__found", F.lit(True))
        per_ref = c.groupBy(F.col(ccol).alias("__k")).agg(F.count(F.lit(1)).alias("__rows")).join(p, "__k", "left")
        lost = F.col("__found").isNull()
        summaries.append(
            per_ref.agg(
                F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("child_rows"),
                F.coalesce(F.sum(F.when(lost, F.col("__rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count_if(lost).alias("orphan_keys"),
            ).select(F.lit(name).alias("relationship"), "*")
        )
        missing = per_ref.where(lost)
        orphans.append(missing.select(F.lit(name).alias("relationship"), F.col("__k").alias("missing_key"), F.col("__rows").alias("rows")))
    if side_table:
        write_version(_union(orphans), side_table)
    return _union(summaries)


def audit_column_values(t: Marketplace) -> DataFrame:
    """Per declared text column: null values and values longer than the declared width."""
    frames = []
    for table, cols in TEXT_WIDTHS.items():
        df = getattr(t, _ATTR[table])
        aggs = []
        for c, width in cols:
            aggs += [
                F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"),
                F.count(F.when(F.char_length(c) > width, 1)).alias(f"{c}__long"),
            ]
        one = df.agg(*aggs)
        stack = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__null").alias("null_count"),
                        F.col(f"{c}__long").alias("overlong_count"),
                    )
                    for c, _ in cols
                ]
            )
        )
        frames.append(one.select(F.lit(table).alias("table_name"), stack.alias("s")).select("table_name", "s.*"))
    return _union(frames)


def order_payment_reconciliation(t: Marketplace) -> DataFrame:
    """Orders whose payments do not add up to item prices plus freight."""
    items = t.item_rows("price", "freight_value").groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("__sum"),
        F.count(F.when(F.col("freight_value").isNull(), 1)).alias("__null_freight"),
        F.lit(True).alias("__has_items"),
    )
    pays = t.payment_rows("payment_value").groupBy("order_id").agg(F.sum("payment_value").alias("paid_total"))
    j = items.join(pays, "order_id", "full_outer")
    item_total = F.when(F.col("__null_freight") == 0, F.col("__sum")).cast(MONEY)
    status = (
        F.when(F.col("__has_items").isNull(), "no_items")
        .when(F.col("paid_total").isNull(), "no_payments")
        .when(F.col("__null_freight") > 0, "unknown_freight")
        .otherwise("mismatch")
    )
    out = j.select(
        "order_id",
        item_total.alias("item_total"),
        F.col("paid_total").cast(MONEY).alias("paid_total"),
        status.alias("status"),
    )
    return out.where(
        F.col("item_total").isNull() | F.col("paid_total").isNull() | (F.col("item_total") != F.col("paid_total"))
    ).select(
        "order_id",
        "item_total",
        "paid_total",
        (F.col("paid_total") - F.col("item_total")).cast(MONEY).alias("difference"),
        "status",
    )


def duplicate_review_filings(t: Marketplace) -> DataFrame:
    """Reviews filed under two or more orders, with their distinct scores."""
    return (
        t.review_rows("review_score")
        .groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_distinct("review_score").alias("score_values"),
        )
        .where(F.col("order_count") >= 2)
    )


# ---- DuckDB statements of the same results, over the raw tables --------------------------

TABLE_ROW_COUNTS_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
"""

ORDER_PAYMENT_RECONCILIATION_SQL = f"""
WITH {DISTINCT_TABLES},
it AS (SELECT order_id, sum(price + freight_value) AS s, count(*) FILTER (freight_value IS NULL) AS nf FROM i GROUP BY 1),
pt AS (SELECT order_id, sum(payment_value) AS paid_total FROM p GROUP BY 1),
j AS (SELECT coalesce(it.order_id, pt.order_id) AS order_id, CASE WHEN it.nf = 0 THEN it.s END AS item_total,
             pt.paid_total, it.order_id IS NULL AS no_items, it.nf
      FROM it FULL OUTER JOIN pt ON it.order_id = pt.order_id)
SELECT order_id, item_total, paid_total, paid_total - item_total AS difference,
       CASE WHEN no_items THEN 'no_items' WHEN paid_total IS NULL THEN 'no_payments'
            WHEN nf > 0 THEN 'unknown_freight' ELSE 'mismatch' END AS status
FROM j WHERE item_total IS NULL OR paid_total IS NULL OR item_total <> paid_total
"""

DUPLICATE_REVIEW_FILINGS_SQL = f"""
WITH {DISTINCT_TABLES}
SELECT review_id, count(DISTINCT order_id) AS order_count, count(DISTINCT review_score) AS score_values
FROM r GROUP BY 1 HAVING count(DISTINCT order_id) >= 2
"""

AUDIT_COLUMN_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER ({c} IS NULL) AS null_count, "
    f"count(*) FILTER (length({c}) > {w}) AS overlong_count FROM {table}"
    for table, cols in TEXT_WIDTHS.items()
    for c, w in cols
)

AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS relationship, count(*) AS child_rows,
           count(*) FILTER (x.{pcol} IS NULL) AS orphan_rows, count(DISTINCT ch.{ccol}) FILTER (x.{pcol} IS NULL) AS orphan_keys
    FROM (SELECT DISTINCT * FROM {child_table}) ch
    LEFT JOIN (SELECT DISTINCT {pcol} FROM {parent_table}) x ON ch.{ccol} = x.{pcol}
    WHERE ch.{ccol} IS NOT NULL"""
    for name, child_table, ccol, parent_table, pcol in (
        ("orders_customers", "shop_orders", "customer_id", "shop_customers", "customer_id"),
        ("items_orders", "order_items", "order_id", "shop_orders", "order_id"),
        ("items_products", "order_items", "product_id", "products", "product_id"),
        ("payments_orders", "order_payments", "order_id", "shop_orders", "order_id"),
        ("reviews_orders", "order_reviews", "order_id", "shop_orders", "order_id"),
        ("products_categories", "products", "product_category_name", "category_translation", "product_category_name"),
    )
)

AUDIT_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS total_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
           (SELECT count(*) FROM {table} WHERE {' OR '.join(f'{k} IS NULL' for k in key)}) AS null_keys,
           (SELECT count(*) FROM (SELECT {', '.join(key)} FROM {table} GROUP BY ALL HAVING count(*) >= 2)) AS repeated_keys,
           (SELECT count(*) FROM (SELECT {', '.join(key)} FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys"""
    for table, key in TABLE_KEYS.items()
)
