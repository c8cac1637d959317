"""Pieces of DuckDB SQL used by the reference statements of the analyses.

DuckDB divides decimals in floating point, so the statements round exact
integer ratios instead: for a non-negative denominator d and p places,
sign(n) * ((2 * |n| * 10^p + d) // (2 * d)) / 10^p rounds n / d half away from
zero.
"""

from __future__ import annotations

# Deduplicated raw tables, as common table expressions.
DISTINCT_TABLES = """
o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT * FROM shop_customers),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM order_payments),
pr AS (SELECT DISTINCT * FROM products),
r AS (SELECT DISTINCT * FROM order_reviews),
ct AS (SELECT DISTINCT * FROM category_translation)
"""


def half_up(num: str, den: str, places: int) -> str:
    """SQL for num / den rounded half away from zero, as DOUBLE; null when den is 0."""
    s = 10**places
    n, d = f"({num})::HUGEINT", f"({den})::HUGEINT"
    return (
        f"(CASE WHEN {d} = 0 OR {d} IS NULL THEN NULL "
        f"ELSE (sign({n}) * ((2 * abs({n}) * {s} + {d}) // (2 * {d})))::DOUBLE / {s} END)"
    )


def cents(expr: str) -> str:
    return f"(({expr}) * 100)::HUGEINT"


def month(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m')"
