"""Column expressions shared by the analyses.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Calendar keys are computed from the year, month and weekday
fields of the wall-clock timestamp, which never involves the session time zone.
Ratios are computed on decimals and rounded once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Sunday first, matching dayofweek() numbering 1-7.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

MONEY = "decimal(20,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(ts: str | Column) -> Column:
    """'yyyy-MM' of a wall-clock timestamp; null for a null time."""
    t = col(ts)
    return F.when(t.isNotNull(), F.format_string("%04d-%02d", F.year(t), F.month(t)))


def weekday_number(ts: str | Column) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(col(ts))


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(col(ts)))


def calendar_date(ts: str | Column) -> Column:
    return F.to_date(col(ts))


def days_between(end: str | Column, start: str | Column) -> Column:
    """Calendar days from the date of `start` to the date of `end`, as bigint."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start))).cast("bigint")


def ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """num / den rounded half away from zero; null when den is 0 or null.

    Both operands are widened to decimal(24,2) before dividing so the quotient
    keeps ten or more fractional digits and is rounded exactly once.
    """
    q = F.try_divide(col(num).cast("decimal(24,2)"), col(den).cast("decimal(24,2)"))
    return F.round(q, places)


def pct(part: str | Column, whole: str | Column, places: int) -> Column:
    """part * 100 / whole, rounded half away from zero; null when whole is 0."""
    q = F.try_divide(col(part).cast("decimal(24,2)") * F.lit(100), col(whole).cast("decimal(24,2)"))
    return F.round(q, places)


def pct_change(cur: str | Column, prev: str | Column, places: int) -> Column:
    """(cur - prev) * 100 / prev, rounded; null without a previous value or when it is 0."""
    c, p = col(cur).cast("decimal(24,2)"), col(prev).cast("decimal(24,2)")
    return F.round(F.try_divide((c - p) * F.lit(100), p), places)


def mean(values_sum: str | Column, values_count: str | Column, places: int) -> Column:
    """Exact mean from a sum and a count, rounded once."""
    return ratio(values_sum, values_count, places)


def exact_avg(c: str | Column, places: int) -> Column:
    """Aggregate: exact mean of the non-null values, rounded once."""
    x = col(c)
    return ratio(F.sum(x.cast("decimal(20,2)")), F.count(x), places)


def full_zip(zip_prefix: str | Column) -> Column:
    """A zip prefix without spaces around it and with the leading zeros it may have lost."""
    trimmed = F.trim(col(zip_prefix))
    return F.when(F.length(trimmed) < 5, F.lpad(trimmed, 5, "0")).otherwise(trimmed)


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY)


def as_double(c: Column) -> Column:
    return c.cast("double")


def weighted_rank_score(ranks: list[str | Column], weights: list[int]) -> Column:
    """sum(weight_i * rank_i) / 100 rounded half up, on integers only.

    Weights are given in hundredths (50, 30, 20 means 0.5, 0.3, 0.2).
    """
    total = None
    for r, w in zip(ranks, weights):
        term = col(r).cast("bigint") * F.lit(w)
        total = term if total is None else total + term
    return F.floor((total + F.lit(50)) / F.lit(100)).cast("bigint")
