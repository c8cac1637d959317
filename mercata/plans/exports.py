"""Checks on raw text exports before they are loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.sources.schemas import DECLARED
from mercata.sources.tables import TABLE_KEYS
from mercata.sources.versions import write_and_read, write_version

#: How values of each type are written; the digits before and behind the point depend on the type.
INTEGER, TIME = r"^[+-]?[0-9]+$", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"


def is_castable(column: str, declared: str) -> Column:
    """Whether a text, taken whole, is a value of the declared type. Never fails, whatever the text holds.

    Casts alone would forgive spaces, exponents and surplus decimals, so the way a value is written is checked too.
    """
    if declared.startswith("decimal"):
        pattern = rf"^[+-]?[0-9]+([.][0-9]{{1,{declared.rstrip(')').split(',')[1].strip()}}})?$"
    else:
        pattern = TIME if declared.startswith("timestamp") else INTEGER
    return F.col(column).rlike(pattern) & F.col(column).try_cast(declared).isNotNull()


def typed_columns(table: str) -> list[tuple[str, str]]:
    return [(name, kind) for name, kind in DECLARED[table] if kind != "string"]


def audit_uncastable_values(exports: Mapping[str, DataFrame], side_table: str | None = None) -> DataFrame:
    """For each column declared as a number or time, how many values an export has and how many of them don't fit.

    `exports` maps table names to their rows with every value as text; nulls always fit. The values that don't are listed in
    `side_table` with their table, column and order_id.
    """
    counts, lists = None, None
    for table, rows in exports.items():
        columns = typed_columns(table)
        bad = {c: F.col(c).isNotNull() & ~is_castable(c, kind) for c, kind in columns}
        one = rows.agg(*[F.count(c).alias(c) for c, _ in columns], *[F.count_if(bad[c]).alias(f"bad_{c}") for c, _ in columns])
        entries = [
            F.struct(
                F.lit(c).alias("column_name"), F.lit(kind.removesuffix("_ntz")).alias("declared_type"),
                F.col(c).alias("value_count"), F.col(f"bad_{c}").alias("uncastable_count"),
            )
            for c, kind in columns
        ]
        part = one.select(F.lit(table).alias("table_name"), F.inline(F.array(*entries)))
        counts = part if counts is None else counts.union(part)
        found = [F.when(bad[c], F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, _ in columns]
        part = rows.select(F.lit(table).alias("table_name"), "order_id", F.inline(F.array_compact(F.array(*found))))
        lists = part if lists is None else lists.union(part)
    if side_table:
        write_version(lists, side_table)
    return counts


def compare_table(old: DataFrame, new: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Every record of either export of a table with how it changed: rows (record_key, change, changed_columns).

    Rows that repeat exactly count once, null equals null, and text compares exactly. Exports are joined on the key, which names one record.
    Rows are dealt out by key before repeats go, which serves the join too: each export is shuffled once.
    """
    rest = sorted(c for c in new.columns if c not in key)
    sides = [df.select(*key, F.struct(*[F.col(c) for c in rest]).alias(name)).repartition(*key).distinct() for df, name in ((old, "before"), (new, "after"))]
    both = sides[0].join(sides[1], list(key), "full_outer")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"before.`{c}`").eqNullSafe(F.col(f"after.`{c}`")), F.lit(c)) for c in rest]).cast("array<string>"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(F.size(differing) > 0, "changed").otherwise("unchanged")
    named = both.select(F.concat_ws("|", *key).alias("record_key"), change.alias("change"), F.concat_ws(",", differing).alias("columns"))
    return named.select("record_key", "change", F.when(F.col("change") == "changed", F.col("columns")).alias("changed_columns"))


def compare_exports(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], summary_table: str | None = None) -> DataFrame:
    """The records that were added, removed or changed between two exports of the same tables.

    The numbers of added, removed, changed and unchanged records of each table are stored in `summary_table`, and the records themselves
    in `<summary_table>_records`, so that the exports are compared only once. Unchanged records have no key there.
    """
    compared = None
    for table, rows in new.items():
        part = compare_table(old[table], rows, TABLE_KEYS[table]).select(F.lit(table).alias("table_name"), "*")
        compared = part if compared is None else compared.union(part)
    if summary_table:
        listed = compared.withColumn("record_key", F.when(F.col("change") != "unchanged", F.col("record_key")))
        compared = write_and_read(listed, f"{summary_table.rstrip('/')}_records")
        write_version(compared.groupBy("table_name", "change").count(), summary_table)
    return compared.where(F.col("change") != "unchanged")
