"""Storing the marketplace tables as typed tables of one catalog namespace."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.sources.loading import read_raw, typed
from mercata.sources.tables import TABLE_KEYS
from mercata.sources.versions import write_version


def use_namespace(spark: SparkSession, name: str) -> None:
    """Create the namespace if absent and make it current."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    spark.catalog.setCurrentDatabase(name)


def store_table(spark: SparkSession, df: DataFrame, namespace: str, name: str, root: str) -> str:
    """Store `df` as a new version under `<root>/<namespace>.db/<name>` and point
    the catalog table `namespace.name` at it.

    The table entry is external, so recreating it never deletes files; a rerun
    (also after a stop part-way) makes the table show only the new version.
    """
    path = write_version(df, f"{root.rstrip('/')}/{namespace}.db/{name}")
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
    spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet")
    return path


def refresh_snapshot(
    spark: SparkSession, sources: dict[str, str | DataFrame], namespace: str, root: str
) -> DataFrame:
    """Store each source table's distinct rows, typed, and report the stored counts."""
    use_namespace(spark, namespace)
    stored = []
    for name in TABLE_KEYS:
        if name not in sources:
            continue
        df = typed(read_raw(spark, sources[name], name), name).distinct()
        store_table(spark, df, namespace, name, root)
        stored.append(
            spark.table(f"`{namespace}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    return reduce(DataFrame.unionByName, stored)
