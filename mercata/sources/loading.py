"""Typed loads of the raw marketplace tables, with key checks and quarantine.

Each loader reads a raw table (a DataFrame, a Parquet path or a CSV file),
applies the declared column types, keeps one copy of rows that repeat exactly,
and splits off every key held by two or more different rows into a quarantine
together with the reason. What remains has one row per key and is written as a
new version of the target table (see `mercata.sources.versions`), so reruns and
resumed runs replace what readers see instead of appending to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.sources.schemas import DECLARED, REQUIRED
from mercata.sources.versions import write_and_read

CONFLICT_REASON = "key held by different rows"
NO_KEY_REASON = "key incomplete"


class LoadError(ValueError):
    """Raised when an input cannot be loaded as declared."""


def read_raw(spark: SparkSession, source: str | DataFrame, table: str | None = None) -> DataFrame:
    """A DataFrame as given, or the file at `source`.

    CSV files are read with a header, UTF-8 (a byte-order mark is dropped) and
    any line ending; when the table is declared its schema is imposed and a
    malformed row fails the read. Declared tables hold no free text, so their
    files are split into many tasks by byte range; other tables (reviews carry
    comments that may span lines) are read whole-record, one task per file.
    """
    if isinstance(source, DataFrame):
        return source
    if source.lower().endswith(".csv"):
        reader = spark.read.option("header", True).option("encoding", "UTF-8")
        if table in DECLARED:
            reader = reader.schema(", ".join(f"{c} {t}" for c, t in DECLARED[table])).option("mode", "FAILFAST")
            reader = reader.option("enforceSchema", False)
            return reader.csv(source)
        # With line feeds as the only line ends, comments keep theirs; the last column then ends in a carriage return where lines do.
        df = reader.option("multiLine", True).option("escape", '"').option("lineSep", "\n").csv(source)
        last = df.columns[-1]
        return df.withColumn(last, F.regexp_replace(F.col(f"`{last}`"), r"\r$", "")).withColumnRenamed(last, last.rstrip("\r"))
    return spark.read.parquet(source)


def typed(df: DataFrame, table: str) -> DataFrame:
    """Apply the declared types of `table`; declared columns must all exist."""
    if table in DECLARED:
        cols = DECLARED[table]
        missing = [c for c, _ in cols if c not in df.columns]
        if missing:
            raise LoadError(f"{table}: missing declared columns {missing}")
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols])
    if table in REQUIRED:
        need = dict(REQUIRED[table])
        missing = [c for c in need if c not in df.columns]
        if missing:
            raise LoadError(f"{table}: missing required columns {missing}")
        return df.select(*[F.col(c).cast(need[c]).alias(c) if c in need else F.col(c) for c in df.columns])
    return df


@dataclass
class Split:
    """Rows of one load: kept rows (one per key) and quarantined rows with a reason."""

    kept: DataFrame
    quarantine: DataFrame
    tagged: DataFrame | None = None

    def release(self) -> None:
        """Drop the shared cached rows once both outputs are written."""
        if self.tagged is not None:
            self.tagged.unpersist()


def split_conflicts(df: DataFrame, key: list[str]) -> Split:
    """Keep one copy of exact repeats; quarantine every key held by different rows, and rows with a null in their key.

    The per-key row count is an aggregate joined back on the key, so a key held
    by very many rows is combined map-side and split by adaptive skew handling,
    never gathered into a single window partition.
    """
    distinct = df.distinct()
    versions = distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("__versions"))
    tagged = distinct.join(versions, key, "left").persist(StorageLevel.MEMORY_AND_DISK)
    reason = F.when(F.col("__versions").isNull(), NO_KEY_REASON).when(F.col("__versions") > 1, CONFLICT_REASON)
    tagged_rows = tagged.select(*df.columns, reason.alias("quarantine_reason"))
    kept = tagged_rows.where("quarantine_reason IS NULL").drop("quarantine_reason")
    return Split(kept, tagged_rows.where("quarantine_reason IS NOT NULL"), tagged)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Store `df` as the new version of the table at `path` and return it as stored."""
    return write_and_read(df, path)


def load_keyed(
    spark: SparkSession,
    source: str | DataFrame,
    table: str,
    key: list[str],
    target: str,
    output: list[str] | None = None,
) -> DataFrame:
    """Typed load of `table` with conflict quarantine; returns the written table.

    Quarantined rows go to a new version of `<target>_quarantine`.
    """
    df = typed(read_raw(spark, source, table), table)
    s = split_conflicts(df, key)
    write_table(s.quarantine, f"{target}_quarantine")
    written = write_table(s.kept, target)
    s.release()
    return written.select(*output) if output else written


def load_category_translation(spark: SparkSession, source: str | DataFrame, target: str) -> DataFrame:
    """Category lookup kept exactly as stored; a name with two English names fails."""
    df = typed(read_raw(spark, source, "category_translation"), "category_translation").distinct()
    clashes = df.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(5).collect()
    if clashes:
        raise LoadError(f"category names with several English names: {[r[0] for r in clashes]}")
    return write_table(df, target)


def load_reviews(spark: SparkSession, source: str | DataFrame, target: str) -> DataFrame:
    """Reviews with required order and score columns; exact repeats dropped, nothing else."""
    df = typed(read_raw(spark, source, "order_reviews"), "order_reviews")
    times = {c: F.col(c).cast("timestamp_ntz") for c in ("review_creation_date", "review_answer_timestamp") if c in df.columns}
    df = df.withColumns(times).distinct()
    return write_table(df, target).select("review_id", "order_id", "review_score", "review_creation_date").distinct()
