"""Tables stored as immutable versions.

Nothing is ever overwritten or deleted: each write of a table goes to a new
folder `<table>/version=<time>-<random>`, and readers take the newest complete
version: one that holds the marker which Spark writes after all part files. A
rerun therefore replaces what readers see without appending to it, what a stop
part-way leaves behind is ignored, and a job may read the current version while
it writes the next one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION = "version"


def new_version_name() -> str:
    """A version name that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table: str, by: str | None = None) -> str:
    """Write `df` as a new version of `table`, with a folder for each value of the column `by` if given; returns the version's folder."""
    path = f"{table.rstrip('/')}/{VERSION}={new_version_name()}"
    df.write.mode("errorifexists").parquet(path, partitionBy=by)
    return path


def _files(spark: SparkSession, path: str):
    """A Hadoop path and the file system that it lies in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folders(spark: SparkSession, parent: str, column: str) -> list[str]:
    """Names of the folders `<column>=...` in `parent`, in order; none if `parent` is missing."""
    path, files = _files(spark, parent)
    names = (x.getPath().getName() for x in files.listStatus(path) if x.isDirectory()) if files.exists(path) else ()
    return sorted(n for n in names if n.startswith(f"{column}="))


def complete_folders(spark: SparkSession, parent: str, column: str) -> list[str]:
    """Those of folders() that were written to the end."""
    markers = ((n, *_files(spark, f"{parent}/{n}/_SUCCESS")) for n in folders(spark, parent, column))
    return [n for n, marker, files in markers if files.exists(marker)]


def newest_version_path(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest complete version of `table`, or None if it has none."""
    complete = complete_folders(spark, table.rstrip("/"), VERSION)
    return f"{table.rstrip('/')}/{complete[-1]}" if complete else None


def read_newest(spark: SparkSession, table: str) -> DataFrame | None:
    path = newest_version_path(spark, table)
    return spark.read.parquet(path) if path else None


def write_and_read(df: DataFrame, table: str, by: str | None = None) -> DataFrame:
    """Write a new version of `table` and return it as stored."""
    return df.sparkSession.read.schema(df.schema).parquet(write_version(df, table, by)).select(*df.columns)
