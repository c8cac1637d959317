"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mercata.session import ensure_checkpoint_dir


def written(df: DataFrame) -> DataFrame:
    """Stores df as Parquet under the session's checkpoint folder and reads it back.

    What follows then starts from files that outlive any executor, in the same order each time they are read.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(df: DataFrame) -> int:
    """The number of partitions that the session gives to a shuffle, chosen there to fit the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def keep_rows(df: DataFrame, keep: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The rows of df for which `keep`, called on each batch, gives True. All columns stay, and nothing is shuffled."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch)))

    return df.mapInArrow(choose, df.schema)
