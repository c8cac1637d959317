"""Spark session settings the library relies on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every session running these jobs should carry: adaptive execution with
# partition coalescing and skew-join splitting, timestamps read without zone, and the
# keys that streams remember kept on disk, as they outgrow an executor's memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "mercata", conf: dict[str, str] | None = None
) -> SparkSession:
    """A local session for trying the library on one machine."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    b = b.config("spark.sql.session.timeZone", "UTC")
    b = b.config("spark.driver.memory", os.environ.get("MERCATA_DRIVER_MEMORY", "8g"))
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the folder the session already has (`spark.checkpoint.dir` or one set on
    the context). Only a local-mode session without one gets a fresh temporary
    folder; on a cluster a missing setting is an error, because a node-local
    folder would not survive the loss of that node.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running global rankings")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mercata-ckpt-"))
    return sc.getCheckpointDir()
