"""Session settings and the shared working folder.

All times in the pipeline are UTC, so every job pins the session time zone.  Streams,
materialised intermediates and replay outputs live below the folder the cluster names in
``spark.checkpoint.dir``: it is shared by the driver and every executor, so a lost executor
or a restarted job finds its state again.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a production session of this pipeline should carry.  Adaptive execution re-plans
# joins and shuffles at run time and splits skewed join partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
    # Silver's open windows live in RocksDB instead of the executor heap, so state can
    # grow past memory with millions of customers; commits upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def builder(master: str | None = None, app_name: str = "saleslake",
            shuffle_partitions: int | None = None, conf: dict[str, str] | None = None):
    """A ``SparkSession.Builder`` with the pipeline's settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(key, value)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: day keys, hour buckets and text times assume it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised tables.

    Read from the session: the checkpoint directory set on the context, else the
    ``spark.checkpoint.dir`` setting.  Only a local-mode session, where driver and
    executors share one machine, falls back to a new temporary folder; a cluster session
    without the setting is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="saleslake-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder, for one run's tables and checkpoints."""
    return f"{shared_dir(spark)}/saleslake-runs/{label}-{uuid.uuid4().hex[:12]}"
