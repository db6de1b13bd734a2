"""Session settings and storage locations shared by every job.

Jobs never invent storage paths of their own: durable outputs (stored tables,
stream checkpoints, lineage cuts) all live below the shared folder the cluster
names in ``spark.checkpoint.dir``. A separate table folder may be named with
``ballotmap.table.dir``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

TABLE_DIR_CONF = "ballotmap.table.dir"
# keeps stream state on disk instead of in executor memory
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for (AQE on, UTC clock, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName("ballotmap")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster it must be set. A local session (one machine, as in tests)
    that names none gets a fresh scratch folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="ballotmap-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def table_root(spark: SparkSession) -> str:
    """Folder holding stored tables: ``ballotmap.table.dir`` or ``<checkpoint dir>/tables``."""
    root = spark.conf.get(TABLE_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/tables"
