"""Session construction and the shared work folder.

Jobs that cut lineage or land intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``: a folder on one machine is not visible
to executors elsewhere. Only in local mode, where there is one machine, may it be unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", app_name: str = "roadwatch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """A session with the settings the library is tuned for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and turns joins whose measured side is small into broadcast
    joins. The session zone is UTC, which is how passage instants are stored.
    With ``rocksdb_state`` streaming state lives in RocksDB, off the JVM heap
    and spilling to local disk, so long-running window and de-duplication
    state can outgrow memory; it costs more per micro-batch on small inputs.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session does not name one: writing intermediate tables to
    a folder that only one machine sees would lose them with that machine.
    """
    value = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        # In local mode driver and executors share one machine, so a fresh
        # local folder is reachable by all of them.
        value = tempfile.mkdtemp(prefix="roadwatch-")
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; set it to a folder every executor can reach")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured folder as the RDD checkpoint folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run, under the shared work folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
