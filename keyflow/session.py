"""Session helpers: a configured SparkSession and the shared working folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep streaming state need
a folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced. Only
a local-mode session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "keyflow",
    shuffle_partitions: int = 8,
    max_partition_bytes: str = "128m",
):
    """A session tuned for these jobs; on a cluster pass the cluster's master.

    ``shuffle_partitions`` is the starting number of shuffle partitions (AQE
    coalesces small ones) and the fixed number of state partitions of a new
    streaming aggregate; ``max_partition_bytes`` the size of an input split.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        # Checkpoint only the state that changed in each micro-batch.
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering it with the context if needed.

    Uses ``spark.checkpoint.dir`` when set. A local-mode session without it
    gets a fresh private folder; a cluster session without it is an error,
    since a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
            )
        configured = tempfile.mkdtemp(prefix="keyflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "keyflow-runs", job, uuid.uuid4().hex)
