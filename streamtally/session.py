"""Session settings and the shared work folder.

Jobs that write state (stream checkpoints, stored totals, staged chunks)
put it under the folder the cluster names in ``spark.checkpoint.dir``, which
must be on shared storage so any executor and a restarted driver see it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a local master with no folder configured, a fresh temporary folder is
    created and registered as the checkpoint folder (this is the test and
    laptop case).  On a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="streamtally-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for streaming state")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/streamtally/{job}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "streamtally", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle
    partitions at run time; the UI is off; the RocksDB state store keeps
    streaming state off the JVM heap.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
