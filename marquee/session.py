"""Session settings and the shared working folder.

Jobs that write tables (snapshots, logs, stream checkpoints) need a folder
that every executor can reach. The library takes it from the session's
``spark.checkpoint.dir``; only when that is unset (local runs and tests) does it
create a scratch folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: calendar days and years are UTC, AQE
# re-plans joins and coalesces shuffle partitions at runtime, skewed joins
# are split. A shuffled rating takes 7 bytes, but 60 and more in a sort, so
# coalesced partitions are kept small.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Streaming state lives in RocksDB, so keyed state (one entry per title, day
# or de-duplication key) spills to local disk instead of the executor heap.
# It applies to new checkpoints; an existing checkpoint keeps its provider.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marquee", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **STATE_STORE, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job needs (UTC calendar, AQE, state store).

    A state store provider the application set when it built its session is
    kept; otherwise new streaming queries use RocksDB.
    """
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    launch_conf = spark.sparkContext.getConf()
    for key, value in STATE_STORE.items():
        if not launch_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the cluster sets it. In local mode a
    new scratch folder is created and registered instead; on a cluster an
    unset setting is an error, since executors cannot share a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="marquee-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` and ALS have a directory to use."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    root = ensure_checkpoint_dir(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
