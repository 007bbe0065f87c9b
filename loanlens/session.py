"""Session construction and the shared scratch folder.

Jobs that write (report tables, snapshots, CSV exports, streaming sinks and
checkpoints) put their files below the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must name a shared file
system (HDFS, S3, ...), so that a lost executor's work can be recomputed and a
reliable checkpoint survives it.  When it is unset, a local session gets a
fresh temporary folder, and a cluster session stops with an error that names
the setting.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SCRATCH_NAME = "loanlens"


def build_session(
    master: str | None = None,
    app_name: str = "loanlens",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces or splits shuffle
    partitions at run time; that covers the skewed keys of the bank feed
    (one pooled account, one capital district).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Keeps what streams remember on disk, with a cache in memory.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_single_machine(master: str) -> bool:
    """Whether executors run inside the driver's process and so share its disk."""
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not is_single_machine(sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="loanlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder.

    Every call returns a new path, so concurrent or repeated runs never
    overwrite each other's files.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{SCRATCH_NAME}/{label}-{uuid.uuid4().hex[:12]}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet dataset."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
