"""Session helpers: building a session and finding the shared work folder.

Jobs that cut lineage, keep streaming state or write intermediate tables put
them under the folder named by ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage (HDFS, S3, ...); only a local-mode session
with nothing configured gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "cohortlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session (or the context's checkpoint
    folder). When neither is set and the session runs in local mode, a new
    temporary folder is created and registered; a cluster session without the
    setting is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not conf_dir:
        conf_dir = sc.getCheckpointDir()
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running cohortlens jobs on a cluster")
        conf_dir = tempfile.mkdtemp(prefix="cohortlens-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, conf_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    root = checkpoint_root(spark)
    path = f"{root}/cohortlens-runs/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for lookup tables that are both counted (to decide on a broadcast) and
    joined, so they are computed once, and a lost executor re-reads them
    instead of recomputing their inputs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
