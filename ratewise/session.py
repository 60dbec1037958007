"""Session construction and the shared work folder.

Every job that writes results, checkpoints or model tables puts them under one
root folder.  On a cluster that root is the shared folder named by
``spark.checkpoint.dir``; only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.ratewise.workspace"


def local_session(app: str = "ratewise", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def workspace(spark: SparkSession) -> str:
    """Root folder for outputs and checkpoints of this session.

    Order of preference: ``spark.ratewise.workspace``, the session's
    ``spark.checkpoint.dir`` (or the directory set through
    ``SparkContext.setCheckpointDir``), and, for a local master only, a new
    temporary folder that is then also registered as the checkpoint directory.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.ratewise.workspace) to a shared folder; "
            "a cluster job cannot use a machine-local temporary folder"
        )
    root = tempfile.mkdtemp(prefix="ratewise-")
    sc.setCheckpointDir(root + "/checkpoints")
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: reuse the configured folder or derive one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or workspace(spark) + "/checkpoints")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique output folder for one run of job ``name``."""
    return f"{workspace(spark)}/ratewise-runs/{name}-{uuid.uuid4().hex[:12]}"
