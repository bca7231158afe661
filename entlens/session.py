"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "entlens") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, size ``shuffle_partitions`` so one partition holds roughly
    128-256 MB of shuffled data; adaptive execution then coalesces small ones
    and splits skewed join partitions.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it.  When the
    setting is absent and Spark runs in local mode, a fresh folder is created
    and registered as the checkpoint dir; on a cluster the setting is required,
    because a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write state")
    path = tempfile.mkdtemp(prefix="entlens-checkpoint-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def saved(rows: DataFrame) -> DataFrame:
    """The rows, written to the checkpoint folder; what was shuffled to make them leaves the disk at once.

    Spark otherwise keeps shuffle files until the driver collects its garbage,
    so a job of many steps would hold those of all its steps together.
    """
    checkpoint_root(rows.sparkSession)
    conf, setting = rows.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return rows.select("*").checkpoint()  # a frame takes the setting over when it is made
    finally:
        conf.set(setting, before)
