"""Session settings and shared-storage locations.

Jobs that must write (upserts, quarantine tables, streaming state) put their
files under the cluster's checkpoint folder, read from ``spark.checkpoint.dir``.
:func:`local_session` starts a session on one machine and gives it a local folder
if no configuration names one; on a cluster the setting must name shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pyspark
from pyspark import SparkConf
from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "wildrange") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, Arrow, no UI)."""
    builder = (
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
    )
    if SparkSession.getActiveSession() is None and not SparkConf().get(CHECKPOINT_KEY) and not _in_defaults_file(CHECKPOINT_KEY):
        builder = builder.config(CHECKPOINT_KEY, tempfile.mkdtemp(prefix="wildrange-ckpt-"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _in_defaults_file(key: str) -> bool:
    """Whether ``spark-defaults.conf``, which Spark reads as it starts, sets ``key``."""
    home = os.environ.get("SPARK_HOME") or os.path.dirname(pyspark.__file__)
    path = os.path.join(os.environ.get("SPARK_CONF_DIR") or os.path.join(home, "conf"), "spark-defaults.conf")
    if not os.path.exists(path):
        return False
    with open(path) as lines:
        return any(line.replace("=", " ").split()[:1] == [key] for line in lines)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error that names the setting if there is none."""
    current = checkpoint_dir(spark)
    if not current:
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share before the session starts")
    return current


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, or None.

    The configured value is returned as given (stable across restarts); the
    SparkContext is pointed at it so that ``DataFrame.checkpoint`` works.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        return None
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's written tables, under the shared checkpoint folder.

    ``run_id`` names a run so that a restart finds its earlier output; without
    it every call gets a new folder.
    """
    base = ensure_checkpoint_dir(spark)
    run = run_id or uuid.uuid4().hex
    return os.path.join(base, "wildrange", job, run)
