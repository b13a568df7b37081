"""Session defaults and the shared work folder.

Jobs that store tables (star build, reports, merges, streams) write below the
folder the cluster names in ``spark.checkpoint.dir``; that folder must be on
shared storage so that any executor and a restarted driver can read it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every bankstar job relies on: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

HOT_KEY_ROWS_CONF = "spark.bankstar.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000


def build_session(master: str | None = None, app_name: str = "bankstar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a fresh private folder, so that tests
    and single-machine runs work; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; bankstar needs a shared folder "
            "(for example on HDFS or object storage) to store tables and checkpoints")
    folder = tempfile.mkdtemp(prefix="bankstar-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for job outputs."""
    return "/".join([checkpoint_root(spark), "bankstar", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def hot_key_rows(spark: SparkSession) -> int:
    """Rows above which one join key is treated as hot and salted."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
