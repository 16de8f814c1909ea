"""Session settings and the shared work folder.

Jobs that publish tables, keep streaming checkpoints or cut lineage need a folder that
every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; ``work_dir`` reads it from the session and only falls back
to a fresh local folder when nothing is configured (a local session, as in tests).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session should carry: UTC so dates never shift, AQE so joins and
# skewed partitions are re-planned from runtime sizes, and streaming state kept in
# RocksDB so state larger than memory spills to local disk and checkpoints incrementally.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

OUTPUT_DIR_CONF = "ledgerloom.output.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "ledgerloom") -> SparkSession:
    """A local session for tests and single-machine runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session-level settings the jobs rely on (time zone, AQE, dynamic overwrite)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables that all executors share.

    It is the one that the session names in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a new local folder; on a cluster executors would not see it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not (sc.master or "").startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="ledgerloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as parquet under the checkpoint folder and return it read back.

    This cuts the lineage like ``checkpoint()`` but computes the plan a single time
    (a reliable RDD checkpoint of an unpersisted plan computes it twice), and the result
    sits on the shared storage, so a lost executor does not lose it. The shuffle files of
    the plan go once it is written; else they stay until the driver collects its garbage.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/ledgerloom-{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.parquet(path)


def work_dir(spark: SparkSession) -> str:
    """Root folder for published tables, logs and stream checkpoints.

    ``ledgerloom.output.dir`` wins when set; otherwise it is the folder ``ledgerloom`` in the
    one that ``spark.checkpoint.dir`` names, so another application finds the same tables.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    root = shared.rstrip("/") + "/ledgerloom"
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named output under the work folder."""
    return "/".join([work_dir(spark), *parts])


def source_tag(folder: str) -> str:
    """Short stable name for an input folder, so outputs of different sources never mix."""
    base = os.path.basename(folder.rstrip("/")) or "root"
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:8]
    return f"{base}-{digest}"


def local_path(path: str) -> str | None:
    """The local file-system path behind a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)
