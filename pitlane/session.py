"""Session helpers: a tuned local session and the shared output location."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.pitlane.output.dir"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, ``spark.sql.shuffle.partitions`` should be sized so that a
    shuffle partition holds roughly 128-256 MB of lap rows; AQE coalesces the
    small ones at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("pitlane")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(STATE_STORE, ROCKSDB)
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    Taken from ``spark.pitlane.output.dir`` when set, else from the cluster's shared
    ``spark.checkpoint.dir``, else from the SQL warehouse folder, which must not be a local one on a
    cluster.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if ckpt:
        return ckpt.rstrip("/") + "/pitlane"
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
        raise ValueError(f"executors can't share {warehouse}: set spark.checkpoint.dir or {OUTPUT_DIR_CONF} to a shared folder")
    return warehouse + "/pitlane"


def output_path(spark: SparkSession, name: str, unique: bool = False) -> str:
    """Location of one written table; ``unique`` gives a fresh folder per run."""
    path = f"{shared_dir(spark)}/{name}"
    if unique:
        path += f"/run-{uuid.uuid4().hex[:12]}"
    return path


def work_dir(spark: SparkSession) -> str:
    """Folder for intermediate tables: the cluster's shared ``spark.checkpoint.dir`` when set."""
    ckpt = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if ckpt:
        return ckpt.rstrip("/") + "/pitlane-work"
    return shared_dir(spark) + "/work"


def together(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent jobs at once, so that short steps of one fill the cores another leaves idle; returns their results."""
    with ThreadPool(len(jobs)) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda job: job()), jobs, chunksize=1)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once to a run-unique table in the shared folder and read it back.

    Used where one job reads the same derived laps in several branches: the
    branches then scan a columnar table (with pruning and pushdown) instead
    of each repeating the de-duplication, and the lineage is cut so a lost
    executor does not force a rebuild from the raw store.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
