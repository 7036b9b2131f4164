"""Session setup and the shared work folder used for stored tables and checkpoints."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "arrivalake.lake.root"


def build_session(master: str | None = None, app: str = "arrivalake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC, ANSI mode and no web UI."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none and runs in local mode, a fresh folder is made and set;
    on a cluster an unset folder is an error, because a machine-local path would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="arrivalake-ckpt-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Root for stored tables: ``arrivalake.lake.root`` if set, else under the checkpoint folder."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/arrivalake"


def lake_for(spark: SparkSession, source_root: str) -> str:
    """A processed-zone folder dedicated to one raw input folder, so reruns replace their own output."""
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/lake-{tag}"
