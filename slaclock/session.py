"""Session helpers shared by the jobs: time zone, shared work folder, table paths."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Business windows are defined in UTC; date parts must not follow a local zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present (it names shared storage).  Only in
    local mode, where the driver and executors share one machine, is a fresh
    temporary folder taken when the setting is absent.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at shared storage")
    path = tempfile.mkdtemp(prefix="slaclock-")
    log.warning("%s unset in local mode; using %s", CHECKPOINT_CONF, path)
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/slaclock/{job}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the input tables (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def table_glob(folder: str, name: str) -> str:
    """A glob naming ``<folder>/<name>.parquet`` whether it is one file or a folder.

    File streams need a folder or a glob; a glob also works for a single file.
    """
    return os.path.join(folder, f"{name}[.]parquet")
