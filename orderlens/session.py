"""Where jobs keep what they write.

A cluster names one shared folder for checkpoints in ``spark.checkpoint.dir``.
Jobs that publish results or keep state put them under
``spark.orderlens.outputRoot`` when that is set, else under a folder in the
checkpoint folder, else under the session's warehouse folder
(``spark.sql.warehouse.dir``), so every executor and every rerun sees the
same files.  The checkpoint folder is only set here when the session has
none.  Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.orderlens.outputRoot"
CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


class NoSharedFolderError(RuntimeError):
    """Neither an output root nor a checkpoint folder is configured."""


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session."""
    root = _conf(spark, CHECKPOINT_CONF)
    if not root:
        raise NoSharedFolderError(
            f"set {CHECKPOINT_CONF} (or {OUTPUT_ROOT_CONF}) to a folder all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder (set only when unset)."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = _conf(spark, CHECKPOINT_CONF)
        sc.setCheckpointDir(configured or f"{output_root(spark)}/checkpoints")


def output_root(spark: SparkSession) -> str:
    """Root under which jobs publish results and keep persistent tables."""
    root = _conf(spark, OUTPUT_ROOT_CONF)
    if root:
        return root.rstrip("/")
    checkpoints = _conf(spark, CHECKPOINT_CONF)
    if checkpoints:
        return f"{checkpoints.rstrip('/')}/orderlens"
    warehouse = _conf(spark, WAREHOUSE_CONF)
    if warehouse:
        return f"{warehouse.rstrip('/')}/orderlens"
    raise NoSharedFolderError(
        f"set {OUTPUT_ROOT_CONF} or {CHECKPOINT_CONF} to a folder all executors share")


def run_id() -> str:
    """A fresh, sortable name for one run's private folders."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the output root for one run of ``purpose``."""
    return f"{output_root(spark)}/runs/{purpose}/{run_id()}"


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop filesystem that holds ``path``, and ``path`` as one of its paths."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path
