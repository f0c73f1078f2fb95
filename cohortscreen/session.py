"""Session helpers: where jobs keep their own output and state.

Jobs that write (saved results, exports, stream state) place their folders under the
shared folder the cluster names in ``spark.checkpoint.dir``. A machine-local temporary
folder would be lost with its executor, so there is no such fallback on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from the session.

    ``spark.checkpoint.dir`` is used when set, else the checkpoint folder set on the
    SparkContext. In local mode with neither, a fresh folder is made and set as the
    checkpoint folder, as tests do; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="cohortscreen-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")


def new_work_path(spark: SparkSession, job: str) -> str:
    """A path that does not exist yet, for one run of ``job``."""
    return f"{shared_root(spark)}/cohortscreen/{job}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jpath, fs = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def qualified_path(spark: SparkSession, path: str) -> str:
    """The absolute path within its file system, without the system's name."""
    jpath, fs = _fs_path(spark, path)
    return fs.makeQualified(jpath).toUri().getPath().rstrip("/")


def new_run_id() -> str:
    """An id for one run; the leading letter keeps partition discovery from reading it as a number."""
    return "r" + uuid.uuid4().hex


def rename_path(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder on the cluster's file system (atomic on HDFS and local disks)."""
    src, fs = _fs_path(spark, source)
    dst, _ = _fs_path(spark, target)
    return bool(fs.rename(src, dst))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (a staging folder), recursively."""
    jpath, fs = _fs_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
