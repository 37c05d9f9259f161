"""Where jobs keep their state, and small file-system helpers.

Every job writes its tables, staging folders and streaming checkpoints below the
shared folder the cluster names in ``spark.checkpoint.dir``, so that any executor
can read what another one wrote and a lost executor loses nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job state, from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for tables and state"
        )
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path below the shared folder (not yet created)."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    fs, hpath = _fs_path(spark, path)
    if not fs.createNewFile(hpath):
        raise FileExistsError(path)
