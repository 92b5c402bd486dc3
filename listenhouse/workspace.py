"""Shared scratch locations and file-system checks.

Jobs that need somewhere to write intermediate folders, quarantines or a fresh
database put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path. Only when a session has
no checkpoint folder at all (a local test session) is one created.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up only if it is unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    local = tempfile.mkdtemp(prefix="listenhouse-")
    sc.setCheckpointDir(local)
    return local


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/listenhouse/{label}-{uuid.uuid4().hex[:12]}"


def fresh_database_name(label: str = "warehouse") -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when anything exists at ``path`` (file or folder, on any Hadoop file system)."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI that ``_metadata.file_path`` reports."""
    fs, hpath = _hadoop_path(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def is_passed_over(name: str) -> bool:
    """True for names of files and folders that Spark's readers leave out."""
    if name.startswith(("_metadata", "_common_metadata")):
        return False
    return name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_")


def passed_over(spark: SparkSession, tree: str) -> tuple[list[str], list[str]]:
    """Folders and files below ``tree`` that a recursive scan of it leaves out.

    A scan that also starts from these folders finds all their files, but for those that are
    listed here themselves.
    """
    fs, root = _hadoop_path(spark, tree)
    path_type = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    start = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(fs.makeQualified(root).toString()).rstrip("/"))
    folders, files, depth = [], [], f"{start}/"
    while len(fs.globStatus(path_type(f"{depth}*"))):
        for pattern in ("[_.]*", "*._COPYING_"):
            for status in fs.globStatus(path_type(depth + pattern)):
                name = status.getPath().getName()
                if is_passed_over(name) and (pattern != "*._COPYING_" or name[0] not in "_."):
                    (folders if status.isDirectory() else files).append(str(status.getPath().toString()))
        depth += "*/"
    return folders, files
