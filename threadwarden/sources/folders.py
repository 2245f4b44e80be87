"""Hadoop file system utilities and shared scratch storage that survives executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Marker file for output that a rerun is allowed to replace.
_REPLACEABLE = "_REPLACEABLE"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="threadwarden-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared root."""
    return posixpath.join(get_shared_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. Raise ``OSError`` if ``target`` exists or the rename fails."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"cannot rename {source} to {target}")


def set_aside(spark: SparkSession, path: str) -> None:
    """Move a directory to a hidden sibling path that Spark ignores."""
    rename(spark, path, _hidden_sibling_path(path, "superseded"))


def write_atomically(
    spark: SparkSession,
    target: str,
    write: Callable[[str], None],
    replace: bool = False,
) -> None:
    """Call ``write`` on a hidden staging directory, then commit it by renaming it to ``target``.

    Spark ignores names starting with an underscore, so readers never see partial output. With
    ``replace``, an empty directory or earlier output marked as replaceable is moved to a hidden
    path once the new output is complete. Any other existing ``target`` raises ``FileExistsError``.
    """
    target_exists = exists(spark, target)
    names = list_names(spark, target) if target_exists else []
    if target_exists and not (replace and (not names or _REPLACEABLE in names)):
        raise FileExistsError(target)
    staging_dir = _hidden_sibling_path(target, "pending")
    write(staging_dir)
    if replace:
        fs, marker_path = _get_fs_and_path(spark, f"{staging_dir}/{_REPLACEABLE}")
        fs.createNewFile(marker_path)
    if target_exists:
        set_aside(spark, target)
    rename(spark, staging_dir, target)


def _hidden_sibling_path(path: str, state: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(
        parent, f"_{state}-{name.replace('=', '-')}-{uuid.uuid4().hex}"
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
