"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import hashlib
import re
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Directories created by this run. Nothing else is ever deleted.
_own_folders: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a directory in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a hash of the names, sizes and modification times of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{folder} does not exist")
    file_iterator = fs.listFiles(hadoop_path, True)
    file_metadata = []
    while file_iterator.hasNext():
        status = file_iterator.next()
        file_metadata.append(
            (status.getPath().getName(), status.getLen(), status.getModificationTime())
        )
    return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()[:16]


def register_owned_dir(spark: SparkSession, folder: str) -> None:
    """Register a directory as owned by this run before writing to it, unless it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        _own_folders.add(folder)


def remove_dir_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a directory only if this run created it, and return whether it was deleted."""
    if folder not in _own_folders:
        return False
    _own_folders.remove(folder)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.delete(hadoop_path, True)


def create_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_temp_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory in a single operation. Raise ``FileExistsError`` if the target exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise (
            FileExistsError(target)
            if fs.exists(target_path)
            else OSError(f"cannot rename {source}")
        )
