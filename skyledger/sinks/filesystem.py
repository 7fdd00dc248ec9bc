"""Folder operations for any Hadoop-compatible file system."""

import logging
from collections.abc import Callable
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    # Looking up the fully qualified class name takes one JVM call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or folder."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/skyledger-{uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def publish_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> bool:
    """Publish ``folder`` atomically and return whether this call created it.

    ``write_fn`` writes to a hidden staging folder next to the target, which is then renamed. An existing
    target is therefore complete and is left untouched, making retries idempotent. Requires a single
    writer at a time and a file system with atomic folder renames.
    """
    fs, target_path = resolve_path(spark, folder)
    if fs.exists(target_path):
        log.info("%s is already complete", folder)
        return False
    staging_folder = f"{target_path.getParent().toString()}/_staging-{uuid4().hex}"
    _, staging_path = resolve_path(spark, staging_folder)
    try:
        write_fn(staging_folder)
        if fs.exists(target_path) or not fs.rename(staging_path, target_path):
            raise OSError(f"could not publish {folder}; is another job writing it?")
    except Exception:
        fs.delete(staging_path, True)
        raise
    return True
