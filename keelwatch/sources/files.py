"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work with any storage that Spark supports.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def revealed(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` when the block succeeds.

    Readers never see partial output, and a failed write leaves existing data intact. Any previous
    directory at ``path`` is kept as a hidden sibling with a ``.replaced`` suffix.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    staging_path = f"{parent}{separator}.{name}.{uuid.uuid4().hex}"
    yield staging_path
    if exists(spark, path):
        rename(spark, path, f"{staging_path}.replaced")
    rename(spark, staging_path, path)


class OwnedFolders:
    """Tracks the directories a writer created in this run, the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def record(self, folder: str) -> None:
        """Register ``folder`` as created by this run."""
        if folder not in self._made:
            self._made.append(folder)

    def keep_newest(self, count: int) -> None:
        """Delete all but the ``count`` most recently recorded directories."""
        while len(self._made) > count:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, self._made.pop(0))
            fs.delete(hadoop_path, True)
