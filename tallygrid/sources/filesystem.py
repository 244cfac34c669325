"""File operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they support any path that Spark can write to.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, glob: str) -> bool:
    """Return whether any file or directory matches the glob pattern."""
    fs, pattern = _resolve_hadoop_path(spark, glob)
    return bool(fs.globStatus(pattern))


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as a single string; one JVM call per entry would be much slower.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def matching_files(spark: SparkSession, glob: str) -> list[str]:
    """Return the sorted names of files matching the glob pattern, excluding directories."""
    fs, pattern = _resolve_hadoop_path(spark, glob)
    return sorted(
        s.getPath().getName() for s in fs.globStatus(pattern) or () if s.isFile()
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, which becomes visible atomically even on an object store."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Intended for small files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory. Only that directory is deleted on application exit."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory and delete it when the ``with`` block exits."""
    folder = make_temporary_folder(spark, parent, prefix)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


class ManagedPaths:
    """Track new output paths so that only paths claimed by this instance can be deleted."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._claimed: set[str] = set()

    def claim(self, path: str) -> str:
        """Register and return an output path, which must not exist yet."""
        require_absent(self._spark, path)
        self._claimed.add(path)
        return path

    def remove(self, path: str) -> None:
        """Delete a claimed file or directory."""
        self._claimed.remove(path)
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
