"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names directly under ``directory``, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def file_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Map each Parquet file name directly under ``directory`` to its size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    entries = (
        (status.getPath().getName(), status) for status in fs.listStatus(hadoop_path)
    )
    return {
        name: status.getLen() for name, status in entries if name.endswith(".parquet")
    }


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file atomically. Raises ``FileExistsError`` if ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


class TemporaryFolder:
    """A new directory under ``parent_dir``, deleted on application exit unless ``keep`` is called."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str = "tmp"):
        self.path = f"{parent_dir}/{label}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def keep(self) -> None:
        self._system.cancelDeleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def remove_entry(self, relative_path: str) -> None:
        """Delete a file or subdirectory within this directory."""
        self._system.delete(self._location.suffix(f"/{relative_path}"), True)


@contextmanager
def publishing_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and, on success, atomically rename it to the new directory ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_dir = TemporaryFolder(
        spark, fs.makeQualified(hadoop_path).getParent().toString(), "_"
    )
    try:
        yield (staging_path := f"{temp_dir.path}/folder")
        if fs.exists(hadoop_path) or not fs.rename(
            _resolve_hadoop_path(spark, staging_path)[1], hadoop_path
        ):
            raise FileExistsError(path)
    finally:
        temp_dir.remove()
