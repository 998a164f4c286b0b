"""Marker file and listing helpers for any Spark file system: local, HDFS or an object store."""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stampbook.session import create_empty_df


def child(folder: str, name: str) -> str:
    """Return a feed or table path under `folder`, validating `name` to prevent path traversal."""
    if not re.fullmatch(r"[^\W_][\w.-]*", name):
        raise ValueError(f"{name!r} cannot name a folder in {folder}")
    return f"{folder}/{name}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        entry.getPath().getName() for entry in fs.listStatus(hadoop_path, glob_filter)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file to a temporary path, then rename it once complete."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text, "utf-8"))
    _move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _move(spark: SparkSession, path: str, to: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, to) or not fs.rename(hadoop_path, _get_fs_and_path(spark, to)[1]):
        raise OSError(f"Cannot move {path} to {to}")


def clear_table(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Truncate a Parquet folder without writing a `_SUCCESS` marker."""
    writer = create_empty_df(spark, schema).write.mode("overwrite")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        folder
    )


class ManagedFolder:
    """A folder created and owned by this process. The library deletes no other folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self._spark = path, spark
        self._file_system, self._location = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def hand_over(self, folder: str) -> None:
        """Move all contents into `folder` without overwriting, then delete this folder."""
        if not exists(self._spark, folder):
            return _move(self._spark, self.path, folder)
        for name in names(self._spark, self.path):
            _move(self._spark, f"{self.path}/{name}", f"{folder}/{name}")
        self.remove()

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
