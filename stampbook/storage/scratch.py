"""Temporary folders in the cluster's shared checkpoint directory, which survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stampbook.session import is_local_master
from stampbook.storage.files import ManagedFolder

_temp_folders: list[ManagedFolder] = []


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may lack it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_master(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stampbook-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors. It is deleted on process exit."""
    _temp_folders.append(folder := _create_managed_folder(spark, label))
    return folder.path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    This truncates the lineage, freezes generated values, and gives later joins accurate size stats.
    """
    return _stored(rows, create_temp_folder(rows.sparkSession, label))


@contextmanager
def temporary_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the data when the context exits."""
    folder = _create_managed_folder(rows.sparkSession, label)
    try:
        yield _stored(rows, folder.path)
    finally:
        folder.remove()


@contextmanager
def removing_work_folders() -> Iterator[None]:
    """On exit, delete temporary folders created in this context. Consume or save results first."""
    initial_count = len(_temp_folders)
    try:
        yield
    finally:
        while len(_temp_folders) > initial_count:
            _temp_folders.pop().remove()


def _create_managed_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(
        spark, f"{get_shared_root(spark)}/stampbook/{label}-{uuid4().hex}"
    )
    folder.remove_on_exit()
    return folder


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
