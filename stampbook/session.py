"""SparkSession creation and utilities."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Result = TypeVar("Result")


def start_session(app_name: str = "stampbook") -> SparkSession:
    """Get or create a UTC session that forces skew join optimization, even if it adds a shuffle.

    The master, memory and connectors are configured through spark-submit.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", True)
        .getOrCreate()
    )


def is_local_master(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scoped_conf(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Clone the session with its views and functions, isolating its config from other threads."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    # Spark copies views lazily on first catalog access, so trigger that now.
    cloned_session.catalog.currentDatabase()
    for key, value in overrides.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run independent Spark actions concurrently so one with few tasks leaves no executors idle.

    If `max_workers` is 1, they run sequentially and stop at the first failure.
    """
    if max_workers <= 1 or len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with `schema` that the optimizer prunes from joins and unions."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(null_cols).filter(F.lit(False))
