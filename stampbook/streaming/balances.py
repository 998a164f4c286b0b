"""Member point balances, computed from a stream with duplicate and corrected transactions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stampbook import sql_fragments as sql
from stampbook.feeds import TRANSACTIONS
from stampbook.functions.amounts import sum_counts
from stampbook.maintenance.transactions import (
    ID_COLUMN,
    VERSION_SCHEMA,
    read_stored_versions,
)
from stampbook.snapshot import Snapshot
from stampbook.star.current import TRANSACTION_PRECEDENCE, get_current_transactions
from stampbook.storage.keyed_table import KeyedTable, id_range_partition
from stampbook.storage.scratch import create_temp_folder
from stampbook.streaming.batches import start_foreach_batch
from stampbook.streaming.replay import replay

BALANCE_SCHEMA = (
    "internal_member_id string, transactions bigint, balance bigint, earned bigint"
)
MEMBER_PARTITIONS = 16


def balance_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the balance table maintained by the stream in `folder`."""
    member_col = "internal_member_id"
    partition_expr = F.pmod(F.xxhash64(member_col), F.lit(MEMBER_PARTITIONS))
    return KeyedTable(
        spark, f"{folder}/balances", BALANCE_SCHEMA, [member_col], part=partition_expr
    )


def start_balances(
    transactions: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains member balances as sums over current transaction versions."""
    return start_foreach_batch(transactions, partial(book_batch, folder), folder, every)


def book_batch(folder: str, transactions: DataFrame, batch: int) -> None:
    """Apply a micro-batch to the balances: add each new version and subtract the one it replaces.

    Balances are written before the versions table. A failure between the two writes leaves the
    old versions in place, so the retry computes the same changes and skips only the balance upsert.
    """
    spark = transactions.sparkSession
    versions = KeyedTable(
        spark,
        f"{folder}/versions",
        VERSION_SCHEMA,
        [ID_COLUMN],
        part=id_range_partition(ID_COLUMN),
    )
    balances = balance_table(spark, folder)

    changes = _get_version_changes(transactions, versions)
    changes.write.mode("overwrite").parquet(f"{folder}/last-changes")
    changes = spark.read.schema(changes.schema).parquet(f"{folder}/last-changes")

    deltas = _sum_by_member(
        _compute_balance_deltas(changes, "new", 1).union(
            _compute_balance_deltas(changes, "old", -1)
        )
    )
    member_ids = deltas.select("internal_member_id")
    old_balances = balances.read(member_ids, balances.parts_of(member_ids))
    new_balances = _sum_by_member(old_balances.union(deltas)).withColumn(
        "closed", F.col("transactions") == 0
    )
    balances.upsert(new_balances, batch, deleted="closed")
    versions.upsert(changes.select("app_transaction_id", "new.*"), batch)


def stream_member_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged transactions, with a restart midway, and return the stored balances."""
    folder = create_temp_folder(spark, "balances")
    replay(
        Snapshot(spark, data_dir),
        [TRANSACTIONS],
        partial(start_balances, folder=folder),
    )
    return balance_table(spark, folder).read()


def _get_version_changes(transactions: DataFrame, versions: KeyedTable) -> DataFrame:
    """Return the `new` and `old` version of each changed transaction; `old` is null for inserts."""
    version = F.struct(*TRANSACTION_PRECEDENCE)
    incoming = get_current_transactions(transactions).select(
        ID_COLUMN, version.alias("new")
    )
    existing = read_stored_versions(versions, transactions).select(
        ID_COLUMN, version.alias("old")
    )
    joined = incoming.join(existing, ID_COLUMN, "left")
    return joined.filter(F.col("old").isNull() | (F.col("new") > F.col("old")))


def _compute_balance_deltas(
    changes: DataFrame, version_col: str, sign: int
) -> DataFrame:
    points = F.col("transaction_point_value").cast("bigint")
    member_transactions = changes.select(f"{version_col}.*").filter(
        F.col("internal_member_id").isNotNull()
    )
    return member_transactions.select(
        "internal_member_id",
        F.lit(sign).alias("transactions"),
        (sign * points).alias("balance"),
        (sign * F.greatest(points, F.lit(0))).alias("earned"),
    )


def _sum_by_member(df: DataFrame) -> DataFrame:
    totals = [
        sum_counts(name).alias(name) for name in ("transactions", "balance", "earned")
    ]
    return df.groupBy("internal_member_id").agg(*totals)


BALANCES_SQL = f"""
SELECT internal_member_id, count(*) AS transactions,
       coalesce(sum(transaction_point_value), 0)::BIGINT AS balance,
       sum(greatest(transaction_point_value, 0))::BIGINT AS earned
FROM ({sql.CURRENT_TRANSACTIONS}) WHERE internal_member_id IS NOT NULL
GROUP BY internal_member_id
"""
