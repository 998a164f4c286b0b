"""Transaction fact history across load dates, stored in a table partitioned by load date."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.feeds import RECEIPTS, REGISTRATIONS, TRANSACTIONS
from stampbook.operators.joins import HotKeys, SkewedRows
from stampbook.session import create_empty_df
from stampbook.snapshot import Snapshot
from stampbook.star.dimensions import build_registration_dim
from stampbook.star.fact import (
    FACT_SCHEMA,
    TRANSACTION_SALT_COLUMN,
    prepare_receipts,
    fact_rows,
    fact_sql,
    join_fact_inputs,
    get_candidate_receipt_ids,
)
from stampbook.storage import files
from stampbook.storage.scratch import create_temp_folder


def build_fact_history(
    transactions: DataFrame,
    receipts: DataFrame,
    registrations: DataFrame,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Build fact rows for the given load dates (default: all), each from that date's extract.

    The load date is part of the join keys, so all dates are processed in a single pass.
    """
    date_filter = F.lit(True) if dates is None else F.col("ins_dt").isin(list(dates))
    txn_df = transactions.filter(date_filter)
    registration_dim = build_registration_dim(registrations.filter(date_filter))
    receipt_df = prepare_receipts(receipts.filter(date_filter)).withColumnRenamed(
        "receipt_ins_dt", "ins_dt"
    )
    join_keys = ["app_transaction_id"], ["app_transaction_id", "ins_dt"]
    hot_keys = HotKeys(txn_df, *join_keys)
    by_id, by_id_and_date = (
        SkewedRows(txn_df, key, TRANSACTION_SALT_COLUMN, hot_keys) for key in join_keys
    )
    matched_df = join_fact_inputs(by_id_and_date, receipt_df, registration_dim)
    unmatched_df = by_id.join(get_candidate_receipt_ids(receipts, txn_df), "left_anti")
    return fact_rows(matched_df.unionByName(unmatched_df, allowMissingColumns=True))


def reload_history(
    folder: str,
    transactions: DataFrame,
    receipts: DataFrame,
    registrations: DataFrame,
    dates: Collection[date] | None = None,
) -> None:
    """Overwrite only the history partitions for the given dates (default: all staged dates)."""
    spark = transactions.sparkSession
    files_before = {
        partition: files.names(spark, f"{folder}/{partition}")
        for partition in files.names(spark, folder, "ins_ts=*")
    }
    if files_before and dates is None:
        dates = [
            row.ins_dt for row in transactions.select("ins_dt").distinct().collect()
        ]

    fact_df = build_fact_history(transactions, receipts, registrations, dates)
    writer = fact_df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("ins_ts").parquet(folder)

    # Dynamic partition overwrite skips dates that no longer have rows, so clear those explicitly.
    for partition in (f"ins_ts={day}" for day in dates or ()):
        if files_before.get(partition) == files.names(spark, f"{folder}/{partition}"):
            empty_df = create_empty_df(spark, fact_df.schema).drop("ins_ts")
            empty_df.write.mode("overwrite").parquet(f"{folder}/{partition}")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read all load dates from a fact history table."""
    return spark.read.schema(FACT_SCHEMA).parquet(folder)


def backfill_transaction_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact history for every staged load date."""
    snapshot = Snapshot(spark, data_dir)
    folder = create_temp_folder(spark, "fact-history")
    reload_history(
        folder, *map(snapshot.for_load, (TRANSACTIONS, RECEIPTS, REGISTRATIONS))
    )
    return read_history(spark, folder)


FACT_HISTORY_SQL = fact_sql(
    transactions="SELECT * FROM staged_transactions",
    receipts="SELECT * FROM staged_receipts",
    registrations="SELECT * FROM staged_registrations",
)
