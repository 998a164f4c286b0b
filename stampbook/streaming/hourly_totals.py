"""Hourly totals of the transaction feed, updated as late data arrives."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stampbook.feeds import TRANSACTIONS
from stampbook.functions.amounts import sum_counts, sum_money
from stampbook.functions.dates import truncate_to_hour
from stampbook.snapshot import Snapshot
from stampbook.storage.keyed_table import KeyedTable
from stampbook.storage.scratch import create_temp_folder
from stampbook.streaming.batches import start_upserts
from stampbook.streaming.replay import replay

TOTALS_SCHEMA = """
    hour_start timestamp_ntz, txn_type string, row_count bigint, points bigint,
    retail_value decimal(22,2), last_ins_dt date
"""


def totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the totals table maintained by the stream in `folder`."""
    return KeyedTable(spark, folder, TOTALS_SCHEMA, ["hour_start", "txn_type"])


def start_hourly_totals(
    transactions: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains totals by hour and transaction type, including duplicates."""
    totals = (
        transactions.filter(F.col("activity_timestamp").isNotNull())
        .groupBy(
            truncate_to_hour("activity_timestamp").alias("hour_start"),
            F.col("transaction_external_reference").alias("txn_type"),
        )
        .agg(
            F.count("*").alias("row_count"),
            sum_counts("transaction_point_value").alias("points"),
            sum_money("transaction_retail_value").alias("retail_value"),
            F.max("ins_dt").alias("last_ins_dt"),
        )
    )
    return start_upserts(totals, totals_table(transactions.sparkSession, folder), every)


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged transactions, with a restart midway, and return the stored totals."""
    folder = create_temp_folder(spark, "hourly-totals")
    replay(
        Snapshot(spark, data_dir),
        [TRANSACTIONS],
        partial(start_hourly_totals, folder=folder),
    )
    return totals_table(spark, folder).read()


HOURLY_TOTALS_SQL = """
SELECT date_trunc('hour', activity_timestamp) AS hour_start,
       transaction_external_reference AS txn_type, count(*) AS row_count,
       coalesce(sum(transaction_point_value), 0)::BIGINT AS points,
       coalesce(sum(transaction_retail_value), 0)::DECIMAL(22, 2) AS retail_value,
       max(ins_dt) AS last_ins_dt
FROM staged_transactions WHERE activity_timestamp IS NOT NULL
GROUP BY hour_start, txn_type
"""
