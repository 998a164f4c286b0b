"""Unmatched receipts and the arrival lag between transactions and their receipts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.functions.receipts import receipt_txn_id
from stampbook.operators.joins import salted_join
from stampbook.snapshot import Snapshot

_OUTPUT_COLUMNS = ("sblp_transaction_id", "loyalty_id", "receipt_status", "ins_dt")


def find_unmatched_receipts(receipts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return receipts that have no matching transaction on their load date, with the reason."""
    load_dates = transactions.groupBy("app_transaction_id").agg(
        F.collect_set("ins_dt").alias("txn_dates")
    )
    keyed_receipts = receipts.select(
        *_OUTPUT_COLUMNS, receipt_txn_id().alias("app_transaction_id")
    )
    joined_df = salted_join(
        keyed_receipts, load_dates, ["app_transaction_id"], "left", "loyalty_id"
    )
    is_matched = F.coalesce(
        F.array_contains("txn_dates", F.col("ins_dt")), F.lit(False)
    )
    first_txn_dt = F.array_min("txn_dates")
    reason = (
        F.when(F.col("app_transaction_id").isNull(), "bad_id")
        .when(F.col("txn_dates").isNull(), "no_transaction")
        .when(first_txn_dt < F.col("ins_dt"), "late")
        .otherwise("early")
    )
    return joined_df.filter(~is_matched).select(
        *_OUTPUT_COLUMNS, reason.alias("reason"), first_txn_dt.alias("first_txn_dt")
    )


def compute_arrival_lags(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute the distribution of days from a transaction's first load to its first receipt."""
    txn_dates = transactions.select(
        "app_transaction_id", F.col("ins_dt").alias("txn_dt")
    )
    receipt_dates = receipts.select(
        receipt_txn_id().alias("app_transaction_id"),
        F.col("ins_dt").alias("receipt_dt"),
    )
    lags = (
        txn_dates.unionByName(receipt_dates, allowMissingColumns=True)
        .groupBy("app_transaction_id")
        .agg(F.datediff(F.min("receipt_dt"), F.min("txn_dt")).alias("lag_days"))
        .dropna()
    )
    # This leaves one row per lag value, so the unpartitioned windows below stay small.
    lag_counts = lags.groupBy("lag_days").agg(F.count("*").alias("transactions"))
    running_window = Window.orderBy("lag_days")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("transactions").over(running_window) / F.sum("transactions").over(
        total_window
    )
    return lag_counts.withColumn("cumulative_share", share)


def unloaded_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged receipts that are not included in any daily fact load."""
    snapshot = Snapshot(spark, data_dir)
    return find_unmatched_receipts(snapshot.receipts, snapshot.transactions)


def receipt_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long a load would have to wait for late-arriving receipts."""
    snapshot = Snapshot(spark, data_dir)
    return compute_arrival_lags(snapshot.transactions, snapshot.receipts)


UNMATCHED_RECEIPTS_SQL = f"""
SELECT {", ".join(_OUTPUT_COLUMNS)},
       CASE WHEN app_transaction_id IS NULL THEN 'bad_id'
            WHEN first_txn_dt IS NULL THEN 'no_transaction'
            WHEN first_txn_dt < ins_dt THEN 'late' ELSE 'early' END AS reason,
       first_txn_dt
FROM (SELECT *, {sql.RECEIPT_ID} AS app_transaction_id FROM staged_receipts)
ANTI JOIN staged_transactions USING (app_transaction_id, ins_dt)
LEFT JOIN (
    SELECT app_transaction_id, min(ins_dt) AS first_txn_dt FROM staged_transactions GROUP BY 1
) USING (app_transaction_id)
"""

ARRIVAL_LAGS_SQL = f"""
SELECT (receipt_dt - txn_dt)::INT AS lag_days, count(*) AS transactions,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT app_transaction_id AS id, min(ins_dt) AS txn_dt FROM staged_transactions GROUP BY 1)
JOIN (SELECT {sql.RECEIPT_ID} AS id, min(ins_dt) AS receipt_dt FROM staged_receipts GROUP BY 1)
    USING (id)
GROUP BY lag_days
"""
