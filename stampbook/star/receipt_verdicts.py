"""Accumulating snapshot fact that tracks each scanned transaction from first receipt to verdict.

The transaction fact only shows a receipt's status as of its load date. A pending receipt is
usually redelivered with its review verdict days later, and this table links the two records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.functions.receipts import receipt_txn_id
from stampbook.snapshot import Snapshot
from stampbook.storage.warehouse import publish, create_temp_warehouse

# In ascending order of precedence, used to break ties between verdicts on the same load date.
REVIEW_STATUSES = ("APPROVED", "REJECTED", "FLAGGED")


def build_receipt_milestones(receipts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row per transaction id in `receipts`, with the load date of each milestone.

    `verdict` is the latest verdict. `days_to_verdict` runs from the first receipt to the first
    verdict, and `overturned` is true if verdicts differed. Milestones not yet reached are null.
    The feeds are unioned and aggregated together, so duplicate ids cause no join fan-out.
    """
    status = F.col("receipt_status")
    receipt_dt = F.col("receipt_dt")
    receipt_df = receipts.select(
        receipt_txn_id().alias("txn_id"), status, F.col("ins_dt").alias("receipt_dt")
    )
    txn_df = transactions.select("app_transaction_id", "ins_dt").toDF(
        "txn_id", "txn_dt"
    )

    latest_dates = [
        F.max(F.when(status == verdict, receipt_dt)) for verdict in REVIEW_STATUSES
    ]
    verdict_dt = F.greatest(*latest_dates)
    latest_verdicts = [
        F.when(dt == verdict_dt, verdict)
        for verdict, dt in zip(REVIEW_STATUSES, latest_dates)
    ]
    first_verdict_dt = F.min(F.when(status.isin(*REVIEW_STATUSES), receipt_dt))
    return (
        receipt_df.unionByName(txn_df, allowMissingColumns=True)
        .groupBy("txn_id")
        .agg(
            F.count(receipt_dt).alias("receipts"),
            F.min("txn_dt").alias("txn_dt"),
            F.min(receipt_dt).alias("first_receipt_dt"),
            F.min(F.when(status == "PENDING", receipt_dt)).alias("pending_dt"),
            verdict_dt.alias("verdict_dt"),
            F.coalesce(*reversed(latest_verdicts)).alias("verdict"),
            F.datediff(first_verdict_dt, F.min(receipt_dt)).alias("days_to_verdict"),
            (F.size(F.array_compact(F.array(*latest_dates))) > 1).alias("overturned"),
        )
        .filter(F.col("txn_id").isNotNull() & (F.col("receipts") > 0))
    )


def load_receipt_verdict_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the receipt verdict fact table from staged receipts and transactions."""
    snapshot = Snapshot(spark, data_dir)
    milestones_df = build_receipt_milestones(snapshot.receipts, snapshot.transactions)
    return publish(create_temp_warehouse(spark), "RECEIPT_VERDICT_FCT", milestones_df)


RECEIPT_MILESTONES_SQL = f"""
WITH scan AS (
    SELECT {sql.RECEIPT_ID} AS txn_id, ins_dt, receipt_status AS status,
           list_position({list(REVIEW_STATUSES)}, receipt_status) AS severity
    FROM staged_receipts WHERE txn_id IS NOT NULL
)
SELECT txn_id, count(*) AS receipts,
       (SELECT min(ins_dt) FROM staged_transactions WHERE app_transaction_id = txn_id) AS txn_dt,
       min(ins_dt) AS first_receipt_dt, min(ins_dt) FILTER (status = 'PENDING') AS pending_dt,
       max(ins_dt) FILTER (severity > 0) AS verdict_dt,
       last(status ORDER BY ins_dt, severity) FILTER (severity > 0) AS verdict,
       (min(ins_dt) FILTER (severity > 0) - min(ins_dt))::INT AS days_to_verdict,
       count(DISTINCT severity) > 1 AS overturned
FROM scan GROUP BY txn_id
"""
