"""Discrepancies between transactions and their receipts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.functions.integers import to_integer
from stampbook.functions.receipts import receipt_txn_id
from stampbook.operators.versions import get_max_row_per_key
from stampbook.snapshot import Snapshot
from stampbook.star.current import get_current_transactions

# The latest load takes precedence; the other columns break ties independently of row order.
RECEIPT_PRECEDENCE = ("ins_dt", "receipt_status", "loyalty_id", "base_point_value")


def find_receipt_discrepancies(
    transactions: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return current transactions that conflict with their latest receipt.

    Flags card or point mismatches, and points awarded for a rejected receipt. Nulls never count
    as a mismatch. Both sides are deduplicated by the join key first, so the join needs no
    additional shuffle.
    """
    current_txns = get_current_transactions(transactions).withColumnRenamed(
        "app_transaction_id", "txn_id"
    )
    keyed_receipts = receipts.withColumn("txn_id", receipt_txn_id()).dropna(
        subset="txn_id"
    )
    joined_df = current_txns.join(
        get_max_row_per_key(keyed_receipts, ["txn_id"], RECEIPT_PRECEDENCE), "txn_id"
    )
    awarded_points = F.col("transaction_point_value")
    claimed_points = to_integer("base_point_value")
    is_rejected = F.col("receipt_status") == "REJECTED"
    flagged_df = joined_df.select(
        *["txn_id", "internal_member_id", "loyalty_id", "receipt_status"],
        awarded_points.alias("awarded_points"),
        claimed_points.alias("claimed_points"),
        _is_true(F.col("internal_member_id") != F.col("loyalty_id")).alias(
            "card_differs"
        ),
        _is_true(awarded_points != claimed_points).alias("points_differ"),
        _is_true(is_rejected & (awarded_points > 0)).alias("rejected_but_awarded"),
    )
    return flagged_df.filter("card_differs OR points_differ OR rejected_but_awarded")


def reconcile_receipt_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staged transactions against their receipts."""
    snapshot = Snapshot(spark, data_dir)
    return find_receipt_discrepancies(snapshot.transactions, snapshot.receipts)


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)


RECEIPT_DISCREPANCIES_SQL = f"""
WITH claim AS (
    SELECT *, {sql.RECEIPT_ID} AS txn_id FROM staged_receipts
    {sql.qualify_max_row("txn_id", RECEIPT_PRECEDENCE)}
)
SELECT txn_id, internal_member_id, loyalty_id, receipt_status,
       transaction_point_value AS awarded_points,
       {sql.cast_integer("base_point_value")} AS claimed_points,
       coalesce(internal_member_id <> loyalty_id, false) AS card_differs,
       coalesce(awarded_points <> claimed_points, false) AS points_differ,
       coalesce(receipt_status = 'REJECTED' AND awarded_points > 0, false) AS rejected_but_awarded
FROM ({sql.CURRENT_TRANSACTIONS}) JOIN claim ON txn_id = app_transaction_id
WHERE card_differs OR points_differ OR rejected_but_awarded
"""
