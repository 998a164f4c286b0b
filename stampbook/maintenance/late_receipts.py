"""Repair a daily fact table with receipts staged on other load dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.feeds import filter_by_load_date
from stampbook.operators.id_filter import prefilter_by_ids
from stampbook.operators.joins import SkewedRows, salted_join
from stampbook.snapshot import LOAD_DATE, Snapshot
from stampbook.star.dimensions import build_registration_dim
from stampbook.star.fact import (
    FACT_SCHEMA,
    prepare_receipts,
    join_daily_feeds,
    fact_rows,
    fact_sql,
    join_fact_inputs,
)
from stampbook.storage.keyed_table import KeyedTable
from stampbook.storage.scratch import materialize, create_temp_folder
from stampbook.storage.warehouse import publish, create_temp_warehouse


def get_repairable_fact_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a daily fact table that also stores the load date of each row's receipt."""
    return KeyedTable(
        spark, folder, f"{FACT_SCHEMA}, receipt_ins_dt date", ["rtl_txn_key"]
    )


def load_daily_fact(
    table: KeyedTable,
    transactions: DataFrame,
    receipts: DataFrame,
    regis_dim: DataFrame,
    run_date: date,
) -> None:
    """Overwrite the table with the run date's fact rows, using the daily load's logic."""
    joined = join_daily_feeds(transactions, receipts, regis_dim, run_date)
    table.replace(fact_rows(joined, also=["receipt_ins_dt"]))


def merge_cross_date_receipts(
    table: KeyedTable,
    transactions: DataFrame,
    receipts: DataFrame,
    regis_dim: DataFrame,
    run_date: date,
) -> None:
    """Insert a row for each match between a run-date transaction and a receipt from another date.

    Only changes are written, so existing rows keep their keys. The merge is idempotent per
    transaction and receipt load date. A "no receipt" placeholder row is deleted once its
    transaction has a receipt.
    """
    txn_key = ["app_transaction_id"]
    merge_key = ["app_transaction_id", "receipt_ins_dt"]
    stored = table.read().select(
        F.col("txn_id").cast("bigint").alias("app_transaction_id"),
        "receipt_ins_dt",
        "rtl_txn_key",
    )
    daily_transactions = filter_by_load_date(transactions, run_date)

    # Materialize the small subset for this date's transactions to scan the receipt history once.
    is_other_date = F.col("receipt_ins_dt") != F.lit(run_date)
    candidates = prefilter_by_ids(
        prepare_receipts(receipts).filter(is_other_date), daily_transactions, *txn_key
    )
    late_receipts = materialize(candidates, "late")

    already_merged = stored.filter(is_other_date).select(merge_key).distinct()
    new_receipts = salted_join(late_receipts, already_merged, merge_key, "left_anti")
    joined = join_fact_inputs(
        SkewedRows(daily_transactions, txn_key), new_receipts, regis_dim
    )
    inserts = fact_rows(joined, also=["receipt_ins_dt"]).withColumn(
        "outdated", F.lit(False)
    )

    placeholders = stored.filter(F.col("receipt_ins_dt").isNull())
    deletes = salted_join(
        placeholders, late_receipts.select(txn_key).distinct(), txn_key, "left_semi"
    ).select("rtl_txn_key", F.lit(True).alias("outdated"))
    table.upsert(
        inserts.unionByName(deletes, allowMissingColumns=True), deleted="outdated"
    )


def merge_late_receipts(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Load the run date's fact table, then merge in receipts from all other dates."""
    snapshot = Snapshot(spark, data_dir)
    extract = filter_by_load_date(snapshot.registrations, run_date)
    regis_dim = publish(
        create_temp_warehouse(spark), "REGIS_DIM", build_registration_dim(extract)
    )
    table = get_repairable_fact_table(spark, create_temp_folder(spark, "fact"))
    load_daily_fact(
        table, snapshot.transactions, snapshot.receipts, regis_dim, run_date
    )
    merge_cross_date_receipts(
        table, snapshot.transactions, snapshot.receipts, regis_dim, run_date
    )
    return table.read()


REPAIRED_FACT_SQL = fact_sql(
    transactions=f"SELECT * FROM staged_transactions WHERE ins_dt = DATE '{LOAD_DATE}'",
    receipts=f"""
        SELECT * EXCLUDE (ins_dt), ins_dt AS receipt_ins_dt, DATE '{LOAD_DATE}' AS ins_dt
        FROM staged_receipts
    """,
    registrations="SELECT * FROM staged_registrations",
    also="receipt_ins_dt",
)
