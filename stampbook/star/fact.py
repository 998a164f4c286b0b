"""The retail transaction fact table: transactions joined to receipts and loyalty cardholders.

The grain is one row per transaction, receipt with the same load date, and dimension row for that
receipt's card. A transaction with no receipt on any date gets one row without receipt values. A
transaction whose receipts were all loaded on other dates gets no rows; `maintenance.late_receipts`
recovers those.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.feeds import RECEIPTS, filter_by_load_date
from stampbook.functions.dates import truncate_to_day
from stampbook.functions.integers import to_integer
from stampbook.functions.keys import random_key
from stampbook.functions.receipts import item_count, receipt_txn_id
from stampbook.operators.id_filter import prefilter_by_ids
from stampbook.operators.joins import HotKeys, SkewedRows
from stampbook.snapshot import LOAD_DATE, Snapshot
from stampbook.star.dimensions import build_registration_dim
from stampbook.storage.bulk_files import NULL_MARKER, read_bulk_files, write_bulk_files
from stampbook.storage.scratch import create_temp_folder
from stampbook.storage.warehouse import publish, create_temp_warehouse

FACT_SCHEMA = """
    rtl_txn_key string, txn_id string, txn_item_qty int, txn_loy_val_std_ccy int,
    txn_gross_mny_std_ccy int, txn_gross_mny_lcl_ccy decimal(12,2), mny_lcl_ccy_type_key int,
    rtl_txn_type_key string, txn_ts timestamp_ntz, txn_dt_key date, txn_tm_hour int,
    txn_tm_minute int, txn_tm_second int, chnl_key string, cnsm_id string,
    rtl_txn_ext_dec_1 string, rtl_txn_ext_dec_2 string, rtl_txn_ext_dec_3 string,
    rtl_txn_ext_char_1 string, rtl_txn_ext_char_2 string, rtl_txn_ext_char_3 string,
    rtl_txn_ext_char_4 string, rtl_txn_ext_char_5 bigint, ins_ts date
"""

# Unknown-member key for the dimensions that the feeds do not provide: currency and channel.
UNKNOWN_KEY = -1
# Used as the salt because it differs across most transactions with a duplicate or null id.
TRANSACTION_SALT_COLUMN = "activity_timestamp"


def build_transaction_fact(
    transactions: DataFrame, receipts: DataFrame, regis_dim: DataFrame, run_date: date
) -> DataFrame:
    """Build the fact rows for one load date. `receipts` must cover all load dates."""
    return fact_rows(join_daily_feeds(transactions, receipts, regis_dim, run_date))


def join_daily_feeds(
    transactions: DataFrame, receipts: DataFrame, regis_dim: DataFrame, run_date: date
) -> DataFrame:
    """Join the fact inputs for one load date, keeping the feeds' column names."""
    daily_txns = SkewedRows(
        filter_by_load_date(transactions, run_date),
        ["app_transaction_id"],
        TRANSACTION_SALT_COLUMN,
    )
    matched = join_fact_inputs(
        daily_txns, prepare_receipts(filter_by_load_date(receipts, run_date)), regis_dim
    )
    unmatched = daily_txns.join(
        get_candidate_receipt_ids(receipts, daily_txns.rows), "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def prepare_receipts(receipts: DataFrame) -> DataFrame:
    """Add the transaction id join key to receipts and rename `ins_dt` to `receipt_ins_dt`."""
    with_txn_id = receipts.withColumn("app_transaction_id", receipt_txn_id())
    return with_txn_id.withColumnRenamed("ins_dt", "receipt_ins_dt")


def get_candidate_receipt_ids(
    receipts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the ids of the transactions that have a receipt, plus a few false positives.

    A load needs nothing else from other dates' receipts. The rest of the history is filtered out
    during the scan, so the shuffle scales with the daily volume rather than the full history.
    """
    ids = prepare_receipts(receipts).select("app_transaction_id")
    return prefilter_by_ids(ids, transactions, "app_transaction_id").distinct()


def join_fact_inputs(
    transactions: SkewedRows, receipts: DataFrame, regis_dim: DataFrame
) -> DataFrame:
    """Inner join transactions to their receipts, then left join the loyalty cardholders.

    If `ins_dt` is a join key of `transactions`, only cardholders with the same load date match.
    Cardholders are joined last, so the fan-out from shared cards is never shuffled.
    """
    card_keys = (
        ["loyalty_id", "ins_dt"] if "ins_dt" in transactions.on else ["loyalty_id"]
    )
    receipts = receipts.dropna(subset=transactions.on)
    receipt_hot_keys = HotKeys(receipts, transactions.on, card_keys)
    matched = transactions.join_many(
        SkewedRows(receipts, transactions.on, "mobile_uid", receipt_hot_keys)
    )
    cardholders = regis_dim.withColumnRenamed("lty_id", "loyalty_id").select(
        *card_keys, "cnsm_id"
    )
    # Card frequencies after the join match those in receipts, unless transactions have hot keys.
    hot_key_source = matched if transactions.hot_keys else receipt_hot_keys
    return SkewedRows(
        matched, card_keys, "app_transaction_id", hot_key_source
    ).join_many(
        SkewedRows(cardholders.dropna(subset=card_keys), card_keys, "cnsm_id"), "left"
    )


def fact_rows(joined: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Map joined rows to the fact schema with new surrogate keys, appending the `also` columns."""
    column_exprs = {
        "rtl_txn_key": random_key(),
        "txn_id": F.col("app_transaction_id").cast("string"),
        "txn_item_qty": item_count(),
        "txn_loy_val_std_ccy": F.col("transaction_point_value"),
        "txn_gross_mny_std_ccy": F.lit(0),
        "txn_gross_mny_lcl_ccy": F.col("transaction_retail_value"),
        "mny_lcl_ccy_type_key": F.lit(UNKNOWN_KEY),
        "rtl_txn_type_key": F.col("transaction_external_reference"),
        "txn_ts": F.col("activity_timestamp"),
        "txn_dt_key": truncate_to_day("activity_timestamp"),
        "txn_tm_hour": F.hour("activity_timestamp"),
        "txn_tm_minute": F.minute("activity_timestamp"),
        "txn_tm_second": F.second("activity_timestamp"),
        "chnl_key": F.lit(str(UNKNOWN_KEY)),
        "cnsm_id": F.col("cnsm_id"),
        "rtl_txn_ext_dec_1": F.lit(NULL_MARKER),
        "rtl_txn_ext_dec_2": F.lit(NULL_MARKER),
        "rtl_txn_ext_dec_3": F.col("base_point_value"),
        "rtl_txn_ext_char_1": F.col("mobile_uid"),
        "rtl_txn_ext_char_2": F.col("mobile_os"),
        "rtl_txn_ext_char_3": F.col("products"),
        "rtl_txn_ext_char_4": F.col("receipt_status"),
        "rtl_txn_ext_char_5": to_integer("msg_code"),
        "ins_ts": F.col("ins_dt"),
    }
    return joined.select(
        *[expr.alias(name) for name, expr in column_exprs.items()], *also
    )


def build_daily_star(snapshot: Snapshot, run_date: date) -> tuple[DataFrame, DataFrame]:
    """Build the fact and registration dimension for one load date, without writing either."""
    regis_dim = build_registration_dim(
        filter_by_load_date(snapshot.registrations, run_date)
    )
    fact = build_transaction_fact(
        snapshot.transactions, snapshot.for_load(RECEIPTS), regis_dim, run_date
    )
    return fact, regis_dim


def load_transaction_fact(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Load the run date's registration dimension, then load the fact using the published table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    extract = filter_by_load_date(snapshot.registrations, run_date)
    regis_dim = publish(warehouse, "REGIS_DIM", build_registration_dim(extract))
    fact = build_transaction_fact(
        snapshot.transactions, snapshot.for_load(RECEIPTS), regis_dim, run_date
    )
    return publish(warehouse, "RTL_TXN_FCT", fact)


def export_fact_bulk_files(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Write the run date's fact as bulk-load files, and return the rows a warehouse would load."""
    fact, _ = build_daily_star(Snapshot(spark, data_dir), run_date)
    export_path = f"{create_temp_folder(spark, 'transfer')}/RTL_TXN_FCT"
    write_bulk_files(fact, export_path)
    return read_bulk_files(spark, export_path, FACT_SCHEMA)


def fact_sql(
    transactions: str, receipts: str, registrations: str, also: str = ""
) -> str:
    """Build the reference fact query for all load dates in `transactions`; inputs are queries."""
    return f"""
    WITH scan AS (SELECT *, {sql.RECEIPT_ID} AS scanned_id FROM ({receipts}))
    SELECT sale.app_transaction_id::TEXT AS txn_id,
           {sql.ITEM_COUNT} AS txn_item_qty,
           sale.transaction_point_value AS txn_loy_val_std_ccy,
           0 AS txn_gross_mny_std_ccy,
           sale.transaction_retail_value AS txn_gross_mny_lcl_ccy,
           {UNKNOWN_KEY} AS mny_lcl_ccy_type_key,
           sale.transaction_external_reference AS rtl_txn_type_key,
           sale.activity_timestamp AS txn_ts,
           txn_ts::DATE AS txn_dt_key,
           hour(txn_ts)::INT AS txn_tm_hour,
           minute(txn_ts)::INT AS txn_tm_minute,
           second(txn_ts)::INT AS txn_tm_second,
           '{UNKNOWN_KEY}' AS chnl_key,
           holder.cnsm_id,
           '{NULL_MARKER}' AS rtl_txn_ext_dec_1,
           '{NULL_MARKER}' AS rtl_txn_ext_dec_2,
           scan.base_point_value AS rtl_txn_ext_dec_3,
           scan.mobile_uid AS rtl_txn_ext_char_1,
           scan.mobile_os AS rtl_txn_ext_char_2,
           scan.products AS rtl_txn_ext_char_3,
           scan.receipt_status AS rtl_txn_ext_char_4,
           {sql.cast_integer("msg_code")} AS rtl_txn_ext_char_5,
           sale.ins_dt AS ins_ts, {also}
    FROM ({transactions}) sale
    LEFT JOIN scan ON scanned_id = sale.app_transaction_id AND scan.ins_dt = sale.ins_dt
    LEFT JOIN ({sql.registration_dim(registrations)}) holder
        ON holder.lty_id = scan.loyalty_id AND holder.ins_dt = scan.ins_dt
    WHERE scanned_id IS NOT NULL
       OR NOT EXISTS (SELECT 1 FROM scan other WHERE other.scanned_id = sale.app_transaction_id)
    """


TRANSACTION_FACT_SQL = fact_sql(
    transactions=f"SELECT * FROM staged_transactions WHERE ins_dt = DATE '{LOAD_DATE}'",
    receipts="SELECT * FROM staged_receipts",
    registrations="SELECT * FROM staged_registrations",
)
