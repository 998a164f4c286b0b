"""Staging-to-fact control totals for the rows each daily load retains, drops and duplicates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.feeds import filter_by_load_date
from stampbook.functions.amounts import sum_counts, sum_money
from stampbook.functions.receipts import receipt_txn_id
from stampbook.operators.joins import salted_join
from stampbook.snapshot import LOAD_DATE, Snapshot
from stampbook.star.dimensions import build_registration_dim
from stampbook.star.history import FACT_HISTORY_SQL


def compute_control_totals(
    transactions: DataFrame, receipts: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Compute staged, dropped and fact row counts and amounts per load date.

    Totals are derived from counts per id and date without building the fact table, so this stays
    cheap even when duplicate ids or shared cards would cause a large join fan-out.
    """
    group_keys = ["app_transaction_id", "ins_dt"]
    sales = transactions.select(
        *group_keys,
        F.lit(1).alias("sales"),
        F.col("transaction_retail_value").alias("value"),
    )
    daily_txn_totals = (
        sales.unionByName(
            _count_fact_rows_per_receipt(receipts, registrations),
            allowMissingColumns=True,
        )
        .groupBy(group_keys)
        .agg(*[F.sum(name).alias(name) for name in ("sales", "value", "lines")])
    )
    has_any_receipt = (
        F.count("lines").over(Window.partitionBy("app_transaction_id")) > 0
    )
    # Number of fact rows produced by each transaction row.
    fan_out = F.coalesce("lines", F.when(has_any_receipt, 0).otherwise(1))
    staged_df = daily_txn_totals.withColumn("copies", fan_out).filter(
        F.col("sales").isNotNull()
    )

    def value_if(condition: Column, column_name: str) -> Column:
        return F.when(condition, F.col(column_name))

    is_matched = F.col("lines").isNotNull()
    is_dropped = F.col("copies") == 0
    return staged_df.groupBy("ins_dt").agg(
        sum_counts("sales").alias("staged_rows"),
        sum_counts(value_if(is_matched, "sales")).alias("matched_rows"),
        sum_counts(value_if(is_dropped, "sales")).alias("dropped_rows"),
        sum_counts(value_if(~is_matched & ~is_dropped, "sales")).alias(
            "no_receipt_rows"
        ),
        sum_counts(F.col("sales") * F.col("copies")).alias("fact_rows"),
        sum_money("value").alias("staged_value"),
        sum_money(value_if(is_dropped, "value")).alias("dropped_value"),
        sum_money(F.col("value") * F.col("copies")).alias("fact_value"),
    )


def find_card_conflicts(regis_dim: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return cards with multiple dimension rows and the extra rows each adds in a receipt join."""
    dim_cards = regis_dim.select("lty_id", "cnsm_id", F.lit(True).alias("in_dim"))
    receipt_cards = receipts.select("loyalty_id", F.lit(None), F.lit(False))
    card_counts = (
        dim_cards.union(receipt_cards)
        .filter(F.col("lty_id").isNotNull())
        .groupBy("lty_id")
        .agg(
            F.count_if("in_dim").alias("dim_rows"),
            F.count_distinct("cnsm_id").alias("consumers"),
            F.count_if(~F.col("in_dim")).alias("receipts"),
        )
    )
    cause = F.when(F.col("consumers") > 1, "shared_card").otherwise(
        "several_registrations"
    )
    return card_counts.filter(F.col("dim_rows") > 1).select(
        "lty_id",
        "dim_rows",
        "consumers",
        cause.alias("cause"),
        "receipts",
        (F.col("receipts") * (F.col("dim_rows") - 1)).alias("extra_rows"),
    )


def reconcile_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact load for every staged date."""
    snapshot = Snapshot(spark, data_dir)
    return compute_control_totals(
        snapshot.transactions, snapshot.receipts, snapshot.registrations
    )


def loyalty_id_conflicts(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Find the loyalty cards that cause join fan-out in the run date's fact load."""
    snapshot = Snapshot(spark, data_dir)
    regis_dim = build_registration_dim(
        filter_by_load_date(snapshot.registrations, run_date)
    )
    return find_card_conflicts(
        regis_dim, filter_by_load_date(snapshot.receipts, run_date)
    )


def _count_fact_rows_per_receipt(
    receipts: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Count the fact rows (`lines`) each receipt with a valid id produces per transaction row."""
    join_keys = ["loyalty_id", "ins_dt"]
    regis_dim = build_registration_dim(registrations).withColumnRenamed(
        "lty_id", "loyalty_id"
    )
    duplicate_cards = regis_dim.groupBy(join_keys).count().filter(F.col("count") > 1)
    joined_df = salted_join(
        receipts, duplicate_cards, join_keys, "left", spread_by="sblp_transaction_id"
    )
    fact_row_counts = joined_df.select(
        receipt_txn_id().alias("app_transaction_id"),
        "ins_dt",
        F.coalesce("count", F.lit(1)).alias("lines"),
    )
    return fact_row_counts.filter(F.col("app_transaction_id").isNotNull())


CONTROL_TOTALS_SQL = f"""
WITH scanned AS (
    SELECT {sql.RECEIPT_ID} AS app_transaction_id, list(DISTINCT ins_dt) AS dates
    FROM staged_receipts GROUP BY 1
), staged AS (
    SELECT ins_dt, count(*) AS staged_rows,
           count(*) FILTER (list_contains(dates, ins_dt)) AS matched_rows,
           count(*) FILTER (NOT list_contains(dates, ins_dt)) AS dropped_rows,
           count(*) FILTER (dates IS NULL) AS no_receipt_rows,
           sum(transaction_retail_value) AS staged_sum,
           sum(transaction_retail_value) FILTER (NOT list_contains(dates, ins_dt)) AS dropped_sum
    FROM staged_transactions LEFT JOIN scanned USING (app_transaction_id)
    GROUP BY ins_dt
), loaded AS (
    SELECT ins_ts AS ins_dt, count(*) AS lines, sum(txn_gross_mny_lcl_ccy) AS fact_sum
    FROM ({FACT_HISTORY_SQL}) GROUP BY ins_ts
)
SELECT ins_dt, staged_rows, matched_rows, dropped_rows, no_receipt_rows,
       coalesce(lines, 0) AS fact_rows,
       coalesce(staged_sum, 0)::DECIMAL(22, 2) AS staged_value,
       coalesce(dropped_sum, 0)::DECIMAL(22, 2) AS dropped_value,
       coalesce(fact_sum, 0)::DECIMAL(22, 2) AS fact_value
FROM staged LEFT JOIN loaded USING (ins_dt)
"""

CARD_CONFLICTS_SQL = f"""
WITH shared AS (
    SELECT lty_id, count(*) AS dim_rows, count(DISTINCT cnsm_id) AS consumers
    FROM ({sql.DAILY_REGIS_DIM}) WHERE lty_id IS NOT NULL GROUP BY lty_id HAVING dim_rows > 1
)
SELECT lty_id, dim_rows, consumers,
       if(consumers > 1, 'shared_card', 'several_registrations') AS cause,
       count(loyalty_id) AS receipts, count(loyalty_id) * (dim_rows - 1) AS extra_rows
FROM shared LEFT JOIN staged_receipts ON loyalty_id = lty_id AND ins_dt = DATE '{LOAD_DATE}'
GROUP BY lty_id, dim_rows, consumers
"""
