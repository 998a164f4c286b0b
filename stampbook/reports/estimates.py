"""Approximate metrics from bounded-size sketches, where exact results would need a large shuffle."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.feeds import filter_by_load_date
from stampbook.functions.dates import truncate_to_month
from stampbook.snapshot import Snapshot
from stampbook.star.current import (
    get_current_transactions,
    filter_with_member_and_timestamp,
)
from stampbook.storage.scratch import create_temp_folder
from stampbook.storage.staging import Staging

MEMBER_SKETCHES_TABLE = "member_sketches"
SKETCH_SCHEMA = "activity_month date, row_count bigint, sketch binary, ins_dt date"

# 2^15 registers: at most 32 kB per sketch, and a standard error below 0.6%.
SKETCH_BITS = 15
# A quantile's rank error is at most its group's row count divided by this value.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_DENOMINATOR = 200


def build_member_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog member sketch per load date and activity month."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("internal_member_id"), SKETCH_BITS)
    return (
        filter_with_member_and_timestamp(transactions)
        .groupBy(
            "ins_dt", truncate_to_month("activity_timestamp").alias("activity_month")
        )
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def store_member_sketches(
    sketch_store: Staging, transactions: DataFrame, load_date: date | None = None
) -> None:
    """Write sketches for one or all load dates, overwriting any stored for the same dates."""
    if load_date:
        sketches = build_member_sketches(filter_by_load_date(transactions, load_date))
        sketch_store.replace(MEMBER_SKETCHES_TABLE, sketches, load_date)
    else:
        sketch_store.backfill(
            MEMBER_SKETCHES_TABLE, build_member_sketches(transactions)
        )


def estimate_monthly_members(sketch_store: Staging) -> DataFrame:
    """Estimate monthly and year-to-date distinct members using only the stored sketches."""
    sketches = sketch_store.spark.read.schema(SKETCH_SCHEMA).parquet(
        sketch_store.folder(MEMBER_SKETCHES_TABLE)
    )
    monthly_sketches = sketches.groupBy("activity_month").agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )
    ytd_window = Window.partitionBy(F.year("activity_month")).orderBy("activity_month")
    return monthly_sketches.select(
        "activity_month",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("members"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(ytd_window)).alias(
            "members_ytd"
        ),
    )


def estimate_spend_quantiles(transactions: DataFrame) -> DataFrame:
    """Count purchases and estimate purchase value quantiles per month and transaction type."""
    retail_value = F.col("transaction_retail_value")
    purchases = get_current_transactions(transactions).filter(
        (retail_value > 0) & F.col("activity_timestamp").isNotNull()
    )
    grouped = purchases.groupBy(
        truncate_to_month("activity_timestamp").alias("activity_month"),
        F.col("transaction_external_reference").alias("txn_type"),
    )
    quantiles = F.percentile_approx(
        retail_value, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [quantiles[i].alias(name) for i, name in enumerate(QUANTILES)]
    return grouped.agg(F.count("*").alias("purchases"), *quantile_cols)


def find_heavy_hitters(
    df: DataFrame, column: str, one_in: int = HEAVY_HITTER_DENOMINATOR
) -> DataFrame:
    """Find values that account for at least 1 / `one_in` of a string column's non-null rows.

    The first pass finds a bounded set of candidates with no false negatives. The second pass
    counts only those candidates, so the long tail of rare values is never shuffled.
    """
    values = df.select(F.col(column).alias("key_value")).dropna()
    frequent_items = values.stat.freqItems(
        ["key_value"], support=1 / (one_in + 2)
    ).toDF("candidates")
    candidates = frequent_items.select(F.explode("candidates").alias("candidate"))
    joined = values.join(
        F.broadcast(candidates), F.col("key_value") == F.col("candidate"), "left"
    )
    # One row per candidate, plus a null-keyed row for all other values.
    counts = joined.groupBy("candidate").count()
    with_total = counts.select(
        F.lit(column).alias("column_name"),
        F.col("candidate").alias("key_value"),
        F.col("count").alias("estimated_rows"),
        F.sum("count").over(Window.partitionBy()).alias("total_rows"),
    )
    return with_total.dropna().filter(
        F.col("estimated_rows") * one_in >= F.col("total_rows")
    )


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store member sketches for every load date and use them to estimate active members."""
    sketch_store = Staging(spark, create_temp_folder(spark, "summaries"))
    store_member_sketches(sketch_store, Snapshot(spark, data_dir).transactions)
    return estimate_monthly_members(sketch_store)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of purchase value in the staged transactions."""
    return estimate_spend_quantiles(Snapshot(spark, data_dir).transactions)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys among the card and device IDs in the transaction and receipt feeds."""
    snapshot = Snapshot(spark, data_dir)
    key_columns: Sequence[tuple[DataFrame, str]] = (
        (snapshot.transactions, "internal_member_id"),
        (snapshot.receipts, "loyalty_id"),
        (snapshot.receipts, "mobile_uid"),
    )
    return reduce(
        DataFrame.union, [find_heavy_hitters(df, column) for df, column in key_columns]
    )
