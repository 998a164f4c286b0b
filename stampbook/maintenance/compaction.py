"""Compact a staged feed's small files into fewer files of a target size."""

import math
from collections.abc import Mapping
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.feeds import TRANSACTIONS
from stampbook.functions.amounts import sum_money
from stampbook.storage.staging import Staging, count_rows_by_date

TARGET_FILE_BYTES = 128 * 1024 * 1024


def get_data_file_stats(staging: Staging, feed: str) -> DataFrame:
    """Return a feed's data file count and total size per load date, without opening any file."""
    listing = staging.spark.read.load(
        staging.folder(feed), "binaryFile", pathGlobFilter="*.parquet"
    )
    if "ins_dt" not in listing.columns:
        listing = listing.withColumn("ins_dt", F.lit(None).cast("date"))
    return listing.groupBy("ins_dt").agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact_feed(
    staging: Staging, feed: str, target_bytes: int = TARGET_FILE_BYTES
) -> dict[date, int]:
    """Rewrite partitions that have more files than their size requires, leaving rows unchanged.

    Returns each date's file count before compaction. Already compact partitions are not read.
    `Staging.rewrite` verifies the row counts and makes the rewrite safe to interrupt.
    """
    staging.finish_rewrite(feed)
    file_stats = sorted(get_data_file_stats(staging, feed).collect())
    target_files = {
        day: max(1, math.ceil(size / target_bytes)) for day, _, size in file_stats
    }
    if to_compact := {
        day: target_files[day]
        for day, num_files, _ in file_stats
        if target_files[day] < num_files
    }:
        rows = staging.read_to_rewrite(feed).filter(F.col("ins_dt").isin(*to_compact))
        expected_counts = dict.fromkeys(to_compact, 0) | count_rows_by_date(rows)
        staging.rewrite(
            feed, rows, expected_counts, partial(_repartition_by_file_count, to_compact)
        )
    return {day: num_files for day, num_files, _ in file_stats}


def compact_transactions(
    staging: Staging, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the staged transactions and return each date's control totals and file counts."""
    files_before = compact_feed(staging, TRANSACTIONS, target_bytes)
    by_date = staging.read(TRANSACTIONS).groupBy("ins_dt")
    totals = by_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("app_transaction_id").alias("distinct_ids"),
        sum_money("transaction_retail_value").alias("retail_value"),
        _lookup_by_load_date(files_before).alias("files_before"),
    )
    files_after = get_data_file_stats(staging, TRANSACTIONS).select(
        "ins_dt", F.col("files").alias("files_after")
    )
    return totals.join(files_after, "ins_dt")


def _lookup_by_load_date(values_by_date: Mapping[date, int]) -> Column:
    dates = F.lit(list(values_by_date)).cast("array<date>")
    values = F.lit(list(values_by_date.values())).cast("array<bigint>")
    return F.map_from_arrays(dates, values)[F.col("ins_dt")]


def _repartition_by_file_count(files: Mapping[date, int], rows: DataFrame) -> DataFrame:
    """Distribute each date's rows evenly across one Spark partition per target file.

    Rows come directly from a file scan, so a retried task assigns the same ids and partitions.
    """
    partition_offsets = dict(zip(files, accumulate(files.values(), initial=0)))
    bucket = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), _lookup_by_load_date(files)
    )
    with_partition_id = rows.withColumn(
        "_task", (_lookup_by_load_date(partition_offsets) + bucket).cast("int")
    )
    return with_partition_id.repartitionById(sum(files.values()), "_task").drop("_task")
