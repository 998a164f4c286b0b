"""Gap-based sessionization of member activity into visits, merging those bridged by late data."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stampbook.feeds import TRANSACTIONS
from stampbook.functions.dates import time_bucket
from stampbook.snapshot import Snapshot
from stampbook.star.current import filter_with_member_and_timestamp
from stampbook.storage.keyed_table import KeyedTable
from stampbook.storage.scratch import create_temp_folder
from stampbook.streaming.batches import start_foreach_batch
from stampbook.streaming.replay import replay

SESSION_GAP_MINUTES = 30
CROSS_MONTH_PARTITION = -1
VISIT_SCHEMA = """
    internal_member_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, row_count bigint
"""


def visit_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the visit table in `folder`, with monthly partitions and one for cross-month visits."""
    start_month = _month_partition(F.col("visit_start"))
    end_month = _month_partition(F.col("visit_end"))
    partition_expr = F.when(start_month == end_month, start_month).otherwise(
        CROSS_MONTH_PARTITION
    )
    keys = ["internal_member_id", "visit_start", "visit_end"]
    return KeyedTable(spark, folder, VISIT_SCHEMA, keys, part=partition_expr)


def start_visits(
    transactions: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the visit table, including visits that are still open.

    Spark's session windows need a watermark before they emit and send all of a member's rows to
    one task, so each micro-batch is instead merged into the stored visits of the affected months.
    """
    table = visit_table(transactions.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, gap = filter_with_member_and_timestamp(batch_df), F.make_dt_interval(
            mins=F.lit(SESSION_GAP_MINUTES)
        )
        month_exprs = [
            _month_partition(F.col("activity_timestamp") + offset)
            for offset in (-gap, gap)
        ]
        months = [
            month
            for (month,) in batch_df.select(F.explode(F.array(*month_exprs)))
            .distinct()
            .collect()
        ]
        existing_visits = table.read(
            batch_df.select("internal_member_id").distinct(),
            [*months, CROSS_MONTH_PARTITION],
        )
        table.upsert(
            compute_visit_changes(existing_visits, batch_df),
            batch_id,
            deleted="absorbed",
        )

    return start_foreach_batch(transactions, process_batch, folder, every)


def compute_visit_changes(visits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return new and updated visits, plus the stored visits they replace, flagged as `absorbed`.

    Rows in a time bucket as wide as the session gap always belong to the same visit, so they are
    pre-aggregated. This limits a member's window to a few rows per hour, even for hot keys.
    """
    member_col = "internal_member_id"
    timestamp_col = "activity_timestamp"
    new_intervals = (
        filter_with_member_and_timestamp(transactions)
        .groupBy(member_col, time_bucket(timestamp_col, SESSION_GAP_MINUTES))
        .agg(
            F.min(timestamp_col).alias("visit_start"),
            F.max(timestamp_col).alias("visit_end"),
            F.count("*").alias("row_count"),
        )
        .select(visits.columns)
    )
    intervals = visits.withColumn(
        "stored", F.struct("visit_start", "visit_end")
    ).unionByName(new_intervals, allowMissingColumns=True)

    member_window = Window.partitionBy(member_col).orderBy("visit_start")
    max_previous_end = F.max("visit_end").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.col("visit_start") > max_previous_end + F.make_dt_interval(
        mins=F.lit(SESSION_GAP_MINUTES)
    )
    bounds = F.min("visit_start").alias("visit_start"), F.max("visit_end").alias(
        "visit_end"
    )
    merged = (
        intervals.withColumn("after_pause", exceeds_gap)
        .withColumn("visit_no", F.count_if("after_pause").over(member_window))
        .groupBy(member_col, "visit_no")
        .agg(
            F.struct(*bounds).alias("span"),
            F.sum("row_count").alias("row_count"),
            F.collect_list("stored").alias("stored"),
            (F.count("*") > F.count("stored")).alias("changed"),
        )
        .filter("changed")
        .withColumn("key", F.explode(F.array_union(F.array("span"), "stored")))
    )
    is_superseded = (F.col("key") != F.col("span")).alias("absorbed")
    return merged.select(member_col, "key.*", "row_count", is_superseded)


def _month_partition(timestamp: Column) -> Column:
    day = timestamp.cast("date")
    return F.year(day) * 12 + F.month(day)


def stream_member_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged transactions, with a restart midway, and return the stored visits."""
    folder = create_temp_folder(spark, "visits")
    replay(
        Snapshot(spark, data_dir), [TRANSACTIONS], partial(start_visits, folder=folder)
    )
    return visit_table(spark, folder).read()


VISITS_SQL = f"""
WITH paced AS (
    SELECT internal_member_id, activity_timestamp AS moment,
           moment > lag(moment) OVER (PARTITION BY internal_member_id ORDER BY moment)
                    + INTERVAL {SESSION_GAP_MINUTES} MINUTES AS after_pause
    FROM staged_transactions WHERE internal_member_id IS NOT NULL AND moment IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause)
                  OVER (PARTITION BY internal_member_id ORDER BY moment) AS visit_no
    FROM paced
)
SELECT internal_member_id, min(moment) AS visit_start, max(moment) AS visit_end,
       count(*) AS row_count
FROM numbered GROUP BY internal_member_id, visit_no
"""
