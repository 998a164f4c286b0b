"""Sliding-window detection of transaction bursts per member."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.functions.dates import time_bucket
from stampbook.operators.joins import SkewedRows
from stampbook.operators.running import add_running_totals
from stampbook.snapshot import Snapshot
from stampbook.star.current import get_member_activity, filter_with_member_and_timestamp

WINDOW_MINUTES = 10
MIN_TRANSACTIONS = 5
WINDOWS_PER_BUCKET = 6

_MEMBER_KEY = ["internal_member_id"]


def detect_bursts(
    transactions: DataFrame,
    minutes: int = WINDOW_MINUTES,
    min_transactions: int = MIN_TRANSACTIONS,
) -> DataFrame:
    """Return transactions whose member has at least `min_transactions` in the trailing `minutes`.

    Each transaction is exploded into three events: it enters its member's window, reads the window
    totals, and exits `minutes` later. A running total over these events gives the totals of every
    window, and is distributed across all tasks even if most rows belong to one member and fall
    within a single window.
    """
    activity = SkewedRows(
        get_member_activity(transactions),
        _MEMBER_KEY,
        "app_transaction_id",
        transactions,
    )
    candidates = activity.join(
        _find_candidate_members(transactions, minutes, min_transactions), "left_semi"
    )

    # Events with the same timestamp are ordered: all entries (-1), all reads (0), all exits (1).
    step = F.col("step")
    delay = F.make_dt_interval(mins=F.when(step == 1, minutes).otherwise(0))
    events = candidates.withColumn("step", F.explode(F.lit([-1, 0, 1]))).select(
        "app_transaction_id",
        *_MEMBER_KEY,
        (F.col("activity_timestamp") + delay).alias("activity_timestamp"),
        "step",
        F.coalesce("transaction_point_value", F.lit(0)).cast("bigint").alias("points"),
    )
    totals = add_running_totals(
        events,
        keys=_MEMBER_KEY,
        order=["activity_timestamp", "step", "app_transaction_id"],
        amounts={
            "window_transactions": -step,
            "window_points": -step * F.col("points"),
        },
    )
    window_totals = totals.filter(step == 0).drop("step", "points")
    return window_totals.filter(F.col("window_transactions") >= min_transactions)


def transaction_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the staged transactions that end a burst."""
    return detect_bursts(Snapshot(spark, data_dir).transactions)


def _find_candidate_members(
    transactions: DataFrame, minutes: int, min_transactions: int
) -> DataFrame:
    """Prefilter to the few members with enough rows in one time bucket to have a burst.

    Buckets overlap by one window, so every window is fully contained in some bucket.
    """
    slot = time_bucket("activity_timestamp", max(minutes, 1))
    bucket_bounds = [
        F.floor(slot_id / WINDOWS_PER_BUCKET) for slot_id in (slot, slot + 1)
    ]
    bucketed = filter_with_member_and_timestamp(transactions).select(
        *_MEMBER_KEY, F.explode(F.sequence(*bucket_bounds)).alias("stretch")
    )
    candidate_buckets = (
        bucketed.groupBy(*_MEMBER_KEY, "stretch")
        .count()
        .filter(F.col("count") >= min_transactions)
    )
    return candidate_buckets.select(_MEMBER_KEY).distinct()


BURSTS_SQL = f"""
SELECT app_transaction_id, internal_member_id, activity_timestamp,
       count(*) OVER recent AS window_transactions,
       (sum(coalesce(transaction_point_value, 0)) OVER recent)::BIGINT AS window_points
FROM ({sql.MEMBER_ACTIVITY})
WINDOW recent AS (PARTITION BY internal_member_id ORDER BY activity_timestamp
                  RANGE BETWEEN INTERVAL {WINDOW_MINUTES} MINUTES PRECEDING AND CURRENT ROW)
QUALIFY window_transactions >= {MIN_TRANSACTIONS}
"""
