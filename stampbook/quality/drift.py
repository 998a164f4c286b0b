"""Drift in a feed's value distributions between consecutive loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.operators.load_dates import build_load_calendar
from stampbook.snapshot import Snapshot

MONITORED_COLUMNS = ("mobile_os", "receipt_status", "msg_code")


def compute_value_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the total variation distance from the previous load, per column and load date.

    Each value's share is emitted for both its own load date and the next, so one aggregation
    pairs the current and previous shares. Null is treated as a regular value.
    """
    # One row per load date, so small enough to broadcast.
    row_counts = df.groupBy("ins_dt").agg(F.count("*").alias("rows"))
    calendar = build_load_calendar(row_counts)
    unpivoted_df = df.unpivot("ins_dt", list(columns), "column_name", "value")
    value_counts = unpivoted_df.groupBy("ins_dt", "column_name", "value").count()

    share = F.col("count") / F.col("rows")
    zero = F.lit(0.0)
    stacked_shares = F.stack(F.lit(2), "ins_dt", share, zero, "next_dt", zero, share)
    shares_df = (
        value_counts.join(F.broadcast(row_counts), "ins_dt")
        .join(calendar, "ins_dt")
        .select("column_name", "value", stacked_shares.alias("ins_dt", "now", "before"))
        .groupBy("column_name", "ins_dt", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    distance = F.least(F.sum(F.abs(F.col("now") - F.col("before"))) / 2, F.lit(1.0))
    drift_df = shares_df.groupBy("column_name", "ins_dt").agg(
        distance.alias("distance"),
        F.count_if(F.col("before") == 0).alias("new_values"),
        F.count_if(F.col("now") == 0).alias("gone_values"),
    )
    with_previous_df = drift_df.join(calendar, "ins_dt").filter(
        F.col("previous_dt").isNotNull()
    )
    return with_previous_df.select(
        "column_name", "ins_dt", "previous_dt", "distance", "new_values", "gone_values"
    )


def receipt_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the receipt feed's mobile OS, status and message code."""
    return compute_value_drift(Snapshot(spark, data_dir).receipts, MONITORED_COLUMNS)


VALUE_DRIFT_SQL = f"""
WITH shares AS (
    SELECT column_name, ins_dt AS day, cell,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name, ins_dt) AS share
    FROM staged_receipts
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(MONITORED_COLUMNS)}))
    GROUP BY column_name, ins_dt, cell
), steps AS (
    SELECT ins_dt, lag(ins_dt) OVER (ORDER BY ins_dt) AS previous_dt
    FROM (SELECT DISTINCT ins_dt FROM staged_receipts) QUALIFY previous_dt IS NOT NULL
), compared AS (
    SELECT column_name, ins_dt, previous_dt,
           max(if(day = ins_dt, share, 0)) AS now, max(if(day = previous_dt, share, 0)) AS before
    FROM shares JOIN steps ON day IN (ins_dt, previous_dt)
    GROUP BY column_name, ins_dt, previous_dt, cell
)
SELECT column_name, ins_dt, previous_dt, sum(abs(now - before)) / 2 AS distance,
       count(*) FILTER (before = 0) AS new_values, count(*) FILTER (now = 0) AS gone_values
FROM compared GROUP BY column_name, ins_dt, previous_dt
"""
