"""Loyalty points reports: a ledger with running balances and aging of unspent points."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.functions.dates import truncate_to_month, time_bucket
from stampbook.operators.joins import HotKeys
from stampbook.snapshot import Snapshot
from stampbook.star.current import get_member_activity

TIME_BUCKET_MINUTES = 1


def build_points_ledger(transactions: DataFrame) -> DataFrame:
    """Return each current transaction with its per-member entry number and running balance.

    Most members use a single window partition. Hot keys are split into time buckets, each offset
    by the totals of the preceding buckets, without shuffling the entries again.
    """
    member_key = "internal_member_id"
    hot_key_salts = HotKeys(transactions, [member_key]).salts([member_key])
    is_hot = F.xxhash64(member_key).isin(list(hot_key_salts))
    entries = get_member_activity(transactions).select(
        "app_transaction_id",
        member_key,
        "activity_timestamp",
        F.coalesce("transaction_point_value", F.lit(0)).alias("points"),
        F.when(is_hot, time_bucket("activity_timestamp", TIME_BUCKET_MINUTES))
        .otherwise(0)
        .alias("slice"),
    )
    aggregates = {"entry_no": F.count("*"), "balance": F.sum("points")}
    running_window = (
        Window.partitionBy(member_key, "slice")
        .orderBy("activity_timestamp", "app_transaction_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ledger = entries.withColumns(
        {name: agg.over(running_window) for name, agg in aggregates.items()}
    )
    if not hot_key_salts:
        return ledger.drop("slice")

    buckets = entries.filter(is_hot).groupBy(member_key, "slice")
    buckets = buckets.agg(*[agg.alias(name) for name, agg in aggregates.items()])
    preceding_window = (
        Window.partitionBy(member_key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in aggregates]
    ).alias("carry")
    joined = ledger.join(
        buckets.select(member_key, "slice", offsets), [member_key, "slice"], "left"
    )
    running_totals = {
        name: F.col(name) + F.coalesce(f"carry.{name}", F.lit(0)) for name in aggregates
    }
    return joined.withColumns(running_totals).select(ledger.drop("slice").columns)


def compute_unspent_points_by_month(transactions: DataFrame) -> DataFrame:
    """Compute earned and unspent points by month earned, assuming FIFO redemption.

    Points are summed per member and month first, so a member's window has one row per month.
    """
    points = F.col("transaction_point_value").cast("bigint")
    monthly_points = (
        get_member_activity(transactions)
        .groupBy(
            "internal_member_id",
            truncate_to_month("activity_timestamp").alias("earn_month"),
        )
        .agg(
            F.sum(F.greatest(points, F.lit(0))).alias("earned"),
            F.sum(F.greatest(-points, F.lit(0))).alias("spent"),
        )
    )
    running_window = Window.partitionBy("internal_member_id").orderBy("earn_month")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    surplus = F.sum("earned").over(running_window) - F.sum("spent").over(
        unbounded_window
    )
    with_unspent = monthly_points.withColumn(
        "unspent", F.least("earned", F.greatest(surplus, F.lit(0)))
    )
    return (
        with_unspent.filter(F.col("earned") > 0)
        .groupBy("earn_month")
        .agg(
            F.sum("earned").alias("earned"),
            F.sum("unspent").alias("unspent"),
            F.count("*").alias("earners"),
            F.count_if(F.col("unspent") > 0).alias("holders"),
        )
    )


def member_points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the points ledger for all members."""
    return build_points_ledger(Snapshot(spark, data_dir).transactions)


def points_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outstanding points liability by month earned."""
    return compute_unspent_points_by_month(Snapshot(spark, data_dir).transactions)


POINTS_LEDGER_SQL = f"""
SELECT app_transaction_id, internal_member_id, activity_timestamp,
       coalesce(transaction_point_value, 0) AS points,
       row_number() OVER statement AS entry_no, (sum(points) OVER statement)::BIGINT AS balance
FROM ({sql.MEMBER_ACTIVITY})
WINDOW statement AS (
    PARTITION BY internal_member_id ORDER BY activity_timestamp, app_transaction_id
)
"""

UNSPENT_POINTS_BY_MONTH_SQL = f"""
WITH entries AS (
    SELECT internal_member_id AS member,
           date_trunc('month', activity_timestamp)::DATE AS earn_month,
           transaction_point_value::BIGINT AS points,
           sum(greatest(points, 0))
               OVER (PARTITION BY member ORDER BY activity_timestamp, app_transaction_id)
           + sum(least(points, 0)) OVER (PARTITION BY member) AS surplus
    FROM ({sql.MEMBER_ACTIVITY}) WHERE points IS NOT NULL
)
SELECT earn_month, sum(points)::BIGINT AS earned,
       sum(least(points, greatest(surplus, 0)))::BIGINT AS unspent,
       count(DISTINCT member) AS earners, count(DISTINCT member) FILTER (surplus > 0) AS holders
FROM entries WHERE points > 0 GROUP BY earn_month
"""
