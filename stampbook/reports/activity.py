"""Member activity reports: rolling active member counts and retention by registration cohort."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.functions.dates import truncate_to_day, parse_iso_date, truncate_to_month
from stampbook.snapshot import Snapshot
from stampbook.star.current import filter_with_member_and_timestamp

ROLLING_DAYS = (7, 30)


def count_daily_active_members(transactions: DataFrame) -> DataFrame:
    """Return exact 1-, 7- and 30-day distinct member counts for each day with activity.

    A member counts from an active day until the window expires or they are active again. Active
    days are therefore pre-aggregated by the gap to the member's next one, so the input to the
    rolling sums scales with the number of days rather than the number of members.
    """
    activity = filter_with_member_and_timestamp(transactions).select(
        "internal_member_id", truncate_to_day("activity_timestamp").alias("day")
    )
    member_window = Window.partitionBy("internal_member_id").orderBy("day")
    gap = F.least(
        F.datediff(F.lead("day").over(member_window), "day"), F.lit(max(ROLLING_DAYS))
    )
    active_days = activity.distinct().select(
        "day",
        gap.alias("gap"),
        F.lag("day").over(member_window).isNull().alias("is_first"),
    )
    counts = active_days.groupBy("day", "gap").agg(
        F.count("*").alias("members"), F.count_if("is_first").alias("first_timers")
    )
    counts_by_age = counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("gap") - 1))
    )

    def rolling_sum(days: int, column: str) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col(column)))

    totals = counts_by_age.groupBy(F.date_add("day", "age").alias("activity_date")).agg(
        *[
            rolling_sum(days, "members").alias(f"active_{days}d")
            for days in (1, *ROLLING_DAYS)
        ],
        rolling_sum(1, "first_timers").alias("new_members"),
    )
    return totals.filter(F.col("active_1d") > 0)


def compute_retention_by_cohort(
    registrations: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute the share of each monthly cohort's cards active in each month since registration."""
    parsed_registrations = registrations.select(
        F.col("regis_lty_id").alias("card"),
        parse_iso_date("regis_date").alias("registered"),
        "ins_dt",
    )
    cohort_month = F.when(
        F.col("registered") <= F.col("ins_dt"), truncate_to_month("registered")
    )
    card_cohorts = parsed_registrations.select(
        "card", cohort_month.alias("cohort_month")
    )
    card_activity = transactions.select(
        F.col("internal_member_id").alias("card"),
        truncate_to_month("activity_timestamp").alias("month"),
    )
    cards = (
        card_cohorts.unionByName(card_activity, allowMissingColumns=True)
        .groupBy("card")
        .agg(
            F.min("cohort_month").alias("cohort_month"),
            F.collect_set("month").alias("months"),
        )
        .dropna()
    )
    # Also count every card under a null month to get the cohort size.
    null_month = F.lit(None).cast("date")
    card_months = cards.withColumn(
        "month", F.explode(F.array_append("months", null_month))
    )
    counts = card_months.groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_members")
    )
    cohort_size = F.max("active_members").over(Window.partitionBy("cohort_month"))
    cohort_activity = counts.withColumn("cohort_size", cohort_size).filter(
        F.col("month") >= F.col("cohort_month")
    )
    return cohort_activity.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_members",
        (F.col("active_members") / F.col("cohort_size")).alias("retention"),
    )


def rolling_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active members for each day with activity."""
    return count_daily_active_members(Snapshot(spark, data_dir).transactions)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for each registration cohort."""
    snapshot = Snapshot(spark, data_dir)
    return compute_retention_by_cohort(snapshot.registrations, snapshot.transactions)


DAILY_ACTIVE_MEMBERS_SQL = """
WITH active AS (
    SELECT DISTINCT internal_member_id AS member, activity_timestamp::DATE AS day,
           min(activity_timestamp::DATE) OVER (PARTITION BY internal_member_id) AS first_day
    FROM staged_transactions WHERE member IS NOT NULL AND activity_timestamp IS NOT NULL
)
SELECT activity_date,
       count(*) FILTER (day = activity_date) AS active_1d,
       count(DISTINCT member) FILTER (day > activity_date - 7) AS active_7d,
       count(DISTINCT member) AS active_30d,
       count(*) FILTER (first_day = activity_date) AS new_members
FROM (SELECT DISTINCT day AS activity_date FROM active)
JOIN active ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
"""

RETENTION_BY_COHORT_SQL = f"""
WITH cohort AS (
    SELECT regis_lty_id AS card, date_trunc('month', min(registered))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT *, {sql.cast_iso_date("regis_date")} AS registered FROM staged_registrations)
    WHERE regis_lty_id IS NOT NULL AND registered <= ins_dt
    GROUP BY regis_lty_id
)
SELECT cohort_month, date_diff('month', cohort_month, activity_timestamp)::INT AS months_since,
       cohort_size, count(DISTINCT card) AS active_members,
       count(DISTINCT card) / cohort_size AS retention
FROM cohort
JOIN staged_transactions ON internal_member_id = card AND activity_timestamp >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
"""
