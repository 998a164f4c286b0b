"""Monthly snapshot fact of each member's activity and points balance, including inactive months.

The transaction fact holds a single day's load, so it cannot provide running balances. With this
table, the programme's liability at any month end is a single sum over that month's rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.functions.amounts import sum_money
from stampbook.functions.dates import truncate_to_day, truncate_to_month
from stampbook.snapshot import INGEST_DATE, Snapshot
from stampbook.star.current import get_member_activity
from stampbook.storage.warehouse import publish, create_temp_warehouse

MEASURES = ("transactions", "retail_value", "earned", "spent")


def build_member_months(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return one row per member and month, from first activity through the month of `as_of`.

    Activity after `as_of` is excluded. `quiet_months` counts the months since the last active
    month. Rows are aggregated by month first, so high-volume members do not cause skew.
    """
    points = F.col("transaction_point_value").cast("bigint")
    monthly_df = (
        get_member_activity(transactions)
        .filter(truncate_to_day("activity_timestamp") <= F.lit(as_of))
        .groupBy(
            "internal_member_id", truncate_to_month("activity_timestamp").alias("month")
        )
        .agg(
            F.count("*").alias("transactions"),
            sum_money("transaction_retail_value").alias("retail_value"),
            F.sum(F.greatest(points, F.lit(0))).alias("earned"),
            F.sum(F.greatest(-points, F.lit(0))).alias("spent"),
        )
    )
    window = Window.partitionBy("internal_member_id").orderBy("month")
    span_end = F.coalesce(
        F.lead("month").over(window), F.add_months(F.lit(as_of.replace(day=1)), 1)
    )
    spans_df = monthly_df.withColumns(
        {
            "closing_balance": F.sum(F.col("earned") - F.col("spent")).over(window),
            "months": F.months_between(span_end, "month").cast("int"),
        }
    )

    def zero_if_inactive(measure: str) -> Column:
        return F.when(F.col("quiet_months") == 0, F.col(measure)).otherwise(0)

    filled_df = spans_df.withColumn(
        "quiet_months", F.explode(F.sequence(F.lit(0), F.col("months") - 1))
    )
    return filled_df.select(
        "internal_member_id",
        F.add_months("month", "quiet_months").alias("activity_month"),
        *[zero_if_inactive(measure).alias(measure) for measure in MEASURES],
        (
            F.col("closing_balance")
            - zero_if_inactive("earned")
            + zero_if_inactive("spent")
        ).alias("opening_balance"),
        "closing_balance",
        "quiet_months",
    )


def load_member_month_fact(
    spark: SparkSession, data_dir: str, run_date: date = INGEST_DATE
) -> DataFrame:
    """Overwrite the monthly member balance snapshot with data up to the run date."""
    member_months_df = build_member_months(
        Snapshot(spark, data_dir).transactions, run_date
    )
    return publish(create_temp_warehouse(spark), "MEMBER_MONTH_FCT", member_months_df)


MEMBER_MONTHS_SQL = f"""
WITH entry AS (
    SELECT internal_member_id, date_trunc('month', activity_timestamp)::DATE AS booked,
           coalesce(transaction_point_value, 0)::BIGINT AS points, transaction_retail_value AS paid
    FROM ({sql.MEMBER_ACTIVITY}) WHERE activity_timestamp::DATE <= DATE '{INGEST_DATE}'
), calendar AS (
    SELECT internal_member_id,
           unnest(generate_series(min(booked), DATE '{INGEST_DATE}', INTERVAL 1 MONTH))::DATE
               AS activity_month
    FROM entry GROUP BY internal_member_id
)
SELECT internal_member_id, activity_month,
       count(*) FILTER (booked = activity_month) AS transactions,
       coalesce(sum(paid) FILTER (booked = activity_month), 0)::DECIMAL(22, 2) AS retail_value,
       sum(if(booked = activity_month AND points > 0, points, 0))::BIGINT AS earned,
       sum(if(booked = activity_month AND points < 0, -points, 0))::BIGINT AS spent,
       sum(if(booked < activity_month, points, 0))::BIGINT AS opening_balance,
       sum(points)::BIGINT AS closing_balance,
       date_diff('month', max(booked), activity_month)::INT AS quiet_months
FROM calendar JOIN entry USING (internal_member_id)
WHERE booked <= activity_month
GROUP BY internal_member_id, activity_month
"""
