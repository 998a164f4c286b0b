"""Recency, frequency and monetary value (RFM) scoring for members."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.functions.amounts import MONEY_TOTAL_TYPE, sum_money
from stampbook.functions.dates import truncate_to_day
from stampbook.operators.running import compute_value_ranks
from stampbook.snapshot import INGEST_DATE, Snapshot
from stampbook.star.current import get_current_transactions
from stampbook.storage.scratch import materialize

NUM_SCORE_BINS = 5


def summarize_purchases(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute each member's recency in days, purchase count and total spend before `as_of`."""
    activity_date = truncate_to_day("activity_timestamp")
    purchases = get_current_transactions(transactions).filter(
        F.col("internal_member_id").isNotNull()
        & (F.col("transaction_retail_value") > 0)
        & (activity_date < F.lit(as_of))
    )
    return purchases.groupBy("internal_member_id").agg(
        F.datediff(F.lit(as_of), F.max(activity_date)).alias("recency_days"),
        F.count("*").alias("purchases"),
        sum_money("transaction_retail_value").alias("spend"),
    )


def compute_rfm_scores(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return the purchase summary with RFM quintile scores from 1 (worst) to 5 (best).

    Scores reflect the share of members who rank strictly lower. Exact ranks give each score's
    lower bound, and members are compared against those few thresholds, so ties get the same score
    and members are never sorted or joined by value.
    """
    members = materialize(summarize_purchases(transactions, as_of), "members")
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("purchases"),
        "m_score": F.col("spend"),
    }
    metric_values = members.select(
        [metric.cast(MONEY_TOTAL_TYPE) for metric in metrics.values()]
    ).toDF(*metrics)
    ranked = compute_value_ranks(
        metric_values.unpivot([], list(metrics), "score", "merit"), ["score"], "merit"
    )
    bin_index = F.expr(
        f"({NUM_SCORE_BINS} * below) DIV {max(members.count(), 1)}"
    ).alias("step")
    bins = ranked.groupBy("score", bin_index).agg(F.min("merit").alias("begins_at"))
    thresholds = bins.filter(F.col("step") > 0).orderBy(F.desc("step")).collect()

    def build_score_column(name: str) -> Column:
        cases = [
            F.when(metrics[name] >= row.begins_at, row.step + 1)
            for row in thresholds
            if row.score == name
        ]
        return F.coalesce(*cases, F.lit(1))

    return members.withColumns({name: build_score_column(name) for name in metrics})


def member_rfm(
    spark: SparkSession, data_dir: str, run_date: date = INGEST_DATE
) -> DataFrame:
    """Score every member who made a purchase before the run date."""
    return compute_rfm_scores(Snapshot(spark, data_dir).transactions, run_date)


PURCHASE_SUMMARY_SQL = f"""
SELECT internal_member_id,
       (DATE '{INGEST_DATE}' - max(activity_timestamp)::DATE)::INT AS recency_days,
       count(*) AS purchases, sum(transaction_retail_value)::DECIMAL(22, 2) AS spend
FROM ({sql.MEMBER_ACTIVITY})
WHERE transaction_retail_value > 0 AND activity_timestamp < DATE '{INGEST_DATE}'
GROUP BY internal_member_id
"""

RFM_SCORES_SQL = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM ({PURCHASE_SUMMARY_SQL})
"""
