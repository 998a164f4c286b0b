"""Member churn prediction for win-back campaigns."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.dates import truncate_to_day
from stampbook.models.logistic import predict_probability
from stampbook.snapshot import Snapshot
from stampbook.star.current import get_member_activity
from stampbook.storage.scratch import materialize

CUTOFF_DATE = date(2020, 9, 1)
HORIZON_DAYS = 60
FEATURES = ("recency", "tenure", "frequency", "last_month", "last_quarter", "overdue")


def predict_churn(
    transactions: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict the probability of no transaction in `horizon_days` for members active before `cutoff`.

    The model is trained on features from `horizon_days` earlier, whose labels are known at the
    cutoff. The returned `lapsed` is the actual outcome, for evaluation; it is not used in training.
    """
    members = (
        get_member_activity(transactions)
        .groupBy("internal_member_id")
        .agg(
            _aggregate_features_and_label(
                cutoff - timedelta(horizon_days), horizon_days
            ).alias("then"),
            _aggregate_features_and_label(cutoff, horizon_days).alias("now"),
        )
    )
    members = materialize(members, "members")
    has_history = F.col("past_transactions") > 0
    training_df = members.select("then.*", F.lit(1.0).alias("weight")).filter(
        has_history
    )
    scoring_df = members.select("internal_member_id", "now.*").filter(has_history)

    encoder = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    scored = predict_probability(
        scoring_df, training_df.withColumnRenamed("lapsed", "label"), encoder
    )
    return scored.select(
        "internal_member_id", "past_transactions", "lapsed", "probability"
    )


def member_lapse_model(
    spark: SparkSession, data_dir: str, run_date: date = CUTOFF_DATE
) -> DataFrame:
    """Predict, as of the run date, which members will be inactive for the next 60 days."""
    return predict_churn(Snapshot(spark, data_dir).transactions, run_date)


def _aggregate_features_and_label(cutoff: date, horizon_days: int) -> Column:
    """Aggregate a member's transactions into a struct of features at `cutoff` and the churn label."""
    age = F.datediff(F.lit(cutoff), truncate_to_day("activity_timestamp"))
    past_age = F.when(age > 0, age)
    count = F.count(past_age)
    recency = F.min(past_age)
    tenure = F.max(past_age)
    return F.struct(
        count.alias("past_transactions"),
        (F.count_if(age.between(1 - horizon_days, 0)) == 0).alias("lapsed"),
        F.sqrt(recency).alias("recency"),
        F.log1p(tenure).alias("tenure"),
        F.log1p(count).alias("frequency"),
        F.log1p(F.count_if(past_age <= 30)).alias("last_month"),
        F.log1p(F.count_if(past_age <= 90)).alias("last_quarter"),
        # Expected number of transactions since the last one, at the member's average rate.
        F.log1p(count * recency / tenure).alias("overdue"),
    )
