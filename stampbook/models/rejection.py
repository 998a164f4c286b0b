"""Predict receipt rejection from past review outcomes to prioritize the review queue."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.functions.integers import to_integer
from stampbook.functions.receipts import item_count
from stampbook.models.logistic import predict_probability
from stampbook.operators.joins import salted_join
from stampbook.snapshot import LOAD_DATE, Snapshot
from stampbook.storage.scratch import materialize

FEATURES = ("system", "has_products", "items", "points", "has_device", "card_record")

# Pseudocounts for additive smoothing, so a few outcomes have little effect on a card's risk.
PRIOR_REJECTED, PRIOR_APPROVED = 1, 9

_CARD_DATE_KEYS = ["loyalty_id", "ins_dt"]


def predict_rejections(receipts: DataFrame, cutoff: date) -> DataFrame:
    """Predict the rejection probability of each distinct approved or rejected receipt after `cutoff`.

    Training uses only labels up to that date. The message code is excluded because it is set with
    the outcome and would leak the label. Features have low cardinality, so the model is trained on
    one weighted row per combination, regardless of the number of receipts.
    """
    reviewed = receipts.filter(
        F.col("receipt_status").isin("APPROVED", "REJECTED")
    ).distinct()
    is_rejected = F.col("receipt_status") == "REJECTED"
    features_df = reviewed.select(
        "sblp_transaction_id",
        "loyalty_id",
        "ins_dt",
        is_rejected.alias("rejected"),
        F.when(F.col("ins_dt") <= F.lit(cutoff), is_rejected).alias("label"),
        F.coalesce(
            F.lower(F.substring_index("mobile_os", "-", 1)), F.lit("none")
        ).alias("system"),
        F.col("products").isNotNull().alias("has_products"),
        _log_bucket(item_count()).alias("items"),
        _log_bucket(to_integer("base_point_value")).alias("points"),
        F.col("mobile_uid").isNotNull().alias("has_device"),
    )
    features_df = materialize(features_df, "receipts")
    card_risk = materialize(_compute_card_rejection_risk(features_df), "card-records")

    def join_card_risk(condition: Column) -> DataFrame:
        joined = salted_join(
            features_df.filter(condition), card_risk, _CARD_DATE_KEYS, "left"
        )
        return joined.fillna({"card_record": 0})

    has_label = F.col("label").isNotNull()
    training_df = (
        join_card_risk(has_label)
        .groupBy("label", *FEATURES)
        .agg(F.count("*").alias("weight"))
    )
    encoder = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=1024
    )
    scored = predict_probability(
        join_card_risk(~has_label), materialize(training_df, "examples"), encoder
    )
    return scored.select(
        "sblp_transaction_id", "loyalty_id", "ins_dt", "rejected", "probability"
    )


def receipt_rejection_model(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Train on the receipts staged up to the run date and score the later ones."""
    return predict_rejections(Snapshot(spark, data_dir).receipts, run_date)


def _log_bucket(amount: Column) -> Column:
    """Return a log-scale bucket, two per doubling, or 0 if the amount is null or not positive."""
    return F.when(amount > 0, F.floor(2 * F.log2(amount))).otherwise(0)


def _compute_card_rejection_risk(features_df: DataFrame) -> DataFrame:
    """Compute each card's bucketed rejection log odds ratio from earlier dates' labels, omitting zeros."""
    daily_counts = features_df.groupBy(_CARD_DATE_KEYS).agg(
        F.count_if("label").alias("bad"), F.count_if(~F.col("label")).alias("good")
    )
    card_window = Window.partitionBy("loyalty_id").orderBy("ins_dt")
    num_rejected, num_approved = (
        F.sum(name).over(card_window) - F.col(name) for name in ("bad", "good")
    )
    odds_ratio = (num_rejected / PRIOR_REJECTED + 1) / (
        num_approved / PRIOR_APPROVED + 1
    )
    card_risk = daily_counts.select(
        *_CARD_DATE_KEYS, _log_bucket(odds_ratio).alias("card_record")
    )
    return card_risk.filter(F.col("card_record") != 0)
