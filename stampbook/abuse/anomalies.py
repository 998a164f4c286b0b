"""Anomaly scoring of members, to detect abuse that rule-based checks miss.

Each feature is scored by its negative log upper-tail probability, where that probability is the
fraction of members with a value at least as high. The anomaly score is the sum of the feature
scores. This follows ECOD (Li et al., 2022): it is unsupervised, and every score can be attributed
to individual features.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.functions.dates import time_bucket
from stampbook.operators.joins import salted_join
from stampbook.operators.running import add_running_totals
from stampbook.snapshot import Snapshot
from stampbook.star.current import get_current_transactions
from stampbook.storage.scratch import materialize

FEATURES = (
    "points_per_value",
    "mean_points",
    "mean_value",
    "spent_per_earned",
    "busiest_hour",
    "night_percent",
    "devices",
    "cards_on_device",
)
NIGHT_HOURS = range(1, 6)
# Features are binned on a log scale in steps of about 5%, so each has at most a thousand bins.
BINS_PER_UNIT = 20
# Smooth rates with a pseudocount of normal transactions, so one or two outliers have little effect.
PRIOR_TRANSACTIONS = 4


def build_member_features(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute the transaction count and `FEATURES` for each member present in either feed."""
    features = _build_spending_features(transactions).join(
        _build_device_features(receipts), "member", "full"
    )
    member = F.col("member").alias("internal_member_id")
    return features.fillna(0).select(member, "transactions", *FEATURES)


def compute_anomaly_scores(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each member's features, `anomaly_score`, `anomaly_rank` and `main_reason`.

    Features that grow with transaction volume are normalized to rates, so high volume neither
    raises the score nor masks abuse. A member with no elevated feature scores 0 with a null reason.
    """
    members = materialize(
        build_member_features(transactions, receipts), "member-traits"
    )
    bins = {
        feature: F.floor(F.log1p(rate) * BINS_PER_UNIT)
        for feature, rate in _normalized_features().items()
    }
    bin_scores = _bin_rarity_scores(
        members.select([bin_id.alias(feature) for feature, bin_id in bins.items()])
    )
    feature_scores = F.array(
        *[bin_scores[feature][bin_id] for feature, bin_id in bins.items()]
    )
    with_feature_scores = members.withColumn("parts", feature_scores)
    top_feature_pos = F.array_position(
        "parts", F.nullif(F.array_max("parts"), F.lit(0.0))
    ).cast("int")
    scored = with_feature_scores.select(
        *members.columns,
        (-sum(F.col("parts")[i] for i in range(len(FEATURES)))).alias("normality"),
        F.try_element_at(F.lit(list(FEATURES)), top_feature_pos).alias("main_reason"),
    )
    ranked = add_running_totals(
        scored, [], ["normality", "internal_member_id"], {"anomaly_rank": F.lit(1)}
    )
    return ranked.select(
        "internal_member_id",
        "anomaly_rank",
        F.abs("normality").alias("anomaly_score"),
        "main_reason",
        "transactions",
        *FEATURES,
    )


def member_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all members in the staged feeds by descending anomaly score."""
    snapshot = Snapshot(spark, data_dir)
    return compute_anomaly_scores(snapshot.transactions, snapshot.receipts)


def _normalized_features() -> dict[str, Column]:
    """Return an expression for each of `FEATURES` that is independent of transaction volume."""
    transactions = F.col("transactions")

    def smoothed_excess_rate(feature: str) -> Column:
        denominator = F.greatest(transactions, feature) + PRIOR_TRANSACTIONS
        return F.greatest(F.col(feature) - 1, F.lit(0)) / denominator

    night_count = F.col("night_percent") / 100 * transactions
    return {feature: F.col(feature) for feature in FEATURES} | {
        "busiest_hour": smoothed_excess_rate("busiest_hour"),
        "night_percent": night_count / (transactions + PRIOR_TRANSACTIONS),
        "devices": smoothed_excess_rate("devices"),
    }


def _bin_rarity_scores(binned_features: DataFrame) -> dict[str, Column]:
    """Return a literal array of rarity scores for each feature, indexed by bin."""
    counts = (
        binned_features.unpivot([], list(FEATURES), "trait", "level")
        .groupBy("trait", "level")
        .count()
    )
    tail_window = Window.partitionBy("trait").orderBy(F.desc("level"))
    full_window = tail_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rarity = F.log(F.sum("count").over(full_window) / F.sum("count").over(tail_window))
    scores = {feature: {0: 0.0} for feature in FEATURES}
    for feature, bin_id, score in counts.select("trait", "level", rarity).collect():
        scores[feature][bin_id] = score
    return {
        feature: F.lit(np.bincount(list(scores_by_bin), list(scores_by_bin.values())))
        for feature, scores_by_bin in scores.items()
    }


def _build_spending_features(transactions: DataFrame) -> DataFrame:
    points = F.col("transaction_point_value").cast("bigint")
    value = F.col("transaction_retail_value")
    hourly_totals = (
        get_current_transactions(transactions)
        .filter(F.col("internal_member_id").isNotNull())
        .groupBy(
            F.col("internal_member_id").alias("member"),
            time_bucket("activity_timestamp", 60).alias("hour"),
        )
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(value > 0).alias("purchases"),
            F.sum(F.when(value > 0, value)).alias("value"),
            F.sum(F.when(value > 0, F.greatest(points, F.lit(0)))).alias(
                "purchase_points"
            ),
            F.sum(F.greatest(points, F.lit(0))).alias("earned"),
            F.sum(F.greatest(-points, F.lit(0))).alias("spent"),
        )
    )
    timestamped_count = F.when(F.col("hour").isNotNull(), F.col("transactions"))
    night_count = F.when(
        F.pmod("hour", F.lit(24)).isin(*NIGHT_HOURS), F.col("transactions")
    )
    total_value = F.sum("value").cast("double")
    return hourly_totals.groupBy("member").agg(
        F.sum("transactions").alias("transactions"),
        F.try_divide(F.sum("purchase_points"), total_value).alias("points_per_value"),
        (F.sum("earned") / F.sum("transactions")).alias("mean_points"),
        F.try_divide(total_value, F.sum("purchases")).alias("mean_value"),
        (F.sum("spent") / (F.sum("earned") + 1)).alias("spent_per_earned"),
        F.max(timestamped_count).alias("busiest_hour"),
        F.try_divide(100 * F.sum(night_count), F.sum(timestamped_count)).alias(
            "night_percent"
        ),
    )


def _build_device_features(receipts: DataFrame) -> DataFrame:
    device = F.nullif("mobile_uid", F.lit("")).alias("device")
    scans = receipts.select(F.col("loyalty_id").alias("member"), device)
    member_devices = materialize(
        scans.filter(F.col("member").isNotNull()).distinct(), "card-devices"
    )
    cards_per_device = member_devices.groupBy("device").count()
    with_card_counts = salted_join(
        member_devices, cards_per_device, ["device"], "left", spread_by="member"
    )
    return with_card_counts.groupBy("member").agg(
        F.count("device").alias("devices"), F.max("count").alias("cards_on_device")
    )
