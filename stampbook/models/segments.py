"""Member segmentation by purchase behaviour."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.reports.rfm import summarize_purchases
from stampbook.snapshot import INGEST_DATE, Snapshot
from stampbook.storage.scratch import materialize

NUM_SEGMENTS = 5
FEATURES = ("recency_days", "purchases", "spend")


def segment_members(
    transactions: DataFrame,
    as_of: date,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Return the purchase summary with a k-means `segment`, numbered by ascending spend.

    Recency, purchases and spend are log-transformed and standardized, so that neither outlier
    cards nor feature scales dominate the clustering.
    """
    members = materialize(summarize_purchases(transactions, as_of), "members")
    log_features = [F.log1p(feature) for feature in FEATURES]
    count, means, stddevs = members.agg(
        F.count("*"),
        F.array(*map(F.mean, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if count == 0:
        return members.withColumn("segment", F.lit(0))

    z_scores = [
        (value - mean) / (stddev or 1)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = members.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(features_df)

    centroid_spend = [
        centroid[FEATURES.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(
        *members.columns, segment.alias("segment")
    )


def member_segments(
    spark: SparkSession, data_dir: str, run_date: date = INGEST_DATE
) -> DataFrame:
    """Segment the members who made a purchase before the run date."""
    return segment_members(Snapshot(spark, data_dir).transactions, run_date)
