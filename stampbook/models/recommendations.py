"""Product recommendations based on the purchases of similar members.

Members are clustered by purchased products, and the full catalogue is ranked per cluster. Each member
gets their cluster's top products that they have not bought. This avoids member-member,
product-product and full member-product cross joins.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.functions.receipts import product_entries
from stampbook.operators.copies import replicate_rows
from stampbook.operators.joins import disable_broadcast, salted_join
from stampbook.operators.running import add_running_totals
from stampbook.snapshot import LOAD_DATE, Snapshot
from stampbook.storage.scratch import materialize

NUM_RECOMMENDATIONS = 10
NUM_CLUSTERS = 32
# Minimum number of hash buckets per product, to limit collisions.
FEATURES_PER_PRODUCT = 4
# Weight of a product's overall buyer count relative to its buyer count within the cluster.
GLOBAL_POPULARITY_WEIGHT = 0.01


def recommend_products(
    receipts: DataFrame,
    top_k: int = NUM_RECOMMENDATIONS,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Return up to `top_k` top-ranked unpurchased products for each card with a purchased product."""
    exploded = receipts.select(
        "loyalty_id", F.explode(product_entries()).alias("product")
    )
    purchases = materialize(exploded.dropna().distinct(), "owned")
    members = materialize(_cluster_members(purchases, num_clusters), "tastes")
    clustered_purchases = salted_join(
        purchases, members.drop("products"), ["loyalty_id"], "inner", "product"
    )
    ranking = materialize(
        _rank_products_by_cluster(clustered_purchases, num_clusters), "ranking"
    )

    # For a member with n products, the top n + `top_k` include at least `top_k` unpurchased ones.
    candidate_ranks = replicate_rows(
        members.withColumn("places", F.col("products") + top_k), "places", "place"
    )
    candidates = salted_join(
        disable_broadcast(candidate_ranks),
        ranking,
        ["taste", "place"],
        "inner",
        "loyalty_id",
    )
    unpurchased = candidates.join(purchases, ["loyalty_id", "product"], "left_anti")
    product_rank = F.row_number().over(
        Window.partitionBy("loyalty_id").orderBy("place")
    )
    ranked = unpurchased.select(
        "loyalty_id", product_rank.alias("product_rank"), "product", "score"
    )
    return ranked.filter(F.col("product_rank") <= top_k)


def product_recommendations(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Recommend products from the receipts staged up to the run date."""
    return recommend_products(
        Snapshot(spark, data_dir).receipts.filter(F.col("ins_dt") <= F.lit(run_date))
    )


def _cluster_members(purchases: DataFrame, num_clusters: int) -> DataFrame:
    """Return each card's `products` count and cluster (`taste`), using k-means on cosine distance."""
    num_products = purchases.select("product").distinct().count()
    num_features = 1 << (FEATURES_PER_PRODUCT * num_products).bit_length()
    members = purchases.groupBy("loyalty_id").agg(
        F.count("*").alias("products"), F.collect_list("product").alias("terms")
    )
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="terms", outputCol="features"
    )
    vectors = materialize(hashing_tf.transform(members).drop("terms"), "members")
    if vectors.isEmpty():
        return vectors.select("loyalty_id", "products", F.lit(0).alias("taste"))
    kmeans = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        maxIter=8,
        seed=0,
        predictionCol="taste",
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def _rank_products_by_cluster(purchases: DataFrame, num_clusters: int) -> DataFrame:
    """Return every product's `score` and rank (`place`) within each cluster."""
    buyers_by_cluster = F.map_from_entries(F.collect_list(F.struct("taste", "count")))
    products = (
        purchases.groupBy("product", "taste")
        .count()
        .groupBy("product")
        .agg(buyers_by_cluster.alias("by_taste"), F.sum("count").alias("buyers"))
        .withColumn("taste", F.explode(F.lit(list(range(num_clusters)))))
    )
    cluster_buyers = F.coalesce(F.try_element_at("by_taste", "taste"), F.lit(0))
    score = cluster_buyers + GLOBAL_POPULARITY_WEIGHT * F.col("buyers")
    scored = products.select(
        "taste", "product", score.alias("score"), (-score).alias("order")
    )
    return add_running_totals(
        scored, ["taste"], ["order", "product"], {"place": F.lit(1)}
    )
