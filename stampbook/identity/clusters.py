"""Cluster consumer ids linked directly or transitively by a shared card or phone number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.contact import MIN_PHONE_DIGITS, normalize_phone_number
from stampbook.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from stampbook.snapshot import Snapshot
from stampbook.storage.scratch import materialize


def cluster_consumers(registrations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each consumer with their cluster's id (its smallest consumer id) and size."""
    card_key = F.concat(F.lit("card "), F.nullif("regis_lty_id", F.lit("")))
    phone_key = F.concat(F.lit("phone "), normalize_phone_number("mobile_no"))
    cards = registrations.select("regis_cnsm_id", card_key)
    phones = addresses.select("consumer_id", phone_key)
    identifiers = (
        cards.union(phones).toDF("node", "key").filter(F.col("node").isNotNull())
    )
    identifiers = materialize(identifiers.distinct(), "identifiers")

    clusters = connected_components(build_edges_by_shared_key(identifiers.dropna()))
    consumers = identifiers.select("node").distinct().join(clusters, "node", "left")
    return consumers.select(
        F.col("node").alias("cnsm_id"),
        F.coalesce("component", "node").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def consumer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the consumers from all extracts and address documents."""
    snapshot = Snapshot(spark, data_dir)
    return cluster_consumers(snapshot.registrations, snapshot.addresses)


CONSUMER_CLUSTERS_SQL = f"""
WITH RECURSIVE holding (consumer, identifier) AS MATERIALIZED (
    SELECT regis_cnsm_id, 'card ' || nullif(regis_lty_id, '') FROM staged_registrations
    UNION
    SELECT consumer_id, CASE WHEN length(digits) >= {MIN_PHONE_DIGITS} THEN 'phone ' || digits END
    FROM (SELECT *, regexp_replace(mobile_no, '[^0-9]', '', 'g') AS digits FROM address_documents)
), reach (cnsm_id, peer) AS (
    SELECT consumer, consumer FROM holding WHERE consumer IS NOT NULL
    UNION
    SELECT cnsm_id, there.consumer
    FROM reach JOIN holding here ON here.consumer = peer JOIN holding there USING (identifier)
    WHERE there.consumer IS NOT NULL
)
SELECT cnsm_id, min(peer) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY cnsm_id
"""
