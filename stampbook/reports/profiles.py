"""Denormalized consumer profiles that combine all four feeds into one row per consumer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.feeds import filter_by_load_date
from stampbook.functions.amounts import sum_counts, sum_money
from stampbook.operators.joins import SkewedRows, salted_join
from stampbook.operators.load_dates import get_latest_load_date
from stampbook.snapshot import Snapshot
from stampbook.star.current import get_current_transactions, newest_addresses
from stampbook.storage.scratch import materialize
from stampbook.storage.warehouse import publish, create_temp_warehouse


def build_consumer_profiles(
    registrations: DataFrame,
    addresses: DataFrame,
    transactions: DataFrame,
    receipts: DataFrame,
) -> DataFrame:
    """Build a family, address, spend and device profile for each consumer in the latest extract.

    Activity is aggregated per card before the join to cardholders. A shared card counts in full
    for each holder.
    """
    latest_extract = filter_by_load_date(
        registrations, get_latest_load_date(registrations)
    ).select(
        F.col("regis_cnsm_id").alias("cnsm_id"),
        F.col("regis_lty_id").alias("card"),
        "child_id",
    )
    consumers = (
        latest_extract.filter(F.col("cnsm_id").isNotNull())
        .groupBy("cnsm_id")
        .agg(
            F.count_distinct("card").cast("int").alias("cards"),
            F.count_distinct("child_id").cast("int").alias("children"),
        )
    )
    locations = newest_addresses(addresses, "state", "city").withColumnRenamed(
        "consumer_id", "cnsm_id"
    )

    card_device_pairs = (
        receipts.select(F.col("loyalty_id").alias("card"), "mobile_uid")
        .dropna()
        .distinct()
    )
    card_devices = materialize(card_device_pairs, "card-devices")
    consumer_cards = salted_join(
        latest_extract.select("cnsm_id", "card").dropna().distinct(),
        _aggregate_by_card(transactions, card_devices),
        ["card"],
        "inner",
        spread_by="cnsm_id",
    )
    consumer_cards = materialize(consumer_cards, "holdings")
    activity = consumer_cards.groupBy("cnsm_id").agg(
        *_build_activity_aggregates(), F.max("devices").alias("main_devices")
    )

    profiles = (
        consumers.join(locations, "cnsm_id", "left")
        .join(activity, "cnsm_id", "left")
        .join(
            _count_secondary_card_devices(consumer_cards, card_devices),
            "cnsm_id",
            "left",
        )
        .fillna(
            0,
            ["transactions", "points", "retail_value", "main_devices", "other_devices"],
        )
    )
    device_count = F.col("main_devices") + F.col("other_devices")
    return profiles.withColumn("devices", device_count).drop(
        "main_devices", "other_devices"
    )


def consumer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and overwrite the consumer profile table."""
    snapshot = Snapshot(spark, data_dir)
    profiles = build_consumer_profiles(
        snapshot.registrations,
        snapshot.addresses,
        snapshot.transactions,
        snapshot.receipts,
    )
    return publish(create_temp_warehouse(spark), "CONSUMER_PROFILE", profiles)


def _build_activity_aggregates() -> list:
    return [
        sum_counts("transactions").alias("transactions"),
        sum_counts("points").alias("points"),
        sum_money("retail_value").alias("retail_value"),
        F.max("last_activity").alias("last_activity"),
    ]


def _aggregate_by_card(transactions: DataFrame, card_devices: DataFrame) -> DataFrame:
    card_transactions = get_current_transactions(transactions).select(
        F.col("internal_member_id").alias("card"),
        F.lit(1).alias("transactions"),
        F.col("transaction_point_value").alias("points"),
        F.col("transaction_retail_value").alias("retail_value"),
        F.col("activity_timestamp").alias("last_activity"),
    )
    card_activity = card_transactions.unionByName(
        card_devices, allowMissingColumns=True
    )
    return card_activity.groupBy("card").agg(
        *_build_activity_aggregates(), F.count("mobile_uid").alias("devices")
    )


def _count_secondary_card_devices(
    consumer_cards: DataFrame, card_devices: DataFrame
) -> DataFrame:
    """Count the devices used only with each consumer's secondary cards.

    The primary card is the one with the most devices, and its precomputed count is reused. This
    avoids a Cartesian product of holders and devices for cards that have many of both.
    """
    cards_with_devices = consumer_cards.filter(F.col("devices") > 0)
    primary_cards = (
        cards_with_devices.groupBy("cnsm_id")
        .agg(
            F.max(F.struct("devices", "card"))["card"].alias("main"),
            F.count("*").alias("cards"),
        )
        .filter(F.col("cards") > 1)
    )
    cards = salted_join(
        cards_with_devices.select("cnsm_id", "card"),
        primary_cards,
        ["cnsm_id"],
        "inner",
        "card",
    )
    secondary_cards = SkewedRows(
        cards.filter(F.col("card") != F.col("main")),
        ["card"],
        "cnsm_id",
        cards_with_devices,
    )
    secondary_devices = materialize(
        secondary_cards.join_many(card_devices), "other-devices"
    )
    primary_devices = card_devices.withColumnRenamed("card", "main")
    secondary_only = salted_join(
        secondary_devices,
        primary_devices,
        ["main", "mobile_uid"],
        "left_anti",
        spread_by="cnsm_id",
    )
    return secondary_only.groupBy("cnsm_id").agg(
        F.count_distinct("mobile_uid").alias("other_devices")
    )


CONSUMER_PROFILES_SQL = f"""
WITH latest AS (
    SELECT regis_cnsm_id AS cnsm_id, regis_lty_id AS card, child_id FROM staged_registrations
    WHERE ins_dt = (SELECT max(ins_dt) FROM staged_registrations) AND cnsm_id IS NOT NULL
), held AS (
    SELECT DISTINCT cnsm_id, card FROM latest
), family AS (
    SELECT cnsm_id, count(DISTINCT card)::INT AS cards, count(DISTINCT child_id)::INT AS children
    FROM latest GROUP BY cnsm_id
), activity AS (
    SELECT cnsm_id, count(app_transaction_id) AS transactions,
           coalesce(sum(transaction_point_value), 0)::BIGINT AS points,
           coalesce(sum(transaction_retail_value), 0)::DECIMAL(22, 2) AS retail_value,
           max(activity_timestamp) AS last_activity
    FROM held LEFT JOIN ({sql.CURRENT_TRANSACTIONS}) ON internal_member_id = card
    GROUP BY cnsm_id
), scanning AS (
    SELECT cnsm_id, count(DISTINCT mobile_uid) AS devices
    FROM held LEFT JOIN staged_receipts ON loyalty_id = card GROUP BY cnsm_id
)
SELECT cnsm_id, cards, children, state, city, transactions, points, retail_value, last_activity,
       devices
FROM family JOIN activity USING (cnsm_id) JOIN scanning USING (cnsm_id)
LEFT JOIN ({sql.LATEST_ADDRESSES}) ON consumer_id = cnsm_id
"""
