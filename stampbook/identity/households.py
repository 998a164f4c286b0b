"""Find consumers who share an address, using fuzzy matching to tolerate typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.contact import extract_digits, normalize_address_part
from stampbook.operators.joins import SkewedRows, salted_join
from stampbook.operators.near_texts import find_similar_text_pairs
from stampbook.session import get_shuffle_partitions
from stampbook.snapshot import Snapshot
from stampbook.star.current import newest_addresses
from stampbook.storage.scratch import materialize


def get_latest_addresses(addresses: DataFrame) -> DataFrame:
    """Return each consumer's latest address, if complete, as a `block` and the street `text`.

    `block` is the blocking key, which must match exactly: state, city and the street's digits.
    """
    address_cols = ("state", "city", "street")
    latest = newest_addresses(addresses, *address_cols)
    normalized = latest.withColumns(
        {name: normalize_address_part(name) for name in address_cols}
    ).dropna()
    blocking_key = F.struct(
        "state", "city", extract_digits("street").alias("digits")
    ).alias("block")
    return normalized.select("consumer_id", blocking_key, F.col("street").alias("text"))


def find_household_pairs(addresses: DataFrame) -> DataFrame:
    """Return all consumer pairs in the same block whose streets are within edit distance 2.

    Compares distinct spellings rather than consumers, so only matching pairs are generated. The
    join for a hot address is split into a grid of cells to distribute its output across tasks.
    """
    residences = materialize(get_latest_addresses(addresses), "residences")
    spellings = materialize(residences.groupBy("block", "text").count(), "spellings")
    shared_spellings = spellings.filter(F.col("count") > 1)
    exact_matches = shared_spellings.select("block", "text", "text", F.lit(0))
    matches = materialize(
        find_similar_text_pairs(spellings.drop("count")).union(exact_matches), "matches"
    )

    join_keys = ["block", "other"]
    right = residences.toDF("housemate", *join_keys)
    left = salted_join(
        residences, matches, ["block", "text"], "inner", spread_by="consumer_id"
    )
    left = left.repartition(
        get_shuffle_partitions(addresses.sparkSession), "consumer_id"
    )
    pairs = SkewedRows(left, join_keys, "consumer_id").join_many(
        SkewedRows(right, join_keys, "housemate")
    )
    unique_pairs = pairs.filter(
        (F.col("edits") > 0) | (F.col("consumer_id") < F.col("housemate"))
    )
    return unique_pairs.select(
        F.least("consumer_id", "housemate").alias("consumer_a"),
        F.greatest("consumer_id", "housemate").alias("consumer_b"),
        "edits",
    )


def similar_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of consumers whose latest addresses match, allowing for typos."""
    return find_household_pairs(Snapshot(spark, data_dir).addresses)
