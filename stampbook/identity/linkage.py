"""Probabilistic record linkage: merge registrations of the same person under different ids.

Records are never compared pairwise. The model only needs the number of pairs that agree on each
combination of fields, which is derived from group sizes. Combinations with a high enough match
probability then serve as blocking keys, and records that share a key are linked.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.contact import normalize_phone_number
from stampbook.identity.households import get_latest_addresses
from stampbook.identity.match_model import (
    AGREEMENT_PATTERNS,
    COMPARISON_FIELDS,
    estimate_match_probabilities,
)
from stampbook.operators.components import connected_components
from stampbook.operators.joins import disable_broadcast, salted_join
from stampbook.operators.near_texts import find_similar_text_pairs
from stampbook.operators.versions import get_max_row_per_key
from stampbook.snapshot import Snapshot
from stampbook.storage.scratch import materialize

MERGE_THRESHOLD = 0.5
REPORT_THRESHOLD = 0.001
# Personal attributes. The other fields are contact details, which a shop may reuse for customers.
PERSONAL_FIELDS = ("children", "gender")
PENALTY_EXPONENT = 4

# Fields of a merged record. Each is a struct that starts with its date or document id, so the
# maximum over a person's records is the latest.
_MERGE_FIELDS = ("registration", "address", "contact")


def build_consumer_records(registrations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per registered consumer, with the comparison and merge fields."""
    phone = normalize_phone_number("mobile_no")
    address = F.struct("document_id", "state", "city", "street")
    latest_contacts = addresses.groupBy(F.col("consumer_id").alias("cnsm_id")).agg(
        F.max(F.when(F.trim("street") != "", address)).alias("address"),
        F.max(
            F.when(phone.isNotNull(), F.struct("document_id", phone.alias("phone")))
        ).alias("contact"),
    )
    records = (
        _get_latest_registrations(registrations)
        .join(latest_contacts, "cnsm_id", "left")
        .join(_canonicalize_addresses(addresses), "cnsm_id", "left")
    )
    return records.select(
        "cnsm_id",
        "home",
        "contact.phone",
        F.col("registration.family").alias("children"),
        "registration.gender",
        F.col("registration.lty_id").alias("card"),
        *_MERGE_FIELDS,
    )


def count_agreeing_pairs(records: DataFrame) -> dict[int, int]:
    """For each combination of fields, count the record pairs that agree on all of them."""
    groups = (
        _explode_blocking_keys(records, range(len(AGREEMENT_PATTERNS)))
        .groupBy("mask", "key")
        .count()
    )
    size = F.col("count").cast("decimal(18,0)")
    ordered_pair_counts = groups.groupBy("mask").agg(F.sum(size * (size - 1))).collect()
    return {mask: int(count) // 2 for mask, count in ordered_pair_counts}


def link_records(registrations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each registered consumer with their `person_id` and that person's golden record.

    `match_probability` scores the consumer's most likely duplicate. Matches at or above
    `MERGE_THRESHOLD` are merged; lower scores flag candidates for manual review. The golden record
    has the latest registration, address and phone across all of the person's ids.
    """
    records = materialize(
        build_consumer_records(registrations, addresses), "consumer-records"
    )
    links = materialize(_score_candidate_links(records), "links")
    accepted_links = links.filter(F.col("probability") >= MERGE_THRESHOLD)
    persons = connected_components(
        accepted_links.select(F.col("cnsm_id").alias("node"), "other")
    )
    best_scores = links.groupBy("cnsm_id").agg(
        F.max("probability").alias("match_probability")
    )

    resolved = (
        records.join(persons.withColumnRenamed("node", "cnsm_id"), "cnsm_id", "left")
        .join(best_scores, "cnsm_id", "left")
        .withColumn("person_id", F.coalesce("component", "cnsm_id"))
        .select("cnsm_id", "person_id", "match_probability", *_MERGE_FIELDS)
    )
    resolved = materialize(resolved, "persons")
    golden_records = resolved.groupBy("person_id").agg(
        F.count("*").alias("person_ids"),
        *[F.max(name).alias(name) for name in _MERGE_FIELDS],
    )
    joined = salted_join(
        resolved.drop(*_MERGE_FIELDS), golden_records, ["person_id"], "inner", "cnsm_id"
    )
    return joined.fillna({"match_probability": 0.0}).select(
        *["cnsm_id", "person_id", "person_ids", "match_probability"],
        *["registration.lty_id", "registration.gender", "registration.children"],
        *["address.state", "address.city", "address.street", "contact.phone"],
    )


def consumer_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and merge the consumers from all staged extracts."""
    snapshot = Snapshot(spark, data_dir)
    return link_records(snapshot.registrations, snapshot.addresses)


def _normalize_gender(column: str) -> Column:
    initial = F.upper(F.left(F.trim(column), F.lit(1)))
    return F.when(initial.isin("F", "M"), initial)


def _get_latest_registrations(registrations: DataFrame) -> DataFrame:
    """Return each consumer's `registration` from the latest extract they appear in.

    Re-registering assigns new child ids, so `family` is a fingerprint of the children's numbers
    and genders. It is order-independent, and is 0 rather than null when there are no children.
    """
    child_hash = F.when(
        F.col("child_id").isNotNull(),
        F.xxhash64("child_nb", _normalize_gender("child_gender")),
    )
    hashed = registrations.filter(F.col("regis_cnsm_id").isNotNull()).withColumn(
        "child", child_hash
    )
    extracts = hashed.groupBy(F.col("regis_cnsm_id").alias("cnsm_id"), "ins_dt").agg(
        F.struct(
            "ins_dt",
            F.max(F.nullif("regis_lty_id", F.lit(""))).alias("lty_id"),
            F.max(_normalize_gender("regis_gender")).alias("gender"),
            F.count_distinct("child").cast("int").alias("children"),
            F.expr("coalesce(bit_xor(DISTINCT child), 0)").alias("family"),
        ).alias("registration")
    )
    return get_max_row_per_key(extracts, ["cnsm_id"], ["registration"])


def _canonicalize_addresses(addresses: DataFrame) -> DataFrame:
    """Return each consumer's address as `home`, using the similar spelling that sorts first."""
    residences = materialize(get_latest_addresses(addresses), "residences")
    spellings = materialize(residences.select("block", "text").distinct(), "spellings")
    canonical = (
        find_similar_text_pairs(spellings)
        .groupBy("block", "other")
        .agg(F.min("text").alias("usual"))
    )
    canonical = canonical.withColumnRenamed("other", "text")
    joined = salted_join(
        residences, canonical, ["block", "text"], "left", spread_by="consumer_id"
    )
    home = F.struct("block", F.coalesce("usual", "text").alias("street"))
    return joined.select(F.col("consumer_id").alias("cnsm_id"), home.alias("home"))


def _explode_blocking_keys(
    records: DataFrame, masks: Iterable[int], *extra_cols: str
) -> DataFrame:
    """Emit a row per record and mask whose fields are all non-null, with their hashes as `key`."""
    hashed_cols = [
        F.when(F.col(name).isNotNull(), F.xxhash64(name)).alias(name)
        for name in COMPARISON_FIELDS
    ]
    exploded = records.select(*extra_cols, *hashed_cols).withColumn(
        "mask", F.explode(F.lit(list(masks)).cast("array<int>"))
    )
    key_cols = [
        F.when(F.getbit("mask", F.lit(index)) == 1, F.col(name))
        .otherwise(0)
        .alias(name)
        for index, name in enumerate(COMPARISON_FIELDS)
    ]
    complete = exploded.select(*extra_cols, "mask", *key_cols).dropna()
    return complete.select(
        *extra_cols, "mask", F.struct(*COMPARISON_FIELDS).alias("key")
    )


def _score_candidate_links(records: DataFrame) -> DataFrame:
    """Link each record to the smallest id (`other`) per shared key, with a match `probability`.

    The number of records sharing a key does not affect the score. The odds are penalized only if
    different people use the key's address, phone and card.
    """
    match_probs = estimate_match_probabilities(count_agreeing_pairs(records))
    masks = [
        mask for mask, base_prob in match_probs.items() if base_prob >= REPORT_THRESHOLD
    ]
    keyed = _explode_blocking_keys(records, masks, "cnsm_id")
    shared_keys = (
        keyed.groupBy("mask", "key")
        .agg(F.min("cnsm_id").alias("other"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
        .withColumn("contact", _contact_key())
    )
    base_prob = F.lit(list(match_probs.values()))[F.col("mask")]
    probability = base_prob / (
        base_prob + F.greatest(1 - base_prob, F.lit(REPORT_THRESHOLD)) * F.col("doubt")
    )
    with_penalties = salted_join(
        shared_keys,
        _compute_contact_penalties(records, masks),
        ["contact"],
        "inner",
        "key",
    )
    scored_keys = with_penalties.select(
        "mask", "key", "other", probability.alias("probability")
    )
    scored_keys = materialize(scored_keys, "shared-keys")
    links = salted_join(
        disable_broadcast(keyed), scored_keys, ["mask", "key"], "inner", "cnsm_id"
    )
    return links.select("cnsm_id", "other", "probability")


def _contact_key() -> Column:
    return F.col("key").dropFields(*PERSONAL_FIELDS)


def _compute_contact_penalties(records: DataFrame, masks: Iterable[int]) -> DataFrame:
    """Compute the odds penalty (`doubt`) per `contact`; 1 if all its users share one profile.

    The penalty grows with the number of distinct profiles (family and gender), and then with the
    number of cards. When gender is unknown, each card counts as a separate profile.
    """
    personal_mask = sum(1 << COMPARISON_FIELDS.index(name) for name in PERSONAL_FIELDS)
    users = records.withColumns(
        {
            "kind": F.xxhash64("children", F.coalesce("gender", "card")),
            "user": F.xxhash64("children", "gender", F.coalesce("card", "cnsm_id")),
        }
    )
    keyed = _explode_blocking_keys(
        users, sorted({mask & ~personal_mask for mask in masks}), "kind", "user"
    )
    other_user_count = F.greatest(F.count_distinct("user") - 1, F.lit(1))
    penalty = F.pow(
        other_user_count, PENALTY_EXPONENT * (F.count_distinct("kind") - 1)
    ).alias("doubt")
    return materialize(
        keyed.groupBy(_contact_key().alias("contact")).agg(penalty), "contacts"
    )
