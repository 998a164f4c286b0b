"""Erase the personal data of consumers who left the programme from the staged feeds."""

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.feeds import (
    ADDRESSES,
    RECEIPTS,
    REGISTRATIONS,
    TRANSACTIONS,
    add_load_date,
)
from stampbook.operators.joins import salted_join
from stampbook.operators.load_dates import get_latest_load_date
from stampbook.session import run_concurrently
from stampbook.snapshot import INGEST_DATE, STAGED_TABLES, Snapshot
from stampbook.storage.scratch import temporary_table, create_temp_folder
from stampbook.storage.staging import Staging


@dataclass(frozen=True)
class ErasureRule:
    """Rule that nulls the `blanked` columns where `column` holds a departed id of this `kind`.

    If `blanked` is empty, the whole row is deleted.
    """

    column: str
    kind: str
    blanked: tuple[str, ...] = ()


ERASURE_RULES = {
    REGISTRATIONS: ErasureRule("regis_cnsm_id", "consumer"),
    ADDRESSES: ErasureRule("consumer_id", "consumer"),
    TRANSACTIONS: ErasureRule("internal_member_id", "card", ("internal_member_id",)),
    RECEIPTS: ErasureRule("loyalty_id", "card", ("loyalty_id", "mobile_uid")),
}


class IncompleteErasureError(RuntimeError):
    """Raised when a stored feed still contains an id that should have been erased."""


class TooManyDepartures(RuntimeError):
    """Raised when departures exceed the limit, suggesting the latest extract is incomplete."""


def find_departed_ids(registrations: DataFrame) -> DataFrame:
    """Return the `consumer` and `card` ids to erase, as columns `kind` and `id`.

    A consumer has departed if they are missing from the latest extract. Their cards are included
    unless still present in that extract, such as a card shared within a household.
    """
    latest = registrations.filter(
        F.col("ins_dt") == F.lit(get_latest_load_date(registrations))
    )
    consumer_key = "regis_cnsm_id"
    card_key = "regis_lty_id"
    history = registrations.select(consumer_key, card_key).filter(
        F.col(consumer_key).isNotNull()
    )
    departed = salted_join(
        history,
        latest.select(consumer_key).distinct(),
        [consumer_key],
        "left_anti",
        card_key,
    )
    ids_by_kind = F.create_map(F.lit("consumer"), consumer_key, F.lit("card"), card_key)
    candidates = departed.select(
        F.explode(ids_by_kind).alias("kind", "id"), F.lit(False).alias("in_use")
    )
    active_cards = latest.select(F.lit("card"), card_key, F.lit(True))
    id_usage = (
        candidates.union(active_cards)
        .groupBy("kind", "id")
        .agg(F.max("in_use").alias("in_use"))
    )
    return id_usage.filter(~F.col("in_use") & F.col("id").isNotNull()).drop("in_use")


def erase_departed(staging: Staging, at_most: int | None = None) -> DataFrame:
    """Erase departed consumers from all four feeds in place and return row counts per feed.

    Registrations are erased last because only they identify departures, so an interrupted run can be
    retried. A truncated extract looks like a mass departure, so nothing is modified if more than
    `at_most` consumers would be erased. The temporary table of ids is deleted even on failure.
    """
    with temporary_table(
        find_departed_ids(staging.read(REGISTRATIONS)), "departed"
    ) as departed:
        if (
            at_most is not None
            and (num_departed := departed.filter("kind = 'consumer'").count()) > at_most
        ):
            raise TooManyDepartures(
                f"{num_departed} consumers would be erased; the limit is {at_most}"
            )
        other_feeds = [feed for feed in ERASURE_RULES if feed != REGISTRATIONS]
        jobs = [
            partial(_erase_from_feed, staging, feed, departed) for feed in other_feeds
        ]
        totals = run_concurrently(staging.spark, jobs)
        return reduce(
            DataFrame.union, totals, _erase_from_feed(staging, REGISTRATIONS, departed)
        )


def erase_departed_consumers(
    spark: SparkSession, data_dir: str, run_date: date = INGEST_DATE
) -> DataFrame:
    """Erase departed consumers from a staged copy of a snapshot's four feeds."""
    snapshot = Snapshot(spark, data_dir)
    staging = Staging(spark, create_temp_folder(spark, "staging"))
    feeds = {
        feed: snapshot.staged(feed) for feed in (TRANSACTIONS, RECEIPTS, REGISTRATIONS)
    }
    feeds[ADDRESSES] = add_load_date(snapshot.addresses, run_date)
    run_concurrently(
        spark, [partial(staging.backfill, *item) for item in feeds.items()]
    )
    return erase_departed(staging)


def _erase_from_feed(staging: Staging, feed: str, departed: DataFrame) -> DataFrame:
    """Rewrite the feed's date partitions that contain departed ids, then verify the stored result."""
    rule = ERASURE_RULES[feed]
    ids = departed.filter(F.col("kind") == rule.kind).select(
        F.col("id").alias(rule.column), F.lit(True).alias("erased")
    )
    stored = staging.read_to_rewrite(feed)
    flagged = salted_join(
        stored, ids, [rule.column], "left", spread_by=stored.columns[0]
    )
    partition_counts = (
        flagged.groupBy("ins_dt").agg(F.count("*"), F.count("erased")).collect()
    )

    is_unaffected = F.col("erased").isNull()
    if rule.blanked:
        masked_columns = {
            name: F.when(is_unaffected, F.col(name)) for name in rule.blanked
        }
        remaining = flagged.withColumns(masked_columns)
        expected_counts = {
            day: total for day, total, erased in partition_counts if erased
        }
    else:
        remaining = flagged.filter(is_unaffected)
        expected_counts = {
            day: total - erased for day, total, erased in partition_counts if erased
        }
    staging.rewrite(feed, remaining.select(stored.columns), expected_counts)

    rewritten = staging.read(feed)
    if not rewritten.select(rule.column).distinct().join(ids, rule.column).isEmpty():
        raise IncompleteErasureError(f"Departed ids remain in {staging.folder(feed)}")
    return rewritten.agg(
        F.lit(STAGED_TABLES[feed]).alias("table_name"),
        F.lit(sum(total for _, total, _ in partition_counts))
        .cast("bigint")
        .alias("rows_before"),
        F.lit(sum(erased for _, _, erased in partition_counts))
        .cast("bigint")
        .alias("rows_erased"),
        F.count("*").alias("rows_after"),
    )


ERASURE_TOTALS_SQL = """
WITH latest AS (
    FROM staged_registrations WHERE ins_dt = (SELECT max(ins_dt) FROM staged_registrations)
), gone AS (
    FROM staged_registrations ANTI JOIN latest USING (regis_cnsm_id)
    WHERE regis_cnsm_id IS NOT NULL
), cards AS (
    SELECT regis_lty_id FROM gone ANTI JOIN latest USING (regis_lty_id)
), judged (table_name, deletes, erased) AS (
    SELECT 'staged_registrations', true, regis_cnsm_id IN (SELECT regis_cnsm_id FROM gone)
    FROM staged_registrations
    UNION ALL
    SELECT 'address_documents', true, consumer_id IN (SELECT regis_cnsm_id FROM gone)
    FROM address_documents
    UNION ALL
    SELECT 'staged_transactions', false, internal_member_id IN (FROM cards) FROM staged_transactions
    UNION ALL
    SELECT 'staged_receipts', false, loyalty_id IN (FROM cards) FROM staged_receipts
)
SELECT table_name, count(deletes) AS rows_before, count(*) FILTER (erased) AS rows_erased,
       count(deletes) - count(*) FILTER (erased AND deletes) AS rows_after
FROM (VALUES ('staged_registrations'), ('address_documents'), ('staged_transactions'),
             ('staged_receipts')) names (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
"""
