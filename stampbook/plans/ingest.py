"""Ingest each feed from its source into staging, using the run date as the load date."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.feeds import (
    ADDRESSES,
    RECEIPTS,
    REGISTRATIONS,
    TRANSACTIONS,
    add_load_date,
)
from stampbook.plans.rehearsal import land_files, build_snapshot_settings
from stampbook.session import run_concurrently
from stampbook.settings import Settings
from stampbook.snapshot import INGEST_DATE, Snapshot
from stampbook.storage.staging import Staging

log = logging.getLogger(__name__)

BUSINESS_KEYS = {
    TRANSACTIONS: "app_transaction_id",
    RECEIPTS: "sblp_transaction_id",
    REGISTRATIONS: "regis_cnsm_id",
    ADDRESSES: "consumer_id",
}


def ingest(
    spark: SparkSession,
    settings: Settings,
    run_date: date | None = None,
    at_once: int = 4,
) -> None:
    """Stage every configured feed for the run date, which defaults to today."""
    run_date = run_date or date.today()
    steps = [
        partial(ingest_feed, spark, settings, feed, run_date) for feed in settings.feeds
    ]
    run_concurrently(spark, steps, at_once)


def ingest_feed(
    spark: SparkSession, settings: Settings, feed: str, run_date: date
) -> None:
    """Stage one feed in a single pass without a shuffle. A rerun overwrites only its own date."""
    df = add_load_date(settings.feeds[feed].read(spark), run_date)
    settings.open_staging(spark).replace(feed, df, run_date)
    log.info("Staged %s for %s", feed, run_date)


def compute_staged_totals(
    staging: Staging, feeds: Sequence[str], run_date: date
) -> DataFrame:
    """Count each feed's staged rows and distinct business keys for the run date."""
    totals = [
        staging.read(feed, run_date).agg(
            F.lit(feed).alias("feed"),
            F.lit(run_date).alias("ins_dt"),
            F.count("*").alias("staged_rows"),
            F.count_distinct(BUSINESS_KEYS[feed]).alias("distinct_keys"),
        )
        for feed in feeds
    ]
    return reduce(DataFrame.union, totals)


def ingest_all_feeds(
    spark: SparkSession, data_dir: str, run_date: date = INGEST_DATE
) -> DataFrame:
    """Ingest a snapshot's four sources and return the staging control totals."""
    feeds = list(BUSINESS_KEYS)
    return compute_staged_totals(
        _ingest_snapshot(spark, data_dir, feeds, run_date), feeds, run_date
    )


def ingest_transactions(
    spark: SparkSession, data_dir: str, run_date: date = INGEST_DATE
) -> DataFrame:
    """Stage a snapshot's transaction table, partitioning the read by ID range."""
    return _ingest_snapshot(spark, data_dir, [TRANSACTIONS], run_date).read(
        TRANSACTIONS, run_date
    )


def ingest_receipts(
    spark: SparkSession, data_dir: str, run_date: date = INGEST_DATE
) -> DataFrame:
    """Parse and stage a snapshot's receipt files."""
    return _ingest_snapshot(spark, data_dir, [RECEIPTS], run_date).read(
        RECEIPTS, run_date
    )


def ingest_registrations(
    spark: SparkSession, data_dir: str, run_date: date = INGEST_DATE
) -> DataFrame:
    """Parse and stage a snapshot's extract of registrations and children."""
    staging = _ingest_snapshot(spark, data_dir, [REGISTRATIONS], run_date)
    return staging.read(REGISTRATIONS, run_date)


def ingest_addresses(
    spark: SparkSession, data_dir: str, run_date: date = INGEST_DATE
) -> DataFrame:
    """Stage a snapshot's collection of address documents."""
    return _ingest_snapshot(spark, data_dir, [ADDRESSES], run_date).read(
        ADDRESSES, run_date
    )


def _ingest_snapshot(
    spark: SparkSession, data_dir: str, feeds: Sequence[str], run_date: date
) -> Staging:
    settings = build_snapshot_settings(spark, data_dir).only(feeds=feeds)
    land_files(Snapshot(spark, data_dir), settings)
    ingest(spark, settings, run_date)
    return settings.open_staging(spark)


INGESTED_TRANSACTIONS_SQL = (
    f"SELECT *, DATE '{INGEST_DATE}' AS ins_dt FROM transaction_sync"
)
INGESTED_ADDRESSES_SQL = (
    f"SELECT *, DATE '{INGEST_DATE}' AS ins_dt FROM address_documents"
)
INGESTED_RECEIPTS_SQL = f"""
SELECT {sql.RECEIPT_FIELDS}, DATE '{INGEST_DATE}' AS ins_dt
FROM ({sql.split_lines("receipt_file_lines")})
"""
INGESTED_REGISTRATIONS_SQL = f"""
SELECT {sql.REGISTRATION_FIELDS}, DATE '{INGEST_DATE}' AS ins_dt
FROM ({sql.split_lines("registration_file_lines")})
"""
STAGED_TOTALS_SQL = "UNION ALL".join(
    f"""
    SELECT '{feed}' AS feed, DATE '{INGEST_DATE}' AS ins_dt, count(*) AS staged_rows,
           count(DISTINCT {BUSINESS_KEYS[feed]}) AS distinct_keys
    FROM ({query})
    """
    for feed, query in (
        (TRANSACTIONS, INGESTED_TRANSACTIONS_SQL),
        (RECEIPTS, INGESTED_RECEIPTS_SQL),
        (REGISTRATIONS, INGESTED_REGISTRATIONS_SQL),
        (ADDRESSES, INGESTED_ADDRESSES_SQL),
    )
)
