"""Resumable end-to-end daily pipeline, from the sources to the star schema."""

import logging
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stampbook.feeds import RECEIPTS, REGISTRATIONS, TRANSACTIONS
from stampbook.plans import ingest, load
from stampbook.plans.journal import RunJournal
from stampbook.plans.rehearsal import land_files, build_snapshot_settings
from stampbook.session import create_empty_df, run_concurrently
from stampbook.settings import Settings, SettingsError
from stampbook.snapshot import INGEST_DATE, Snapshot
from stampbook.star.fact import fact_sql

log = logging.getLogger(__name__)


def run_day(
    spark: SparkSession,
    settings: Settings,
    run_date: date | None = None,
    fresh: bool = False,
    at_once: int = 4,
) -> dict[str, int]:
    """Ingest all feeds, load all targets from staging, and return each step's attempt number.

    If the date's last run was interrupted, its finished steps are skipped unless `fresh` is set.
    Every step overwrites its entire output, which also cleans up partial writes.
    """
    if conflicting_names := set(settings.feeds) & set(settings.targets):
        raise SettingsError(
            f"Feeds and targets need different names: {sorted(conflicting_names)}"
        )
    run_date = run_date or date.today()
    journal = RunJournal(spark, settings.staging, run_date)
    attempt = journal.begin(fresh)
    finished = journal.finished_steps()
    log.info(
        "Attempt %d for %s; already finished: %s", attempt, run_date, sorted(finished)
    )

    def run_step(step_fn: Callable, step: str) -> None:
        step_fn(spark, settings, step, run_date)
        journal.record(attempt, step)

    def run_steps(step_fn: Callable, steps: Iterable[str]) -> None:
        pending_steps = [
            partial(run_step, step_fn, step) for step in steps if step not in finished
        ]
        run_concurrently(spark, pending_steps, at_once)

    run_steps(ingest.ingest_feed, settings.feeds)
    load.require_complete_feeds(spark, settings, run_date)
    for group in load.resolve_load_order(settings.targets):
        run_steps(load.load_target, group)
    journal.complete(attempt)
    return journal.finished_steps()


def get_step_row_counts(
    spark: SparkSession, settings: Settings, run_date: date
) -> DataFrame:
    """Return the attempt number and current output row count of each step finished for the date."""

    def read_step_output(step: str) -> DataFrame:
        if step in settings.targets:
            return settings.read_target(spark, step)
        return settings.open_staging(spark).read(step, run_date)

    totals = [
        read_step_output(step).agg(F.lit(step), F.lit(attempt), F.count("*"))
        for step, attempt in RunJournal(spark, settings.staging, run_date)
        .finished_steps()
        .items()
    ]
    empty_df = create_empty_df(
        spark, StructType.fromDDL("step string, attempt int, row_count bigint")
    )
    return reduce(DataFrame.union, totals, empty_df)


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = INGEST_DATE
) -> DataFrame:
    """Backfill a snapshot's history, run the pipeline on its sources, and return the fact table."""
    snapshot = Snapshot(spark, data_dir)
    settings = build_snapshot_settings(spark, data_dir)
    staging = settings.open_staging(spark)
    backfill_steps = [
        partial(staging.backfill, feed, snapshot.staged(feed))
        for feed in (TRANSACTIONS, RECEIPTS, REGISTRATIONS)
    ]
    run_concurrently(spark, [*backfill_steps, partial(land_files, snapshot, settings)])
    run_day(spark, settings, run_date)
    return settings.read_target(spark, "RTL_TXN_FCT")


INGESTED_FACT_SQL = fact_sql(
    transactions=ingest.INGESTED_TRANSACTIONS_SQL,
    receipts=f"""
        {ingest.INGESTED_RECEIPTS_SQL}
        UNION ALL SELECT * FROM staged_receipts WHERE ins_dt <> DATE '{INGEST_DATE}'
    """,
    registrations=ingest.INGESTED_REGISTRATIONS_SQL,
)
