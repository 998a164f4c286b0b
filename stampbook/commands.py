"""CLI commands that operate on a deployment's configured sources, staging area and warehouse."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.feeds import ADDRESSES, RECEIPTS, REGISTRATIONS, TRANSACTIONS
from stampbook.jobs import run_job
from stampbook.maintenance import (
    compaction,
    consumers,
    erasure,
    late_receipts,
    transactions,
)
from stampbook.maintenance.archive import archive_before
from stampbook.plans.addresses import append_address_files
from stampbook.plans.daily import run_day, get_step_row_counts
from stampbook.plans.ingest import ingest
from stampbook.plans.load import CONTROL_COLUMNS, load, build_target
from stampbook.plans.rehearsal import capture_snapshot, read_source_lines
from stampbook.plans.release import get_current_release, release
from stampbook.quality.address_lines import append_valid_addresses
from stampbook.quality.receipt_lines import stage_valid_receipts
from stampbook.quality.star_audit import AuditFailed, audit_tables
from stampbook.settings import Settings, SettingsError
from stampbook.sources.lines import read_lines
from stampbook.star.dimensions import build_registration_dim
from stampbook.star.history import reload_history
from stampbook.storage.bulk_files import write_bulk_files
from stampbook.storage.scratch import materialize
from stampbook.storage.staging import Staging
from stampbook.streaming.balances import start_balances
from stampbook.streaming.card_lookup import start_card_lookup
from stampbook.streaming.distinct_versions import start_distinct_versions
from stampbook.streaming.hourly_totals import start_hourly_totals
from stampbook.streaming.matching import start_matching
from stampbook.streaming.receipt_files import start_staging
from stampbook.streaming.visits import start_visits

_SINGLE_FEED_STREAMS = {
    "distinct-versions": (TRANSACTIONS, start_distinct_versions),
    "hourly-totals": (TRANSACTIONS, start_hourly_totals),
    "balances": (TRANSACTIONS, start_balances),
    "visits": (TRANSACTIONS, start_visits),
    "card-lookup": (REGISTRATIONS, start_card_lookup),
}
STREAMS = ("receipt-files", "matching", *_SINGLE_FEED_STREAMS)


@dataclass(frozen=True)
class Site:
    """A configured deployment for a given run date. Each public method is a CLI command."""

    spark: SparkSession
    settings: Settings
    run_date: date

    def ingest(self) -> None:
        """Copy the feeds from their sources into staging."""
        ingest(self.spark, self.settings, self.run_date)

    def load(self) -> None:
        """Overwrite warehouse targets from staging, unless a feed is missing for the run date."""
        load(self.spark, self.settings, self.run_date)

    def release(self) -> None:
        """Load the targets into a new release and publish them atomically."""
        release(self.spark, self.settings, self.run_date)

    def daily(self, fresh: bool) -> None:
        """Ingest and load, resuming the date's last run if it was interrupted."""
        run_day(self.spark, self.settings, self.run_date, fresh)

    def status(self) -> None:
        """Show the completed steps of the date's daily run and their output row counts."""
        get_step_row_counts(self.spark, self.settings, self.run_date).show(
            truncate=False
        )

    def preview(self, rows: int) -> None:
        """Dry-run a load: show each target's schema and first rows without writing."""
        for name in self.settings.targets:
            result = build_target(self.spark, self.settings, name, self.run_date)
            print(f"{name}: {result.schema.simpleString()}")
            result.show(rows)

    def audit(self) -> None:
        """Validate the star schema's keys, dates and referential integrity; fail on violations."""
        tables = {name: self._target(name) for name in CONTROL_COLUMNS}
        results = materialize(audit_tables(tables, self.run_date), "audit")
        results.orderBy("target", "rule_name").show(truncate=False)
        if failures := results.filter("NOT passed").collect():
            raise AuditFailed(
                ", ".join(f"{row.target} {row.rule_name}" for row in failures)
            )

    def append_addresses(self, folder: str, quarantine: str | None) -> None:
        """Append JSON address files to the address collection."""
        collection = self._source(ADDRESSES)
        if quarantine:
            lines = read_lines(self.spark, folder)
            quarantine_area = Staging(self.spark, quarantine)
            append_valid_addresses(lines, collection, quarantine_area, self.run_date)
        else:
            append_address_files(self.spark, folder, collection)

    def check_receipts(self, quarantine: str) -> None:
        """Stage the valid lines of the receipt files and quarantine the rest."""
        lines = read_source_lines(self.spark, self._source(RECEIPTS))
        stage_valid_receipts(
            lines, self._staging, Staging(self.spark, quarantine), self.run_date
        )

    def backfill(self, table: str, dates: list[date] | None) -> None:
        """Rebuild load dates in a fact history table."""
        feeds = map(
            self._staging.read_for_load, (TRANSACTIONS, RECEIPTS, REGISTRATIONS)
        )
        reload_history(table, *feeds, dates)

    def export(self, target: str, folder: str) -> None:
        """Write a warehouse target as bulk-load files."""
        write_bulk_files(self._target(target), folder)

    def merge_transactions(self, table: str) -> None:
        """Merge the run date's transactions into the table of current versions."""
        batch = self._staging.read(TRANSACTIONS, self.run_date)
        target_table = transactions.open_transaction_table(self.spark, table)
        transactions.merge_delivery(target_table, batch, self.run_date)

    def merge_consumers(self, table: str) -> None:
        """Merge the run date's extract into the consumer table (one row per consumer)."""
        extract = self._staging.read(REGISTRATIONS, self.run_date)
        consumers.merge_extracts(
            consumers.get_consumer_table(self.spark, table), extract
        )

    def repair_fact(self, table: str) -> None:
        """Merge other dates' receipts into the run date's fact table; load it first if needed."""
        fact_table = late_receipts.get_repairable_fact_table(self.spark, table)
        if (
            not fact_table.read()
            .filter(F.col("ins_ts") != F.lit(self.run_date))
            .isEmpty()
        ):
            raise SettingsError(f"{table} holds the fact of another date")
        staging, run_date = self._staging, self.run_date
        sales = staging.read(TRANSACTIONS)
        regis_dim = build_registration_dim(staging.read(REGISTRATIONS, run_date))
        if fact_table.version() < 0:
            late_receipts.load_daily_fact(
                fact_table, sales, staging.read_for_load(RECEIPTS), regis_dim, run_date
            )
        late_receipts.merge_cross_date_receipts(
            fact_table, sales, staging.read(RECEIPTS), regis_dim, run_date
        )

    def archive(self, folder: str, before: date) -> None:
        """Move staged partitions older than a cutoff date to an archive folder."""
        archive = Staging(self.spark, folder)
        archive_before(self._staging, archive, list(self.settings.feeds), before)

    def compact(self, target_mb: int) -> None:
        """Compact small files in the staged feeds."""
        for feed in self.settings.feeds:
            compaction.compact_feed(self._staging, feed, target_mb * 1024 * 1024)

    def erase(self, at_most: int | None) -> None:
        """Erase departed consumers from the staged feeds, in place."""
        erasure.erase_departed(self._staging, at_most).show(truncate=False)

    def stream(self, name: str, folder: str, every: str | None) -> None:
        """Run a streaming job until it has caught up or, with --every, until it is stopped."""
        staging = self._staging
        if name == "receipt-files":
            query = start_staging(
                self._source(RECEIPTS), staging, self.run_date, folder, every
            )
        elif name == "matching":
            feeds = map(staging.stream, (TRANSACTIONS, RECEIPTS))
            # Materialize a copy, because the next daily load overwrites the dimension's files.
            regis_dim = materialize(self._target("REGIS_DIM"), "dimension")
            query = start_matching(*feeds, regis_dim, folder, every)
        else:
            feed, start_query = _SINGLE_FEED_STREAMS[name]
            query = start_query(staging.stream(feed), folder, every)
        query.awaitTermination()

    def publish(self, job: str, table: str) -> None:
        """Run a job on the staged feeds and overwrite a warehouse table with its result."""
        result = run_job(self.spark, job, self.settings.staging, self.run_date)
        self.settings.open_warehouse(self.spark).overwrite(table, result)

    def snapshot(self, folder: str, address_files: str | None) -> None:
        """Copy staging and the run date's sources into a snapshot for testing jobs."""
        capture_snapshot(self.spark, self.settings, folder, address_files)

    @property
    def _staging(self) -> Staging:
        return self.settings.open_staging(self.spark)

    def _source(self, feed: str):
        return self.settings.only(feeds=[feed]).feeds[feed]

    def _target(self, name: str) -> DataFrame:
        current_release = get_current_release(self.spark, self.settings)
        return (
            current_release.settings if current_release else self.settings
        ).read_target(self.spark, name)
