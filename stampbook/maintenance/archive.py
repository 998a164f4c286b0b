"""Archive old load date partitions from staging without affecting later fact loads."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.feeds import ARCHIVED_RECEIPT_IDS, RECEIPTS, REGISTRATIONS, TRANSACTIONS
from stampbook.session import run_concurrently
from stampbook.snapshot import LOAD_DATE, Snapshot
from stampbook.star.history import FACT_HISTORY_SQL, build_fact_history
from stampbook.storage import files
from stampbook.storage.scratch import create_temp_folder
from stampbook.storage.staging import RowCountMismatchError, Staging, count_rows_by_date

ROW_COUNT_COLUMNS = {
    TRANSACTIONS: "transaction_rows",
    RECEIPTS: "receipt_rows",
    REGISTRATIONS: "registration_rows",
}
# Lists the staged files an archived partition was copied from. Written once row counts match.
_SOURCE_MANIFEST_FILE = "_copied-from"


def archive_before(
    staging: Staging, archive: Staging, feeds: Sequence[str], cutoff: date
) -> None:
    """Move the feeds' partitions dated before the cutoff to the archive; others are not touched.

    A partition is removed from staging only after its copy's row count is verified, so an
    interruption loses no rows and a rerun creates no duplicates. Receipts' transaction ids stay in
    staging, since fact loads check whether a transaction ever had a receipt.
    """
    tasks = [partial(_archive_feed, staging, archive, feed, cutoff) for feed in feeds]
    run_concurrently(staging.spark, tasks)


def _archive_feed(staging: Staging, archive: Staging, feed: str, cutoff: date) -> None:
    spark = staging.spark

    def is_copied(day: date) -> bool:
        """Check that staging has only leftovers of the archived data, and no newer delivery."""
        manifest_path = f"{archive.folder(feed, day)}/{_SOURCE_MANIFEST_FILE}"
        if not files.exists(spark, manifest_path):
            return False
        staged_files = set(files.names(spark, staging.folder(feed, day)))
        return staged_files <= set(
            files.read_text(spark, manifest_path).split()
        ) or not is_delivered(day)

    staging.finish_rewrite(feed)
    is_delivered = partial(staging.is_delivered, feed)
    old_dates = [day for day in staging.load_dates(feed) if day < cutoff]
    dates_to_archive = [
        day
        for day in old_dates
        if is_delivered(day) or not staging.is_archived(feed, day)
    ]
    if dates_to_copy := [day for day in dates_to_archive if not is_copied(day)]:
        _copy_partitions(staging, archive, feed, dates_to_copy)
    for day in dates_to_archive:
        staging.give_up(feed, day)


def _copy_partitions(
    staging: Staging, archive: Staging, feed: str, dates: Sequence[date]
) -> None:
    date_filter = F.col("ins_dt").isin(*dates)
    rows = staging.read_to_rewrite(feed).filter(date_filter)
    archive.backfill(feed, rows, dates)
    if count_rows_by_date(archive.read(feed).filter(date_filter)) != count_rows_by_date(
        rows
    ):
        raise RowCountMismatchError(
            f"{archive.folder(feed)} does not hold the staged rows"
        )
    if feed == RECEIPTS:
        staging.backfill(
            ARCHIVED_RECEIPT_IDS, rows.select("sblp_transaction_id", "ins_dt"), dates
        )
    for day in dates:
        manifest = "\n".join(files.names(staging.spark, staging.folder(feed, day)))
        files.write_text(
            staging.spark,
            f"{archive.folder(feed, day)}/{_SOURCE_MANIFEST_FILE}",
            manifest,
        )


def compute_stored_totals(staging: Staging, archive: Staging) -> DataFrame:
    """Return feed and fact row counts per load date and storage location."""
    tagged_dfs = [
        store.read(feed).select(
            "ins_dt", F.lit(name).alias("stored_in"), F.lit(kind).alias("kind")
        )
        for name, store in (("staging", staging), ("archive", archive))
        for feed, kind in ROW_COUNT_COLUMNS.items()
    ]
    fact = build_fact_history(*map(staging.read_for_load, ROW_COUNT_COLUMNS))
    tagged_dfs.append(fact.select("ins_ts", F.lit("staging"), F.lit("fact_rows")))
    row_counts = {
        kind: F.count_if(F.col("kind") == kind)
        for kind in (*ROW_COUNT_COLUMNS.values(), "fact_rows")
    }
    row_counts["fact_rows"] = F.when(
        F.col("stored_in") == "staging", row_counts["fact_rows"]
    )
    grouped = reduce(DataFrame.union, tagged_dfs).groupBy("ins_dt", "stored_in")
    return grouped.agg(*[count.alias(kind) for kind, count in row_counts.items()])


def archive_staging(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Stage a copy of the feeds, archive dates before `run_date`, and count rows in both stores."""
    snapshot = Snapshot(spark, data_dir)
    staging, archive = (
        Staging(spark, create_temp_folder(spark, name))
        for name in ("staging", "archive")
    )
    copy_tasks = [
        partial(staging.backfill, feed, snapshot.staged(feed))
        for feed in ROW_COUNT_COLUMNS
    ]
    run_concurrently(spark, copy_tasks)
    for feed in ROW_COUNT_COLUMNS:
        files.make_folder(spark, archive.folder(feed))
    archive_before(staging, archive, list(ROW_COUNT_COLUMNS), run_date)
    return compute_stored_totals(staging, archive)


STORED_TOTALS_SQL = f"""
SELECT ins_dt, if(ins_dt < DATE '{LOAD_DATE}', 'archive', 'staging') AS stored_in,
       count(*) FILTER (kind = 'SB') AS transaction_rows,
       count(*) FILTER (kind = 'OL') AS receipt_rows,
       count(*) FILTER (kind = 'CP') AS registration_rows,
       if(ins_dt < DATE '{LOAD_DATE}', NULL, count(*) FILTER (kind = 'fact')) AS fact_rows
FROM (
    SELECT ins_dt, 'SB' AS kind FROM staged_transactions
    UNION ALL SELECT ins_dt, 'OL' FROM staged_receipts
    UNION ALL SELECT ins_dt, 'CP' FROM staged_registrations
    UNION ALL SELECT ins_ts, 'fact' FROM ({FACT_HISTORY_SQL})
)
GROUP BY ins_dt
"""
