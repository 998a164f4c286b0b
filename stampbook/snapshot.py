"""A self-contained data folder for running jobs without the live sources or warehouse.

A snapshot holds one Parquet table per staged feed and one per source of the next delivery. Every
`(spark, data_dir)` function in this library runs a job against a snapshot and writes any output to
a new temporary folder. Jobs that only need staged feeds also accept a staging root as `data_dir`.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stampbook import feeds
from stampbook.sources.lines import LINES_SCHEMA
from stampbook.storage import files
from stampbook.storage.staging import Staging

# Default dates for snapshot jobs: the staged date to load, and the date on which the snapshot's
# sources were captured.
LOAD_DATE = date(2020, 11, 13)
INGEST_DATE = date(2020, 11, 17)

STAGED_TABLES = {
    feeds.TRANSACTIONS: "staged_transactions",
    feeds.RECEIPTS: "staged_receipts",
    feeds.REGISTRATIONS: "staged_registrations",
    feeds.ADDRESSES: "address_documents",
}
SOURCE_TABLES = {
    feeds.TRANSACTIONS: "transaction_sync",
    feeds.RECEIPTS: "receipt_file_lines",
    feeds.REGISTRATIONS: "registration_file_lines",
    feeds.ADDRESSES: "address_documents",
}
ADDRESS_FILES_TABLE = "address_json_lines"


class Snapshot:
    """The tables of one data folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def staged(self, feed: str) -> DataFrame:
        """Read a staged feed across all load dates."""
        if self._is_staging_root(feed):
            return Staging(self.spark, self.folder).read(feed)
        return self._table(STAGED_TABLES[feed], feeds.STAGED_SCHEMAS[feed])

    def for_load(self, feed: str) -> DataFrame:
        """Read a feed for the fact load; on a staging root, include archived receipt ids."""
        if self._is_staging_root(feed):
            return Staging(self.spark, self.folder).read_for_load(feed)
        return self.staged(feed)

    def file_lines(self, feed: str) -> DataFrame:
        """Read the next delivery of a file-based feed, with one row per line."""
        return self._table(SOURCE_TABLES[feed], LINES_SCHEMA)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.staged(feeds.TRANSACTIONS)

    @cached_property
    def receipts(self) -> DataFrame:
        return self.staged(feeds.RECEIPTS)

    @cached_property
    def registrations(self) -> DataFrame:
        return self.staged(feeds.REGISTRATIONS)

    @cached_property
    def addresses(self) -> DataFrame:
        """The address collection. Each staged load is a full copy, so only the latest is read."""
        if self._is_staging_root(feeds.ADDRESSES):
            staging = Staging(self.spark, self.folder)
            latest_load_date = max(staging.load_dates(feeds.ADDRESSES), default=None)
            return staging.read(feeds.ADDRESSES, latest_load_date).drop("ins_dt")
        return self._source(feeds.ADDRESSES)

    @cached_property
    def transaction_source(self) -> DataFrame:
        return self._source(feeds.TRANSACTIONS)

    @cached_property
    def receipt_lines(self) -> DataFrame:
        return self.file_lines(feeds.RECEIPTS)

    @cached_property
    def address_lines(self) -> DataFrame:
        return self._table(ADDRESS_FILES_TABLE, LINES_SCHEMA)

    def _is_staging_root(self, feed: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{feed}")

    def _source(self, feed: str) -> DataFrame:
        return self._table(SOURCE_TABLES[feed], feeds.SOURCE_SCHEMAS[feed])

    def _table(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
