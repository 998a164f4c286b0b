"""Snapshot a deployment and configure the daily pipelines to use it instead of live systems."""

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stampbook.feeds import (
    RECEIPTS,
    REGISTRATIONS,
    SOURCE_SCHEMAS,
    STAGED_SCHEMAS,
    TRANSACTIONS,
)
from stampbook.session import create_empty_df, run_concurrently
from stampbook.settings import PLANS_DIR, Settings, SettingsError, read_settings
from stampbook.snapshot import (
    ADDRESS_FILES_TABLE,
    SOURCE_TABLES,
    STAGED_TABLES,
    Snapshot,
)
from stampbook.sources import Source
from stampbook.sources.delimited import SEPARATOR, DelimitedSource
from stampbook.sources.lines import LINES_SCHEMA, read_lines, restore_files
from stampbook.storage.scratch import create_temp_folder

FILE_FEEDS = (RECEIPTS, REGISTRATIONS)


def read_source_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read a feed's files as raw lines. Downstream jobs require pipe delimiters and a header."""
    is_pipe_delimited = (
        isinstance(source, DelimitedSource) and source.separator == SEPARATOR
    )
    if not (is_pipe_delimited and source.header):
        raise SettingsError(
            f"Expected pipe-delimited files with a header, not {source}"
        )
    return read_lines(spark, source.path)


def capture_snapshot(
    spark: SparkSession,
    settings: Settings,
    folder: str,
    address_path: str | None = None,
) -> None:
    """Copy the staged history and the current source data into a new snapshot folder."""
    staging = settings.open_staging(spark)
    sources = settings.only(feeds=list(SOURCE_TABLES)).feeds
    tables = {
        STAGED_TABLES[feed]: staging.read(feed).to(STAGED_SCHEMAS[feed])
        for feed in (TRANSACTIONS, RECEIPTS, REGISTRATIONS)
    }
    for feed, source in sources.items():
        if feed in FILE_FEEDS:
            tables[SOURCE_TABLES[feed]] = read_source_lines(spark, source)
        else:
            tables[SOURCE_TABLES[feed]] = source.read(spark).to(SOURCE_SCHEMAS[feed])
    empty_df = create_empty_df(spark, StructType.fromDDL(LINES_SCHEMA))
    tables[ADDRESS_FILES_TABLE] = (
        read_lines(spark, address_path) if address_path else empty_df
    )
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")


def build_snapshot_settings(
    spark: SparkSession, data_dir: str, *extra_configs: str | Path
) -> Settings:
    """Build settings with snapshot sources and an empty, temporary staging area and warehouse."""
    folders = {
        "data": str(data_dir).rstrip("/"),
        "work": create_temp_folder(spark, "day"),
    }
    return read_settings(PLANS_DIR / "snapshot.toml", *extra_configs, variables=folders)


def land_files(snapshot: Snapshot, settings: Settings) -> None:
    """Restore the source files, which a snapshot stores as lines, to their landing folders."""

    def restore_feed_files(feed: str) -> None:
        source = settings.feeds[feed]
        restore_files(
            snapshot.file_lines(feed),
            source.path,
            source.separator.join(source.columns),
        )

    steps = [
        partial(restore_feed_files, feed)
        for feed in FILE_FEEDS
        if feed in settings.feeds
    ]
    run_concurrently(snapshot.spark, steps)
