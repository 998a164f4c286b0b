"""The staging area: one Parquet folder per feed, partitioned by load date."""

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stampbook.feeds import (
    ARCHIVED_RECEIPT_IDS,
    RECEIPTS,
    STAGED_SCHEMAS,
    filter_by_load_date,
    add_load_date,
)
from stampbook.storage import files

log = logging.getLogger(__name__)

_PARTITION_PREFIX = "ins_dt="
_REWRITE_PREFIX = "_rewrite-"
_DELIVERED, _ARCHIVED = "_SUCCESS", "_ARCHIVED"


class RowCountMismatchError(RuntimeError):
    """Raised when written row counts do not match the expected counts."""


class Staging:
    """Reads and writes staged feeds under one root. Each feed supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def folder(self, feed: str, load_date: date | None = None) -> str:
        """Return the path of a feed, or of one of its load date partitions."""
        feed_folder = files.child(self.root, feed)
        return (
            f"{feed_folder}/{_PARTITION_PREFIX}{load_date}"
            if load_date
            else feed_folder
        )

    def load_dates(self, feed: str) -> list[date]:
        """List a feed's partition dates, including empty deliveries."""
        return self._dates_in(self.folder(feed))

    def is_delivered(self, feed: str, load_date: date) -> bool:
        """Return whether a write completed for the load date, even if it had no rows."""
        return files.exists(self.spark, f"{self.folder(feed, load_date)}/{_DELIVERED}")

    def is_archived(self, feed: str, load_date: date) -> bool:
        return files.exists(self.spark, f"{self.folder(feed, load_date)}/{_ARCHIVED}")

    def read(self, feed: str, load_date: date | None = None) -> DataFrame:
        """Read a feed, including `ins_dt`, for one load date or for all of them.

        A source may add columns over time, so the schema comes from the latest partition read.
        """
        if pending_rewrite := self._unfinished_rewrite(feed):
            df = self._read_during(pending_rewrite, feed)
        elif load_date and files.exists(self.spark, self.folder(feed, load_date)):
            return self._read_dates(self.folder(feed), [load_date])
        else:
            df = self.spark.read.load(
                self.folder(feed), "parquet", self._latest_schema(feed)
            )
        return filter_by_load_date(df, load_date) if load_date else df

    def read_for_load(self, feed: str) -> DataFrame:
        """Read all dates of a feed, including archived receipts with only their id and date."""
        df = self.read(feed)
        if feed == RECEIPTS and (
            archived_dates := self.load_dates(ARCHIVED_RECEIPT_IDS)
        ):
            purged_dates = [
                day for day in archived_dates if not self.is_delivered(feed, day)
            ]
            archived_ids_df = self.read(ARCHIVED_RECEIPT_IDS).filter(
                F.col("ins_dt").isin(purged_dates)
            )
            return df.unionByName(archived_ids_df, allowMissingColumns=True)
        return df

    def read_to_rewrite(self, feed: str) -> DataFrame:
        """Read a whole feed with schema merging, so that a rewrite drops no columns.

        This completes any interrupted rewrite first, and reads every file's footer.
        """
        self.finish_rewrite(feed)
        if not self.load_dates(feed):
            return self.read(feed)
        return self.spark.read.parquet(self.folder(feed), mergeSchema=True)

    def stream(self, feed: str, **options: str) -> DataFrame:
        """Stream a feed's files as they are staged. Restaging a date emits its rows again."""
        files.make_folder(self.spark, self.folder(feed))
        reader = self.spark.readStream.schema(STAGED_SCHEMAS[feed]).options(**options)
        return reader.parquet(self.folder(feed))

    def replace(self, feed: str, df: DataFrame, load_date: date) -> None:
        """Overwrite one load date partition with `df`, leaving other partitions unchanged.

        The old files are deleted only after the new ones are written successfully. An empty
        delivery clears the partition.
        """
        self.finish_rewrite(feed)
        self._overwrite_dates(
            self.folder(feed), add_load_date(df, load_date), [load_date]
        )

    def append(
        self, feed: str, df: DataFrame, load_date: date, delivery_id: str
    ) -> None:
        """Append a named delivery to a load date. Replaying a completed delivery is a no-op."""
        self.finish_rewrite(feed)
        folder = files.child(self.folder(feed, load_date), delivery_id)
        if not files.exists(self.spark, f"{folder}/{_DELIVERED}"):
            df.drop("ins_dt").write.mode("overwrite").parquet(folder)
        self._mark_delivered(folder)
        self._mark_delivered(self.folder(feed, load_date))

    def give_up(self, feed: str, load_date: date) -> None:
        """Truncate a partition that is already archived. It no longer counts as delivered."""
        self.finish_rewrite(feed)
        folder = self.folder(feed, load_date)
        files.clear_table(self.spark, folder, self.read(feed).drop("ins_dt").schema)
        files.create_marker_file(self.spark, f"{folder}/{_ARCHIVED}")

    def backfill(self, feed: str, df: DataFrame, dates: Collection[date] = ()) -> None:
        """Overwrite each `ins_dt` partition in `df` in one pass, leaving other dates unchanged.

        Any of the given `dates` that have no rows are treated as empty deliveries.
        """
        self.finish_rewrite(feed)
        files.make_folder(self.spark, self.folder(feed))
        self._overwrite_dates(self.folder(feed), df, dates)

    def rewrite(
        self,
        feed: str,
        df: DataFrame,
        expected_counts: Mapping[date, int],
        repartition_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Overwrite the partitions in `expected_counts` with data derived from those partitions.

        The source cannot redeliver this data, so it is written to a temporary copy first. The old
        files are replaced only after the copy's row counts per date are validated. Until the final
        write is validated too, `read` serves those dates from the copy and the next write resumes
        the rewrite, so an interruption never loses or duplicates rows. `repartition_fn` partitions
        the final write.
        """
        self.finish_rewrite(feed)
        if not expected_counts:
            return
        prior_rewrites = self._rewrites(feed)
        rewrite_id = (
            int(prior_rewrites[-1].removeprefix(_REWRITE_PREFIX)) + 1
            if prior_rewrites
            else 1
        )
        rewrite_dir = f"{self.folder(feed)}/{_REWRITE_PREFIX}{rewrite_id:08d}"
        temp_folder = files.ManagedFolder(self.spark, f"{rewrite_dir}/rows")
        try:
            self._write_counted(
                temp_folder.path,
                df.filter(F.col("ins_dt").isin(*expected_counts)),
                expected_counts,
            )
        except RowCountMismatchError:
            temp_folder.remove()
            raise
        files.create_marker_file(self.spark, f"{rewrite_dir}/copied")
        copied_df = self.spark.read.schema(df.schema).parquet(temp_folder.path)
        self._write_counted(
            self.folder(feed), repartition_fn(copied_df), expected_counts
        )
        files.create_marker_file(self.spark, f"{rewrite_dir}/finished")
        temp_folder.remove()

    def finish_rewrite(self, feed: str) -> None:
        """Complete an interrupted rewrite from an earlier run, if there is one."""
        if rewrite_dir := self._unfinished_rewrite(feed):
            copied_df = self.spark.read.parquet(f"{rewrite_dir}/rows")
            expected_counts = dict.fromkeys(
                self._dates_in(f"{rewrite_dir}/rows"), 0
            ) | count_rows_by_date(copied_df)
            self._write_counted(self.folder(feed), copied_df, expected_counts)
            files.create_marker_file(self.spark, f"{rewrite_dir}/finished")
            log.warning(
                "Finished a stopped rewrite. Delete its side copy %s/rows by hand",
                rewrite_dir,
            )

    def _latest_schema(self, feed: str) -> StructType | None:
        """Return the latest partition's schema, skipping any left without files by a failed write."""
        for day in reversed(self.load_dates(feed)):
            try:
                return self._read_dates(self.folder(feed), [day]).schema
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
        return STAGED_SCHEMAS.get(feed)

    def _rewrites(self, feed: str) -> list[str]:
        return files.names(self.spark, self.folder(feed), f"{_REWRITE_PREFIX}*")

    def _unfinished_rewrite(self, feed: str) -> str | None:
        for name in self._rewrites(feed)[-1:]:
            rewrite_dir = f"{self.folder(feed)}/{name}"
            markers = files.names(self.spark, rewrite_dir)
            if "copied" in markers and "finished" not in markers:
                return rewrite_dir
        return None

    def _read_during(self, rewrite_dir: str, feed: str) -> DataFrame:
        copied_df = self.spark.read.parquet(f"{rewrite_dir}/rows")
        other_dates = set(self.load_dates(feed)) - set(
            self._dates_in(f"{rewrite_dir}/rows")
        )
        if not other_dates:
            return copied_df
        unchanged_df = self._read_dates(self.folder(feed), other_dates)
        return copied_df.unionByName(unchanged_df, allowMissingColumns=True)

    def _read_dates(self, folder: str, dates: Collection[date]) -> DataFrame:
        partitions = [f"{folder}/{_PARTITION_PREFIX}{day}" for day in sorted(dates)]
        return self.spark.read.option("basePath", folder).parquet(*partitions)

    def _dates_in(self, folder: str) -> list[date]:
        partitions = files.names(self.spark, folder, f"{_PARTITION_PREFIX}*")
        return [
            date.fromisoformat(name.removeprefix(_PARTITION_PREFIX))
            for name in partitions
        ]

    def _write_counted(
        self, folder: str, df: DataFrame, expected_counts: Mapping[date, int]
    ) -> None:
        self._overwrite_dates(folder, df, expected_counts)
        written_df = self.spark.read.schema(df.schema).parquet(folder)
        actual_counts = count_rows_by_date(
            written_df.filter(F.col("ins_dt").isin(*expected_counts))
        )
        if dict.fromkeys(expected_counts, 0) | actual_counts != expected_counts:
            raise RowCountMismatchError(
                f"{folder} holds {actual_counts} rows instead of {dict(expected_counts)}"
            )

    def _overwrite_dates(
        self, folder: str, df: DataFrame, dates: Collection[date] = ()
    ) -> None:
        """Overwrite the date partitions in `df`, and clear any of `dates` that have no rows.

        Dynamic partition overwrite swaps in each partition after all rows are written. It skips
        partitions with no new rows, which are detected by their unchanged file names.
        """

        def list_partition_files() -> dict[str, list[str]]:
            partitions = [
                f"{folder}/{_PARTITION_PREFIX}{day}"
                for day in dates or self._dates_in(folder)
            ]
            return {
                partition: files.names(self.spark, partition)
                for partition in partitions
            }

        files_before = list_partition_files()
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("ins_dt").parquet(folder)
        for partition, file_names in list_partition_files().items():
            is_unchanged = file_names == files_before.get(partition)
            if is_unchanged and dates:
                files.clear_table(self.spark, partition, df.drop("ins_dt").schema)
            if dates or not is_unchanged:
                self._mark_delivered(partition)

    def _mark_delivered(self, folder: str) -> None:
        if not files.exists(self.spark, f"{folder}/{_DELIVERED}"):
            files.create_marker_file(self.spark, f"{folder}/{_DELIVERED}")


def count_rows_by_date(df: DataFrame) -> dict[date, int]:
    """Return row counts by load date, collecting only one row per date to the driver."""
    return dict(df.groupBy("ins_dt").count().collect())
