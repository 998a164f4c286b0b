"""Exactly-once streaming ingestion of receipt files from landing into staging."""

import logging
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stampbook import sql_fragments as sql
from stampbook.feeds import RECEIPT_COLUMNS, RECEIPTS, build_string_schema
from stampbook.snapshot import INGEST_DATE, Snapshot
from stampbook.sources.delimited import SEPARATOR, DelimitedSource
from stampbook.sources.lines import own_file_name, restore_files, restored_file_name
from stampbook.storage import files
from stampbook.storage.scratch import create_temp_folder
from stampbook.storage.staging import Staging
from stampbook.streaming.batches import start_foreach_batch

log = logging.getLogger(__name__)

_DATE_PATTERN = re.compile(r"\d{4}-\d\d-\d\d")


class DateAlreadyIngestedError(RuntimeError):
    """A date was ingested by a batch job, so a stream cannot tell which of its files are staged."""


def start_staging(
    landing: DelimitedSource,
    staging: Staging,
    run_date: date,
    folder: str,
    every: str | None = None,
    file_name: Callable[[Column], Column] = own_file_name,
) -> StreamingQuery:
    """Append receipts from landing files to the staged feed, with `file_name` and `file_uri`.

    Files already staged by any stream are skipped. Each micro-batch is written as a delivery named
    after its query ID and batch ID, so a retry completes the same delivery. Spark's built-in file
    sink would add a metadata log to the feed's folder, hiding files staged by other writers.

    With `every`, the stream continues into later dates. If the landing path contains the run date,
    it watches all date folders and stages each under its own date; otherwise the load date rolls
    over at midnight. Dates already ingested by a batch job are skipped if they precede `run_date`
    and raise `DateAlreadyIngestedError` otherwise.
    """
    spark, start_date = staging.spark, date.today()
    path_prefix, date_segment, _ = landing.path.partition(str(run_date))
    if date_segment and every:
        landing = replace(
            landing, path=landing.path.replace(date_segment, "????-??-??")
        )

    def get_load_date(path: str) -> date:
        if date_segment:
            return date.fromisoformat(
                _DATE_PATTERN.findall(path)[len(_DATE_PATTERN.findall(path_prefix))]
            )
        return run_date + (date.today() - start_date) if every else run_date

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        delivery_id = f"stream-{query_id}-{batch_id}"
        paths_by_date = defaultdict(dict)
        for path, uri in batch_df.collect():
            paths_by_date[get_load_date(path)][uri] = path
        for load_date, paths_by_uri in paths_by_date.items():
            if _is_batch_ingested(staging, load_date):
                if load_date >= run_date:
                    raise DateAlreadyIngestedError(
                        f"The receipts of {load_date} were not staged by a stream"
                    )
                log.warning(
                    "Left %d files of %s, which was ingested as a whole",
                    len(paths_by_uri),
                    load_date,
                )
                continue
            search_folder = staging.folder(
                RECEIPTS, load_date if date_segment else None
            )
            is_current_delivery = F.col("_metadata.file_path").contains(
                f"{load_date}/{delivery_id}/"
            )
            staged_uris = _read_file_uris(spark, search_folder).filter(
                F.col("file_uri").isin(*paths_by_uri) & ~is_current_delivery
            )
            if new_uris := paths_by_uri.keys() - {
                uri for (uri,) in staged_uris.distinct().collect()
            }:
                receipts = landing.read_files(
                    spark, [paths_by_uri[uri] for uri in sorted(new_uris)]
                )
                with_file_name = receipts.withColumn(
                    "file_name", file_name(F.col("file_uri"))
                )
                staging.append(RECEIPTS, with_file_name, load_date, delivery_id)

    files.make_folder(spark, staging.folder(RECEIPTS))
    return start_foreach_batch(landing.arrivals(spark), process_batch, folder, every)


def stream_ingest_receipts(
    spark: SparkSession, data_dir: str, run_date: date = INGEST_DATE
) -> DataFrame:
    """Stream a snapshot's first receipt file into staging, then restart with the remaining files."""
    lines = Snapshot(spark, data_dir).receipt_lines
    folder = create_temp_folder(spark, "receipt-stream")
    landing = DelimitedSource(
        f"{folder}/landing", RECEIPT_COLUMNS, options={"lineSep": "\n"}
    )
    staging = Staging(spark, f"{folder}/staging")
    is_first_file = F.col("file_name") == F.lit(
        lines.agg(F.min("file_name")).first()[0]
    )
    for file_filter in (is_first_file, ~is_first_file):
        restore_files(
            lines.filter(file_filter), landing.path, SEPARATOR.join(RECEIPT_COLUMNS)
        )
        query = start_staging(
            landing, staging, run_date, folder, file_name=restored_file_name
        )
        query.awaitTermination()
    schema = build_string_schema(*RECEIPT_COLUMNS, "file_name").add("ins_dt", "date")
    return spark.read.schema(schema).parquet(staging.folder(RECEIPTS))


def _is_batch_ingested(staging: Staging, load_date: date) -> bool:
    if not staging.is_delivered(RECEIPTS, load_date):
        return staging.is_archived(RECEIPTS, load_date)
    file_uris = _read_file_uris(staging.spark, staging.folder(RECEIPTS, load_date))
    return not file_uris.filter(F.col("file_uri").isNull()).isEmpty()


def _read_file_uris(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `file_uri` of each row under `folder`; it is null for rows not staged by a stream."""
    files.make_folder(spark, folder)
    return spark.read.schema("file_uri string").parquet(
        folder, recursiveFileLookup=True
    )


STREAMED_RECEIPTS_SQL = f"""
SELECT {sql.RECEIPT_FIELDS}, file_name, DATE '{INGEST_DATE}' AS ins_dt
FROM ({sql.split_lines("receipt_file_lines")})
"""
