"""Streaming deduplication of transaction versions, which the source may resend days later."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stampbook.feeds import SOURCE_SCHEMAS, TRANSACTION_COLUMNS, TRANSACTIONS
from stampbook.snapshot import Snapshot
from stampbook.storage import files
from stampbook.storage.scratch import create_temp_folder
from stampbook.streaming.batches import start_foreach_batch
from stampbook.streaming.replay import replay


def start_distinct_versions(
    transactions: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct row to the output in the micro-batch where it first appears.

    `dropDuplicates` would shuffle all duplicates of a row to one task. An aggregation combines
    them map-side and keeps a running count across batches. A row is new if its running count
    minus its count in the current batch is zero.
    """
    df = transactions.select(*TRANSACTION_COLUMNS)
    running_counts = df.groupBy(*TRANSACTION_COLUMNS).count()
    signed_counts = running_counts.union(df.withColumn("count", F.lit(-1)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_counts = batch_df.groupBy(*TRANSACTION_COLUMNS).agg(
            F.sum("count").alias("earlier")
        )
        new_rows = prior_counts.filter(F.col("earlier") == 0).drop("earlier")
        new_rows.write.mode("overwrite").parquet(f"{folder}/output/batch={batch_id}")

    files.make_folder(transactions.sparkSession, f"{folder}/output")
    return start_foreach_batch(signed_counts, process_batch, folder, every)


def distinct_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all deduplicated rows written by the stream in `folder`."""
    output = spark.read.schema(SOURCE_SCHEMAS[TRANSACTIONS]).parquet(f"{folder}/output")
    return output.drop("batch")


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged transactions, with a restart midway, and return the deduplicated rows."""
    folder = create_temp_folder(spark, "distinct-versions")
    start_query = partial(start_distinct_versions, folder=folder)
    replay(Snapshot(spark, data_dir), [TRANSACTIONS], start_query)
    return distinct_versions(spark, folder)


DISTINCT_VERSIONS_SQL = "SELECT DISTINCT * EXCLUDE (ins_dt) FROM staged_transactions"
