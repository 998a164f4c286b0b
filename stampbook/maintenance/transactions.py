"""Maintain the current version of every transaction by upserting daily batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.feeds import TRANSACTION_VALUE_COLUMNS, add_load_date
from stampbook.operators.id_filter import prefilter_by_ids
from stampbook.snapshot import INGEST_DATE, Snapshot
from stampbook.star.current import get_current_transactions
from stampbook.storage.keyed_table import KeyedTable, id_range_partition
from stampbook.storage.scratch import create_temp_folder

ID_COLUMN = "app_transaction_id"
VERSION_SCHEMA = """
    app_transaction_id bigint, internal_member_id string, transaction_point_value int,
    transaction_retail_value decimal(12,2), transaction_external_reference string,
    activity_timestamp timestamp_ntz, ins_dt date
"""


class TransactionTable(KeyedTable):
    """Table that tracks each row's last merge, so rows outside a batch need no rewrite."""

    def read(self, matching=None, parts=None) -> DataFrame:
        """Return rows with their `outcome` in the latest merge, or `kept` if not in that batch."""
        outcome = F.when(
            F.col("merge_no") == self.version(), F.col("outcome")
        ).otherwise("kept")
        return (
            super()
            .read(matching, parts)
            .withColumn("outcome", outcome)
            .drop("merge_no")
        )


def open_transaction_table(spark: SparkSession, folder: str) -> TransactionTable:
    """Return the transaction table, keyed by transaction id and partitioned by id range."""
    schema = f"{VERSION_SCHEMA}, outcome string, merge_no bigint"
    return TransactionTable(
        spark, folder, schema, [ID_COLUMN], part=id_range_partition(ID_COLUMN)
    )


def read_stored_versions(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """Read rows matching the batch's ids from a range-partitioned table, with few false positives."""
    ids = batch.select(ID_COLUMN).dropna()
    return prefilter_by_ids(table.read(parts=table.parts_of(ids)), ids, ID_COLUMN)


def merge_delivery(table: TransactionTable, batch: DataFrame, run_date: date) -> None:
    """Atomically upsert a batch into the table and record each row's outcome.

    A row is `inserted`, `updated`, `unchanged` (in the batch with the same values) or `kept` (not in
    the batch). Only the first two get the run date. Nothing is deleted. Only the batch's id range
    partitions are read, and only its own ids are shuffled and written.
    """
    values = F.struct(*TRANSACTION_VALUE_COLUMNS)
    stored = read_stored_versions(table, batch).select(
        ID_COLUMN, values.alias("old"), "ins_dt"
    )
    incoming = get_current_transactions(add_load_date(batch, run_date)).select(
        ID_COLUMN, values.alias("new")
    )
    is_unchanged = F.col("old") == F.col("new")
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    merged = incoming.join(stored, ID_COLUMN, "left").select(
        ID_COLUMN,
        "new.*",
        F.when(is_unchanged, F.col("ins_dt"))
        .otherwise(F.lit(run_date))
        .alias("ins_dt"),
        outcome.alias("outcome"),
        F.lit(table.version() + 1).alias("merge_no"),
    )
    table.upsert(merged)


def merge_transactions(
    spark: SparkSession, data_dir: str, run_date: date = INGEST_DATE
) -> DataFrame:
    """Initialize the table from the staged history, then merge the snapshot's batch into it."""
    snapshot = Snapshot(spark, data_dir)
    table = open_transaction_table(spark, create_temp_folder(spark, "transactions"))
    history = get_current_transactions(snapshot.transactions)
    table.replace(
        history.withColumns({"outcome": F.lit("inserted"), "merge_no": F.lit(0)})
    )
    merge_delivery(table, snapshot.transaction_source, run_date)
    return table.read()


_VALUES_STRUCT_SQL = f"struct_pack({', '.join(TRANSACTION_VALUE_COLUMNS)})"
MERGED_TRANSACTIONS_SQL = f"""
WITH stored AS (
    SELECT app_transaction_id, {_VALUES_STRUCT_SQL} AS before, ins_dt FROM ({sql.CURRENT_TRANSACTIONS})
), delivered AS (
    SELECT app_transaction_id, {_VALUES_STRUCT_SQL} AS sent
    FROM transaction_sync WHERE app_transaction_id IS NOT NULL
    {sql.qualify_max_row("app_transaction_id", TRANSACTION_VALUE_COLUMNS)}
), judged AS (
    SELECT *, CASE WHEN before IS NULL THEN 'inserted' WHEN sent IS NULL THEN 'kept'
                   WHEN before IS DISTINCT FROM sent THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM stored FULL JOIN delivered USING (app_transaction_id)
)
SELECT app_transaction_id, unnest(coalesce(sent, before)),
       if(outcome IN ('inserted', 'updated'), DATE '{INGEST_DATE}', ins_dt) AS ins_dt, outcome
FROM judged
"""
