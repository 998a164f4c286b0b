"""Streaming version of the fact load, joining transactions to receipts as either side arrives."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stampbook import sql_fragments as sql
from stampbook.feeds import RECEIPTS, TRANSACTIONS, filter_by_load_date
from stampbook.functions.receipts import item_count, receipt_txn_id
from stampbook.operators.id_filter import prefilter_by_ids
from stampbook.operators.joins import HotKeys, SkewedRows
from stampbook.snapshot import LOAD_DATE, Snapshot
from stampbook.star.dimensions import build_registration_dim
from stampbook.storage import files
from stampbook.storage.scratch import temporary_table, create_temp_folder
from stampbook.storage.warehouse import publish, create_temp_warehouse
from stampbook.streaming.batches import start_foreach_batch
from stampbook.streaming.replay import replay

MATCH_SCHEMA = """
    app_transaction_id bigint, ins_dt date, activity_timestamp timestamp_ntz,
    transaction_retail_value decimal(12,2), loyalty_id string, receipt_status string,
    txn_item_qty int, cnsm_id string
"""

_JOIN_KEYS = ["app_transaction_id", "ins_dt"]
_TRANSACTION_COLUMNS = [*_JOIN_KEYS, "activity_timestamp", "transaction_retail_value"]
_RECEIPT_COLUMNS = [*_JOIN_KEYS, "loyalty_id", "receipt_status", "txn_item_qty"]


def start_matching(
    transactions: DataFrame,
    receipts: DataFrame,
    regis_dim: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join transactions to receipts on ID and load date, appending each match once per cardholder.

    Either side may arrive first, with unbounded delay. A stream-stream join would keep every row
    in state indefinitely and send all rows for an ID to one task. Instead, incoming rows are stored
    by load date, and the partitions a batch affects are prefiltered by its IDs before the join.
    """
    spark = transactions.sparkSession
    transaction_rows = transactions.select(
        *_TRANSACTION_COLUMNS, F.lit("sale").alias("side")
    )
    receipt_rows = receipts.withColumns(
        {"app_transaction_id": receipt_txn_id(), "txn_item_qty": item_count()}
    )
    events = transaction_rows.unionByName(
        receipt_rows.select(*_RECEIPT_COLUMNS, F.lit("scan").alias("side")),
        allowMissingColumns=True,
    ).filter(F.col("app_transaction_id").isNotNull())
    cards = regis_dim.select(F.col("lty_id").alias("loyalty_id"), "cnsm_id")
    cardholders = SkewedRows(
        cards.dropna(subset="loyalty_id"), ["loyalty_id"], "cnsm_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_path = f"{folder}/seen"
        tagged = batch_df.withColumn("batch", F.lit(batch_id))
        writer = tagged.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("ins_dt", "batch", "side").parquet(history_path)
        partition_paths = [
            f"{history_path}/{name}"
            for name in files.names(spark, history_path, "ins_dt=*")
        ]
        if affected_paths := [
            path
            for path in partition_paths
            if files.exists(spark, f"{path}/batch={batch_id}")
        ]:
            history = (
                spark.read.schema(tagged.schema)
                .option("basePath", history_path)
                .parquet(*affected_paths)
            )
            incoming = history.filter(F.col("batch") == batch_id)
            candidates = prefilter_by_ids(history, incoming, "app_transaction_id")
            with temporary_table(candidates, "related") as candidates:
                matches = _find_new_matches(candidates, cardholders, batch_id)
                matches.write.mode("overwrite").parquet(
                    f"{folder}/output/batch={batch_id}"
                )

    files.make_folder(spark, f"{folder}/output")
    return start_foreach_batch(events, process_batch, folder, every)


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all matches written by the stream in `folder`."""
    return spark.read.schema(MATCH_SCHEMA).parquet(f"{folder}/output").drop("batch")


def stream_receipt_matching(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Stream both staged feeds, with a restart midway, joining them to the run date's dimension."""
    snapshot = Snapshot(spark, data_dir)
    folder = create_temp_folder(spark, "matching")
    registrations = filter_by_load_date(snapshot.registrations, run_date)
    regis_dim = publish(
        create_temp_warehouse(spark), "REGIS_DIM", build_registration_dim(registrations)
    )
    start_query = partial(start_matching, regis_dim=regis_dim, folder=folder)
    replay(snapshot, [TRANSACTIONS, RECEIPTS], start_query)
    return read_matches(spark, folder)


def _find_new_matches(
    candidates: DataFrame, cardholders: SkewedRows, batch_id: int
) -> DataFrame:
    """Return the matches whose transaction or receipt arrived in this micro-batch."""
    transactions, receipts = (
        candidates.filter(F.col("side") == side) for side in ("sale", "scan")
    )
    transaction_hot_keys = HotKeys(transactions, _JOIN_KEYS)
    receipt_hot_keys = HotKeys(receipts, _JOIN_KEYS, cardholders.on)
    is_new = F.col("batch") == batch_id

    def skew_join(left: DataFrame, right: DataFrame) -> DataFrame:
        skewed_left = SkewedRows(
            left.select(_TRANSACTION_COLUMNS),
            _JOIN_KEYS,
            "activity_timestamp",
            transaction_hot_keys,
        )
        return skewed_left.join_many(
            SkewedRows(
                right.select(_RECEIPT_COLUMNS),
                _JOIN_KEYS,
                "loyalty_id",
                receipt_hot_keys,
            )
        )

    new_matches = skew_join(transactions, receipts.filter(is_new)).union(
        skew_join(transactions.filter(is_new), receipts.filter(~is_new))
    )
    return SkewedRows(
        new_matches, cardholders.on, "app_transaction_id", receipt_hot_keys
    ).join_many(cardholders, "left")


MATCHES_SQL = f"""
SELECT {", ".join(_TRANSACTION_COLUMNS)}, loyalty_id, receipt_status, {sql.ITEM_COUNT} AS txn_item_qty, cnsm_id
FROM staged_transactions
JOIN (SELECT *, {sql.RECEIPT_ID} AS app_transaction_id FROM staged_receipts)
    USING (app_transaction_id, ins_dt)
LEFT JOIN (SELECT lty_id, cnsm_id FROM ({sql.DAILY_REGIS_DIM})) ON lty_id = loyalty_id
"""
