"""Helpers for starting streaming queries and processing their micro-batches idempotently."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stampbook.session import is_local_master, scoped_conf
from stampbook.storage.keyed_table import KeyedTable

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or updated rows and its batch ID.

    If `every` is a trigger interval, such as "5 minutes", the query runs until it is stopped.
    Otherwise it processes the available data and terminates.
    """
    spark = df.sparkSession
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    defaults = dict(_ROCKSDB_STATE_STORE_CONF)
    if is_local_master(spark):
        # Each partition opens its own state store; Spark's default of 200 is sized for a cluster.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    conf = {key: spark.conf.get(key, default) for key, default in defaults.items()}
    with scoped_conf(spark, conf):
        return writer.start()


def start_upserts(
    df: DataFrame, table: KeyedTable, every: str | None
) -> StreamingQuery:
    """Sync a streaming aggregate to a table, upserting only the rows each micro-batch changes."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version():
            table.upsert(batch_df, batch_id)
        else:
            # This batch is already in the table, but the aggregation must run to commit its state.
            batch_df.write.format("noop").mode("overwrite").save()

    return start_foreach_batch(df, process_batch, table.folder, every)
