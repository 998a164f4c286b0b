"""Transaction id distribution: key ranges for partitioned reads and gaps in the id sequence."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.functions.receipts import receipt_txn_id
from stampbook.snapshot import Snapshot
from stampbook.sources.key_ranges import balanced_cuts
from stampbook.storage.scratch import materialize

# A bucket spans 2 ** BUCKET_BITS ids or lower-level buckets; three levels cover 64 bits.
BUCKET_BITS = 21


def compute_key_ranges(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """Return balanced key ranges with exact row counts, or no rows if there are no non-null keys.

    The `upper_id` values can be passed to a relational source as its `cuts`.
    """
    upper_bounds = balanced_cuts(df, key, ranges)
    range_no = F.when(F.col(key).isNull(), None)
    for index, upper_bound in enumerate(upper_bounds, start=1):
        range_no = range_no.when(F.col(key) <= upper_bound, index)
    assigned_df = df.select(range_no.otherwise(ranges).alias("range_no"), key)
    # A skewed key spanning several ranges leaves the later ones empty; include them anyway.
    all_ranges = df.sparkSession.range(1, ranges + 1, numPartitions=1)
    range_counts = (
        assigned_df.union(all_ranges.select(F.col("id").cast("int"), F.lit(None)))
        .groupBy("range_no")
        .agg(F.max(key).alias("upper_id"), F.count(key).alias("row_count"))
    )
    upper_id = F.max("upper_id").over(Window.orderBy("range_no"))
    return range_counts.withColumn("upper_id", upper_id).dropna()


def find_id_gaps(known_ids: DataFrame, referenced_ids: DataFrame) -> DataFrame:
    """Return the gaps between `known_ids` and the number of distinct `referenced_ids` in each.

    Both DataFrames have a single `id` column. Gaps are first found within buckets of ids. Only
    each bucket's two open-ended segments are merged into progressively wider buckets, so no task
    sorts all ids and missing ids are never enumerated.
    """
    segments = materialize(find_partial_gaps(known_ids, referenced_ids), "gaps")
    is_closed = F.col("low").isNotNull() & F.col("high").isNotNull()
    closed_gaps = segments.filter(is_closed)
    for bucket in (F.shiftright("at", 2 * BUCKET_BITS), F.lit(0)):
        segments = _merge_partial_gaps(segments.filter(~is_closed), bucket)
        closed_gaps = closed_gaps.union(segments.filter(is_closed))
    return closed_gaps.select(
        (F.col("low") + 1).alias("gap_start"),
        (F.col("high") - 1).alias("gap_end"),
        F.try_subtract(F.col("high") - 1, "low").alias("missing_ids"),
        "receipt_ids",
    )


def find_partial_gaps(known_ids: DataFrame, referenced_ids: DataFrame) -> DataFrame:
    """Return gaps bounded by known ids `low` and `high`; a bound outside the bucket is null."""
    flagged_ids = known_ids.select("id", F.lit(1).alias("known")).union(
        referenced_ids.select("id", F.lit(0))
    )
    distinct_ids = flagged_ids.groupBy("id").agg(F.max("known").alias("known")).dropna()
    # Each known id yields two segments: one ending at it and one starting at it (`opens` = 1).
    exploded_df = distinct_ids.withColumn(
        "opens", F.explode(F.sequence(F.lit(0), "known"))
    )
    segments = exploded_df.select(
        F.col("id").alias("at"),
        F.when(F.col("opens") == 1, F.col("id")).alias("low"),
        F.when(F.col("opens") < F.col("known"), F.col("id")).alias("high"),
        (1 - F.col("known")).alias("receipt_ids"),
    )
    return _merge_partial_gaps(segments, F.shiftright("at", BUCKET_BITS))


def _merge_partial_gaps(segments: DataFrame, bucket: Column) -> DataFrame:
    """Forward-fill `low` within each bucket, merge segments that share it, and drop empty gaps."""
    bucket_window = Window.partitionBy("bucket").orderBy("at", "low")
    filled_low = F.max("low").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged_df = (
        segments.withColumn("bucket", bucket)
        .withColumn("low", filled_low)
        .groupBy("bucket", "low")
        .agg(
            F.min("at").alias("at"),
            F.min("high").alias("high"),
            F.sum("receipt_ids").alias("receipt_ids"),
        )
    )
    is_empty = F.try_add("low", F.lit(1)) == F.col("high")
    return merged_df.filter(~is_empty.eqNullSafe(True)).drop("bucket")


def extract_key_ranges(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Compute balanced id ranges for partitioned reads of the transaction table."""
    return compute_key_ranges(
        Snapshot(spark, data_dir).transaction_source, "app_transaction_id", ranges
    )


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id ranges missing from both staging and the source, and count receipt ids in each."""
    snapshot = Snapshot(spark, data_dir)
    all_transactions = snapshot.transactions.drop("ins_dt").unionByName(
        snapshot.transaction_source
    )
    return find_id_gaps(
        all_transactions.select(F.col("app_transaction_id").alias("id")),
        snapshot.receipts.select(receipt_txn_id().alias("id")),
    )


ID_GAPS_SQL = f"""
WITH known (id) AS (
    SELECT app_transaction_id FROM staged_transactions
    UNION SELECT app_transaction_id FROM transaction_sync
), gaps AS (
    SELECT id::HUGEINT + 1 AS first_id, lead(id::HUGEINT) OVER (ORDER BY id) - 1 AS last_id
    FROM known WHERE id IS NOT NULL QUALIFY first_id <= last_id
), mentioned AS (
    SELECT DISTINCT {sql.RECEIPT_ID} AS id FROM staged_receipts
)
SELECT first_id::BIGINT AS gap_start, last_id::BIGINT AS gap_end,
       TRY_CAST(last_id - first_id + 1 AS BIGINT) AS missing_ids, count(id) AS receipt_ids
FROM gaps LEFT JOIN mentioned ON id BETWEEN first_id AND last_id
GROUP BY first_id, last_id
"""
