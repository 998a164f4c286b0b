"""Detection of baskets submitted from the same device under multiple transaction ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.functions.receipts import product_entries, receipt_txn_id
from stampbook.snapshot import Snapshot

# Baskets with fewer entries can repeat by chance.
MIN_ENTRIES = 3


def find_repeated_baskets(
    receipts: DataFrame, min_entries: int = MIN_ENTRIES
) -> DataFrame:
    """Return (device, basket) pairs with multiple distinct transaction ids, ignoring item order."""
    scans = receipts.filter(F.col("mobile_uid").isNotNull()).select(
        "mobile_uid",
        "loyalty_id",
        receipt_txn_id().alias("txn_id"),
        F.sort_array(product_entries()).alias("entries"),
    )
    eligible_scans = scans.filter(
        F.col("txn_id").isNotNull() & (F.size("entries") >= min_entries)
    )
    baskets = eligible_scans.groupBy(
        "mobile_uid", F.array_join("entries", ",").alias("basket")
    ).agg(
        F.count_distinct("txn_id").alias("transactions"),
        F.min("txn_id").alias("first_txn_id"),
        F.max("txn_id").alias("last_txn_id"),
        F.count_distinct("loyalty_id").alias("members"),
    )
    return baskets.filter(F.col("transactions") > 1)


def resubmitted_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the resubmitted baskets among all staged receipts."""
    return find_repeated_baskets(Snapshot(spark, data_dir).receipts)


REPEATED_BASKETS_SQL = f"""
SELECT mobile_uid, array_to_string(list_sort(entries), ',') AS basket,
       count(DISTINCT txn_id) AS transactions, min(txn_id) AS first_txn_id,
       max(txn_id) AS last_txn_id, count(DISTINCT loyalty_id) AS members
FROM (SELECT *, {sql.RECEIPT_ID} AS txn_id, {sql.PRODUCT_ENTRIES} AS entries FROM staged_receipts)
WHERE txn_id IS NOT NULL AND mobile_uid IS NOT NULL AND len(entries) >= {MIN_ENTRIES}
GROUP BY mobile_uid, basket
HAVING transactions > 1
"""
