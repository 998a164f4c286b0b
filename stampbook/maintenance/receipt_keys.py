"""Stable surrogate keys for receipts, which have no natural key and are often duplicated."""

from pyspark.sql import DataFrame, SparkSession

from stampbook import sql_fragments as sql
from stampbook.feeds import RECEIPT_COLUMNS
from stampbook.operators.copies import add_deterministic_key
from stampbook.snapshot import Snapshot


def stable_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staged receipt a unique key that is stable across retries and reloads."""
    return add_deterministic_key(Snapshot(spark, data_dir).receipts, "receipt_key")


RECEIPTS_WITH_KEYS_SQL = f"""
SELECT digest || '-' || row_number() OVER (PARTITION BY digest) AS receipt_key, * EXCLUDE (digest)
FROM (SELECT *, {sql.content_key(*RECEIPT_COLUMNS, "ins_dt")} AS digest FROM staged_receipts)
"""
