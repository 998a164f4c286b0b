"""Deduplicate feed records to the current version per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.feeds import TRANSACTION_COLUMNS, TRANSACTION_VALUE_COLUMNS
from stampbook.operators.versions import get_max_row_per_key

# Later loads take precedence. The value columns break ties, so results never depend on row order.
TRANSACTION_PRECEDENCE = ("ins_dt", *TRANSACTION_VALUE_COLUMNS)


def get_current_transactions(transactions: DataFrame) -> DataFrame:
    """Return the current version of each transaction, dropping rows with a null id."""
    with_id = transactions.filter(F.col("app_transaction_id").isNotNull())
    current = get_max_row_per_key(
        with_id, ["app_transaction_id"], TRANSACTION_PRECEDENCE
    )
    return current.select(*TRANSACTION_COLUMNS, "ins_dt")


def filter_with_member_and_timestamp(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a non-null member id and activity timestamp."""
    return transactions.filter(
        F.col("internal_member_id").isNotNull()
        & F.col("activity_timestamp").isNotNull()
    )


def get_member_activity(transactions: DataFrame) -> DataFrame:
    """Return the current transactions that have a member id and an activity timestamp."""
    return filter_with_member_and_timestamp(get_current_transactions(transactions))


def newest_addresses(documents: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields of each consumer's latest document, by highest `document_id`."""
    with_consumer_id = documents.filter(F.col("consumer_id").isNotNull())
    return get_max_row_per_key(
        with_consumer_id, ["consumer_id"], ["document_id", *fields]
    ).drop("document_id")
