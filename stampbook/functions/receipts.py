"""Column expressions derived from the string fields of a receipt."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stampbook.functions.integers import to_integer

NO_ITEMS = -1


def receipt_txn_id() -> Column:
    """Parse the transaction id that a receipt references; return null if it is invalid."""
    return to_integer("sblp_transaction_id")


def item_count() -> Column:
    """Count product list entries, including empty ones; return `NO_ITEMS` if the list is null."""
    products = F.col("products")
    return F.when(products.isNull(), NO_ITEMS).otherwise(F.size(F.split(products, ",")))


def product_entries() -> Column:
    """Split the product list into an array of trimmed, non-empty entries, preserving order."""
    entries = F.transform(F.split("products", ","), lambda entry: F.trim(entry))
    return F.array_remove(entries, "")
