"""Transaction-to-product bridge table, used to analyse the transaction fact by product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.functions.receipts import product_entries, receipt_txn_id
from stampbook.operators.versions import get_max_row_per_key
from stampbook.snapshot import Snapshot
from stampbook.storage.warehouse import publish, create_temp_warehouse


def build_product_bridge(receipts: DataFrame) -> DataFrame:
    """Return the quantity and first position of each product on a transaction's latest receipt.

    Product lists are exploded after deduplication, so the only shuffle moves whole lists. Products
    are counted within each list, so a task never buffers exploded rows across receipts.
    """
    product_lists_df = receipts.select(
        receipt_txn_id().alias("txn_id"), "ins_dt", "products"
    ).dropna()
    latest_df = get_max_row_per_key(
        product_lists_df, ["txn_id"], ["ins_dt", "products"]
    )
    # Use separate columns so these arrays are computed once per receipt, not once per entry.
    runs_df = latest_df.withColumn("entries", _sort_product_entries()).withColumn(
        "starts", _find_run_starts()
    )
    return runs_df.select(
        "txn_id", F.inline(F.transform("starts", _summarize_run)), "ins_dt"
    )


def _sort_product_entries() -> Column:
    """Pair products with their positions and sort so that duplicates form a contiguous run."""
    indexed_entries = F.transform(
        product_entries(),
        lambda product, index: F.struct(
            product.alias("product"), (index + 1).alias("place")
        ),
    )
    return F.sort_array(indexed_entries)


def _find_run_starts() -> Column:
    """Return the start index of each product's run in `entries`."""

    def is_run_start(index: Column) -> Column:
        return ~F.get("entries", index).product.eqNullSafe(
            F.get("entries", index - 1).product
        )

    return F.filter(F.transform("entries", lambda _, index: index), is_run_start)


def _summarize_run(start: Column, number: Column) -> Column:
    """Return the product, quantity and first position of the run at index `number` in `starts`."""
    first_entry = F.get("entries", start)
    end = F.coalesce(F.get("starts", number + 1), F.size("entries"))
    return F.struct(
        first_entry.product.alias("product"),
        (end - start).alias("quantity"),
        first_entry.place.alias("first_position"),
    )


def load_product_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product bridge table from all staged receipts."""
    bridge_df = build_product_bridge(Snapshot(spark, data_dir).receipts)
    return publish(create_temp_warehouse(spark), "TXN_PRODUCT_BRIDGE", bridge_df)


PRODUCT_BRIDGE_SQL = f"""
WITH latest AS (
    SELECT {sql.RECEIPT_ID} AS txn_id, ins_dt, {sql.PRODUCT_ENTRIES} AS entries
    FROM staged_receipts
    WHERE txn_id IS NOT NULL AND products IS NOT NULL
    {sql.qualify_max_row("txn_id", ["ins_dt", "products"])}
)
SELECT txn_id, product, count(*)::INT AS quantity, min(place)::INT AS first_position, ins_dt
FROM (
    SELECT txn_id, ins_dt, unnest(entries) AS product, generate_subscripts(entries, 1) AS place
    FROM latest
)
GROUP BY txn_id, product, ins_dt
"""
