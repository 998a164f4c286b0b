"""Spend rollup by country, month and transaction type, with subtotals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.functions.amounts import sum_counts, sum_money
from stampbook.functions.dates import truncate_to_month
from stampbook.operators.versions import get_max_row_per_key
from stampbook.snapshot import LOAD_DATE, Snapshot
from stampbook.star.dimensions import build_country_lookup
from stampbook.star.fact import TRANSACTION_FACT_SQL, build_daily_star

# The fact table repeats each transaction per receipt and cardholder. Deduplication keeps the row
# that sorts highest by these columns.
ROW_PRECEDENCE = (
    "txn_gross_mny_lcl_ccy",
    "txn_loy_val_std_ccy",
    "txn_item_qty",
    "cnsm_id",
    "txn_dt_key",
    "rtl_txn_type_key",
)
ROLLUP_COLUMNS = ("cty_code", "txn_month", "txn_type")


def build_spend_rollup(fact: DataFrame, regis_dim: DataFrame) -> DataFrame:
    """Roll up deduplicated transactions by country, month and type, with the level in `depth`.

    Transactions are pre-aggregated by consumer, month and type before the country lookup to avoid
    join skew from the many rows with a null consumer ID.
    """
    deduplicated = get_max_row_per_key(
        fact.filter(F.col("txn_id").isNotNull()), ["txn_id"], ROW_PRECEDENCE
    )
    consumer_totals = deduplicated.groupBy(
        "cnsm_id",
        truncate_to_month("txn_dt_key").alias("txn_month"),
        F.col("rtl_txn_type_key").alias("txn_type"),
    ).agg(
        F.count("*").alias("transactions"),
        F.sum(F.greatest("txn_item_qty", F.lit(0))).alias("item_qty"),
        F.sum("txn_loy_val_std_ccy").alias("points"),
        F.sum("txn_gross_mny_lcl_ccy").alias("retail_value"),
    )
    with_country = consumer_totals.join(
        build_country_lookup(regis_dim, "cnsm_id"), "cnsm_id", "left"
    )
    totals = with_country.rollup(*ROLLUP_COLUMNS).agg(
        (len(ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
        sum_counts("transactions").alias("transactions"),
        F.count_distinct("cnsm_id").alias("consumers"),
        sum_counts("item_qty").alias("item_qty"),
        sum_counts("points").alias("points"),
        sum_money("retail_value").alias("retail_value"),
    )
    return totals.select("depth", *totals.drop("depth").columns)


def fact_spend_rollup(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Build the spend rollup from the run date's fact table."""
    return build_spend_rollup(*build_daily_star(Snapshot(spark, data_dir), run_date))


SPEND_ROLLUP_SQL = f"""
WITH once AS (
    SELECT *, date_trunc('month', txn_dt_key)::DATE AS txn_month, rtl_txn_type_key AS txn_type
    FROM ({TRANSACTION_FACT_SQL}) WHERE txn_id IS NOT NULL
    {sql.qualify_max_row("txn_id", ROW_PRECEDENCE)}
)
SELECT (3 - bit_count(grouping(cty_code, txn_month, txn_type)))::INT AS depth,
       cty_code, txn_month, txn_type, count(*) AS transactions,
       count(DISTINCT cnsm_id) AS consumers,
       sum(greatest(txn_item_qty, 0))::BIGINT AS item_qty,
       coalesce(sum(txn_loy_val_std_ccy), 0)::BIGINT AS points,
       coalesce(sum(txn_gross_mny_lcl_ccy), 0)::DECIMAL(22, 2) AS retail_value
FROM once
LEFT JOIN (SELECT cnsm_id, min(cty_code) AS cty_code FROM ({sql.DAILY_REGIS_DIM}) GROUP BY 1)
    USING (cnsm_id)
GROUP BY ROLLUP (cty_code, txn_month, txn_type)
HAVING count(*) > 0
"""
