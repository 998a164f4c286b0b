"""Consumer spend by state and number of children."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.feeds import filter_by_load_date
from stampbook.functions.amounts import sum_money
from stampbook.operators.running import compute_exact_medians
from stampbook.snapshot import LOAD_DATE, Snapshot
from stampbook.star.current import newest_addresses
from stampbook.star.dimensions import CHILD_DIM_SQL, build_child_dim
from stampbook.star.fact import TRANSACTION_FACT_SQL, build_daily_star
from stampbook.storage.scratch import materialize


def compute_family_spend(
    fact: DataFrame, child_dim: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Compute purchasing consumer counts, total spend and median spend by state and child count.

    Each input is reduced to one row per consumer before the join.
    """
    gross_amount = F.col("txn_gross_mny_lcl_ccy")
    purchases = (
        fact.filter(
            (gross_amount > 0)
            & F.col("txn_id").isNotNull()
            & F.col("cnsm_id").isNotNull()
        )
        .groupBy("txn_id", "cnsm_id")
        .agg(F.max(gross_amount).alias("value"))
    )
    consumer_spend = purchases.groupBy("cnsm_id").agg(
        F.count("*").alias("purchases"), F.sum("value").alias("spend")
    )
    child_counts = child_dim.groupBy(F.col("regis_cnsm_id").alias("cnsm_id")).agg(
        F.count_distinct("child_id").cast("int").alias("children")
    )
    states = newest_addresses(addresses, "state").withColumnRenamed(
        "consumer_id", "cnsm_id"
    )

    # Wrap the grouping key in a struct so the join still matches when state is null.
    group_key = F.struct(
        "state", F.coalesce("children", F.lit(0)).alias("children")
    ).alias("group")
    enriched = consumer_spend.join(child_counts, "cnsm_id", "left").join(
        states, "cnsm_id", "left"
    )
    consumers = materialize(
        enriched.select(group_key, "purchases", "spend"), "consumer-spend"
    )
    totals = consumers.groupBy("group").agg(
        F.count("*").alias("consumers"),
        F.sum("purchases").alias("purchases"),
        sum_money("spend").alias("spend"),
    )
    with_median = totals.join(
        compute_exact_medians(consumers, ["group"], "spend"), "group"
    )
    return with_median.select(
        "group.*",
        "consumers",
        "purchases",
        "spend",
        F.col("median").alias("median_spend"),
    )


def family_spend_by_state(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Report family spend from the run date's fact table and child dimension."""
    snapshot = Snapshot(spark, data_dir)
    fact, _ = build_daily_star(snapshot, run_date)
    child_dim = build_child_dim(filter_by_load_date(snapshot.registrations, run_date))
    return compute_family_spend(fact, child_dim, snapshot.addresses)


FAMILY_SPEND_SQL = f"""
WITH purchase AS (
    SELECT cnsm_id, max(txn_gross_mny_lcl_ccy) AS amount
    FROM ({TRANSACTION_FACT_SQL})
    WHERE txn_id IS NOT NULL AND cnsm_id IS NOT NULL AND txn_gross_mny_lcl_ccy > 0
    GROUP BY txn_id, cnsm_id
), consumer AS (
    SELECT cnsm_id, count(*) AS bought, sum(amount) AS paid,
           (SELECT count(DISTINCT child_id) FROM ({CHILD_DIM_SQL}) WHERE regis_cnsm_id = cnsm_id)
               ::INT AS children
    FROM purchase GROUP BY cnsm_id
)
SELECT state, children, count(*) AS consumers, sum(bought)::BIGINT AS purchases,
       sum(paid)::DECIMAL(22, 2) AS spend, median(paid::DECIMAL(24, 3))::DOUBLE AS median_spend
FROM consumer LEFT JOIN ({sql.LATEST_ADDRESSES}) ON consumer_id = cnsm_id
GROUP BY state, children
"""
