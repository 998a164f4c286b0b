"""Product reports: top products by country and market basket analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.feeds import filter_by_load_date
from stampbook.functions.receipts import product_entries, receipt_txn_id
from stampbook.operators.item_sets import find_frequent_itemsets
from stampbook.operators.joins import salted_join
from stampbook.snapshot import LOAD_DATE, Snapshot
from stampbook.star.dimensions import build_country_lookup, build_registration_dim

MIN_BASKETS = 10
MIN_SUPPORT_DENOMINATOR = 500


def get_top_products(
    receipts: DataFrame, regis_dim: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products per country, ranked by approved transaction count.

    Spark also applies the rank limit within each task, so few rows reach the final ranking.
    """
    approved = receipts.filter(F.col("receipt_status") == "APPROVED")
    country_lookup = build_country_lookup(regis_dim, "lty_id").withColumnRenamed(
        "lty_id", "loyalty_id"
    )
    with_country = salted_join(
        approved, country_lookup, ["loyalty_id"], "inner", "sblp_transaction_id"
    )
    line_items = (
        with_country.withColumn("txn_id", receipt_txn_id())
        .filter(F.col("txn_id").isNotNull())
        .withColumn("product", F.explode(product_entries()))
    )
    counts = line_items.groupBy("cty_code", "product").agg(
        F.count_distinct("txn_id").alias("transactions"),
        F.count_distinct("loyalty_id").alias("members"),
    )
    rank_window = Window.partitionBy("cty_code").orderBy(
        F.desc("transactions"), "product"
    )
    ranked = counts.withColumn("product_rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("product_rank") <= top_n).select(
        "cty_code", "product_rank", "product", "transactions", "members"
    )


def find_products_bought_together(
    receipts: DataFrame,
    min_baskets: int = MIN_BASKETS,
    one_in: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Find frequent itemsets of two or more products, with their support and lift.

    A basket contains the products from all receipts for one transaction. An itemset must appear
    in at least `min_baskets` baskets and have a support of at least 1 / `one_in`.
    """
    receipt_products = receipts.select(
        receipt_txn_id().alias("basket"), "products"
    ).dropna()
    basket_count = (
        receipt_products.filter(F.btrim("products", F.lit(", ")) != "")
        .select("basket")
        .distinct()
        .count()
    )
    basket_items = receipt_products.select(
        "basket", F.explode(product_entries()).alias("item")
    )
    itemsets = find_frequent_itemsets(
        basket_items, needed=max(min_baskets, -(-basket_count // one_in))
    )

    support = F.try_divide("baskets", F.lit(basket_count))
    product_support = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("product"), support.alias("own_support")
    )
    itemset_products = itemsets.filter(F.size("items") > 1).select(
        F.array_join("items", ",").alias("product_set"),
        F.size("items").alias("set_size"),
        "baskets",
        F.explode("items").alias("product"),
    )
    return (
        itemset_products.join(product_support, "product")
        .groupBy("product_set", "set_size", "baskets")
        .agg(
            support.alias("support"), (support / F.product("own_support")).alias("lift")
        )
    )


def top_products_by_country(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Rank products on all staged receipts by country, using the run date's registrations."""
    snapshot = Snapshot(spark, data_dir)
    regis_dim = build_registration_dim(
        filter_by_load_date(snapshot.registrations, run_date)
    )
    return get_top_products(snapshot.receipts, regis_dim)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product itemsets in the staged receipts."""
    return find_products_bought_together(Snapshot(spark, data_dir).receipts)


_RECEIPT_PRODUCTS_SQL = f"""
    SELECT {sql.RECEIPT_ID} AS txn_id, loyalty_id, receipt_status,
           unnest({sql.PRODUCT_ENTRIES}) AS product
    FROM staged_receipts WHERE txn_id IS NOT NULL
"""

TOP_PRODUCTS_SQL = f"""
SELECT cty_code,
       (row_number() OVER (PARTITION BY cty_code ORDER BY count(DISTINCT txn_id) DESC, product))
           ::INT AS product_rank,
       product, count(DISTINCT txn_id) AS transactions, count(DISTINCT loyalty_id) AS members
FROM ({_RECEIPT_PRODUCTS_SQL}) JOIN ({sql.CARD_COUNTRIES}) ON lty_id = loyalty_id
WHERE receipt_status = 'APPROVED'
GROUP BY cty_code, product
QUALIFY product_rank <= 10
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH RECURSIVE listed AS MATERIALIZED (
    SELECT DISTINCT txn_id, product FROM ({_RECEIPT_PRODUCTS_SQL})
), whole AS MATERIALIZED (
    SELECT count(DISTINCT txn_id) AS total,
           greatest({MIN_BASKETS}, total / {MIN_SUPPORT_DENOMINATOR}) AS needed
    FROM listed
), common AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM listed
    QUALIFY baskets >= (SELECT needed FROM whole)
), grown AS (
    SELECT txn_id, product AS product_set, product AS last_product, 1 AS set_size, baskets,
           baskets / (SELECT total FROM whole) AS by_chance
    FROM common
    UNION ALL
    SELECT txn_id, product_set || ',' || product, product, set_size + 1,
           count(*) OVER (PARTITION BY product_set, product) AS together,
           by_chance * (common.baskets / (SELECT total FROM whole))
    FROM grown JOIN common USING (txn_id) WHERE product > last_product
    QUALIFY together >= (SELECT needed FROM whole)
)
SELECT DISTINCT product_set, set_size, baskets, baskets / (SELECT total FROM whole) AS support,
       baskets / (SELECT total FROM whole) / by_chance AS lift
FROM grown WHERE set_size > 1
"""
