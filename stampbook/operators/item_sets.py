"""Frequent itemset mining that extends the itemsets by one item per iteration.

Implements pattern growth (Han, Pei and Yin, 2000) with the conditional baskets stored as rows.
MLlib's `FPGrowth` stores them as trees instead: all baskets of a frequent item must fit in one
task's memory, and shuffling the tree of a single long basket overflows the stack.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.operators.joins import disable_broadcast, salted_join
from stampbook.storage.scratch import materialize


def find_frequent_itemsets(basket_items: DataFrame, needed: int) -> DataFrame:
    """Return all non-empty itemsets with a support count of at least `needed`.

    `basket_items` has non-null columns `basket` and `item` and may contain duplicates. The result
    has the columns `items` (sorted) and `baskets` (the support count).

    Infrequent items are dropped before baskets are collected, so basket length is bounded by the
    number of frequent items. Item IDs are assigned in ascending order of frequency, which keeps the
    suffixes of the most frequent items short, and identical baskets are merged. Itemsets are
    counted map-side, so only the counts are shuffled.
    """
    basket_items = basket_items.withColumnRenamed("item", "name")
    frequent = basket_items.groupBy("name").count().filter(F.col("count") >= needed)
    ranked = frequent.orderBy("count").select(
        "name", F.monotonically_increasing_id().alias("item")
    )
    item_ids = materialize(ranked, "common-items")
    baskets = (
        salted_join(basket_items, item_ids, ["name"], "inner", "basket")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("tail"))
        .groupBy("tail")
        .agg(F.count("*").alias("baskets"))
        .withColumn("head", F.slice("tail", 1, 0))
    )
    # Each row counts the `baskets` with prefix `head` and suffix `tail` (items with higher IDs).
    baskets = materialize(baskets, "baskets")
    extensions_by_level = [_find_frequent_extensions(baskets, needed)]
    while not baskets.isEmpty():
        extended = _extend_prefixes(baskets)
        extensions_by_level.append(_find_frequent_extensions(extended, needed))
        baskets = materialize(
            _prune_suffixes(extended, extensions_by_level[-1]), "baskets"
        )

    itemsets = reduce(DataFrame.union, extensions_by_level).select(
        "head", F.inline("extensions")
    )
    itemsets = itemsets.select(
        F.array_append("head", F.col("item")).alias("set"), "baskets"
    )
    exploded = disable_broadcast(itemsets.withColumn("item", F.explode("set")))
    named = salted_join(exploded, item_ids, ["item"], "inner", spread_by="set").groupBy(
        *itemsets.columns
    )
    return named.agg(F.sort_array(F.collect_list("name")).alias("items")).select(
        "items", "baskets"
    )


def _find_frequent_extensions(baskets: DataFrame, needed: int) -> DataFrame:
    """Return the sorted items that extend each prefix to a frequent itemset, with their support."""
    extensions = (
        baskets.withColumn("item", F.explode("tail"))
        .groupBy("head", "item")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= needed)
        .groupBy("head")
        .agg(
            F.sort_array(F.collect_list(F.struct("item", "baskets"))).alias(
                "extensions"
            )
        )
    )
    return materialize(extensions, "extensions")


def _extend_prefixes(baskets: DataFrame) -> DataFrame:
    """Emit a row per suffix item, appending it to the prefix and keeping later items as suffix."""
    return baskets.select("*", F.posexplode("tail").alias("place", "item")).select(
        F.array_append("head", F.col("item")).alias("head"),
        F.slice("tail", F.col("place") + 2, F.size("tail")).alias("tail"),
        "baskets",
    )


def _prune_suffixes(baskets: DataFrame, extensions: DataFrame) -> DataFrame:
    """Restrict suffixes to their prefix's frequent extensions, keeping those with at least two."""
    candidates = disable_broadcast(baskets.filter(F.size("tail") > 1))
    extendable_prefixes = extensions.filter(F.size("extensions") > 1)
    return (
        salted_join(
            candidates, extendable_prefixes, ["head"], "inner", spread_by="tail"
        )
        .withColumn("tail", F.sort_array(F.array_intersect("extensions.item", "tail")))
        .filter(F.size("tail") > 1)
        .groupBy("head", "tail")
        .agg(F.sum("baskets").alias("baskets"))
    )
