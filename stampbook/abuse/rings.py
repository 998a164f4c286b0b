"""Abuse ring detection: cards connected to a flagged card through shared devices."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.operators.joins import (
    HotKeys,
    CachedPartitionedRows,
    SkewedRows,
    salted_join,
)
from stampbook.snapshot import Snapshot
from stampbook.storage.scratch import materialize

PRUNE_FRACTION = 0.2


def compute_distance_to_flagged(receipts: DataFrame) -> DataFrame:
    """Return each reachable card with its nearest flagged card and the distance in `hops`.

    Runs a multi-source breadth-first search (BFS) from all flagged cards over the bipartite
    card-device graph, which avoids pairing up the cards of a high-degree device. Each iteration
    materializes only the newly reached cards, and the search stops when the frontier is empty.
    """
    scans = (
        receipts.filter(F.col("loyalty_id").isNotNull())
        .groupBy("loyalty_id", "mobile_uid")
        .agg(F.bool_or(F.col("receipt_status") == "FLAGGED").alias("flagged"))
    )
    scans = materialize(scans, "card-devices")
    edges = materialize(_filter_shared_device_edges(scans), "shared-devices")
    flagged = scans.filter("flagged").select(
        "loyalty_id", F.col("loyalty_id").alias("nearest")
    )
    levels = _compute_bfs_levels(materialize(flagged.distinct(), "ring"), edges)
    levels_with_hops = [
        level.select("loyalty_id", F.lit(hops), "nearest")
        for hops, level in enumerate(levels)
    ]
    return reduce(DataFrame.union, levels_with_hops).toDF(
        "loyalty_id", "hops", "nearest_flagged"
    )


def flagged_account_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the abuse rings connected to any card that was ever flagged."""
    return compute_distance_to_flagged(Snapshot(spark, data_dir).receipts)


def _filter_shared_device_edges(scans: DataFrame) -> DataFrame:
    """Keep only edges to devices shared by multiple cards; most devices have just one card."""
    edges = scans.filter(F.col("mobile_uid") != "").select("loyalty_id", "mobile_uid")
    shared_devices = edges.groupBy("mobile_uid").count().filter(F.col("count") > 1)
    return salted_join(
        edges, shared_devices, ["mobile_uid"], "left_semi", spread_by="loyalty_id"
    )


def _compute_bfs_levels(flagged: DataFrame, edges: DataFrame) -> list[DataFrame]:
    """Return the cards at each BFS level, up to and including the first empty level.

    Edges of already expanded cards cannot reach new cards. They are pruned whenever the number of
    such cards exceeds `PRUNE_FRACTION` of the edge count, so every rewrite shrinks the table
    substantially. Between rewrites the edges stay partitioned by card and by device, so the joins
    move only the frontier.
    """
    levels, frontier_size = [flagged], flagged.count()
    while frontier_size:
        hot_keys = HotKeys(edges, ["loyalty_id"], ["mobile_uid"])
        start_level = len(levels) - 1
        cards_until_prune = edges.count() * PRUNE_FRACTION
        with (
            CachedPartitionedRows(
                edges, ["loyalty_id"], "mobile_uid", hot_keys
            ) as by_card,
            CachedPartitionedRows(
                edges, ["mobile_uid"], "loyalty_id", hot_keys
            ) as by_device,
        ):
            while frontier_size and cards_until_prune >= 0:
                levels.append(
                    materialize(_expand_frontier(by_card, by_device, levels), "ring")
                )
                cards_until_prune, frontier_size = (
                    cards_until_prune - frontier_size,
                    levels[-1].count(),
                )
            if frontier_size:
                expanded_cards = reduce(DataFrame.union, levels[start_level:-1])
                edges = materialize(
                    by_card.join(expanded_cards, "left_anti"), "unused-links"
                )
    return levels


def _expand_frontier(
    by_card: SkewedRows, by_device: SkewedRows, levels: list[DataFrame]
) -> DataFrame:
    devices = (
        by_card.join(levels[-1])
        .groupBy("mobile_uid")
        .agg(F.min("nearest").alias("nearest"))
    )
    neighbors = by_device.join(devices).select("loyalty_id", "nearest")
    # The graph is undirected, so any neighbor already visited is in one of the last two levels.
    visited = [level.select("loyalty_id", F.lit(None)) for level in levels[-2:]]
    cards = (
        reduce(DataFrame.union, visited, neighbors)
        .groupBy("loyalty_id")
        .agg(
            F.min("nearest").alias("nearest"),
            F.every(F.col("nearest").isNotNull()).alias("new"),
        )
    )
    return cards.filter("new").drop("new")


DISTANCE_TO_FLAGGED_SQL = """
WITH RECURSIVE link AS MATERIALIZED (
    SELECT DISTINCT loyalty_id AS card, mobile_uid FROM staged_receipts
    WHERE loyalty_id IS NOT NULL AND mobile_uid <> ''
), reached (loyalty_id, hops, nearest_flagged) USING KEY (loyalty_id) AS (
    SELECT DISTINCT loyalty_id, 0, loyalty_id FROM staged_receipts
    WHERE receipt_status = 'FLAGGED' AND loyalty_id IS NOT NULL
    UNION ALL
    SELECT there.card, min(hops) + 1, min(nearest_flagged)
    FROM reached JOIN link here ON here.card = loyalty_id JOIN link there USING (mobile_uid)
    WHERE there.card NOT IN (SELECT loyalty_id FROM recurring.reached)
    GROUP BY there.card
)
SELECT * FROM reached
"""
