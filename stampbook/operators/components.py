"""Connected components for graphs with long chains and high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.operators.joins import HotKeys, SkewedRows, salted_join
from stampbook.storage.scratch import materialize


def build_edges_by_shared_key(node_keys: DataFrame) -> DataFrame:
    """Build edges connecting all values of `node` that share a `key`.

    Each node links to the key's smallest node, so n nodes need n - 1 edges rather than all pairs.
    """
    node_bounds = node_keys.groupBy("key").agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    shared_keys = node_bounds.filter(F.col("other") != F.col("last"))
    edges = salted_join(node_keys, shared_keys, ["key"], "inner", spread_by="node")
    return edges.select("node", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` and its `size` for each `node` that has an edge to an `other` node.

    A component's id is its smallest node. Uses randomized contraction (Bögeholz, Brand and Todor,
    2020): each node maps to the lowest-hash node in its neighbourhood, and nodes with the same target
    are merged. The graph shrinks by a constant factor per iteration, so a chain of n nodes takes
    about log n iterations, each cheaper than the last.

    Each iteration is materialized to truncate lineage and tolerate executor loss.
    """
    edges = materialize(_normalize_edges(edges), "edges")
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_find_min_hash_neighbours(edges, seed=len(mappings)), "moves")
        )
        edges = materialize(
            _normalize_edges(_relabel_nodes(edges, mappings[-1], "node", "other")),
            "edges",
        )

    roots = mappings.pop()
    while mappings:
        roots = materialize(_relabel_nodes(mappings.pop(), roots, "target"), "roots")
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(roots, components, ["target"], "inner", spread_by="node").drop(
        "target"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ]
    return edges.filter(F.col("node") != F.col("other")).select(endpoints).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the `target` with the lowest hash among itself and its neighbours."""
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("node")
        )
        for column in ("node", "other")
    ]
    candidates = edges.select(
        F.least(*endpoints).alias("offer"),
        F.explode(F.array("node", "other")).alias("node"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _relabel_nodes(pairs: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in `columns` of each pair with their mapped target, if they have one."""
    relabelled = pairs
    hot_keys = HotKeys(pairs, *[[column] for column in columns])
    for column in columns:
        (other_column,) = set(pairs.columns) - {column}
        lookup = mapping.select(
            F.col("node").alias(column), F.col("target").alias("_next")
        )
        joined = SkewedRows(relabelled, [column], other_column, hot_keys).join(
            lookup, "left"
        )
        relabelled = joined.withColumn(column, F.coalesce("_next", column)).select(
            pairs.columns
        )
    return relabelled
