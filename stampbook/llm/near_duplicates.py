"""Near-duplicate document clustering using banded DartMinHash signatures (LSH).

1. Deduplicate exact copies, then assign each distinct text to one bucket per signature band.
2. Compare each text with the first text in its buckets. This is linear in the bucket size and
   merges even very large groups of near duplicates.
3. Search buckets that still span multiple clusters for missed edges. Prune texts with too little
   overlap with other clusters, such as those that only share a passage. Compare the rest with the
   other clusters in their buckets on a grid of bounded cells, emitting one edge per cluster merge.

Every edge is verified against the exact similarity of the two texts, and no bucket is capped.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.llm.corpus import (
    read_documents,
    configure_arrow_batch_size,
    sanitize_text,
)
from stampbook.llm.darts import (
    SetComparer,
    build_shingle_sets,
    compute_signatures,
    similarities,
)
from stampbook.llm.link_classes import find_connected_components
from stampbook.llm.lookups import exclude_doc_ids, join_on_doc_id
from stampbook.llm.words import to_list_array, apply_in_slices, mix_uint64
from stampbook.operators.joins import SkewedRows, disable_broadcast, salted_join
from stampbook.session import get_shuffle_partitions
from stampbook.storage.scratch import materialize

COORDINATES = 128
# Skip the exact comparison if the sketch distance is this many standard deviations too high.
SKETCH_DEVIATIONS = 5
# Maximum candidate pairs per text in step 2; step 3 covers the rest.
FIRST_PARTNERS = 3
# Added to each text's weight when sizing cells, which also bounds the number of texts per cell.
TEXT_OVERHEAD = 500
FLOAT_TOLERANCE = 1e-9
GRID_POSITION_TYPE = "struct<row: long, column: long, seeks: boolean>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose `width`-word shingles meet a Jaccard `threshold`.

    Either weighted or unweighted similarity may meet it, since a text that only repeats more of
    another is also a duplicate. With 25 bands of 5 coordinates, the false negative rate is 1 in
    20,000 at weighted similarity 0.8 and negligible at 0.9. Lower thresholds need fewer
    `band_rows`. `cell_weight` is the side length of a grid cell in step 3, roughly in words.
    """

    threshold: float = 0.8
    width: int = 5
    band_rows: int = 5
    cell_weight: int = 500_000

    def reached_by(self, jaccards: np.ndarray) -> np.ndarray:
        return jaccards.max(axis=0) >= self.threshold - FLOAT_TOLERANCE

    def max_sketch_distance(self) -> float:
        """Return the distance cutoff, given that unequal darts differ in 75% of 2-bit sketches."""
        mismatch_prob = 0.75 * (1 - self.threshold)
        stddev = math.sqrt(COORDINATES * mismatch_prob * (1 - mismatch_prob))
        return COORDINATES * mismatch_prob + SKETCH_DEVIATIONS * stddev


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its connected component.

    Texts are compared in full at any length. A text shorter than one shingle only matches the same
    words, so all null, empty and blank texts form one cluster. The threshold is inclusive.
    Duplicate rows are preserved. Rows with a null id create no edges and have no cluster. Different
    texts with the same id may merge their clusters. Empty input returns no rows, and other columns
    are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    signatures = materialize(_compute_lsh_signatures(docs, config), "signatures")
    texts = signatures.dropna(subset="doc_id").groupBy("digest")
    texts = texts.agg(
        *[F.min(name).alias(name) for name in ("doc_id", "buckets", "sketch")]
    )
    texts = materialize(texts, "distinct-texts")
    sketches = texts.select("doc_id", "sketch")

    members = _get_bucket_members(texts)
    candidates = join_on_doc_id(docs, members.select("doc_id").distinct(), "left_semi")
    candidates = materialize(candidates.distinct(), "candidate-texts")
    edges = _verify_pairs(
        _select_initial_pairs(members, sketches, config), candidates, config
    )
    clusters = find_connected_components(edges)

    unresolved = materialize(
        _find_multi_cluster_members(_add_cluster_id(members, clusters)), "contested"
    )
    overlapping = _filter_candidates_by_overlap(unresolved, candidates, config)
    remaining = materialize(unresolved.join(overlapping, "doc_id"), "suspects")
    if not remaining.isEmpty():
        extra_edges = _find_cross_cluster_edges(
            remaining, candidates.join(sketches, "doc_id"), config
        )
        clusters = find_connected_components(edges.union(extra_edges))

    digest_clusters = _add_cluster_id(texts, clusters).select("digest", "class_id")
    doc_digests = signatures.select("doc_id", "digest")
    return salted_join(doc_digests, digest_clusters, ["digest"], "left", "doc_id").drop(
        "digest"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id per cluster and all rows with a null id, unchanged."""
    grouped = cluster_near_duplicates(docs, config).dropna().groupBy("doc_id")
    id_stats = grouped.agg(
        F.expr("bool_or(doc_id = class_id) AS stays"), F.count("*").alias("n")
    )
    duplicates = materialize(
        id_stats.filter(~F.col("stays") | (F.col("n") > 1)), "surplus"
    )
    retained = exclude_doc_ids(docs, duplicates)
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return retained
    rows = docs.select(
        "doc_id", sanitize_text().alias("text"), F.struct("*").alias("row")
    )
    rows_by_id = join_on_doc_id(rows, repeated_ids, "left_semi").groupBy("doc_id")
    return retained.union(
        rows_by_id.agg(F.min_by("row", "text").alias("row")).select("row.*")
    )


def _compute_lsh_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's `digest`, LSH `buckets` and a `sketch` of two bits per coordinate."""
    num_bands = COORDINATES // config.band_rows

    def hash_batch(texts: pa.Array) -> pa.Array:
        darts = compute_signatures(build_shingle_sets(texts, config.width), COORDINATES)
        banded = darts[:, : num_bands * config.band_rows].reshape(
            len(texts), num_bands, -1
        )
        bits = np.concatenate([darts & 1, darts & 2], axis=1) > 0
        parts = mix_uint64(banded.sum(axis=2)).view(np.int64), np.packbits(
            bits, axis=1
        ).view(np.int64)
        arrays = [to_list_array(part.ravel(), np.full(*part.shape)) for part in parts]
        return pa.StructArray.from_arrays(arrays, ["buckets", "sketch"])

    @F.arrow_udf("buckets array<long>, sketch array<long>")
    def signature_udf(texts: pa.Array) -> pa.Array:
        return apply_in_slices(hash_batch, texts)

    digest = F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2("text", 224))).alias(
        "digest"
    )
    signatures = docs.select("doc_id", digest, signature_udf("text").alias("signature"))
    return signatures.select("doc_id", "digest", "signature.*")


def _get_bucket_members(texts: DataFrame) -> DataFrame:
    """Return each `doc_id` in each shared `bucket`, with the bucket's smallest id as `first`."""
    entries = disable_broadcast(
        texts.select("doc_id", F.explode("buckets").alias("bucket"))
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    shared = materialize(buckets.filter(F.col("n") > 1).drop("n"), "shared-buckets")
    return materialize(
        salted_join(entries, shared, ["bucket"], "inner", "doc_id"), "members"
    )


def _select_initial_pairs(
    members: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each text with the closest of its buckets' `first` texts, by sketch distance."""
    pairs = members.filter("doc_id != first").select(
        "doc_id", F.col("first").alias("other")
    )
    with_sketches = _join_pair_sides(pairs.distinct(), sketches, probe=pairs)
    window = Window.partitionBy("doc_id").orderBy(_sketch_distance(), "other")
    close_pairs = with_sketches.filter(
        _sketch_distance() <= config.max_sketch_distance()
    )
    ranked = close_pairs.withColumn("n", F.row_number().over(window))
    return ranked.filter(F.col("n") <= FIRST_PARTNERS).select("doc_id", "other")


def _find_multi_cluster_members(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, with each bucket's `size` and `largest` cluster."""
    cluster_sizes = members.groupBy("bucket", "class_id").count()
    buckets = cluster_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        F.max(F.struct("count", "class_id")).alias("largest"),
    )
    buckets = buckets.filter(F.col("size") > F.col("largest.count"))
    return salted_join(
        members.drop("size", "largest"), buckets, ["bucket"], "inner", "doc_id"
    )


def _filter_candidates_by_overlap(
    unresolved: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the id and `total` weight of unresolved texts that overlap other clusters enough."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, config.width)
        fields = [sets.elements().view(np.int64), sets.weights]
        shingles = pa.StructArray.from_arrays(fields, ["shingle", "weight"])
        return to_list_array(shingles, sets.sizes())

    @F.arrow_udf("array<struct<shingle: long, weight: double>>")
    def weighted_shingles_udf(texts: pa.Array) -> pa.Array:
        return apply_in_slices(shingle_batch, texts)

    texts = join_on_doc_id(
        candidates, unresolved.select("doc_id", "class_id").distinct(), "inner"
    )
    sets = texts.select(
        "doc_id", "class_id", weighted_shingles_udf("text").alias("shingles")
    )
    sets = materialize(sets, "shingles")
    shingles = disable_broadcast(
        sets.select("doc_id", "class_id", F.inline("shingles"))
    )
    flagged = shingles.groupBy("shingle").agg(
        (F.min("class_id") < F.max("class_id")).alias("wide")
    )
    cross_cluster = materialize(
        flagged.filter("wide").select("shingle"), "common-shingles"
    )
    shared = salted_join(
        shingles.drop("class_id"), cross_cluster, ["shingle"], "left_semi", "doc_id"
    )
    total = F.aggregate("shingles.weight", F.lit(0.0), lambda acc, weight: acc + weight)
    min_overlap = config.threshold - FLOAT_TOLERANCE
    return (
        shared.groupBy("doc_id")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
        .join(
            sets.select("doc_id", total.alias("total"), F.size("shingles").alias("of")),
            "doc_id",
        )
        .filter(
            (F.col("weight") >= min_overlap * F.col("total"))
            | (F.col("n") >= min_overlap * F.col("of"))
        )
        .select("doc_id", "total")
    )


def _find_cross_cluster_edges(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find and materialize the edges between the candidates' clusters.

    Buckets with the same largest cluster are grouped, so a large set of near duplicates is shuffled
    once rather than once per band. Only texts outside that cluster probe for matches. They are
    hash-partitioned across the rows of a grid, and all members across its columns.
    """
    largest_cluster = F.col("largest.class_id").alias("crowd")
    members = _find_multi_cluster_members(candidates).select(
        largest_cluster, "doc_id", "class_id", "total"
    )
    members = materialize(members.distinct(), "crowds")
    outside_largest = F.col("class_id") != F.col("crowd")
    weight = F.col("total") + TEXT_OVERHEAD
    grids = members.groupBy("crowd").agg(
        F.ceil(F.sum(F.when(outside_largest, weight)) / config.cell_weight).alias(
            "rows"
        ),
        F.ceil(F.sum(weight) / config.cell_weight).alias("columns"),
    )

    def assign_cells(hash_axis: str, replica_axis: str, is_probe: bool) -> Column:
        def build_position(replica_index: Column) -> Column:
            coords = {
                hash_axis: F.pmod(F.xxhash64("doc_id"), hash_axis),
                replica_axis: replica_index,
            }
            return F.struct(coords["rows"], coords["columns"], F.lit(is_probe)).cast(
                GRID_POSITION_TYPE
            )

        return F.transform(
            F.sequence(F.lit(0), F.col(replica_axis) - 1), build_position
        )

    probe_cells = assign_cells("rows", "columns", is_probe=True)
    target_cells = assign_cells("columns", "rows", is_probe=False)
    positions = F.when(outside_largest, F.concat(probe_cells, target_cells)).otherwise(
        target_cells
    )
    cells = (
        salted_join(members, grids, ["crowd"], "inner", "doc_id")
        .join(texts, "doc_id")
        .select("crowd", F.inline(positions), "class_id", "sketch", "text")
        .repartition(
            get_shuffle_partitions(texts.sparkSession), "crowd", "row", "column"
        )
        .groupBy("crowd", "row", "column")
    )
    edges = cells.applyInArrow(
        lambda cell: _find_cell_edges(cell, config), "doc_id long, other long"
    )
    return materialize(edges, "further-links")


def _find_cell_edges(cell: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare each probe text (`seeks`) with the target texts not yet in its cluster."""
    comparer = SetComparer(
        build_shingle_sets(cell["text"].combine_chunks(), config.width)
    )
    sketches = cell["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64)
    sketches = sketches.reshape(len(cell), 2, -1)
    cluster_ids = cell["class_id"].to_numpy().copy()
    is_probe = cell["seeks"].to_numpy()
    edges = []
    for probe_idx in np.flatnonzero(is_probe):
        targets = np.flatnonzero(~is_probe & (cluster_ids != cluster_ids[probe_idx]))
        diff_bits = sketches[targets] ^ sketches[probe_idx]
        distances = np.bitwise_count(diff_bits[:, 0] | diff_bits[:, 1]).sum(axis=1)
        targets = targets[distances <= config.max_sketch_distance()]
        matches = targets[config.reached_by(comparer.similarities(probe_idx, targets))]
        for matched_cluster in set(cluster_ids[matches]):
            edges.append((cluster_ids[probe_idx], matched_cluster))
            cluster_ids[cluster_ids == matched_cluster] = cluster_ids[probe_idx]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other"]
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Materialize the pairs whose exact similarity meets the threshold."""

    def compare_batch(*sides: pa.Array) -> pa.Array:
        sets = [build_shingle_sets(side, config.width) for side in sides]
        return pa.array(config.reached_by(similarities(*sets)))

    @F.arrow_udf("boolean")
    def is_similar_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return apply_in_slices(compare_batch, left, right)

    pairs = materialize(pairs, "pairs")
    is_similar = is_similar_udf("left.text", "right.text")
    edges = _join_pair_sides(pairs, texts, probe=pairs).filter(is_similar)
    return materialize(edges.select("doc_id", "other"), "links")


def _join_pair_sides(
    pairs: DataFrame, doc_attributes: DataFrame, probe: DataFrame
) -> DataFrame:
    """Join each pair to the row for `doc_id` as `left` and the row for `other` as `right`."""
    for join_key, side in (("other", "right"), ("doc_id", "left")):
        lookup = doc_attributes.select(
            F.col("doc_id").alias(join_key), F.struct("*").alias(side)
        )
        opposite_key = "doc_id" if join_key == "other" else "other"
        pairs = SkewedRows(pairs, [join_key], opposite_key, probe).join(lookup)
    return pairs


def _add_cluster_id(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    clustered = rows.join(clusters, "doc_id", "left")
    return clustered.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _sketch_distance() -> Column:
    """Count the coordinates in which the `left` and `right` sketches differ (Hamming distance)."""
    left = F.col("left.sketch")
    right = F.col("right.sketch")
    num_words = COORDINATES // 64
    diff_bits = [left[i].bitwiseXOR(right[i]) for i in range(2 * num_words)]
    return sum(
        F.bit_count(diff_bits[i].bitwiseOR(diff_bits[num_words + i]))
        for i in range(num_words)
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    clustered = cluster_near_duplicates(read_documents(spark, data_dir))
    return clustered.withColumn("kept", F.col("doc_id") == F.col("class_id"))
