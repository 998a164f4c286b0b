"""String similarity self-join that finds all pairs within edit distance 2 without a cross join.

If a text is split into three segments, two edits leave at least one segment unchanged and at nearly
the same position in the other text. Comparing only texts that share a segment therefore misses no
matches. This is the Pass-Join filter (Li et al., 2011).

Thousands of streets may share a segment such as "avenue". Two similar texts remain similar after a
shared part is removed, so oversized buckets are stripped of what their texts have in common and
split again, until every bucket is small.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.functions.edits import (
    MAX_EDIT_DISTANCE,
    common_prefix_length,
    bounded_edit_distance,
    strip_affixes,
)
from stampbook.operators.joins import SkewedRows, disable_broadcast, salted_join
from stampbook.storage.scratch import materialize

NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1
# A bucket is split again if both its shorter and its longer side have more texts than this.
BUCKET_SIZE_THRESHOLD = 32


def find_similar_text_pairs(
    texts: DataFrame, size_threshold: int = BUCKET_SIZE_THRESHOLD
) -> DataFrame:
    """Return pairs `text` < `other` in the same `block` with an edit distance (`edits`) of 1 or 2.

    `texts` has the columns `block` and `text`, without nulls or duplicates. It is read several
    times, so it should be materialized. `size_threshold` affects performance, never the result.
    """
    candidate_blocks = texts.groupBy("block").count().filter(F.col("count") > 1)
    # Emit each text once per role: the shorter side of a pair (null), or `longer` by 0, 1 or 2.
    pending = salted_join(
        texts, candidate_blocks, ["block"], "left_semi", spread_by="text"
    ).select(
        "block",
        "text",
        F.xxhash64("block").alias("bucket"),
        F.col("text").alias("rest"),
        F.explode(F.lit([None, *range(MAX_EDIT_DISTANCE + 1)])).alias("longer"),
    )
    final_buckets = []
    while not final_buckets or not pending.isEmpty():
        bucketed = materialize(
            _filter_candidate_buckets(_bucket_by_segment(pending), size_threshold),
            "buckets",
        )
        final_buckets.append(bucketed.filter(~F.col("crowded")))
        pending = bucketed.filter("crowded")
    return _compute_edit_distances(reduce(DataFrame.union, final_buckets))


def _bucket_by_segment(df: DataFrame) -> DataFrame:
    """Assign each row to a new bucket per candidate segment and remove that segment from `rest`."""
    segment = F.col("segment")
    shift = F.col("shift")
    length_diff = F.col("longer")
    # At least one unchanged segment is preceded by no more edits than its zero-based index.
    shifts = F.sequence(
        F.greatest(-segment, length_diff - (MAX_EDIT_DISTANCE - segment)),
        F.least(segment, length_diff + (MAX_EDIT_DISTANCE - segment)),
    )
    segments = df.withColumn(
        "segment", F.explode(F.lit(list(range(NUM_SEGMENTS))))
    ).withColumn(
        "shift", F.explode(F.when(length_diff.isNull(), F.lit([0])).otherwise(shifts))
    )
    length = F.length("rest") - F.coalesce(length_diff, F.lit(0))
    start, end = (
        (length * n / NUM_SEGMENTS).cast("int") + shift for n in (segment, segment + 1)
    )
    segment_text = F.substr("rest", start + 1, end - start)
    return segments.select(
        "block",
        "text",
        F.xxhash64("bucket", length, segment, segment_text).alias("bucket"),
        F.concat(F.left("rest", start), F.substr("rest", end + 1)).alias("rest"),
        "longer",
    )


def _filter_candidate_buckets(df: DataFrame, size_threshold: int) -> DataFrame:
    """Keep buckets with a candidate pair; strip common affixes in oversized (`crowded`) ones."""
    min_side_count = F.least(F.count_if(F.col("longer").isNull()), F.count("longer"))
    min_len = F.min(F.length("rest"))
    is_oversized = (min_side_count > size_threshold) & (min_len > MAX_EDIT_DISTANCE)
    # The common prefix of the lexicographic min and max is shared by all texts between them.
    prefix_len = common_prefix_length(F.min("rest"), F.max("rest"))
    rev_rest = F.reverse("rest")
    suffix_len = F.least(
        common_prefix_length(F.min(rev_rest), F.max(rev_rest)), min_len - prefix_len
    )
    bucket_stats = df.groupBy("bucket").agg(
        ((min_side_count > 0) & (F.min("text") != F.max("text"))).alias("shared"),
        is_oversized.alias("crowded"),
        F.when(is_oversized, prefix_len).alias("head"),
        F.when(is_oversized, suffix_len).alias("tail"),
    )
    candidates = materialize(bucket_stats.filter("shared"), "shared-buckets")
    stripped_rest = strip_affixes(F.col("rest"), F.col("head"), F.col("tail"))
    joined = salted_join(
        disable_broadcast(df), candidates, ["bucket"], "inner", spread_by="text"
    )
    return joined.withColumn("rest", stripped_rest).select(*df.columns, "crowded")


def _compute_edit_distances(df: DataFrame) -> DataFrame:
    join_keys = ["block", "bucket"]
    is_shorter = F.col("longer").isNull()
    shorter = df.filter(is_shorter).select(*join_keys, "text")
    longer = df.filter(~is_shorter).select(*join_keys, F.col("text").alias("other"))
    pairs = SkewedRows(shorter, join_keys, "text").join_many(
        SkewedRows(longer, join_keys, "other")
    )
    candidates = pairs.filter(
        (F.length("text") < F.length("other")) | (F.col("text") < F.col("other"))
    )
    distances = candidates.select(
        "block",
        F.least("text", "other").alias("text"),
        F.greatest("text", "other").alias("other"),
        bounded_edit_distance(F.col("text"), F.col("other")).alias("edits"),
    )
    return distances.filter(F.col("edits") > 0).distinct()
