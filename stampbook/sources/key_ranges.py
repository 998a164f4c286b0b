"""Range partitioning on an integer key, for reading a table in parallel.

Split points (`cuts`) are inclusive upper bounds. The first range has no lower bound and the last
has no upper bound.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quantile sketch of this size has a rank error below 0.1%.
SKETCH_SIZE = 4096
# Per-task sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256
# The histogram is refined until each range spans at least this many bins.
BINS_PER_RANGE = 4


class HistogramBin(NamedTuple):
    """The minimum key, maximum key and row count of one histogram bin."""

    lowest: int
    highest: int
    rows: int


def compute_equal_width_bounds(min_key: int, max_key: int, ranges: int) -> list[int]:
    """Return split points for ranges of equal width."""
    return [min_key + (max_key - min_key) * step // ranges for step in range(1, ranges)]


def balanced_cuts(rows: DataFrame, key: str, ranges: int) -> list[int]:
    """Return split points for ranges of roughly equal row count, or [] if no key is non-null.

    Each split point is an existing key value. The KLL sketch preserves 64-bit integers, whereas
    `percentile_approx` would lose precision by converting them to doubles.
    """
    if ranges < 2:
        return []
    partial_sketches = rows.groupBy(
        (F.spark_partition_id() % MERGE_GROUPS).alias("group")
    ).agg(
        F.count(key).alias("keys"),
        F.kll_sketch_agg_bigint(F.col(key).cast("bigint"), SKETCH_SIZE).alias("sketch"),
    )
    merged_sketch = partial_sketches.agg(
        F.sum("keys").alias("keys"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
    )
    probabilities = F.lit([step / ranges for step in range(1, ranges)])
    quantiles = F.when(
        F.col("keys") > 0, F.kll_sketch_get_quantile_bigint("sketch", probabilities)
    )
    return merged_sketch.select(quantiles).first()[0] or []


def histogram_cuts(
    count: Callable[[HistogramBin | None, int], list[HistogramBin]], ranges: int
) -> list[int]:
    """Return split points for ranges of roughly equal row count, using only key counts.

    `count(bin, width)` returns the non-empty sub-bins of that width, and `count(None, 0)` returns
    a single bin for the whole table. Only oversized bins are subdivided, so widely separated key
    clusters cost just a few extra queries, and individual keys are never fetched.
    """
    pending = count(None, 0) if ranges > 1 else []
    max_bin_rows = max(
        sum(key_bin.rows for key_bin in pending) // (ranges * BINS_PER_RANGE), 1
    )
    bins = []
    while pending:
        key_bin, sub_bins = pending.pop(), []
        if key_bin.rows > max_bin_rows and key_bin.lowest < key_bin.highest:
            width = (
                (key_bin.highest - key_bin.lowest)
                * max_bin_rows
                // (BINS_PER_RANGE * key_bin.rows)
            )
            sub_bins = count(key_bin, max(width, 1))
        if len(sub_bins) > 1:
            pending += sub_bins
        else:
            bins.append(key_bin)
    if not bins:
        return []
    bins.sort()
    cumulative_counts = list(accumulate(key_bin.rows for key_bin in bins))
    target_ranks = [cumulative_counts[-1] * step / ranges for step in range(1, ranges)]
    return [bins[bisect_left(cumulative_counts, rank)].highest for rank in target_ranks]


def build_range_predicates(key: str, split_points: Sequence[int]) -> list[str]:
    """Build SQL range predicates such that every row matches exactly one, even with a null key."""
    bounds = sorted({int(point) for point in split_points})
    if not bounds:
        return ["1 = 1"]
    return [
        f"{key} <= {bounds[0]} OR {key} IS NULL",
        *[f"{key} > {lower} AND {key} <= {upper}" for lower, upper in pairwise(bounds)],
        f"{key} > {bounds[-1]}",
    ]
