"""Salted equi-joins that distribute hot keys across all tasks.

Spark's own skew join handling applies only if both sides come directly from a shuffle, which is
not the case for a lookup that was just grouped by the join key. It also detects skew by compressed
size, so it underestimates keys whose rows are duplicates.

This module salts the rows of hot keys, including null, and replicates only those keys' rows on the
other side, once per salt. The salt is derived from the row's values and its input partition, so
duplicate rows are distributed too and the assignment is deterministic across task retries.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1000
# Salted keys are hash-partitioned, so many salts per task are needed to balance the load.
SALTS_PER_TASK = 32
# A key with this share of the rows gets the maximum salt count; rarer keys proportionally less.
HOT_KEY_SHARE = 1 / 3


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Return the same rows as `rows.join(lookup, on, how)`, salting hot keys to avoid skew."""
    return SkewedRows(rows, on, spread_by).join(lookup, how)


class HotKeys:
    """Detects the hot values of one or more of a table's join keys in a single scan.

    A table within Spark's broadcast threshold is too small to overload a task and is not scanned.
    """

    def __init__(self, rows: DataFrame, *keys: Sequence[str]):
        self._rows = rows
        self._keys = [list(key) for key in keys]

    def salts(self, key: Sequence[str]) -> dict[int, int]:
        """Return salt counts by key hash for values that would fill at least half an average task.

        The estimate affects only partitioning, never the join result. A value outside the top
        `MAX_HOT_KEYS` accounts for less than 0.1% of the rows and is joined unsalted.
        """
        counts = dict(self._sampled[self._keys.index(list(key))])
        total = counts.pop(None, 0)
        num_tasks = get_shuffle_partitions(self._rows.sparkSession)
        return {
            key_hash: math.ceil(
                num_tasks * SALTS_PER_TASK * min(count / total / HOT_KEY_SHARE, 1)
            )
            for key_hash, count in counts.items()
            if count > max(total / num_tasks / 2, 1)
        }

    @cached_property
    def _sampled(self) -> list[dict[int | None, int]]:
        """Sampled row counts of each key's most frequent hashes, with the total under None."""
        key_counts = [{} for _ in self._keys]
        if not is_within_broadcast_threshold(self._rows):
            hashes = self._rows.select(
                F.array(*[F.xxhash64(*key) for key in self._keys])
            )
            sample = hashes.sample(SAMPLE_FRACTION, seed=0).select(
                F.posexplode(hashes[0])
            )
            counts = sample.groupingSets(
                [("pos", "col"), ("pos",)], "pos", "col"
            ).count()
            top_counts = counts.orderBy(F.desc("count")).take(
                len(key_counts) * (MAX_HOT_KEYS + 1)
            )
            for key_index, key_hash, count in top_counts:
                key_counts[key_index][key_hash] = count
        return key_counts


def salt_count_sql(key_sql: str, salt_counts: Mapping[int, int]) -> str:
    """Build a SQL expression for the salt count of the key whose columns `key_sql` lists."""
    if not salt_counts:
        return "1"
    hot_hashes = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
    entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    return f"if(xxhash64({key_sql}) IN ({hot_hashes}), map({entries})[xxhash64({key_sql})], 1)"


class SkewedRows:
    """Wraps a DataFrame whose join key `on` may be skewed.

    A hot key's rows are salted by input partition and, if given, by the `spread_by` column. Hot
    keys are detected once for all joins, with one extra scan of `rows`. To shorten or skip that
    scan, pass a `probe`: a cheaper DataFrame with the same keys, or a shared `HotKeys` instance.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Sequence[str],
        spread_by: str | None = None,
        probe: DataFrame | HotKeys | None = None,
    ):
        self.rows = rows
        self.on = list(on)
        self._spread_by = [spread_by] if spread_by else []
        probe = rows if probe is None else probe
        self._probe = probe if isinstance(probe, HotKeys) else HotKeys(probe, self.on)

    @cached_property
    def hot_keys(self) -> dict[int, int]:
        """Mapping from each hot key's hash to its salt count."""
        return self._probe.salts(self.on)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join with a lookup table that is not skewed."""
        self._check(lookup, how, allowed=("inner", "left", "left_semi", "left_anti"))
        if is_within_broadcast_threshold(lookup):
            return self.rows.join(F.broadcast(lookup), self.on, how)
        if not self.hot_keys:
            return self._shuffled_join(self.rows, lookup, self.on, how)
        rows, lookup = self._salted(self.rows, lookup, "_salt")
        return self._shuffled_join(rows, lookup, [*self.on, "_salt"], how).drop("_salt")

    def join_many(
        self, other_rows: "DataFrame | SkewedRows", how: str = "inner"
    ) -> DataFrame:
        """Perform a many-to-many join in which both sides may be skewed."""
        is_df = isinstance(other_rows, DataFrame)
        other = (
            SkewedRows(other_rows.dropna(subset=self.on), self.on)
            if is_df
            else other_rows
        )
        self._check(other.rows, how, allowed=("inner", "left"))
        if not other.hot_keys:
            return self.join(other.rows, how)
        shared_hot_keys = self.hot_keys.keys() & other.hot_keys.keys()
        right, left = other._salted(
            other.rows, self.rows, "_other_salt", shared_hot_keys
        )
        left, right = self._salted(left, right, "_salt", shared_hot_keys)
        matched = left.join(right, [*self.on, "_salt", "_other_salt"]).drop(
            "_salt", "_other_salt"
        )
        if how == "inner":
            return matched
        unmatched = self.join(other.rows.select(self.on).distinct(), "left_anti")
        return matched.unionByName(unmatched, allowMissingColumns=True)

    def _shuffled_join(
        self, rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        return rows.join(lookup, keys, how)

    def _check(self, other: DataFrame, how: str, allowed: Sequence[str]) -> None:
        if how not in allowed:
            raise ValueError(f"This salted join is one of {allowed}, not {how!r}.")
        if self.rows.select(self.on).dtypes != other.select(self.on).dtypes:
            raise ValueError(
                f"Both sides of a salted join need the same types in {self.on}."
            )

    def _salted(
        self,
        df: DataFrame,
        other: DataFrame,
        salt_col: str,
        shared_hot_keys: Collection[int] = (),
    ) -> tuple[DataFrame, DataFrame]:
        """Add `salt_col` to both sides: one salt per row of `df`, with `other` replicated per salt.

        For `shared_hot_keys`, which are hot on both sides, each side uses roughly the square root
        of its salt count.
        """
        counts = self.hot_keys | {
            key: math.isqrt(self.hot_keys[key]) + 1 for key in shared_hot_keys
        }
        num_salts = F.expr(
            salt_count_sql(", ".join(f"`{column}`" for column in self.on), counts)
        )
        salt = F.pmod(F.hash(*self._spread_by, F.spark_partition_id()), num_salts)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        return df.withColumn(salt_col, salt), disable_broadcast(
            other.withColumn(salt_col, all_salts)
        )


class CachedPartitionedRows(SkewedRows, AbstractContextManager):
    """Context manager for joining a materialized table with several lookups in turn.

    The table is repartitioned and sorted for the first lookup that is too large to broadcast. It
    is then persisted to disk until the context exits, so later joins shuffle only the lookup.
    Partitions lost with an executor are recomputed from the materialized table.
    """

    _kept: DataFrame | None = None

    def _shuffled_join(
        self, rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        if self._kept is None:
            repartitioned = rows.repartition(
                get_shuffle_partitions(rows.sparkSession), *keys
            )
            self._kept = repartitioned.sortWithinPartitions(*keys).persist(
                StorageLevel.DISK_ONLY
            )
        return self._kept.join(lookup, keys, how)

    def __exit__(self, *_: object) -> None:
        if self._kept is not None:
            self._kept.unpersist()


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for exploded rows, as Spark's size estimate ignores the explode."""
    return rows.hint("merge")


def use_adaptive_broadcast_only(spark: SparkSession) -> None:
    """Allow automatic broadcasts only from AQE runtime statistics. Use where hints are not possible."""
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    adaptive_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    spark.conf.set(
        adaptive_key, spark.conf.get(adaptive_key, None) or spark.conf.get(static_key)
    )
    spark.conf.set(static_key, -1)


def is_within_broadcast_threshold(rows: DataFrame) -> bool:
    """Whether Spark's own size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    limit = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return limit >= 0 and estimate_size_in_bytes(rows) <= limit


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
