"""Source for a relational table, read in parallel by range partitioning on an integer column."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from stampbook.sources.key_ranges import (
    HistogramBin,
    balanced_cuts,
    compute_equal_width_bounds,
    histogram_cuts,
    build_range_predicates,
)


@dataclass(frozen=True)
class RelationalSource:
    """Reads a database table over JDBC or, with a file `format`, an export at the path `table`.

    The key distribution is profiled first, so that the `ranges` have roughly equal row counts even
    when keys are skewed. To skip profiling, pass `cuts` (the ranges' upper bounds), or `bounds` to
    divide into equal-width ranges. These settings only affect partitioning and never filter rows.
    For a table with no suitable split column, pass SQL `predicates` instead; every row must match
    exactly one.
    """

    table: str
    split_column: str | None = None
    ranges: int = 8
    bounds: Sequence[int] | None = None
    cuts: Sequence[int] | None = None
    predicates: Sequence[str] = ()
    format: str = "jdbc"
    options: Mapping[str, object] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if bool(self.split_column) == bool(self.predicates):
            raise ValueError(f"give {self.table} either a split_column or predicates")

    def read(self, spark: SparkSession) -> DataFrame:
        if self.format == "jdbc":
            compute_split_points = partial(
                histogram_cuts, partial(self._count_keys, spark)
            )
            return self._select(
                spark, self.table, self._predicates(compute_split_points)
            )
        export = spark.read.load(self.table, self.format, **self.options)
        predicates = self._predicates(partial(balanced_cuts, export, self.split_column))
        return reduce(DataFrame.union, map(export.where, predicates))

    def _predicates(
        self, compute_split_points: Callable[[int], Sequence[int]]
    ) -> list[str]:
        if self.predicates:
            return list(self.predicates)
        split_points = self.cuts
        if split_points is None:
            split_points = (
                compute_equal_width_bounds(*self.bounds, self.ranges)
                if self.bounds
                else compute_split_points(self.ranges)
            )
        return build_range_predicates(self.split_column, split_points)

    def _count_keys(
        self, spark: SparkSession, parent_bin: HistogramBin | None, width: int
    ) -> list[HistogramBin]:
        """Compute a key histogram in the database, which is cheap if the column is indexed."""
        key, from_clause = self.split_column, self.table
        if parent_bin:
            from_clause = (
                f"(SELECT {key}, FLOOR({key} / {width}) AS bar_no FROM {self.table} "
                f"WHERE {key} BETWEEN {parent_bin.lowest} AND {parent_bin.highest}) keyed GROUP BY bar_no"
            )
        aggregates = (
            f"MIN({key}) AS lowest, MAX({key}) AS highest, COUNT({key}) AS held"
        )
        bins = self._select(
            spark, f"(SELECT {aggregates} FROM {from_clause}) bars"
        ).collect()
        return [
            HistogramBin(int(min_key), int(max_key), int(count))
            for min_key, max_key, count in bins
            if count
        ]

    def _select(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        # Without a fetch size, some JDBC drivers buffer an entire partition in memory.
        options = {"fetchsize": 10_000, "preferTimestampNTZ": True, **self.options}
        properties = {name: str(value) for name, value in options.items()}
        url = properties.pop("url")
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
