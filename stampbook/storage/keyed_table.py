"""A Parquet table with one row per key and atomic upserts."""

import json
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from stampbook.operators.versions import get_max_row_per_key
from stampbook.session import create_empty_df
from stampbook.storage import files

IDS_PER_PARTITION_BITS = 24
MAX_PARTITIONS = 4096
VERSIONS_PER_FOLDER = 256

# Maps each partition to its slots (numbered folders): the base data, then deltas in write order.
Layout = dict[int, list[int]]


def id_range_partition(column: str) -> Column:
    """Assign partitions by id range, wrapping around to cap the count at `MAX_PARTITIONS`."""
    return F.pmod(F.shiftright(column, IDS_PER_PARTITION_BITS), F.lit(MAX_PARTITIONS))


class KeyedTable:
    """A versioned, merge-on-read table that supports one writer at a time.

    `part` is an integer partition expression over the keys. An upsert writes only a delta for each
    affected partition; a partition is compacted once it has `max_changes` deltas. Writes never
    target a folder in use, and a version is committed once its manifest exists. An interrupted
    write therefore leaves the table unchanged, and replaying a committed version is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 8,
        part: Column | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.max_changes = max_changes
        self._part = part
        self._stored = StructType(
            [*self.schema, StructField("_deleted", BooleanType())]
        )

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        versions_dir = f"{self.folder}/_versions"
        for group in reversed(files.names(self.spark, versions_dir)):
            if manifests := files.names(
                self.spark, f"{versions_dir}/{group}", "[0-9]*"
            ):
                return max(map(int, manifests))
        return -1

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the partition ids for `rows`, which must include the key columns."""
        if self._part is None:
            return {0}
        return {part for (part,) in rows.select(self._part).distinct().collect()}

    def read(
        self, matching: DataFrame | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current version. The result stays valid during the next write, but not after.

        If `parts` is given, only those partitions are scanned. `matching` contains some or all key
        columns and filters the result with a semi join.
        """
        layout = self._layout()
        selected_parts = layout.keys() if parts is None else layout.keys() & set(parts)
        return self._rows({part: layout[part] for part in selected_parts}, matching)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`, which may be derived from `read`."""
        self._commit(self._write(rows, self._layout()), self.version() + 1)

    def upsert(
        self, rows: DataFrame, version: int | None = None, deleted: str | None = None
    ) -> None:
        """Insert or replace one row per key. A true value in column `deleted` deletes the key."""
        current_version, layout = self.version(), self._layout()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        for part, slots in self._write(rows, layout, deleted).items():
            layout[part] = layout.get(part, []) + slots
        if to_compact := {
            part: slots
            for part, slots in layout.items()
            if len(slots) > self.max_changes
        }:
            compacted = self._write(self._rows(to_compact), layout)
            layout = {
                part: slots for part, slots in layout.items() if part not in to_compact
            } | compacted
        self._commit(layout, version)

    def _rows(self, layout: Layout, matching: DataFrame | None = None) -> DataFrame:
        def read_layer(index: int) -> DataFrame:
            paths = [
                self._path(part, slots[index])
                for part, slots in layout.items()
                if index < len(slots)
            ]
            df = self.spark.read.schema(self._stored).parquet(*paths)
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        if not layout:
            return create_empty_df(self.spark, self.schema)
        df, num_layers = read_layer(0), max(map(len, layout.values()))
        if num_layers > 1:
            deltas = [
                read_layer(index).withColumn("_order", F.lit(index))
                for index in range(1, num_layers)
            ]
            df = self._apply(
                df, reduce(DataFrame.union, deltas), overlapping=num_layers > 2
            )
        return df.filter(~F.col("_deleted")).select(self.schema.names)

    def _apply(
        self, rows: DataFrame, changes: DataFrame, overlapping: bool
    ) -> DataFrame:
        changed_keys_df = changes.select(
            [F.col(key).alias(f"_changed_{key}") for key in self.keys]
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_changed_{key}")) for key in self.keys
        ]
        if overlapping:
            value_columns = changes.drop("_order", *self.keys).columns
            changes = get_max_row_per_key(
                changes, self.keys, ["_order", *value_columns]
            )
        return rows.join(changed_keys_df, join_condition, "left_anti").unionByName(
            changes.drop("_order")
        )

    def _write(
        self, rows: DataFrame, active_layout: Layout, deleted: str | None = None
    ) -> Layout:
        """Write each partition's rows to a free slot and return the slots written."""
        rows = rows.withColumn("_deleted", F.col(deleted) if deleted else F.lit(False))
        rows, slots = rows.to(self._stored), set(range(self.max_changes + 2))
        free_slots = {
            part: min(slots - set(active_layout.get(part, ())))
            for part in self.parts_of(rows)
        }
        if len(free_slots) == 1:
            rows.write.mode("overwrite").parquet(
                self._path(*free_slots.keys(), *free_slots.values())
            )
        elif free_slots:
            map_args = ", ".join(
                f"{part}L, {slot}" for part, slot in free_slots.items()
            )
            partition_columns = {
                "part": self._part,
                "slot": F.expr(f"map({map_args})")[self._part],
            }
            writer = (
                rows.withColumns(partition_columns)
                .hint("rebalance", "part")
                .write.mode("overwrite")
            )
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(
                *partition_columns
            )
            writer.parquet(f"{self.folder}/rows")
        return {part: [slot] for part, slot in free_slots.items()}

    def _path(self, part: int, slot: int) -> str:
        return f"{self.folder}/rows/part={part}/slot={slot}"

    def _listing(self, version: int) -> str:
        return f"{self.folder}/_versions/{version // VERSIONS_PER_FOLDER:08d}/{version}"

    def _commit(self, layout: Layout, version: int) -> None:
        files.write_text(
            self.spark, self._listing(version), json.dumps(sorted(layout.items()))
        )

    def _layout(self) -> Layout:
        if (version := self.version()) < 0:
            return {}
        return dict(json.loads(files.read_text(self.spark, self._listing(version))))
