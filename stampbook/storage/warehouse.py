"""Warehouse for dimension and fact tables, backed by Parquet folders or a database connector."""

from collections.abc import Mapping
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stampbook.sources.relational import RelationalSource
from stampbook.storage import files
from stampbook.storage.scratch import temporary_table, create_temp_folder


class Warehouse(Protocol):
    """Interface for reading, querying and overwriting named tables."""

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""

    def query(self, statement: str, name: str | None = None) -> DataFrame:
        """Run a SQL statement against the warehouse. `name` is the target's name for the query."""

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the entire contents of a table with `df`."""


class FolderWarehouse:
    """A warehouse with one Parquet folder per table, supporting one writer at a time.

    New data is written to a temporary folder, so a failed load leaves the table unchanged. The new
    files are then swapped in. Marker files record each step of the swap, so `read` returns all of
    the new rows even if the swap is interrupted.

    If `transfer` is set, each table is first exported as Parquet files to a new subfolder there,
    and then bulk loaded from it. Other systems can load the same files.
    """

    def __init__(self, spark: SparkSession, root: str, transfer: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.transfer = transfer

    def read(self, table: str) -> DataFrame:
        folder = files.child(self.root, table)
        for swap_dir in reversed(self._switches(table)):
            markers = files.names(self.spark, swap_dir)
            if "written" in markers:
                table_paths = (
                    [folder]
                    if "cleared" in markers and files.exists(self.spark, folder)
                    else []
                )
                pending_paths = [f"{swap_dir}/rows"] if "rows" in markers else []
                return self.spark.read.parquet(
                    *(table_paths + pending_paths or [folder])
                )
        return self.spark.read.parquet(folder)

    def query(self, statement: str, name: str | None = None) -> DataFrame:
        """Run the statement with Spark SQL, reading the referenced tables in parallel."""
        all_tables = files.names(self.spark, self.root, "[!_.]*")
        referenced = [
            table for table in all_tables if table.lower() in statement.lower()
        ]
        ctes = ", ".join(
            f"`{table}` AS (FROM {{table{n}}})" for n, table in enumerate(referenced)
        )
        escaped_sql = statement.replace("{", "{{").replace("}", "}}")
        table_dfs = {
            f"table{n}": self.read(table) for n, table in enumerate(referenced)
        }
        return self.spark.sql(
            f"WITH {ctes} FROM ({escaped_sql}\n)" if referenced else statement,
            **table_dfs,
        )

    def overwrite(self, table: str, df: DataFrame) -> None:
        folder = files.child(self.root, table)
        if self.transfer:
            export_dir = f"{files.child(self.transfer, table)}/{uuid4().hex}"
            df.write.parquet(export_dir)
            df = self.spark.read.schema(df.schema).parquet(export_dir)
        swap_id = (
            max((int(swap_dir[-8:]) for swap_dir in self._switches(table)), default=0)
            + 1
        )
        swap_dir = f"{self.root}/_switches/{table}/{swap_id:08d}"
        temp_folder = files.ManagedFolder(self.spark, f"{swap_dir}/rows")
        try:
            df.write.mode("append").parquet(temp_folder.path)
        except Exception:
            temp_folder.remove()
            raise
        files.create_marker_file(self.spark, f"{swap_dir}/written")
        if files.exists(self.spark, folder):
            files.clear_table(self.spark, folder, df.schema)
        files.create_marker_file(self.spark, f"{swap_dir}/cleared")
        temp_folder.hand_over(folder)

    def _switches(self, table: str) -> list[str]:
        folder = f"{self.root}/_switches/{table}"
        return [f"{folder}/{name}" for name in files.names(self.spark, folder)]


class ConnectorWarehouse:
    """A warehouse backed by a Spark connector with `dbtable` and `query` options, such as `jdbc`.

    `splits` configures partitioned JDBC reads by table or query name: each entry holds the
    `split_column` and `ranges`, or the `predicates`, of a `RelationalSource`. `bulk_load` can
    override the `format` and add `options` for writes, e.g. to use a connector that loads files
    from a transfer folder. Otherwise each task inserts its own rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        format: str,
        options: Mapping[str, object],
        splits: Mapping[str, Mapping] | None = None,
        bulk_load: Mapping | None = None,
    ):
        self.spark = spark
        self.format = format
        self._options = dict(options)
        self._splits = splits or {}
        self._bulk_load = bulk_load or {}

    def read(self, table: str) -> DataFrame:
        if table in self._splits:
            return self._read_in_parts(table, table)
        return self.spark.read.load(format=self.format, dbtable=table, **self._options)

    def query(self, statement: str, name: str | None = None) -> DataFrame:
        if name in self._splits:
            return self._read_in_parts(f"({statement}) queried", name)
        return self.spark.read.load(
            format=self.format, query=statement, **self._options
        )

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite a table. Connectors clear it before writing, so materialize `df` first."""
        options = {
            **self._options,
            **self._bulk_load.get("options", {}),
            "dbtable": table,
        }
        write_format = self._bulk_load.get("format", self.format)
        with temporary_table(df, "outgoing") as materialized_df:
            materialized_df.write.save(format=write_format, mode="overwrite", **options)

    def _read_in_parts(self, relation: str, name: str) -> DataFrame:
        source = RelationalSource(relation, options=self._options, **self._splits[name])
        return source.read(self.spark)


def create_temp_warehouse(spark: SparkSession) -> FolderWarehouse:
    """Create an empty warehouse in a temporary folder."""
    return FolderWarehouse(spark, create_temp_folder(spark, "warehouse"))


def publish(warehouse: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Overwrite a table and read it back from the warehouse."""
    warehouse.overwrite(table, df)
    return warehouse.read(table)
