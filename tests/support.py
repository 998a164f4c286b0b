"""Test helpers for building small DataFrames and snapshots and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stampbook import feeds
from stampbook.sources.lines import LINES_SCHEMA

RUN_DATE = date(2020, 11, 13)
NOON = datetime(2020, 6, 1, 12)

TABLE_SCHEMAS = {
    "staged_transactions": feeds.STAGED_SCHEMAS[feeds.TRANSACTIONS],
    "staged_receipts": feeds.STAGED_SCHEMAS[feeds.RECEIPTS],
    "staged_registrations": feeds.STAGED_SCHEMAS[feeds.REGISTRATIONS],
    "transaction_sync": feeds.SOURCE_SCHEMAS[feeds.TRANSACTIONS],
    "address_documents": feeds.SOURCE_SCHEMAS[feeds.ADDRESSES],
    "receipt_file_lines": LINES_SCHEMA,
    "registration_file_lines": LINES_SCHEMA,
    "address_json_lines": LINES_SCHEMA,
}


def november_date(day: int) -> date:
    return date(2020, 11, day)


def transaction(
    id, member="L1", points=10, value="1.00", kind="RECEIPT", at=NOON, on=RUN_DATE
) -> tuple:
    return (id, member, points, value and Decimal(value), kind, at, on)


def make_receipt_row(
    id, card="L1", products="a,b", device="d1", status="APPROVED", code="1", on=RUN_DATE
) -> tuple:
    return (id, card, products, "10", device, "ios", status, code, on)


def make_registration_row(
    consumer_id, card="L1", country="1", city="Ash", child=None, gender="F", on=RUN_DATE
) -> tuple:
    child_fields = (child, "1", "M") if child else (None, None, None)
    return (
        consumer_id,
        country,
        "7",
        card,
        "2020-01-05",
        "app",
        gender,
        city,
        *child_fields,
        on,
    )


def create_df(schema: StructType | str, rows: Iterable[Sequence]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        _to_arrow_table(schema, rows), _to_struct_type(schema)
    )


def transactions(*rows: tuple) -> DataFrame:
    return create_df(TABLE_SCHEMAS["staged_transactions"], rows)


def receipts(*rows: tuple) -> DataFrame:
    return create_df(TABLE_SCHEMAS["staged_receipts"], rows)


def registrations(*rows: tuple) -> DataFrame:
    return create_df(TABLE_SCHEMAS["staged_registrations"], rows)


def addresses(*rows: tuple) -> DataFrame:
    """Build address documents from (consumer, state, city, street, phone) rows, oldest first."""
    rows_with_ids = [(f"{index:024x}", *row) for index, row in enumerate(rows)]
    return create_df(TABLE_SCHEMAS["address_documents"], rows_with_ids)


def make_line_rows(*lines: str, file_name: str = "a") -> list[tuple]:
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]


def write_snapshot(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(df: DataFrame, *columns) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_multiset(rows: DataFrame | Iterable[Sequence], *columns) -> Counter:
    """Count rows for order-independent comparison, rounding floats to nine significant digits."""
    rows = collect_rows(rows, *columns) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a snapshot and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    return run_sql(folder, query)[1]


def assert_matches_sql(
    actual_df: DataFrame, folder: str, query: str, key_column: str | None = None
) -> None:
    """Assert that the DataFrame matches the query, plus a leading unique `key_column` if given."""
    columns, expected = run_sql(folder, query)
    assert actual_df.columns == ([key_column] if key_column else []) + columns
    rows = collect_rows(actual_df)
    if key_column:
        assert len({row[0] for row in rows} - {None, ""}) == len(rows)
        rows = [row[1:] for row in rows]
    assert collect_multiset(rows) == collect_multiset(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_nodes(df: DataFrame) -> list:
    """Return the physical plan operators. After `collect`, they reflect the final plan and metrics."""
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        nodes.append(node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(n) for n in range(node.children().size())]
    return nodes


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written by its exchanges."""
    df.collect()
    exchange_metrics = [
        node.metrics() for node in get_plan_nodes(df) if node.nodeName() == "Exchange"
    ]
    return sum(
        metrics.apply("shuffleRecordsWritten").value() for metrics in exchange_metrics
    )


def measure_peak_memory(df: DataFrame) -> int:
    """Execute the DataFrame and sum each task's peak sort and hash table memory, in bytes."""
    df.collect()
    peak_metrics = [node.metrics().get("peakMemory") for node in get_plan_nodes(df)]
    return sum(metric.get().value() for metric in peak_metrics if metric.isDefined())


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _to_arrow_table(schema: StructType | str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(_to_struct_type(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)
