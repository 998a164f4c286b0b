"""Profiling of staged columns per load date, used to detect bad deliveries and size columns."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stampbook.feeds import RECEIPTS, REGISTRATIONS, SOURCE_SCHEMAS, TRANSACTIONS
from stampbook.snapshot import STAGED_TABLES, Snapshot

PROFILED_FEEDS = (TRANSACTIONS, RECEIPTS, REGISTRATIONS)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and max string bytes per load date and column.

    All columns are read in one scan and grouped by value, which distributes the work across the
    cluster even when dates or values have low cardinality.
    """
    columns = [name for name in df.columns if name != "ins_dt"]
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    string_df = df.select("ins_dt", *[F.col(name).cast("string") for name in columns])
    unpivoted_df = string_df.unpivot("ins_dt", columns, "column_name", "value")
    value_counts = unpivoted_df.groupBy("ins_dt", "column_name", "value").count()
    max_bytes = F.when(
        F.col("column_name").isin(string_columns), F.max(F.octet_length("value"))
    )
    return value_counts.groupBy("ins_dt", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias(
            "null_count"
        ),
        F.count("value").alias("distinct_count"),
        max_bytes.alias("max_bytes"),
    )


def profile_staged_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the staged transactions, receipts and registrations."""
    snapshot = Snapshot(spark, data_dir)
    profiles = [
        profile_columns(snapshot.staged(feed)).select(
            F.lit(STAGED_TABLES[feed]).alias("table_name"), "*"
        )
        for feed in PROFILED_FEEDS
    ]
    return reduce(DataFrame.union, profiles)


COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{STAGED_TABLES[feed]}' AS table_name, ins_dt, '{column.name}' AS column_name,
           count(*) AS row_count, count(*) - count({column.name}) AS null_count,
           count(DISTINCT {column.name}) AS distinct_count,
           max(strlen({column.name if column.dataType == StringType() else "NULL"}))::INT
               AS max_bytes
    FROM {STAGED_TABLES[feed]} GROUP BY ins_dt
    """ for feed in PROFILED_FEEDS for column in SOURCE_SCHEMAS[feed])
