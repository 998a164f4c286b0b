"""Audit of which values the loads' integer casts preserve, reformat or silently turn into null."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.feeds import RECEIPTS, REGISTRATIONS
from stampbook.functions.integers import is_integer_text, to_integer
from stampbook.snapshot import STAGED_TABLES, Snapshot

INTEGER_CASTS = {
    REGISTRATIONS: {"regis_cty_code": "smallint", "regis_id": "int"},
    RECEIPTS: {"sblp_transaction_id": "bigint", "msg_code": "bigint"},
}


def count_cast_outcomes(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Count rows and distinct values per cast outcome for each string column in `target_types`.

    Rows are grouped by value first, so each distinct string is classified only once.
    """
    unpivoted_df = df.select(*target_types).unpivot(
        [], list(target_types), "column_name", "text"
    )
    value_counts = unpivoted_df.groupBy("column_name", "text").count()
    cast_value = F.coalesce(
        *[
            F.when(
                F.col("column_name") == name,
                to_integer("text", sql_type).cast("string"),
            )
            for name, sql_type in target_types.items()
        ]
    )
    outcome = (
        F.when(F.col("text").isNull(), "missing")
        .when(F.col("text") == F.col("number"), "clean")
        .when(F.col("number").isNotNull(), "reformatted")
        .when(is_integer_text("text"), "out_of_range")
        .otherwise("malformed")
    )
    classified_df = value_counts.withColumn("number", cast_value).withColumn(
        "outcome", outcome
    )
    return classified_df.groupBy("column_name", "outcome").agg(
        F.sum("count").alias("row_count"),
        F.count("text").alias("distinct_values"),
        F.min("text").alias("example"),
    )


def audit_integer_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the four string columns that the dimension and fact loads cast to integers."""
    snapshot = Snapshot(spark, data_dir)
    registration_outcomes = count_cast_outcomes(
        snapshot.registrations, INTEGER_CASTS[REGISTRATIONS]
    )
    return registration_outcomes.union(
        count_cast_outcomes(snapshot.receipts, INTEGER_CASTS[RECEIPTS])
    )


CAST_OUTCOMES_SQL = "UNION ALL".join(
    f"""
    SELECT '{name}' AS column_name,
           CASE WHEN {name} IS NULL THEN 'missing'
                WHEN NOT {sql.is_integer(name)} THEN 'malformed'
                WHEN {sql.cast_integer(name, sql_type)} IS NULL THEN 'out_of_range'
                WHEN ({sql.cast_integer(name, sql_type)})::TEXT = {name} THEN 'clean'
                ELSE 'reformatted' END AS outcome,
           count(*) AS row_count, count(DISTINCT {name}) AS distinct_values, min({name}) AS example
    FROM {STAGED_TABLES[feed]} GROUP BY outcome
    """
    for feed, target_types in INTEGER_CASTS.items()
    for name, sql_type in target_types.items()
)
