"""Functions available to the configured SQL statements.

They are SQL UDFs, which Spark inlines into the query plan, so no row leaves the JVM.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from stampbook.functions.integers import INTEGER_PATTERN


def register_statement_functions(spark: SparkSession) -> None:
    """Register `fn_uuid()` for surrogate keys, and `text_to_smallint`, `_int` and `_bigint`."""
    if spark.catalog.functionExists("text_to_bigint"):
        return
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fn_uuid() RETURNS STRING RETURN uuid()"
    )
    for sql_type in ("smallint", "int", "bigint"):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION text_to_{sql_type}(digits STRING) "
            f"RETURNS {sql_type} RETURN CASE WHEN digits RLIKE r'{INTEGER_PATTERN}' "
            f"THEN try_cast(digits AS {sql_type}) END"
        )


def register_salt_functions(
    spark: SparkSession, salt_counts: Mapping[str, str]
) -> None:
    """Register SQL functions that salt a skewed join to distribute its hot keys across tasks.

    The skewed side selects `one_salt(name, key, spread)`, where `spread` is any value that varies
    between rows with the same key. The other side is replicated by `LATERAL each_salt(name, key)`,
    and the salt is added to the join key. `is_hot(name, key)` is true if a key has multiple salts.
    `salt_counts` maps each name to a SQL expression giving the salt count for the string `key`.
    """
    cases = " ".join(
        f"WHEN '{name}' THEN {count}" for name, count in salt_counts.items()
    )
    salt_count = (
        f"(CASE name {cases} ELSE raise_error('No skewed key is named ' || name) END)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION one_salt(name STRING, key STRING, spread STRING) "
        f"RETURNS INT RETURN if({salt_count} = 1, 0, pmod(hash(spread, spark_partition_id()), {salt_count}))"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION each_salt(name STRING, key STRING) "
        f"RETURNS TABLE (salt INT) RETURN SELECT explode(sequence(0, {salt_count} - 1))"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION is_hot(name STRING, key STRING) RETURNS BOOLEAN "
        f"RETURN {salt_count} > 1"
    )
