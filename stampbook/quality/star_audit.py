"""Audit of the loaded star schema before reports consume it.

Targets can be loaded individually and their SQL statements can be edited, so nothing else ensures
that the three tables share a load date and have referential integrity.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.operators.joins import salted_join
from stampbook.plans.load import CONTROL_COLUMNS, load
from stampbook.plans.rehearsal import build_snapshot_settings
from stampbook.snapshot import LOAD_DATE, Snapshot
from stampbook.star.dimensions import CHILD_DIM_SQL
from stampbook.star.fact import TRANSACTION_FACT_SQL

# Guests and unregistered cards are expected, so rows without a consumer do not fail the audit.
TOLERATED_RULES = ("no_consumer",)


class AuditFailed(RuntimeError):
    """Raised when the warehouse violates a required audit rule."""


def audit_tables(tables: Mapping[str, DataFrame], run_date: date) -> DataFrame:
    """Return the checked row count, failure count and `passed` flag per built-in target and rule.

    `tables` maps each target in `CONTROL_COLUMNS` to its stored rows.
    """
    consumers = tables["REGIS_DIM"].select("cnsm_id").distinct()
    registered_df = consumers.withColumn("registered", F.lit(True))
    audits = [
        _audit_table(name, tables[name], registered_df, run_date)
        for name in CONTROL_COLUMNS
    ]
    passed = (F.col("failures") == 0) | F.col("rule_name").isin(*TOLERATED_RULES)
    return reduce(DataFrame.union, audits).withColumn("passed", passed)


def audit_star_schema(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Load the run date's star schema and check its keys, load dates and referential integrity."""
    settings = build_snapshot_settings(spark, data_dir)
    load(spark, settings, run_date, Snapshot(spark, data_dir).staged)
    tables = {name: settings.read_target(spark, name) for name in CONTROL_COLUMNS}
    return audit_tables(tables, run_date)


def _audit_table(
    name: str, df: DataFrame, registered_df: DataFrame, run_date: date
) -> DataFrame:
    control_df = df.select(*CONTROL_COLUMNS[name]).toDF("key", "cnsm_id", "load_date")
    has_consumer = F.col("cnsm_id").isNotNull()
    failure_counts = {
        "empty_table": (F.count("*") == 0).cast("bigint"),
        "missing_key": F.count("*") - F.count("key"),
        "repeated_key": F.count("key") - F.count_distinct("key"),
        "other_load_date": F.count_if(~F.col("load_date").eqNullSafe(F.lit(run_date))),
        "unregistered_consumer": F.count_if(
            has_consumer & F.col("registered").isNull()
        ),
        "no_consumer": F.count_if(~has_consumer),
    }
    totals = salted_join(
        control_df, registered_df, ["cnsm_id"], "left", spread_by="key"
    ).agg(
        F.count("*").alias("checked_rows"),
        *[count.alias(rule) for rule, count in failure_counts.items()],
    )
    rule_totals = totals.unpivot(
        "checked_rows", list(failure_counts), "rule_name", "failures"
    )
    return rule_totals.select(
        F.lit(name).alias("target"), "rule_name", "checked_rows", "failures"
    )


# Expected audit results for a valid load.
STAR_AUDIT_SQL = "UNION ALL".join(
    f"""
    SELECT '{target}' AS target, rule_name, checked_rows, failures,
           failures = 0 OR rule_name = 'no_consumer' AS passed
    FROM (
        SELECT count(*) AS checked_rows, (count(*) = 0)::BIGINT AS empty_table, 0 AS missing_key,
               0 AS repeated_key, 0 AS other_load_date, 0 AS unregistered_consumer,
               count(*) - count({CONTROL_COLUMNS[target][1]}) AS no_consumer
        FROM ({query})
    ) UNPIVOT (failures FOR rule_name IN (COLUMNS(* EXCLUDE (checked_rows))))
    """
    for target, query in (
        ("REGIS_DIM", sql.DAILY_REGIS_DIM),
        ("CHILD_DIM", CHILD_DIM_SQL),
        ("RTL_TXN_FCT", TRANSACTION_FACT_SQL),
    )
)
