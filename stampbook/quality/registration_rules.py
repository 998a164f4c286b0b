"""Validation of registration extracts against the rules that both dimensions depend on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.feeds import REGISTRATION_COLUMNS
from stampbook.functions.dates import parse_iso_date
from stampbook.snapshot import Snapshot


def get_row_rules() -> dict[str, Column]:
    """Return the failure condition of each row-level rule, keyed by rule name."""
    child_details = F.coalesce("child_nb", "child_gender")
    return {
        "missing_consumer": F.coalesce("regis_cnsm_id", F.lit("")) == "",
        "missing_loyalty_id": F.coalesce("regis_lty_id", F.lit("")) == "",
        "bad_date": parse_iso_date("regis_date").isNull(),
        "future_date": parse_iso_date("regis_date") > F.col("ins_dt"),
        "child_without_id": F.col("child_id").isNull() & child_details.isNotNull(),
    }


def count_rule_failures(registrations: DataFrame) -> DataFrame:
    """Count checked and failed rows per load date and rule.

    In addition to the row-level rules, `repeated_row` counts duplicates after the first occurrence.
    """
    row_counts = registrations.groupBy("ins_dt", *REGISTRATION_COLUMNS).count()
    occurrences = F.col("count")
    failure_counts = {
        name: F.when(is_invalid, occurrences).otherwise(0)
        for name, is_invalid in get_row_rules().items()
    }
    failure_counts["repeated_row"] = occurrences - 1
    totals = row_counts.groupBy("ins_dt").agg(
        F.sum(occurrences).alias("checked_rows"),
        *[F.sum(count).alias(name) for name, count in failure_counts.items()],
    )
    rule_totals = totals.unpivot(
        ["ins_dt", "checked_rows"], list(failure_counts), "rule_name", "failed_rows"
    )
    return rule_totals.select("ins_dt", "rule_name", "checked_rows", "failed_rows")


def validate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rule failures in every staged registration extract."""
    return count_rule_failures(Snapshot(spark, data_dir).registrations)


RULE_FAILURES_SQL = f"""
WITH checked AS (
    SELECT ins_dt,
           coalesce(regis_cnsm_id, '') = '' AS missing_consumer,
           coalesce(regis_lty_id, '') = '' AS missing_loyalty_id,
           {sql.cast_iso_date("regis_date")} IS NULL AS bad_date,
           {sql.cast_iso_date("regis_date")} > ins_dt AS future_date,
           child_id IS NULL AND coalesce(child_nb, child_gender) IS NOT NULL AS child_without_id,
           row_number() OVER (PARTITION BY ins_dt, {", ".join(REGISTRATION_COLUMNS)}) > 1
               AS repeated_row
    FROM staged_registrations
)
SELECT ins_dt, rule_name, count(*) AS checked_rows, count(*) FILTER (broken) AS failed_rows
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (
    missing_consumer, missing_loyalty_id, bad_date, future_date, child_without_id, repeated_row))
GROUP BY ins_dt, rule_name
"""
