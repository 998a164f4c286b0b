"""Change data capture between successive full extracts of the child dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.operators.load_dates import build_load_calendar
from stampbook.snapshot import Snapshot
from stampbook.star.dimensions import CHILD_COLUMNS


def compute_child_changes(registrations: DataFrame) -> DataFrame:
    """Return the child rows inserted and deleted between consecutive extracts.

    For each distinct row, collect the load dates it appears on and the next load date after each,
    at most one entry per extract. The symmetric difference of the two sets gives its inserts and
    deletes. This takes one shuffle and no pairwise comparison of extracts.
    """
    with_calendar = registrations.join(build_load_calendar(registrations), "ins_dt")
    non_initial_dt = F.when(F.col("previous_dt").isNotNull(), F.col("ins_dt"))
    date_sets = with_calendar.groupBy(*CHILD_COLUMNS).agg(
        F.collect_set(non_initial_dt).alias("present"),
        F.collect_set("next_dt").alias("expected"),
    )
    change_dates = F.concat(
        F.array_except("present", "expected"), F.array_except("expected", "present")
    )
    change_type = F.when(
        F.array_contains("present", F.col("ins_dt")), "insert"
    ).otherwise("delete")
    changes = date_sets.withColumn("ins_dt", F.explode(change_dates))
    return changes.select("ins_dt", *CHILD_COLUMNS, change_type.alias("change_type"))


def child_dim_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inserts and deletes between all staged extracts of the child dimension."""
    return compute_child_changes(Snapshot(spark, data_dir).registrations)


CHILD_CHANGES_SQL = f"""
WITH steps AS (
    SELECT ins_dt AS earlier, lead(ins_dt) OVER (ORDER BY ins_dt) AS later
    FROM (SELECT DISTINCT ins_dt FROM staged_registrations)
    QUALIFY later IS NOT NULL
), was AS (
    SELECT later AS ins_dt, {", ".join(CHILD_COLUMNS)}
    FROM staged_registrations staged JOIN steps ON staged.ins_dt = earlier
), now AS (
    SELECT later AS ins_dt, {", ".join(CHILD_COLUMNS)}
    FROM staged_registrations staged JOIN steps ON staged.ins_dt = later
)
SELECT *, 'insert' AS change_type FROM (FROM now EXCEPT FROM was)
UNION ALL
SELECT *, 'delete' FROM (FROM was EXCEPT FROM now)
"""
