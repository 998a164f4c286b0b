"""Persistent consumer dimensions: current state (SCD Type 1) and change history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.functions.keys import content_key
from stampbook.operators.load_dates import get_latest_load_date, build_load_calendar
from stampbook.snapshot import Snapshot
from stampbook.star.dimensions import cast_registrations
from stampbook.storage.keyed_table import KeyedTable
from stampbook.storage.scratch import create_temp_folder
from stampbook.storage.warehouse import publish, create_temp_warehouse

# Conflicting rows for a consumer in one extract are resolved by taking the max over these columns.
TRACKED_COLUMNS = ("lty_id", "cty_code", "regis_channel", "regis_gender", "regis_city")

CONSUMER_SCHEMA = """
    regis_key string, cnsm_id string, lty_id string, cty_code smallint, regis_channel string,
    regis_gender string, regis_city string, first_seen date, last_seen date, is_active boolean
"""


def get_consumer_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the consumer table, which has one row per consumer."""
    return KeyedTable(spark, folder, CONSUMER_SCHEMA, ["cnsm_id"])


def merge_extracts(table: KeyedTable, registrations: DataFrame) -> None:
    """Merge one or more full extracts into the consumer table.

    New consumers are inserted; existing ones keep their key and are updated to their latest version.
    Those missing from the latest extract are marked inactive. Handles repeated or out-of-order extracts.
    """
    stored = table.read()
    load_dates = registrations.select("ins_dt").union(stored.select("last_seen"))
    latest_date = F.lit(get_latest_load_date(load_dates)).cast("date")

    def build_version(date_column: str, is_new: bool):
        order_columns = [
            F.col(date_column).alias("last_seen"),
            F.lit(is_new).alias("is_new"),
        ]
        return F.struct(*order_columns, *TRACKED_COLUMNS).alias("version")

    existing = stored.select(
        "cnsm_id", "regis_key", "first_seen", build_version("last_seen", False)
    )
    incoming = _get_consumer_rows(registrations).select(
        "cnsm_id", F.col("ins_dt").alias("first_seen"), build_version("ins_dt", True)
    )
    merged = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("cnsm_id")
        .agg(
            F.coalesce(F.max("regis_key"), content_key("cnsm_id")).alias("regis_key"),
            F.min("first_seen").alias("first_seen"),
            F.max("version").alias("version"),
        )
    )
    is_active = (F.col("version.last_seen") == latest_date).alias("is_active")
    table.replace(
        merged.select("regis_key", "cnsm_id", "first_seen", "version.*", is_active)
    )


def build_consumer_history(registrations: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history, collapsing consecutive extracts where a consumer is unchanged.

    `valid_to` is the first extract date after the period, or null for the current version. Rows are
    first deduplicated by consumer and date, so window size is bounded by the number of extracts.
    """
    versions = (
        _get_consumer_rows(registrations)
        .groupBy("cnsm_id", "ins_dt")
        .agg(F.max(F.struct(*TRACKED_COLUMNS)).alias("version"))
        .join(build_load_calendar(registrations), "ins_dt")
    )
    consumer_window = Window.partitionBy("cnsm_id").orderBy("ins_dt")
    is_continuation = (
        F.lag("ins_dt").over(consumer_window) == F.col("previous_dt")
    ) & (F.lag("version").over(consumer_window) == F.col("version"))
    flagged = versions.withColumn("starts_run", F.when(is_continuation, 0).otherwise(1))
    numbered = flagged.withColumn(
        "version_no", F.sum("starts_run").over(consumer_window).cast("int")
    )
    periods = numbered.groupBy("cnsm_id", "version_no", "version").agg(
        F.min("ins_dt").alias("valid_from"),
        F.max_by("next_dt", "ins_dt").alias("valid_to"),
    )
    return periods.select(
        "cnsm_id", "version_no", "version.*", "valid_from", "valid_to"
    )


def upsert_registration_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consumer table from the earlier extracts, then merge the latest one into it."""
    registrations = Snapshot(spark, data_dir).registrations
    is_latest = F.col("ins_dt") == F.lit(get_latest_load_date(registrations))
    table = get_consumer_table(spark, create_temp_folder(spark, "consumers"))
    merge_extracts(table, registrations.filter(~is_latest))
    merge_extracts(table, registrations.filter(is_latest))
    return table.read()


def registration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and overwrite the consumer history table from all staged extracts."""
    history = build_consumer_history(Snapshot(spark, data_dir).registrations)
    return publish(create_temp_warehouse(spark), "REGIS_HISTORY", history)


def _get_consumer_rows(registrations: DataFrame) -> DataFrame:
    return cast_registrations(registrations).filter(F.col("cnsm_id").isNotNull())


_TRACKED_COLUMNS_SQL = ", ".join(TRACKED_COLUMNS)
_VERSIONS_SQL = f"""
    SELECT cnsm_id, {_TRACKED_COLUMNS_SQL}, ins_dt
    FROM ({sql.registration_dim("SELECT * FROM staged_registrations")})
    WHERE cnsm_id IS NOT NULL
    {sql.qualify_max_row("cnsm_id, ins_dt", TRACKED_COLUMNS)}
"""

CURRENT_CONSUMERS_SQL = f"""
SELECT {sql.content_key("cnsm_id")} AS regis_key, cnsm_id, {_TRACKED_COLUMNS_SQL},
       min(ins_dt) OVER (PARTITION BY cnsm_id) AS first_seen, ins_dt AS last_seen,
       ins_dt = (SELECT max(ins_dt) FROM staged_registrations) AS is_active
FROM ({_VERSIONS_SQL})
{sql.qualify_max_row("cnsm_id", ["ins_dt"])}
"""

CONSUMER_HISTORY_SQL = f"""
WITH calendar AS (
    SELECT ins_dt, row_number() OVER (ORDER BY ins_dt) AS place
    FROM (SELECT DISTINCT ins_dt FROM staged_registrations)
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY cnsm_id, {_TRACKED_COLUMNS_SQL} ORDER BY place) AS island
    FROM ({_VERSIONS_SQL}) JOIN calendar USING (ins_dt)
), runs AS (
    SELECT cnsm_id, {_TRACKED_COLUMNS_SQL}, min(ins_dt) AS valid_from, max(place) + 1 AS place
    FROM islands GROUP BY cnsm_id, {_TRACKED_COLUMNS_SQL}, island
)
SELECT cnsm_id, (row_number() OVER (PARTITION BY cnsm_id ORDER BY valid_from))::INT AS version_no,
       {_TRACKED_COLUMNS_SQL}, valid_from, calendar.ins_dt AS valid_to
FROM runs LEFT JOIN calendar USING (place)
"""
