"""The registration and child dimensions, both built from the daily registration extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.feeds import filter_by_load_date
from stampbook.functions.integers import to_integer
from stampbook.functions.keys import content_key
from stampbook.snapshot import LOAD_DATE, Snapshot
from stampbook.storage.warehouse import publish, create_temp_warehouse

REGIS_DIM_COLUMNS = (
    "cnsm_id",
    "cty_code",
    "regis_id",
    "regis_date",
    "lty_id",
    "regis_channel",
    "regis_gender",
    "regis_city",
    "ins_dt",
)
CHILD_COLUMNS = (
    "regis_cnsm_id",
    "regis_cty_code",
    "child_id",
    "child_nb",
    "child_gender",
)


def cast_registrations(registrations: DataFrame) -> DataFrame:
    """Rename and cast extract columns to the dimension schema, dropping the child columns."""
    return registrations.withColumns(
        {
            "cnsm_id": F.col("regis_cnsm_id"),
            "cty_code": to_integer("regis_cty_code", "smallint"),
            "regis_id": to_integer("regis_id", "int"),
            "lty_id": F.col("regis_lty_id"),
        }
    ).select(*REGIS_DIM_COLUMNS)


def build_registration_dim(registrations: DataFrame) -> DataFrame:
    """Build one row per distinct registration and extract date, with a surrogate key.

    Codes are cast to integers before deduplication, so `07` and `7` are the same country. A
    consumer or loyalty card may still have several rows.
    """
    deduplicated = cast_registrations(registrations).distinct()
    return deduplicated.select(content_key(*REGIS_DIM_COLUMNS).alias("regis_key"), "*")


def build_child_dim(registrations: DataFrame) -> DataFrame:
    """Build one row per consumer, child and extract date, with a surrogate key.

    String values are kept exactly as delivered.
    """
    deduplicated = registrations.select(*CHILD_COLUMNS, "ins_dt").distinct()
    return deduplicated.select(
        content_key(*deduplicated.columns).alias("child_key"), "*"
    )


def build_country_lookup(regis_dim: DataFrame, key: str) -> DataFrame:
    """Return the minimum country code per `key` (`lty_id` or `cnsm_id`), ignoring nulls."""
    non_null = regis_dim.select(key, "cty_code").dropna()
    return non_null.groupBy(key).agg(F.min("cty_code").alias("cty_code"))


def load_registration_dim(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Overwrite the registration dimension from the run date's extract."""
    extract = filter_by_load_date(Snapshot(spark, data_dir).registrations, run_date)
    return publish(
        create_temp_warehouse(spark), "REGIS_DIM", build_registration_dim(extract)
    )


def load_child_dim(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Overwrite the child dimension from the run date's extract."""
    extract = filter_by_load_date(Snapshot(spark, data_dir).registrations, run_date)
    return publish(create_temp_warehouse(spark), "CHILD_DIM", build_child_dim(extract))


REGISTRATION_DIM_SQL = f"""
SELECT {sql.content_key(*REGIS_DIM_COLUMNS)} AS regis_key, * FROM ({sql.DAILY_REGIS_DIM})
"""

CHILD_DIM_SQL = f"""
SELECT DISTINCT {sql.content_key(*CHILD_COLUMNS, "ins_dt")} AS child_key,
       {", ".join(CHILD_COLUMNS)}, ins_dt
FROM staged_registrations
WHERE ins_dt = DATE '{LOAD_DATE}'
"""
