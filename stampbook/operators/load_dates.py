"""Helpers for working with a feed's load dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_load_calendar(df: DataFrame) -> DataFrame:
    """Return each distinct `ins_dt` with its adjacent load dates, `previous_dt` and `next_dt`.

    There is at most one row per calendar day, so the result is marked for broadcast.
    """
    dates = df.agg(F.array_sort(F.collect_set("ins_dt")).alias("dates"))
    calendar = dates.select(
        "dates", F.posexplode("dates").alias("position", "ins_dt")
    ).select(
        "ins_dt",
        F.get("dates", F.col("position") - 1).alias("previous_dt"),
        F.get("dates", F.col("position") + 1).alias("next_dt"),
    )
    return F.broadcast(calendar)


def get_latest_load_date(df: DataFrame) -> date | None:
    """Return the latest `ins_dt`, or None if the DataFrame is empty."""
    return df.agg(F.max("ins_dt")).first()[0]
