"""Forecast daily transaction volume per country."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.feeds import filter_by_load_date
from stampbook.functions.dates import truncate_to_day
from stampbook.snapshot import LOAD_DATE, Snapshot
from stampbook.star.current import get_member_activity
from stampbook.star.dimensions import build_country_lookup, build_registration_dim

FORECAST_START_DATE = date(2020, 10, 1)
FORECAST_DAYS = 28
# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 90


def compute_daily_volumes(transactions: DataFrame, regis_dim: DataFrame) -> DataFrame:
    """Count current transactions per country and day, as `actual`."""
    card = F.col("internal_member_id").alias("lty_id")
    day = truncate_to_day("activity_timestamp")
    daily_card_counts = (
        get_member_activity(transactions).groupBy(card, day.alias("day")).count()
    )
    with_country = daily_card_counts.join(
        build_country_lookup(regis_dim, "lty_id"), "lty_id"
    )
    return with_country.groupBy("cty_code", "day").agg(F.sum("count").alias("actual"))


def forecast_volumes(
    volumes: DataFrame, start: date, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast `horizon_days` days from `start` for each country with earlier activity.

    The model multiplies weekly seasonality by a linear trend, fitted by weighted least squares to
    the days before `start`. Each country's window holds one row per calendar day.
    """
    country_window = Window.partitionBy("cty_code")
    weekday_window = Window.partitionBy("cty_code", F.dayofweek("day"))
    time = F.col("time")
    weight = F.col("weight")
    actual = F.col("actual")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(country_window),
            F.sum(weight).over(country_window),
        )

    series = (
        _fill_missing_dates(volumes, until=start + timedelta(horizon_days))
        .withColumn("time", F.datediff("day", F.lit(start)).cast("double"))
        .withColumn(
            "weight", F.when(time < 0, F.pow(2.0, time / HALF_LIFE_DAYS)).otherwise(0)
        )
        .withColumns(
            {
                "has_past": F.min(time).over(country_window) < 0,
                "usual": weighted_mean(actual),
            }
        )
        .filter("has_past")
    )
    observed = F.sum(weight * actual).over(weekday_window)
    expected = F.sum(weight).over(weekday_window) * F.col("usual")
    # Weight by seasonality: low-volume weekdays carry less information on the level, closed ones none.
    series = (
        series.withColumn("pattern", (observed + 1) / (expected + 1))
        .withColumn("weight", weight * F.col("pattern"))
        .withColumn("centred", time - weighted_mean(time))
    )
    level = actual / F.col("pattern")
    centred_time = F.col("centred")
    # The ridge penalty shrinks the slope when the history is too short for a reliable trend.
    slope = weighted_mean(centred_time * level) / (
        weighted_mean(centred_time * centred_time) + 7**2
    )
    forecast = F.greatest(
        (weighted_mean(level) + slope * centred_time) * F.col("pattern"), F.lit(0.0)
    )
    forecast_df = series.withColumn("forecast", forecast).filter(time >= 0)
    return forecast_df.select(
        "cty_code", F.col("day").alias("forecast_date"), "actual", "forecast"
    )


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LOAD_DATE,
    start: date = FORECAST_START_DATE,
) -> DataFrame:
    """Forecast four weeks from `start` for the countries in the run date's registration dimension."""
    snapshot = Snapshot(spark, data_dir)
    regis_dim = build_registration_dim(
        filter_by_load_date(snapshot.registrations, run_date)
    )
    return forecast_volumes(
        compute_daily_volumes(snapshot.transactions, regis_dim), start
    )


def _fill_missing_dates(volumes: DataFrame, until: date) -> DataFrame:
    """Zero-fill each country's missing dates from its first date up to `until` (exclusive)."""
    next_date = F.lead("day").over(Window.partitionBy("cty_code").orderBy("day"))
    spans = volumes.filter(F.col("day") < F.lit(until)).withColumn(
        "length", F.datediff(F.coalesce(next_date, F.lit(until)), "day")
    )
    exploded = spans.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    return exploded.select(
        "cty_code",
        F.date_add("day", "offset").alias("day"),
        F.when(F.col("offset") == 0, F.col("actual")).otherwise(0).alias("actual"),
    )
