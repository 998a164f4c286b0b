"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(column: str) -> Column:
    """Parse a string column as a date; return null unless it is valid and exactly YYYY-MM-DD."""
    return F.when(F.col(column).rlike(ISO_DATE_PATTERN), F.col(column).try_cast("date"))


def truncate_to_day(timestamp: str) -> Column:
    """Return the date of a `timestamp_ntz` column."""
    return F.col(timestamp).cast("date")


def truncate_to_month(timestamp: str) -> Column:
    """Truncate a date or `timestamp_ntz` column to the first day of the month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a `timestamp_ntz` column to the hour.

    `date_trunc` would convert through the session time zone and shift times that fall in a DST gap.
    """
    midnight = truncate_to_day(timestamp).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def time_bucket(timestamp: str, minutes: int) -> Column:
    """Return the index of a timestamp's `minutes`-wide bucket, counted from the Unix epoch."""
    epoch_hours = F.unix_date(truncate_to_day(timestamp)).cast("bigint") * 24 + F.hour(
        timestamp
    )
    return F.floor((epoch_hours * 60 + F.minute(timestamp)) / minutes)
