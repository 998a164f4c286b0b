"""Integer parsing for the feeds' string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, with leading and trailing ASCII whitespace allowed.
INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def is_integer_text(column: str) -> Column:
    """Check whether a string column holds an integer of any magnitude."""
    return F.col(column).rlike(INTEGER_PATTERN)


def to_integer(column: str, sql_type: str = "bigint") -> Column:
    """Parse a string column as an integer; return null if it is malformed or overflows `sql_type`.

    A plain cast fails the job on `abc` in ANSI mode and truncates `12.7` to 12 in non-ANSI mode.
    """
    return F.when(is_integer_text(column), F.col(column).try_cast(sql_type))
