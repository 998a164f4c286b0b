"""Surrogate keys that need no counter, sort or coordination between tasks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_DIGITS = 32


def content_key(*columns: str) -> Column:
    """Return a deterministic 128-bit hash of the columns, unique among distinct rows.

    Values are length-prefixed, so null differs from an empty string and the boundaries between
    values are unambiguous.
    """
    values = [F.col(name).cast("string") for name in columns]
    length_prefixed = [
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    ]
    return F.substring(F.sha2(F.concat(*length_prefixed), 256), 1, KEY_DIGITS)


def random_key() -> Column:
    """Return a nondeterministic UUID key that distinguishes even duplicate rows without a shuffle.

    Add it in the stage that writes the rows, so that a retried task replaces all of its own keys.
    """
    return F.expr("uuid()")
