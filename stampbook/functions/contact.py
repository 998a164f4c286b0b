"""Normalization of user-entered addresses and phone numbers for matching."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def extract_digits(column: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(column, "[^0-9]+", "")


def normalize_phone_number(column: str) -> Column:
    """Return a phone number's digits, or null if there are fewer than `MIN_PHONE_DIGITS`."""
    digits = extract_digits(column)
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def normalize_address_part(column: str) -> Column:
    """Trim an address component and lowercase its ASCII letters; return null if it is empty."""
    return F.nullif(
        F.translate(F.trim(column), ascii_uppercase, ascii_lowercase), F.lit("")
    )
