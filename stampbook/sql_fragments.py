"""Shared fragments for the `_SQL` constants, the DuckDB reference queries for each job.

No job runs this SQL. It defines the expected results without regard for scale, and the tests check
the Spark jobs against it. It reads a snapshot's tables as views and omits randomly generated keys.
"""

from collections.abc import Sequence

from stampbook.feeds import (
    RECEIPT_COLUMNS,
    REGISTRATION_COLUMNS,
    TRANSACTION_VALUE_COLUMNS,
)
from stampbook.snapshot import LOAD_DATE


def is_integer(expr: str) -> str:
    return f"regexp_full_match({expr}, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')"


def cast_integer(expr: str, sql_type: str = "bigint") -> str:
    digits = f"regexp_extract({expr}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer(expr)} THEN TRY_CAST({digits} AS {sql_type}) END"


def cast_iso_date(expr: str) -> str:
    is_iso_date = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso_date} THEN TRY_CAST({expr} AS DATE) END"


def json_object(expr: str) -> str:
    """Build SQL that returns `expr` if it is a valid JSON object, and null otherwise.

    DuckDB's `json_valid` alone would accept trailing commas and NaN.
    """
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[]}}]|nan|inf')"
    is_object = rf"{expr} ~ '(?s)\s*[{{].*'"
    return f"CASE WHEN json_valid({expr}) AND {is_object} AND NOT {is_nonstandard} THEN {expr} END"


def content_key(*columns: str) -> str:
    length_prefixed = [
        f"coalesce(strlen({col}::TEXT) || ':' || {col}::TEXT, '-')" for col in columns
    ]
    return f"left(sha256({' || '.join(length_prefixed)}), 32)"


def qualify_max_row(partition_by: str, order_by: Sequence[str]) -> str:
    ordering = ", ".join(f"{column} DESC NULLS LAST" for column in order_by)
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {ordering}) = 1"


def split_lines(lines_table: str) -> str:
    """The data lines of pipe-delimited files, each with the list of its `fields`."""
    return rf"""
        SELECT *, list_transform(
            regexp_extract_all('|' || line_text, '\|("(?:[^"\\]|\\.)*"|[^|]*)', 1),
            lambda field: nullif(CASE WHEN field LIKE '"%"'
                THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g') ELSE field END, '')
        ) AS fields
        FROM {lines_table}
        WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
    """


def registration_dim(registrations: str) -> str:
    return f"""
        SELECT DISTINCT regis_cnsm_id AS cnsm_id, {COUNTRY} AS cty_code,
               {cast_integer("regis_id", "int")} AS regis_id, regis_date, regis_lty_id AS lty_id,
               regis_channel, regis_gender, regis_city, ins_dt
        FROM ({registrations})
    """


def _alias_fields(columns: Sequence[str]) -> str:
    return ", ".join(
        f"fields[{index}] AS {name}" for index, name in enumerate(columns, start=1)
    )


RECEIPT_FIELDS = _alias_fields(RECEIPT_COLUMNS)
REGISTRATION_FIELDS = _alias_fields(REGISTRATION_COLUMNS)
COUNTRY = cast_integer("regis_cty_code", "smallint")
RECEIPT_ID = cast_integer("sblp_transaction_id")
ITEM_COUNT = "coalesce(len(string_split(products, ',')), -1)::INT"
PRODUCT_ENTRIES = """list_filter(
    list_transform(string_split(products, ','), lambda entry: trim(entry, ' ')),
    lambda entry: entry <> '')"""

DAILY_REGIS_DIM = registration_dim(
    f"SELECT * FROM staged_registrations WHERE ins_dt = DATE '{LOAD_DATE}'"
)
CARD_COUNTRIES = f"""
    SELECT lty_id, min(cty_code) AS cty_code FROM ({DAILY_REGIS_DIM})
    WHERE cty_code IS NOT NULL GROUP BY lty_id
"""
CURRENT_TRANSACTIONS = f"""
    SELECT * FROM staged_transactions WHERE app_transaction_id IS NOT NULL
    {qualify_max_row("app_transaction_id", ["ins_dt", *TRANSACTION_VALUE_COLUMNS])}
"""
MEMBER_ACTIVITY = f"""
    SELECT * FROM ({CURRENT_TRANSACTIONS})
    WHERE internal_member_id IS NOT NULL AND activity_timestamp IS NOT NULL
"""
LATEST_ADDRESSES = f"""
    SELECT * FROM address_documents WHERE consumer_id IS NOT NULL
    {qualify_max_row("consumer_id", ["document_id"])}
"""
