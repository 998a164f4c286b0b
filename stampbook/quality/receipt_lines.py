"""Line-level validation of incoming receipt files, so that only valid lines are staged."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.feeds import RECEIPT_COLUMNS, RECEIPTS
from stampbook.functions.integers import to_integer
from stampbook.quality.quarantine import QUARANTINE_COLUMNS, split_valid_and_invalid
from stampbook.snapshot import INGEST_DATE, Snapshot
from stampbook.sources.delimited import SEPARATOR, parse_line
from stampbook.storage.scratch import create_temp_folder
from stampbook.storage.staging import Staging

# Matches a separator and the following field, which is either quoted or contains no separators.
_FIELD_PATTERN = r'\|(?:"[^"]*+"(?=\||\z)|[^|]*+)'


def validate_receipt_lines(lines: DataFrame) -> DataFrame:
    """Return data lines with the parsed `receipt` and the first failure `reason`, if any."""
    data_lines = lines.filter((F.col("line_no") != 1) & (F.trim("line_text") != ""))
    parsed_df = data_lines.withColumns(
        {
            "fields": F.regexp_count(
                F.concat(F.lit(SEPARATOR), "line_text"), F.lit(_FIELD_PATTERN)
            ),
            "receipt": parse_line("line_text", RECEIPT_COLUMNS, {"sep": SEPARATOR}),
        }
    )
    has_invalid_code = (
        F.col("receipt.msg_code").isNotNull() & to_integer("receipt.msg_code").isNull()
    )
    reason = (
        F.when(F.col("fields") < len(RECEIPT_COLUMNS), "too_few_fields")
        .when(F.col("fields") > len(RECEIPT_COLUMNS), "too_many_fields")
        .when(to_integer("receipt.sblp_transaction_id").isNull(), "bad_transaction_id")
        .when(F.col("receipt.loyalty_id").isNull(), "missing_loyalty_id")
        .when(has_invalid_code, "bad_msg_code")
    )
    return parsed_df.withColumn("reason", reason)


def stage_valid_receipts(
    lines: DataFrame, staging: Staging, quarantine: Staging, run_date: date
) -> None:
    """Stage valid lines and quarantine the rest. A rerun overwrites its date in both outputs."""
    valid_df, invalid_df = split_valid_and_invalid(
        validate_receipt_lines(lines), "receipt"
    )
    quarantine.replace(RECEIPTS, invalid_df, run_date)
    staging.replace(RECEIPTS, valid_df, run_date)


def quarantine_receipt_lines(
    spark: SparkSession, data_dir: str, run_date: date = INGEST_DATE
) -> DataFrame:
    """Validate a snapshot's receipt files and return the quarantined lines."""
    staging = Staging(spark, create_temp_folder(spark, "staging"))
    quarantine = Staging(spark, create_temp_folder(spark, "quarantine"))
    stage_valid_receipts(
        Snapshot(spark, data_dir).receipt_lines, staging, quarantine, run_date
    )
    return quarantine.read(RECEIPTS, run_date).select(*QUARANTINE_COLUMNS)


INVALID_RECEIPT_LINES_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN len(fields) < 8 THEN 'too_few_fields'
            WHEN len(fields) > 8 THEN 'too_many_fields'
            WHEN {sql.cast_integer("fields[1]")} IS NULL THEN 'bad_transaction_id'
            WHEN fields[2] IS NULL THEN 'missing_loyalty_id'
            WHEN fields[8] IS NOT NULL AND {sql.cast_integer("fields[8]")} IS NULL THEN 'bad_msg_code'
       END AS reason,
       line_text
FROM ({sql.split_lines("receipt_file_lines")})
WHERE reason IS NOT NULL
"""
