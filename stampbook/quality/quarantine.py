"""Splitting of validated input lines into valid records and lines to quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.storage.scratch import materialize

QUARANTINE_COLUMNS = ("file_name", "line_no", "reason", "line_text")


def split_valid_and_invalid(
    validated_df: DataFrame, parsed_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the `parsed_column` fields of valid lines and the quarantine columns of invalid ones.

    A line is valid if its `reason` is null. Validation results are materialized first, so each
    line is parsed once and appears in exactly one output, even if a file in the landing folder
    changes between the two writes.
    """
    is_valid = F.col("reason").isNull()
    results_df = validated_df.select(
        F.when(is_valid, F.col(parsed_column)).alias("sound"),
        F.when(~is_valid, F.struct(*QUARANTINE_COLUMNS)).alias("faulty"),
    )
    materialized_df = materialize(results_df, "verdicts")
    valid_df = materialized_df.filter(F.col("faulty.reason").isNull()).select("sound.*")
    return valid_df, materialized_df.select("faulty.*").filter(
        F.col("reason").isNotNull()
    )
