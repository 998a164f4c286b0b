"""Pipe-delimited files for a warehouse's bulk loader."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Sentinel string that the bulk loader reads as null.
NULL_MARKER = "@NULL@"

_CSV_OPTIONS = {
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_bulk_files(
    df: DataFrame, folder: str, rows_per_file: int = 1_000_000
) -> None:
    """Write `df` to a new transfer folder. Fail if the folder exists, as it may be in use.

    Quoted values may span lines, so the files are not splittable; `rows_per_file` limits how much
    a single task must read.
    """
    writer = df.write.option("maxRecordsPerFile", rows_per_file)
    writer.options(**_CSV_OPTIONS).csv(folder)


def read_bulk_files(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read bulk files as a warehouse would load them, failing on any malformed record."""
    reader = spark.read.schema(schema).options(
        multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(folder)
