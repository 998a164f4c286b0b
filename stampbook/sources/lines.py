"""Convert text files to and from the numbered-line tables used to validate and store deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

# The CSV writer adds a header to every part file. Setting its special characters to newline, which
# no line can contain, makes it write the text verbatim.
_VERBATIM_CSV_OPTIONS = {
    "sep": "\n",
    "comment": "\n",
    "quote": "\n",
    "escapeQuotes": False,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's placeholder for a null or empty value in a partition directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the files in a folder, numbered from 1 within each file.

    Each task numbers the lines of its own file block. Only per-block line counts are needed to
    compute the offsets that make the numbering continuous across blocks.
    """
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    block_keys = ["file_path", "file_block_start"]
    block_stats = lines.groupBy(block_keys).agg(
        F.max("position").alias("last"), F.count("*").alias("lines")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = block_stats.select(
        *block_keys, (running_total - F.col("last")).alias("shift")
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    return lines.join(offsets, block_keys).select("file_name", line_no, "line_text")


def restore_files(lines: DataFrame, folder: str, header: str | None = None) -> None:
    """Rebuild files from a table of lines and append them to a landing folder for re-ingestion.

    Each file becomes a `file_name=NAME` partition of part files, so no single task has to write a
    whole large file. If `header` is given, line 1 is dropped and every part file starts with
    `header` instead. Empty lines are omitted because no reader uses them.
    """
    data_lines = lines.filter(F.col("line_no") != 1) if header else lines
    output = data_lines.select(
        "file_name", F.col("line_text").alias(header or "line_text")
    )
    writer = output.write.mode("append").partitionBy("file_name")
    writer.options(header=bool(header), **_VERBATIM_CSV_OPTIONS).csv(folder)


def own_file_name(file_uri: Column) -> Column:
    """Extract the decoded file name from a URI."""
    return _percent_decode(F.substring_index(file_uri, "/", -1))


def restored_file_name(file_uri: Column) -> Column:
    """Extract the original file name from the URI of a part file written by `restore_files`."""
    escaped = _percent_decode(
        F.regexp_extract(file_uri, "/file_name=([^/]*)/[^/]*$", 1)
    )
    return F.when(escaped == _HIVE_DEFAULT_PARTITION, "").otherwise(
        _percent_decode(escaped)
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
