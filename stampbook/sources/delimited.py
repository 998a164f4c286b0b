"""Source for delimited text files in a landing folder."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.feeds import build_string_schema

SEPARATOR = "|"
# Maximum number of files per streaming micro-batch.
FILES_PER_BATCH = 10_000

# Matches lines of only control characters (e.g. tabs) and optional spaces, which Spark's CSV
# reader skips.
_CONTROL_CHARS_ONLY_PATTERN = r"\A *+[\x00-\x1F][\x00-\x20]*+\z"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class DelimitedSource:
    """Reads delimited files, keeping every field as an untrimmed string.

    Declared `columns` are mapped by position; otherwise column names come from the header. Lines
    that are empty or contain only spaces are skipped. Every other line produces a row: empty and
    missing fields are null, and extra fields are dropped. Multiline fields are not supported, so
    large files can be split across tasks, and no shuffle is needed.
    """

    path: str
    columns: Sequence[str] = ()
    header: bool = True
    separator: str = SEPARATOR
    options: Mapping[str, object] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not self.columns and not self.header:
            raise ValueError(
                f"Files without a header need declared columns: {self.path}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, [self.path])

    def read_files(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read only the given files, adding each row's source `file_uri`."""
        escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
        return self._read(spark, escaped_paths, _file_uri())

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Stream the `path` and `file_uri` of each new file without opening it."""
        # By default, Spark ignores files more than a week older than the newest one seen.
        reader = spark.readStream.options(
            maxFileAge="36500d",
            maxFilesPerTrigger=FILES_PER_BATCH,
            recursiveFileLookup=True,
        )
        return reader.load(self.path, "binaryFile", _FILE_SCHEMA).select(
            "path", _file_uri()
        )

    def _read(
        self, spark: SparkSession, paths: list[str], *extra_columns: Column
    ) -> DataFrame:
        """Read the files as CSV and union in the control-character lines that it skips.

        Only the CSV reader can drop headers without a shuffle, and only the text reader returns
        every line.
        """
        csv_options = {"sep": self.separator, **self.options}
        reader = spark.read.options(recursiveFileLookup=True, **csv_options)
        skipped = reader.text(paths).filter(
            F.col("value").rlike(_CONTROL_CHARS_ONLY_PATTERN)
        )
        schema = build_string_schema(*self.columns) if self.columns else None
        parsed = reader.csv(paths, schema, header=self.header)
        fields = F.inline(F.array(parse_line("value", parsed.columns, csv_options)))
        return parsed.select("*", *extra_columns).union(
            skipped.select(fields, *extra_columns)
        )


def parse_line(
    line_col: str, columns: Sequence[str], options: Mapping[str, object]
) -> Column:
    """Parse a line into a struct, using the same CSV parser as the file reader."""
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in columns)
    return F.from_csv(
        line_col, schema, {name: str(value) for name, value in options.items()}
    )


def _file_uri() -> Column:
    return F.col("_metadata.file_path").alias("file_uri")
