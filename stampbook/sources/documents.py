"""Source for a document store collection, accessed through any Spark connector."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.storage import files

ID_COLUMN = "document_id"


@dataclass(frozen=True)
class DocumentCollection:
    """A collection in the store configured by `options` or, with a file `format`, under `path`.

    `columns` maps the store's field names, such as `mobile-no`, to the feed's column names. An
    explicit `schema` avoids a schema inference pass.
    """

    format: str
    path: str | None = None
    schema: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, object] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        documents = spark.read.load(self.path, self.format, self.schema, **self.options)
        return documents.withColumnsRenamed(dict(self.columns))

    def append(self, df: DataFrame) -> None:
        """Append one document per row, leaving existing documents unchanged.

        A document store assigns its own ids. In a file-based collection, input without a
        `document_id` column gets ids greater than all existing ones, so that it sorts as newer.
        """
        field_names = {column: key for key, column in self.columns.items()}
        if self.path and ID_COLUMN not in df.columns:
            df = df.select(
                self._new_id(
                    df.sparkSession, field_names.get(ID_COLUMN, ID_COLUMN)
                ).alias(ID_COLUMN),
                "*",
            )
        documents = df.withColumnsRenamed(field_names)
        documents.write.save(self.path, self.format, "append", **self.options)

    def _new_id(self, spark: SparkSession, id_field: str) -> Column:
        """Generate a 24-digit hex id: the max id's 8-digit prefix plus one, then a row id."""
        files.make_folder(spark, self.path)
        ids = spark.read.load(
            self.path, self.format, f"`{id_field}` string", **self.options
        )
        max_id = ids.agg(F.max(ids[0])).first()[0] or "0" * 8
        prefix_match = re.match("(?!f{8})[0-9a-f]{8}", max_id)
        prefix = f"{int(prefix_match[0], 16) + 1:08x}" if prefix_match else max_id
        return F.format_string(
            "%s%016x", F.lit(prefix), F.monotonically_increasing_id()
        )
