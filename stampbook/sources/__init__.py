"""Data sources for feed ingestion."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class Source(Protocol):
    """Interface for a feed's data source."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the source."""
