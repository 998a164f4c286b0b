"""Readers for the tables in a corpus directory, and definitions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.operators.joins import estimate_size_in_bytes

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 << 20
BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for one split per core."""
    documents = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if estimate_size_in_bytes(documents) < parallelism * MIN_SPLIT_BYTES:
        return documents.repartition(parallelism)
    return documents


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a batch size.

    Spark's default is eight times larger and makes each Python worker hold hundreds of megabytes.
    The setting must persist after this call, since DataFrames are evaluated lazily.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(conf_key, spark.conf.get(conf_key, str(BATCH_BYTES)))


def sanitize_text(column: str = "text") -> Column:
    """Sanitize text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false for null ids."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)
