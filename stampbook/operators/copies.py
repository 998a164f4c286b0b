"""Number duplicate rows without shuffling all copies to a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.functions.keys import content_key
from stampbook.session import get_shuffle_partitions

CHUNK_SIZE = 20_000


def replicate_rows(
    df: DataFrame, count_column: str, index_column: str, run_length: int = CHUNK_SIZE
) -> DataFrame:
    """Repeat each row `count_column` times, numbering the copies from 1 in `index_column`.

    Counts above `run_length` are split into chunks that are distributed across tasks.
    """
    num_copies = F.col(count_column).cast("bigint")
    one = F.lit(1).cast("bigint")
    single_chunk = df.filter(num_copies.between(1, run_length)).withColumn(
        "_first", one
    )
    multi_chunk = (
        df.filter(num_copies > run_length)
        .withColumn("_first", F.explode(F.sequence(one, num_copies, F.lit(run_length))))
        .repartition(get_shuffle_partitions(df.sparkSession), "_first", *df.columns)
    )
    indices = F.sequence(
        "_first", F.least(F.col("_first") + (run_length - 1), num_copies)
    )
    return (
        single_chunk.unionByName(multi_chunk)
        .withColumn(index_column, F.explode(indices))
        .drop("_first")
    )


def add_deterministic_key(df: DataFrame, key_column: str) -> DataFrame:
    """Prepend a unique key column that is stable across runs.

    The key combines the row's digest with its index among identical rows. It is independent of
    other rows, and an extra duplicate adds a key without changing existing ones.
    """
    columns = df.columns
    row_counts = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    copies = replicate_rows(
        row_counts.withColumn("_digest", content_key(*columns)), "_copies", "_copy"
    )
    return copies.select(
        F.concat_ws("-", "_digest", "_copy").alias(key_column), *columns
    )
