"""Prefilter a large table by id to reduce shuffle size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the bitmap, regardless of the number of ids.
BITMAP_WORDS = 4_194_301


def prefilter_by_ids(df: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Return all rows whose integer `id_column` occurs in `ids`, possibly with false positives.

    Each id sets a bit in a broadcast bitmap, modulo its size of 268 million bits. The false positive
    rate is roughly the fraction of bits set, so callers must follow this with an exact join.
    """
    word_index = F.pmod(F.shiftright(id_column, 6), F.lit(BITMAP_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, int(`{id_column}` & 63))")
    bitmap = ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")
