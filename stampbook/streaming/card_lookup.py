"""Card-to-consumer lookup table, updated from the registration stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stampbook.feeds import REGISTRATIONS
from stampbook.snapshot import Snapshot
from stampbook.storage.keyed_table import KeyedTable
from stampbook.storage.scratch import create_temp_folder
from stampbook.streaming.batches import start_upserts
from stampbook.streaming.replay import replay

LOOKUP_SCHEMA = "lty_id string, cnsm_id string, first_seen date, last_seen date"


def lookup_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the lookup table maintained by the stream in `folder`."""
    return KeyedTable(spark, folder, LOOKUP_SCHEMA, ["lty_id"])


def start_card_lookup(
    registrations: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maps each card to the smallest consumer ID in the card's latest extract.

    Rows are ranked by extract date, not arrival order, so an old row never replaces a newer one.
    """
    sort_key = F.struct((-F.unix_date("ins_dt")).alias("age"), "regis_cnsm_id")
    cardholders = (
        registrations.dropna(subset=["regis_lty_id", "regis_cnsm_id"])
        .groupBy(F.col("regis_lty_id").alias("lty_id"))
        .agg(
            F.min(sort_key)["regis_cnsm_id"].alias("cnsm_id"),
            F.min("ins_dt").alias("first_seen"),
            F.max("ins_dt").alias("last_seen"),
        )
    )
    return start_upserts(
        cardholders, lookup_table(registrations.sparkSession, folder), every
    )


def stream_loyalty_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged registrations, with a restart midway, and return the stored lookup."""
    folder = create_temp_folder(spark, "card-lookup")
    replay(
        Snapshot(spark, data_dir),
        [REGISTRATIONS],
        partial(start_card_lookup, folder=folder),
    )
    return lookup_table(spark, folder).read()


CARD_LOOKUP_SQL = """
SELECT regis_lty_id AS lty_id, first(regis_cnsm_id ORDER BY ins_dt DESC, regis_cnsm_id) AS cnsm_id,
       min(ins_dt) AS first_seen, max(ins_dt) AS last_seen
FROM staged_registrations WHERE regis_lty_id IS NOT NULL AND regis_cnsm_id IS NOT NULL
GROUP BY regis_lty_id
"""
