"""Replay a snapshot's staged feeds through a streaming job."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stampbook.session import run_concurrently
from stampbook.snapshot import LOAD_DATE, Snapshot
from stampbook.storage.scratch import create_temp_folder
from stampbook.storage.staging import Staging


def replay(
    snapshot: Snapshot, feeds: Sequence[str], start_query: Callable[..., StreamingQuery]
) -> None:
    """Stage the data through `LOAD_DATE` and run the job, then stage the rest and restart it.

    `start_query` takes one stream per feed, and its query must terminate once it has caught up.
    """
    spark = snapshot.spark
    staging = Staging(spark, create_temp_folder(spark, "staging"))
    is_initial_load = F.col("ins_dt") <= F.lit(LOAD_DATE)
    for date_filter in (is_initial_load, ~is_initial_load):
        dfs_by_feed = {
            feed: snapshot.staged(feed).filter(date_filter) for feed in feeds
        }
        run_concurrently(
            spark, [partial(staging.backfill, *item) for item in dfs_by_feed.items()]
        )
        start_query(*map(staging.stream, feeds)).awaitTermination()
