"""Load each configured warehouse table from staging using its SQL statement."""

import logging
from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date, timedelta
from functools import partial, reduce
from graphlib import TopologicalSorter
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.feeds import ADDRESSES, REGISTRATIONS, add_load_date
from stampbook.functions.statements import (
    register_salt_functions,
    register_statement_functions,
)
from stampbook.operators.joins import (
    HotKeys,
    use_adaptive_broadcast_only,
    salt_count_sql,
)
from stampbook.plans.rehearsal import build_snapshot_settings
from stampbook.session import clone_session, run_concurrently
from stampbook.settings import PLANS_DIR, Settings, SettingsError, Target
from stampbook.snapshot import LOAD_DATE, Snapshot
from stampbook.star.dimensions import CHILD_DIM_SQL
from stampbook.star.fact import TRANSACTION_FACT_SQL

log = logging.getLogger(__name__)

FeedReader = Callable[[str], DataFrame]

# The surrogate key, consumer and load date column of each built-in target.
CONTROL_COLUMNS = {
    "REGIS_DIM": ("regis_key", "cnsm_id", "ins_dt"),
    "CHILD_DIM": ("child_key", "regis_cnsm_id", "ins_dt"),
    "RTL_TXN_FCT": ("rtl_txn_key", "cnsm_id", "ins_ts"),
}

_views_lock = Lock()


class MissingFeedError(SettingsError):
    """A load was asked for although a feed that it needs has no complete delivery."""


def require_complete_feeds(
    spark: SparkSession, settings: Settings, run_date: date
) -> None:
    """Raise if a required feed is missing or partially written. Empty deliveries are allowed."""
    staging = settings.open_staging(spark)
    for name, target in settings.targets.items():
        if missing := [
            feed for feed in target.feeds if not staging.is_delivered(feed, run_date)
        ]:
            feed_names = ", ".join(missing)
            raise MissingFeedError(
                f"{name}: no complete delivery of {feed_names} for {run_date}"
            )


def load(
    spark: SparkSession,
    settings: Settings,
    run_date: date | None = None,
    read_feed: FeedReader | None = None,
    at_once: int = 4,
) -> None:
    """Overwrite every configured target for the run date, which defaults to today.

    Unless `read_feed` is given, feeds are read from the configured staging area, where each must
    have a complete delivery for the run date.
    """
    run_date = run_date or date.today()
    if read_feed is None:
        require_complete_feeds(spark, settings, run_date)
    for group in resolve_load_order(settings.targets):
        steps = [
            partial(load_target, spark, settings, name, run_date, read_feed)
            for name in group
        ]
        run_concurrently(spark, steps, at_once)


def load_target(
    spark: SparkSession,
    settings: Settings,
    name: str,
    run_date: date,
    read_feed: FeedReader | None = None,
) -> None:
    """Overwrite one target's table with the result of its SQL statement."""
    table = settings.targets[name].table
    df = build_target(spark, settings, name, run_date, read_feed)
    settings.open_warehouse(spark).overwrite(table, df)
    log.info("Loaded %s for %s", table, run_date)


def build_target(
    spark: SparkSession,
    settings: Settings,
    name: str,
    run_date: date,
    read_feed: FeedReader | None = None,
) -> DataFrame:
    """Build one target's DataFrame without writing it to the warehouse."""
    target = settings.targets[name]
    warehouse = settings.open_warehouse(spark)
    read_feed = read_feed or settings.open_staging(spark).read_for_load
    inputs = {feed: read_feed(feed) for feed in target.feeds}
    inputs |= {view: warehouse.read(table) for view, table in target.tables.items()}
    inputs |= {
        view: warehouse.query(query, view) for view, query in target.queries.items()
    }
    overrides = {"spark.sql.ansi.enabled": target.ansi}
    return run_statement(
        spark, target.statement, inputs, run_date, overrides, target.skewed_keys
    )


def resolve_load_order(targets: Mapping[str, Target]) -> Iterator[list[str]]:
    """Yield groups of targets in topological order, so each table is loaded before it is read."""
    producers = {target.table: name for name, target in targets.items()}
    sorter = TopologicalSorter()
    for name, target in targets.items():
        sorter.add(
            name,
            *[producers[dep] for dep in target.tables.values() if dep in producers],
        )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [name for name in targets if name in ready]
        sorter.done(*ready)


def run_statement(
    spark: SparkSession,
    statement: str,
    inputs: Mapping[str, DataFrame],
    run_date: date,
    overrides: Mapping[str, object] | None = None,
    skewed_keys: Sequence[str] = (),
) -> DataFrame:
    """Run a SQL statement with `inputs` as temp views and the run date bound to `:run_date`.

    The statement runs in an isolated session with these views and the config `overrides`, so it
    cannot depend on another target's declarations or interfere with concurrent targets.
    """
    with _views_lock:
        register_statement_functions(spark)
        try:
            for view, df in inputs.items():
                df.createOrReplaceTempView(view)
            session = clone_session(spark, overrides or {})
        finally:
            for view in inputs:
                spark.catalog.dropTempView(view)
    run_sql = partial(session.sql, args={"run_date": run_date})
    if skewed_keys:
        _prepare_salts(session, map(run_sql, skewed_keys))
    return run_sql(statement)


def _prepare_salts(session: SparkSession, key_tables: Iterable[DataFrame]) -> None:
    """Detect hot keys in all columns with one scan per table, and register their salt functions."""

    def compute_salt_counts(keys_df: DataFrame) -> dict[str, dict[int, int]]:
        string_keys = keys_df.select(
            [F.col(name).cast("string") for name in keys_df.columns]
        )
        hot_keys = HotKeys(string_keys, *[[name] for name in keys_df.columns])
        return {name: hot_keys.salts([name]) for name in keys_df.columns}

    salts = ChainMap(
        *run_concurrently(
            session, [partial(compute_salt_counts, df) for df in key_tables]
        )
    )
    register_salt_functions(
        session, {name: salt_count_sql("key", salts[name]) for name in salts}
    )
    if any(salts.values()):
        use_adaptive_broadcast_only(session)


def compute_loaded_totals(spark: SparkSession, settings: Settings) -> DataFrame:
    """Compute control totals for the built-in targets from the warehouse."""
    totals = [
        settings.read_target(spark, name).agg(
            F.lit(name).alias("target"),
            F.count("*").alias("row_count"),
            F.count_distinct(key_col).alias("distinct_keys"),
            F.count_distinct(consumer_col).alias("consumers"),
            F.min(load_date_col).alias("load_date"),
        )
        for name, (key_col, consumer_col, load_date_col) in CONTROL_COLUMNS.items()
        if name in settings.targets
    ]
    return reduce(DataFrame.union, totals)


def load_all_targets(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Load the star schema for the previous day, then the run date, and return control totals."""
    settings = build_snapshot_settings(spark, data_dir)
    for day in (run_date - timedelta(days=1), run_date):
        load(spark, settings, day, Snapshot(spark, data_dir).for_load)
    return compute_loaded_totals(spark, settings)


def load_configured_address_dim(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Load the dimension of registrations with addresses, which is defined entirely in config."""
    snapshot = Snapshot(spark, data_dir)
    settings = build_snapshot_settings(spark, data_dir, PLANS_DIR / "address_dim.toml")
    feeds = {
        REGISTRATIONS: snapshot.registrations,
        ADDRESSES: add_load_date(snapshot.addresses, run_date),
    }
    load(spark, settings, run_date, feeds.get)
    return settings.read_target(spark, "ADDRESS_DIM")


LOADED_TOTALS_SQL = f"""
SELECT 'REGIS_DIM' AS target, count(*) AS row_count, count(*) AS distinct_keys,
       count(DISTINCT cnsm_id) AS consumers, min(ins_dt) AS load_date
FROM ({sql.DAILY_REGIS_DIM})
UNION ALL
SELECT 'CHILD_DIM', count(*), count(*), count(DISTINCT regis_cnsm_id), min(ins_dt)
FROM ({CHILD_DIM_SQL})
UNION ALL
SELECT 'RTL_TXN_FCT', count(*), count(*), count(DISTINCT cnsm_id), min(ins_ts)
FROM ({TRANSACTION_FACT_SQL})
"""

ADDRESS_DIM_SQL = f"""
SELECT dim.*, state, city, street, mobile_no
FROM ({sql.DAILY_REGIS_DIM}) dim LEFT JOIN ({sql.LATEST_ADDRESSES}) ON consumer_id = cnsm_id
"""
