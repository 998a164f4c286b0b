from dataclasses import dataclass, field, replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from stampbook.feeds import RECEIPTS, REGISTRATIONS, TRANSACTIONS
from stampbook.plans.daily import run_day, get_step_row_counts
from stampbook.plans.ingest import ingest
from stampbook.plans.journal import RunJournal
from stampbook.plans.load import (
    MissingFeedError,
    load,
    resolve_load_order,
    run_statement,
    build_target,
)
from stampbook.plans.rehearsal import land_files, build_snapshot_settings
from stampbook.plans.release import get_current_release, release
from stampbook.session import scoped_conf
from stampbook.settings import Target
from stampbook.snapshot import Snapshot
from stampbook.sources import Source
from stampbook.star.dimensions import CHILD_DIM_SQL, REGISTRATION_DIM_SQL
from stampbook.star.fact import (
    TRANSACTION_FACT_SQL,
    build_daily_star,
    build_transaction_fact,
)
from stampbook.storage.scratch import materialize
from tests.support import (
    RUN_DATE,
    assert_matches_sql,
    collect_multiset,
    november_date,
    create_df,
    collect_rows,
    get_physical_plan,
    get_plan_nodes,
    make_receipt_row,
    receipts,
    count_shuffled_rows,
    transaction,
    transactions,
)


@dataclass
class FlakySource:
    """Source wrapper that counts reads and injects task failures into the first `failures` reads."""

    source: Source
    failures: int = 0
    reads: int = field(default=0, init=False)

    def read(self, spark):
        self.reads += 1
        df = self.source.read(spark)
        if self.reads <= self.failures:
            return df.filter(
                F.assert_true(F.monotonically_increasing_id() < 20, "lost").isNull()
            )
        return df


@pytest.fixture
def settings(spark, small):
    settings = build_snapshot_settings(spark, small)
    land_files(Snapshot(spark, small), settings)
    return settings


def test_sql_and_dataframe_apis_build_same_star_schema(spark, snapshot):
    settings = build_snapshot_settings(spark, snapshot)
    load(spark, settings, RUN_DATE, Snapshot(spark, snapshot).staged)
    read_table = settings.open_warehouse(spark).read
    assert_matches_sql(
        read_table("RTL_TXN_FCT"), snapshot, TRANSACTION_FACT_SQL, "rtl_txn_key"
    )
    for table, query, key in [
        ("REGIS_DIM", REGISTRATION_DIM_SQL, "regis_key"),
        ("CHILD_DIM", CHILD_DIM_SQL, "child_key"),
    ]:
        assert_matches_sql(
            read_table(table), snapshot, f"SELECT * EXCLUDE ({key}) FROM ({query})", key
        )
    fact_df, regis_dim = build_daily_star(Snapshot(spark, snapshot), RUN_DATE)
    assert (read_table("RTL_TXN_FCT").dtypes, read_table("REGIS_DIM").dtypes) == (
        fact_df.dtypes,
        regis_dim.dtypes,
    )


def test_loading_empty_date_clears_previous_load(spark, small, settings):
    for run_date in (RUN_DATE, november_date(30)):
        load(spark, settings, run_date, Snapshot(spark, small).staged)
    assert all(
        settings.open_warehouse(spark).read(name).isEmpty() for name in settings.targets
    )


def test_load_order_respects_table_dependencies(settings):
    reversed_settings = settings.only(targets=["RTL_TXN_FCT", "CHILD_DIM", "REGIS_DIM"])
    assert list(resolve_load_order(reversed_settings.targets)) == [
        ["CHILD_DIM", "REGIS_DIM"],
        ["RTL_TXN_FCT"],
    ]
    assert list(resolve_load_order(settings.only(targets=["RTL_TXN_FCT"]).targets)) == [
        ["RTL_TXN_FCT"]
    ]


def test_run_statement_allows_lenient_casts_with_ansi_disabled(spark):
    feed_df = create_df(
        "code string, ins_dt date",
        [("abc", RUN_DATE), ("12.7", RUN_DATE), ("1", november_date(1))],
    )
    statement = "SELECT FN_UUID() K, CAST(F.CODE AS INT) FROM FEED F WHERE F.INS_DT = '2020-11-13'"
    with scoped_conf(spark, {"spark.sql.ansi.enabled": False}):
        keys, codes = zip(
            *collect_rows(run_statement(spark, statement, {"feed": feed_df}, RUN_DATE))
        )
    assert len(set(keys)) == 2 and set(codes) == {None, 12}
    assert not spark.catalog.tableExists("feed")


def test_ansi_mode_is_configured_per_target(spark, settings):
    strict_target = Target(
        "T", "SELECT int(code), size(split(NULL, ',')) FROM feed", feeds=["feed"]
    )
    cast_settings = replace(
        settings,
        targets={
            "strict": strict_target,
            "lenient": replace(strict_target, ansi=False),
        },
    )
    feeds = {"feed": create_df("code string", [("abc",)])}
    assert collect_rows(
        build_target(spark, cast_settings, "lenient", RUN_DATE, feeds.get)
    ) == [(None, -1)]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        collect_rows(build_target(spark, cast_settings, "strict", RUN_DATE, feeds.get))
    target_session = build_target(
        spark, cast_settings, "lenient", RUN_DATE, feeds.get
    ).sparkSession
    assert [
        session.conf.get("spark.sql.ansi.enabled")
        for session in (target_session, spark)
    ] == ["false", "true"]


def test_fact_prunes_partitions_and_reads_only_ids_from_receipt_history(
    spark, settings
):
    run_day(spark, settings, RUN_DATE)
    plan = get_physical_plan(build_target(spark, settings, "RTL_TXN_FCT", RUN_DATE))
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "/staging/" in line
    ]
    (history_scan,) = [
        scan for scan in scans if f"= {RUN_DATE})], PushedFilters" not in scan
    ]
    assert history_scan.endswith("ReadSchema: struct<sblp_transaction_id:string>")
    assert len(scans) == 5 and "Python" not in plan


def test_fact_shuffles_each_join_side_once_without_hot_keys(
    spark, empty, like_a_cluster
):
    settings = build_snapshot_settings(spark, empty)
    read_feed = Snapshot(spark, empty).staged
    load(spark, settings.only(targets=["REGIS_DIM"]), RUN_DATE, read_feed)
    plan = get_physical_plan(
        build_target(spark, settings, "RTL_TXN_FCT", RUN_DATE, read_feed)
    )
    join_shuffle_count = plan.count("Exchange hashpartitioning") - plan.count(
        "hashpartitioning(_grouping"
    )
    assert (
        plan.count("SortMergeJoin "),
        join_shuffle_count,
        plan.count("BroadcastExchange"),
    ) == (3, 6, 1)


@pytest.mark.parametrize("form", ["functions", "statement"])
def test_shuffle_volume_does_not_grow_with_receipt_history(
    spark, small, settings, form
):
    snapshot = Snapshot(spark, small)
    load(spark, settings.only(targets=["REGIS_DIM"]), RUN_DATE, snapshot.staged)
    regis_dim = settings.read_target(spark, "REGIS_DIM")

    def measure_shuffled_rows(num_unrelated_receipts: int) -> int:
        ids_df = spark.range(10**7, 10**7 + num_unrelated_receipts).crossJoin(
            receipts(make_receipt_row("", on=november_date(1)))
        )
        unrelated_df = ids_df.withColumn(
            "sblp_transaction_id", F.col("id").cast("string")
        ).drop("id")
        history_df = materialize(snapshot.receipts.union(unrelated_df), "history")
        feeds = {TRANSACTIONS: snapshot.transactions, RECEIPTS: history_df}
        with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            if form == "functions":
                return count_shuffled_rows(
                    build_transaction_fact(*feeds.values(), regis_dim, RUN_DATE)
                )
            return count_shuffled_rows(
                build_target(spark, settings, "RTL_TXN_FCT", RUN_DATE, feeds.get)
            )

    assert 0 < measure_shuffled_rows(100_000) <= 1.01 * measure_shuffled_rows(10_000)


@pytest.mark.parametrize("form", ["functions", "statement"])
def test_load_samples_each_input_once_and_does_not_broadcast_salted_rows(
    spark, large, settings, monkeypatch, form
):
    snapshot = Snapshot(spark, large)
    sampled_dfs = []
    original_sample = type(spark.range(0)).sample
    load(spark, settings.only(targets=["REGIS_DIM"]), RUN_DATE, snapshot.staged)
    regis_dim = settings.read_target(spark, "REGIS_DIM")

    def sample_spy(df, *args, **kwargs):
        sampled_dfs.append(df)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(type(regis_dim), "sample", sample_spy)
    for threshold in ("1k", "100k", "300k"):
        conf = {
            "spark.sql.shuffle.partitions": 2000,
            "spark.sql.autoBroadcastJoinThreshold": threshold,
        }
        sampled_dfs.clear()
        with scoped_conf(spark, conf):
            if form == "functions":
                fact_df = build_transaction_fact(
                    snapshot.transactions, snapshot.receipts, regis_dim, RUN_DATE
                )
            else:
                fact_df = build_target(
                    spark, settings, "RTL_TXN_FCT", RUN_DATE, snapshot.staged
                )
            broadcast_plans = [
                str(node)
                for node in get_plan_nodes(fact_df)
                if node.nodeName() == "BroadcastExchange"
            ]
        assert len(sampled_dfs) <= 3 and not any(
            "map(" in subplan for subplan in broadcast_plans
        )


def test_fact_sql_distributes_card_with_many_holders_across_partitions(
    spark, settings, like_a_cluster
):
    holders_df = spark.range(30_000, numPartitions=1).selectExpr(
        "'L1' lty_id", "string(id) cnsm_id"
    )
    settings.open_warehouse(spark).overwrite("REGIS_DIM", holders_df)
    feeds = {
        TRANSACTIONS: transactions(transaction(1), transaction(2)),
        RECEIPTS: receipts(
            make_receipt_row("1"), make_receipt_row("2", card="nobody's")
        ),
    }
    fact_df = build_target(spark, settings, "RTL_TXN_FCT", RUN_DATE, feeds.get)
    partition_sizes = collect_multiset(fact_df, F.spark_partition_id())
    assert (
        partition_sizes.total() == 30_001
        and max(partition_sizes.values()) < 30_000 / 2.5
    )


def test_load_requires_all_target_feeds(spark, settings):
    run_day(spark, settings, RUN_DATE)
    count_before = settings.read_target(spark, "RTL_TXN_FCT").count()
    ingest(spark, settings.only(feeds=[RECEIPTS, REGISTRATIONS]), november_date(14))
    for entry_point in (load, run_day):
        with pytest.raises(
            MissingFeedError, match="RTL_TXN_FCT: no complete delivery of SB"
        ):
            entry_point(spark, settings.only(feeds=[]), november_date(14))
    assert settings.read_target(spark, "RTL_TXN_FCT").count() == count_before > 0


@pytest.mark.parametrize(
    "hot", ["loyalty_id", "sblp_transaction_id", "app_transaction_id"]
)
def test_fact_sql_distributes_hot_key_across_partitions(spark, settings, hot):
    def replicate_with_skew(template_df):
        key_exprs = dict.fromkeys(
            ["loyalty_id", "sblp_transaction_id", "app_transaction_id"], "id"
        )
        key_exprs[hot] = "id * (id % 2)"
        replicated_df = spark.range(40_000, numPartitions=32).crossJoin(
            F.broadcast(template_df)
        )
        return replicated_df.withColumns(
            {name: F.expr(expr) for name, expr in key_exprs.items()}
        ).to(template_df.schema)

    feeds = {
        TRANSACTIONS: replicate_with_skew(transactions(transaction(0))),
        RECEIPTS: replicate_with_skew(receipts(make_receipt_row("0"))),
    }
    holders_df = create_df("lty_id string, cnsm_id string", [("0", "C0")])
    settings.open_warehouse(spark).overwrite("REGIS_DIM", holders_df)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 16,
    }
    with scoped_conf(spark, shuffle_join_conf):
        fact_df = build_target(spark, settings, "RTL_TXN_FCT", RUN_DATE, feeds.get)
        row_counts = collect_multiset(
            fact_df, F.spark_partition_id(), F.expr("txn_id = '0' OR cnsm_id = 'C0'")
        )
    hot_row_counts = [count for (_, is_hot), count in row_counts.items() if is_hot]
    assert sum(hot_row_counts) == 20_000 and max(hot_row_counts) < 5_000


def test_ingest_defaults_to_current_date(spark, settings):
    start_date = date.today()
    ingest(spark, settings.only(feeds=[TRANSACTIONS]))
    (load_date,) = settings.open_staging(spark).load_dates(TRANSACTIONS)
    assert start_date <= load_date <= date.today()


def test_run_day_resumes_after_failure_and_restarts_after_success(spark, settings):
    feeds = {
        name: FlakySource(source, failures=int(name == REGISTRATIONS))
        for name, source in settings.feeds.items()
    }
    flaky_settings = replace(settings, feeds=feeds)
    with pytest.raises(Exception, match="lost"):
        run_day(spark, flaky_settings, RUN_DATE, at_once=1)
    attempts = run_day(spark, flaky_settings, RUN_DATE)
    steps = [*feeds, *settings.targets]
    assert attempts == dict.fromkeys(steps, 2) | {TRANSACTIONS: 1, RECEIPTS: 1}
    assert [source.reads for source in feeds.values()] == [1, 1, 2, 1]
    resumed_counts = collect_multiset(
        get_step_row_counts(spark, settings, RUN_DATE), "step", "row_count"
    )

    assert set(run_day(spark, flaky_settings, RUN_DATE).values()) == {3}
    assert (
        collect_multiset(
            get_step_row_counts(spark, settings, RUN_DATE), "step", "row_count"
        )
        == resumed_counts
    )


def test_journal_isolates_run_dates_and_resets_on_fresh_start(spark, tmp_path):
    journal = RunJournal(spark, str(tmp_path), RUN_DATE)
    journal.record(journal.begin(), "SB")
    journal.record(journal.begin(), "OL")
    assert journal.finished_steps() == {"SB": 1, "OL": 2}
    assert RunJournal(spark, str(tmp_path), november_date(14)).finished_steps() == {}
    assert (journal.begin(fresh=True), journal.finished_steps()) == (3, {})


def test_release_publishes_all_tables_atomically(spark, settings, tmp_path):
    count_target = Target(
        "COUNTED",
        "SELECT n, 1 / (day(:run_date) - 14) AS fails_on_the_14th FROM dim",
        tables={"dim": "REGIS_DIM"},
        queries={"dim": "SELECT count(*) AS n FROM regis_dim WHERE '{' <> ''"},
    )
    bulk_warehouse = replace(settings.warehouse, transfer=str(tmp_path))
    targets = {"REGIS_DIM": settings.targets["REGIS_DIM"], "COUNTED": count_target}
    pipeline_settings = replace(
        settings.only(feeds=[REGISTRATIONS]), warehouse=bulk_warehouse, targets=targets
    )
    assert get_current_release(spark, pipeline_settings) is None
    for run_date in (RUN_DATE, november_date(14)):
        ingest(spark, pipeline_settings, run_date)
    release(spark, pipeline_settings, RUN_DATE)
    for run_date, expected_error in (
        (november_date(14), "DIVIDE_BY_ZERO"),
        (november_date(15), "no complete delivery"),
    ):
        with pytest.raises(Exception, match=expected_error):
            release(spark, pipeline_settings, run_date)

    run_date, released_settings = get_current_release(spark, pipeline_settings)
    ((row_count,),) = collect_rows(released_settings.read_target(spark, "COUNTED"), "n")
    assert run_date == RUN_DATE
    assert collect_multiset(
        released_settings.read_target(spark, "REGIS_DIM"), "ins_dt"
    ) == {(RUN_DATE,): row_count}
    assert len(list(tmp_path.glob("REGIS_DIM/*/_SUCCESS"))) == 2
