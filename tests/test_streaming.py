"""Test that streaming results are unaffected by arrival order or micro-batch replays."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stampbook.feeds import (
    RECEIPT_COLUMNS,
    RECEIPTS,
    REGISTRATIONS,
    TRANSACTIONS,
    filter_by_load_date,
)
from stampbook.snapshot import Snapshot
from stampbook.sources.delimited import DelimitedSource
from stampbook.star.dimensions import build_registration_dim
from stampbook.storage.keyed_table import KeyedTable
from stampbook.streaming import (
    balances,
    card_lookup,
    distinct_versions,
    hourly_totals,
    matching,
    receipt_files,
    visits,
)
from tests.support import (
    RUN_DATE,
    NOON,
    assert_matches_sql,
    collect_multiset,
    november_date,
    collect_rows,
    make_receipt_row,
    receipts,
    transaction,
    transactions,
)


def make_table_reader(table_factory):
    return lambda spark, folder: table_factory(spark, folder).read()


SINGLE_FEED_STREAMS = {
    distinct_versions.start_distinct_versions: (
        TRANSACTIONS,
        distinct_versions.distinct_versions,
        distinct_versions.DISTINCT_VERSIONS_SQL,
    ),
    hourly_totals.start_hourly_totals: (
        TRANSACTIONS,
        make_table_reader(hourly_totals.totals_table),
        hourly_totals.HOURLY_TOTALS_SQL,
    ),
    card_lookup.start_card_lookup: (
        REGISTRATIONS,
        make_table_reader(card_lookup.lookup_table),
        card_lookup.CARD_LOOKUP_SQL,
    ),
    balances.start_balances: (
        TRANSACTIONS,
        make_table_reader(balances.balance_table),
        balances.BALANCES_SQL,
    ),
    visits.start_visits: (
        TRANSACTIONS,
        make_table_reader(visits.visit_table),
        visits.VISITS_SQL,
    ),
}


def delete_last_commit(folder: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after writing the last batch."""
    commits_dir = Path(folder, "checkpoint/commits")
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def deliver_out_of_order(snapshot, staging, feeds, start, folder):
    """Stream the feeds in three batches that each span all load dates, forcing a replay on restart."""
    for batch_index in range(3):
        for feed in feeds:
            feed_df = snapshot.staged(feed)
            batch_df = feed_df.filter(
                F.pmod(F.hash(*feed_df.columns), F.lit(3)) == batch_index
            )
            batch_df.write.mode("append").partitionBy("ins_dt").parquet(
                staging.folder(feed)
            )
        start(*map(staging.stream, feeds), folder=folder).awaitTermination()
        delete_last_commit(folder)


@pytest.mark.parametrize("start", SINGLE_FEED_STREAMS)
def test_stream_matches_sql_with_out_of_order_data_and_replays(
    spark, staging, tmp_path, odd, start
):
    (feed, read_result, expected_sql), folder = SINGLE_FEED_STREAMS[start], str(
        tmp_path / "job"
    )
    deliver_out_of_order(Snapshot(spark, odd), staging, [feed], start, folder)
    assert_matches_sql(read_result(spark, folder), odd, expected_sql)


def test_matching_handles_either_side_arriving_first(spark, staging, tmp_path, odd):
    snapshot = Snapshot(spark, odd)
    folder = str(tmp_path / "job")
    regis_dim = build_registration_dim(
        filter_by_load_date(snapshot.registrations, RUN_DATE)
    )
    start = partial(matching.start_matching, regis_dim=regis_dim)
    deliver_out_of_order(snapshot, staging, [TRANSACTIONS, RECEIPTS], start, folder)
    assert_matches_sql(matching.read_matches(spark, folder), odd, matching.MATCHES_SQL)


def test_landed_files_are_staged_exactly_once_alongside_batch_history(
    spark, staging, tmp_path
):
    staging.backfill(RECEIPTS, receipts(make_receipt_row("old", on=november_date(12))))
    landing_dir = tmp_path / "landing"
    folder = str(tmp_path / "job")
    landing_dir.mkdir()
    for name in ("first", "second"):
        (landing_dir / f"{name}.csv").write_text(f"header\n{name}|L1\n{name}|L1\n")
        source = DelimitedSource(str(landing_dir), RECEIPT_COLUMNS)
        receipt_files.start_staging(
            source, staging, RUN_DATE, folder
        ).awaitTermination()
        delete_last_commit(folder)
    assert collect_multiset(staging.read(RECEIPTS), "ins_dt") == {
        (november_date(12),): 1,
        (RUN_DATE,): 4,
    }
    assert collect_multiset(
        staging.read(RECEIPTS, RUN_DATE), "sblp_transaction_id", "file_name"
    ) == {
        ("first", "first.csv"): 2,
        ("second", "second.csv"): 2,
    }


def land_receipt_file(folder: Path, name: str) -> DelimitedSource:
    """Write a single-receipt file atomically, as a file transfer would."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / ".incoming").write_text(f"header\n{name}|L1\n")
    (folder / ".incoming").rename(folder / f"{name}.csv")
    return DelimitedSource(str(folder), RECEIPT_COLUMNS)


def test_additional_streams_do_not_duplicate_or_drop_rows(staging, tmp_path):
    runs = [
        ("a", "one", 13),
        ("b [1]+%", "one", 13),
        ("c", "two", 13),
        ("d", "three", 14),
    ]
    runs.append(("e", "one", 14))
    for name, job, day in runs:
        source = land_receipt_file(tmp_path / "landing", name)
        folder = str(tmp_path / job)
        receipt_files.start_staging(
            source, staging, november_date(day), folder
        ).awaitTermination()
    staged_rows = collect_multiset(
        staging.read(RECEIPTS), "sblp_transaction_id", "file_name", "ins_dt"
    )
    assert staged_rows == collect_multiset(
        (name, f"{name}.csv", november_date(day)) for name, _, day in runs
    )


def test_running_stream_rolls_over_to_next_date_folder(staging, tmp_path):
    staging.replace(RECEIPTS, receipts(make_receipt_row("ingested")), november_date(12))
    land_receipt_file(tmp_path / f"landing/{november_date(12)}", "ingested")
    source = land_receipt_file(tmp_path / f"landing/{RUN_DATE}", "today")
    folder = str(tmp_path / "job")
    query = receipt_files.start_staging(
        source, staging, RUN_DATE, folder, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        land_receipt_file(tmp_path / f"landing/{november_date(14)}", "tomorrow")
        land_receipt_file(tmp_path / f"landing/{RUN_DATE}", "late")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_multiset(
        staging.read(RECEIPTS), "sblp_transaction_id", "ins_dt"
    ) == collect_multiset(
        [
            ("ingested", november_date(12)),
            ("today", RUN_DATE),
            ("late", RUN_DATE),
            ("tomorrow", november_date(14)),
        ]
    )


def test_stream_rejects_batch_ingested_run_date(staging, tmp_path):
    staging.replace(RECEIPTS, receipts(make_receipt_row("a")), RUN_DATE)
    source = land_receipt_file(tmp_path / "landing", "a")
    with pytest.raises(Exception, match="not staged by a stream"):
        receipt_files.start_staging(
            source, staging, RUN_DATE, str(tmp_path / "job")
        ).awaitTermination()


def test_points_correction_applies_once_despite_crash_between_upserts(
    spark, tmp_path, monkeypatch
):
    folder = str(tmp_path)
    original_upsert = KeyedTable.upsert

    def interrupt_before_versions_upsert(table, *args, **kwargs):
        if table.folder.endswith("versions"):
            raise KeyboardInterrupt
        original_upsert(table, *args, **kwargs)

    balances.book_batch(
        folder, transactions(transaction(1, "wrong", 10, on=november_date(12))), 0
    )
    correction_df = transactions(transaction(1, "right", -7))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(KeyedTable, "upsert", interrupt_before_versions_upsert)
        balances.book_batch(folder, correction_df, 1)
    balances.book_batch(folder, correction_df, 1)
    balances.book_batch(folder, correction_df, 2)
    assert collect_rows(balances.balance_table(spark, folder).read()) == [
        ("right", 1, -7, 0)
    ]


def test_late_event_merges_two_visits_in_running_stream(spark, staging, tmp_path):
    def after_noon(minutes, micros=0):
        return NOON + timedelta(minutes=minutes, microseconds=micros)

    folder = str(tmp_path / "job")
    initial_rows = [
        transaction(1, at=event_time)
        for event_time in (after_noon(0), after_noon(60), after_noon(90, 1))
    ]
    query = visits.start_visits(
        staging.stream(TRANSACTIONS), folder, every="100 milliseconds"
    )
    try:
        for load_date, rows, expected_count in [
            (november_date(12), initial_rows, 3),
            (RUN_DATE, [transaction(1, at=after_noon(30))], 2),
        ]:
            staging.replace(TRANSACTIONS, transactions(*rows), load_date)
            query.processAllAvailable()
            query.processAllAvailable()
            assert visits.visit_table(spark, folder).read().count() == expected_count
    finally:
        query.stop()
    assert sorted(collect_rows(visits.visit_table(spark, folder).read())) == [
        ("L1", after_noon(0), after_noon(60), 3),
        ("L1", after_noon(90, 1), after_noon(90, 1), 1),
    ]


def test_batch_updates_multi_month_visit_without_reading_other_partitions(
    spark, staging, tmp_path
):
    def stage_and_process(load_date, event_times):
        batch_df = transactions(
            *[transaction(1, at=event_time) for event_time in event_times]
        )
        staging.replace(TRANSACTIONS, batch_df, load_date)
        visits.start_visits(
            staging.stream(TRANSACTIONS), str(tmp_path / "job")
        ).awaitTermination()

    long_visit_times = [NOON + timedelta(minutes=30 * step) for step in range(4000)]
    january_time = NOON.replace(month=1)
    stage_and_process(november_date(12), [january_time, *long_visit_times[:-1]])
    january_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("job/rows/part=24241/*/*.parquet")
    }
    for path in january_files:
        path.write_bytes(b"corrupted for the test, so that reading it would fail")
    stage_and_process(RUN_DATE, [long_visit_times[2000], long_visit_times[-1]])
    for path, content in january_files.items():
        path.write_bytes(content)
    assert january_files and collect_multiset(
        visits.visit_table(spark, tmp_path / "job").read()
    ) == collect_multiset(
        [
            ("L1", january_time, january_time, 1),
            ("L1", long_visit_times[0], long_visit_times[-1], 4001),
        ]
    )
