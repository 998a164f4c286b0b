from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stampbook.feeds import ADDRESSES, RECEIPTS, REGISTRATIONS, TRANSACTIONS
from stampbook.maintenance import late_receipts
from stampbook.maintenance.archive import archive_before
from stampbook.maintenance.card_holders import (
    join_holders_as_of,
    build_placeholder_members,
)
from stampbook.maintenance.child_changes import compute_child_changes
from stampbook.maintenance.compaction import (
    compact_feed,
    compact_transactions,
    get_data_file_stats,
)
from stampbook.maintenance.consumers import (
    build_consumer_history,
    get_consumer_table,
    merge_extracts,
)
from stampbook.maintenance.erasure import (
    IncompleteErasureError,
    TooManyDepartures,
    erase_departed,
)
from stampbook.maintenance.transactions import merge_delivery, open_transaction_table
from stampbook.snapshot import Snapshot
from stampbook.star.dimensions import build_registration_dim
from stampbook.star.fact import build_transaction_fact
from stampbook.storage import files
from stampbook.storage.scratch import get_shared_root
from stampbook.storage.staging import Staging
from tests.support import (
    RUN_DATE,
    addresses,
    collect_multiset,
    november_date,
    collect_rows,
    make_receipt_row,
    receipts,
    make_registration_row,
    registrations,
    transaction,
    transactions,
)


def test_merge_delivery_is_idempotent(spark, tmp_path):
    table = open_transaction_table(spark, tmp_path)
    merge_delivery(
        table,
        transactions(*[transaction(n, value=None) for n in (1, 2, 3)]),
        november_date(1),
    )
    delivery_df = transactions(
        transaction(2, value=None),
        transaction(3, member=None),
        transaction(4),
        transaction(None),
    )
    merge_delivery(table, delivery_df, november_date(2))
    expected = [
        (*transaction(1, value=None, on=november_date(1)), "kept"),
        (*transaction(2, value=None, on=november_date(1)), "unchanged"),
        (*transaction(3, member=None, on=november_date(2)), "updated"),
        (*transaction(4, on=november_date(2)), "inserted"),
    ]
    assert collect_multiset(table.read()) == collect_multiset(expected)
    merge_delivery(table, delivery_df, november_date(3))
    assert collect_multiset(table.read().drop("outcome")) == collect_multiset(
        row[:-1] for row in expected
    )


def test_merge_delivery_writes_only_delivered_rows(spark, tmp_path):
    table = open_transaction_table(spark, tmp_path)
    merge_delivery(
        table, transactions(*map(transaction, [*range(100), 2**30])), november_date(1)
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    merge_delivery(
        table,
        transactions(transaction(5, points=1), transaction(200)),
        november_date(2),
    )
    files_after = set(tmp_path.rglob("*.parquet"))
    assert (
        files_before < files_after
        and spark.read.parquet(*map(str, files_after - files_before)).count() == 2
    )
    assert collect_multiset(table.read(), "outcome") == {
        ("kept",): 100,
        ("updated",): 1,
        ("inserted",): 1,
    }


def test_consumer_keys_are_stable_across_replayed_and_late_extracts(spark, tmp_path):
    table = get_consumer_table(spark, tmp_path)
    merge_extracts(
        table,
        registrations(
            *[make_registration_row(c, on=november_date(11)) for c in ("stays", "goes")]
        ),
    )
    table.replace(table.read().withColumn("regis_key", F.upper("cnsm_id")))
    latest_df = registrations(
        make_registration_row("stays", city=None), make_registration_row("joins")
    )
    for extract_df in (
        latest_df,
        latest_df,
        registrations(make_registration_row("stays", city="Old", on=november_date(10))),
    ):
        merge_extracts(table, extract_df)
    columns = ["cnsm_id", "regis_city", "first_seen", "last_seen", "is_active"]
    assert collect_multiset(table.read(), *columns) == collect_multiset(
        [
            ("stays", None, november_date(10), RUN_DATE, True),
            ("goes", "Ash", november_date(11), november_date(11), False),
            ("joins", "Ash", RUN_DATE, RUN_DATE, True),
        ]
    )
    assert {("STAYS",), ("GOES",)} < set(collect_rows(table.read(), "regis_key"))


def test_consumer_history_closes_version_on_change_or_absence():
    city_by_day = {1: "Ash", 3: "Ash", 4: "Elm", 5: "Ash", 7: "Ash"}
    rows = [
        make_registration_row("C1", city=city, on=november_date(n))
        for n, city in city_by_day.items()
    ]
    history_df = build_consumer_history(
        registrations(*rows, make_registration_row(None, on=november_date(6)))
    )
    assert sorted(
        collect_rows(history_df, "version_no", "regis_city", "valid_from", "valid_to")
    ) == [
        (1, "Ash", november_date(1), november_date(4)),
        (2, "Elm", november_date(4), november_date(5)),
        (3, "Ash", november_date(5), november_date(6)),
        (4, "Ash", november_date(7), None),
    ]


def test_child_missing_from_one_extract_is_deleted_then_reinserted():
    child_by_day = {1: "K", 3: None, 4: "K"}
    rows = [
        make_registration_row("C1", child=child, on=november_date(n))
        for n, child in child_by_day.items()
    ]
    assert collect_multiset(
        compute_child_changes(registrations(*rows)), "ins_dt", "child_id", "change_type"
    ) == collect_multiset(
        [(november_date(3), "K", "delete"), (november_date(3), None, "insert")]
        + [(november_date(4), "K", "insert"), (november_date(4), None, "delete")]
    )


def test_receipts_resolve_to_last_known_holder_or_placeholder():
    consumer_days = [("C2", 2), ("C1", 2), ("C1", 2), ("C3", 5)]
    holders_df = registrations(
        *[
            make_registration_row(consumer, on=november_date(n))
            for consumer, n in consumer_days
        ]
    )
    receipts_df = receipts(
        *[make_receipt_row(str(n), on=november_date(n)) for n in (1, 2, 4, 5)]
    )
    assert collect_multiset(
        join_holders_as_of(receipts_df, holders_df),
        "ins_dt",
        "extract_dt",
        "cnsm_id",
        "holders",
    ) == collect_multiset(
        [
            (november_date(1), None, None, 0),
            (november_date(2), november_date(2), "C1", 2),
        ]
        + [
            (november_date(4), november_date(2), "C1", 2),
            (november_date(5), november_date(5), "C3", 1),
        ]
    )
    placeholders_df = build_placeholder_members(receipts_df, holders_df).drop(
        "regis_key"
    )
    assert collect_rows(placeholders_df) == [
        ("L1", 2, november_date(1), november_date(4), november_date(2), "C1")
    ]


def test_late_receipt_merge_is_idempotent_and_preserves_keys(spark, tmp_path):
    table = late_receipts.get_repairable_fact_table(spark, tmp_path)
    transactions_df = transactions(transaction(1), transaction(2), transaction(3))
    receipt_rows = [
        make_receipt_row("1"),
        make_receipt_row("2", on=november_date(14)),
        make_receipt_row("2", on=november_date(14)),
    ]
    regis_dim = build_registration_dim(registrations(make_registration_row("C1")))

    def merge_and_collect(rows):
        late_receipts.merge_cross_date_receipts(
            table, transactions_df, receipts(*rows), regis_dim, RUN_DATE
        )
        return collect_multiset(table.read())

    late_receipts.load_daily_fact(
        table, transactions_df, receipts(*receipt_rows), regis_dim, RUN_DATE
    )
    initial_rows = collect_multiset(table.read())
    merged_rows = merge_and_collect(receipt_rows)
    assert initial_rows < merged_rows and (
        initial_rows.total(),
        merged_rows.total(),
    ) == (2, 4)
    assert merge_and_collect(receipt_rows) == merged_rows

    merge_and_collect([*receipt_rows, make_receipt_row("3", on=november_date(15))])
    assert collect_multiset(
        table.read(), "txn_id", "receipt_ins_dt"
    ) == collect_multiset(
        [
            ("1", RUN_DATE),
            ("2", november_date(14)),
            ("2", november_date(14)),
            ("3", november_date(15)),
        ]
    )


@pytest.fixture
def with_a_departure(staging):
    departed_rows = [
        make_registration_row("left", card=card, on=november_date(12))
        for card in ("own", "shared")
    ]
    staging.backfill(
        REGISTRATIONS,
        registrations(*departed_rows, make_registration_row("stays", card="shared")),
    )
    staging.backfill(
        TRANSACTIONS, transactions(transaction(1, "own"), transaction(2, "shared"))
    )
    staging.backfill(
        RECEIPTS,
        receipts(
            make_receipt_row("1", "own"),
            make_receipt_row("2", "shared", on=november_date(12)),
        ),
    )
    address_rows = [
        (consumer, "North", "Ash", "1 Oak Row", None)
        for consumer in ("left", "unknown")
    ]
    staging.replace(ADDRESSES, addresses(*address_rows), RUN_DATE)
    return staging


def test_erasure_preserves_amounts_and_shared_cards(with_a_departure):
    staging = with_a_departure
    assert sorted(collect_rows(erase_departed(staging))) == [
        ("address_documents", 2, 1, 1),
        ("staged_receipts", 2, 1, 2),
        ("staged_registrations", 3, 2, 1),
        ("staged_transactions", 2, 1, 2),
    ]
    assert collect_rows(staging.read(REGISTRATIONS), "regis_cnsm_id") == [("stays",)]
    assert collect_rows(staging.read(ADDRESSES), "consumer_id") == [("unknown",)]
    assert collect_multiset(staging.read(TRANSACTIONS)) == collect_multiset(
        [transaction(1, None), transaction(2, "shared")]
    )
    assert collect_rows(staging.read(RECEIPTS, RUN_DATE)) == [
        make_receipt_row("1", card=None, device=None)
    ]
    assert set(collect_rows(erase_departed(staging), "rows_erased")) == {(0,)}


def test_erasure_aborts_without_changes_when_departures_exceed_limit(with_a_departure):
    with pytest.raises(TooManyDepartures):
        erase_departed(with_a_departure, at_most=0)
    assert with_a_departure.read(ADDRESSES).count() == 2


def test_erasure_removes_departed_ids_from_scratch_storage(spark, with_a_departure):
    scratch_dir = f"{get_shared_root(spark)}/stampbook"
    files_before = files.names(spark, scratch_dir)
    erase_departed(with_a_departure)
    assert files.names(spark, scratch_dir) == files_before


def test_erasure_raises_when_departed_ids_remain(with_a_departure, monkeypatch):
    monkeypatch.setattr(with_a_departure, "rewrite", lambda *_: None)
    with pytest.raises(IncompleteErasureError):
        erase_departed(with_a_departure)


def test_compaction_merges_small_files_and_skips_compact_partitions(staging):
    rows = [transaction(n % 5, on=november_date(12)) for n in range(12)]
    staging.backfill(TRANSACTIONS, transactions(*rows).coalesce(1).repartition(4))
    staging.replace(
        TRANSACTIONS, transactions(transaction(None, value=None)).coalesce(1), RUN_DATE
    )
    compact_partition_files = staging.read(TRANSACTIONS, RUN_DATE).inputFiles()
    assert collect_multiset(compact_transactions(staging)) == collect_multiset(
        [
            (november_date(12), 12, 5, Decimal(12), 4, 1),
            (RUN_DATE, 1, 0, Decimal(0), 1, 1),
        ]
    )
    assert staging.read(TRANSACTIONS, RUN_DATE).inputFiles() == compact_partition_files


def test_compaction_derives_file_count_from_partition_size(spark, staging, medium):
    transactions_df = Snapshot(spark, medium).transactions
    staging.backfill(TRANSACTIONS, transactions_df.repartition(8))
    bytes_by_date = dict(
        collect_rows(get_data_file_stats(staging, TRANSACTIONS), "ins_dt", "bytes")
    )
    compact_feed(staging, TRANSACTIONS, target_bytes=60_000)
    file_counts = dict(
        collect_rows(get_data_file_stats(staging, TRANSACTIONS), "ins_dt", "files")
    )
    assert file_counts == {
        date: -(-size // 60_000) for date, size in bytes_by_date.items()
    }
    assert file_counts[RUN_DATE] > 1
    assert collect_multiset(staging.read(TRANSACTIONS)) == collect_multiset(
        transactions_df
    )


@pytest.mark.parametrize(
    "rewrite", [erase_departed, partial(compact_feed, feed=RECEIPTS)]
)
def test_rewrites_preserve_columns_added_by_schema_evolution(with_a_departure, rewrite):
    staging = with_a_departure
    evolved_df = receipts(make_receipt_row("3", "own")).withColumn("store", F.lit("S1"))
    staging.append(RECEIPTS, evolved_df, RUN_DATE, "wider")
    staging.replace(RECEIPTS, receipts(make_receipt_row("4")), november_date(14))
    rewrite(staging)
    stored_df = staging.spark.read.parquet(staging.folder(RECEIPTS), mergeSchema=True)
    assert collect_multiset(stored_df, "store") == {("S1",): 1, (None,): 3}


def test_interrupted_archive_resumes_without_data_loss_or_fact_changes(
    spark, staging, tmp_path, monkeypatch
):
    def delete_file_and_interrupt(feed, load_date):
        next(Path(staging.folder(feed, load_date)).glob("*.parquet")).unlink()
        raise KeyboardInterrupt

    old_rows = [make_receipt_row("1", on=november_date(10))] * 40
    archive = Staging(spark, tmp_path / "archive")
    staging.backfill(
        RECEIPTS, receipts(*old_rows, make_receipt_row("2")).repartition(3)
    )
    retained_files = set(Path(staging.folder(RECEIPTS, RUN_DATE)).iterdir())
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(staging, "give_up", delete_file_and_interrupt)
        archive_before(staging, archive, [RECEIPTS], RUN_DATE)
    for _ in range(2):
        archive_before(staging, archive, [RECEIPTS], RUN_DATE)
        assert collect_multiset(archive.read(RECEIPTS)) == collect_multiset(old_rows)
        assert collect_rows(staging.read(RECEIPTS)) == [make_receipt_row("2")]
    assert set(Path(staging.folder(RECEIPTS, RUN_DATE)).iterdir()) == retained_files
    assert not staging.is_delivered(RECEIPTS, november_date(10))

    transactions_df = transactions(*map(transaction, (1, 2, 3)))
    regis_dim = build_registration_dim(registrations())
    fact_df = build_transaction_fact(
        transactions_df, staging.read_for_load(RECEIPTS), regis_dim, RUN_DATE
    )
    assert collect_multiset(fact_df, "txn_id") == collect_multiset(zip("23"))
