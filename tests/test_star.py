from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stampbook.session import scoped_conf
from stampbook.star.dimensions import build_child_dim, build_registration_dim
from stampbook.star.fact import (
    TRANSACTION_FACT_SQL,
    export_fact_bulk_files,
    build_transaction_fact,
)
from stampbook.star.history import read_history, reload_history
from stampbook.star.member_months import build_member_months
from stampbook.star.product_bridge import build_product_bridge
from stampbook.star.receipt_verdicts import build_receipt_milestones
from tests.support import (
    RUN_DATE,
    collect_multiset,
    november_date,
    collect_rows,
    measure_peak_memory,
    make_receipt_row,
    receipts,
    make_registration_row,
    registrations,
    fetch_sql_rows,
    transaction,
    transactions,
)


def test_only_registration_dim_deduplicates_country_codes_numerically():
    country_codes = ("1", "01", "1", "x", "")
    registrations_df = registrations(
        *[make_registration_row("C1", country=code) for code in country_codes]
    )
    assert collect_multiset(
        build_registration_dim(registrations_df), "cty_code"
    ) == collect_multiset([(1,), (None,)])
    assert collect_multiset(
        build_child_dim(registrations_df), "regis_cty_code"
    ) == collect_multiset(zip(["1", "01", "x", ""]))


def test_fact_row_has_expected_column_values():
    activity_ts = datetime(2020, 5, 6, 7, 8, 9, 999999)
    fact_df = build_transaction_fact(
        transactions(transaction(7, points=35, value="7.25", at=activity_ts)),
        receipts(make_receipt_row(" 007 ", products="a,,b", code="+9000000000")),
        build_registration_dim(registrations(make_registration_row("C1"))),
        RUN_DATE,
    )
    assert collect_rows(fact_df.drop("rtl_txn_key")) == [
        (
            "7",
            3,
            35,
            0,
            Decimal("7.25"),
            -1,
            "RECEIPT",
            activity_ts,
            date(2020, 5, 6),
            7,
            8,
            9,
            "-1",
            "C1",
        )
        + (
            "@NULL@",
            "@NULL@",
            "10",
            "d1",
            "ios",
            "a,,b",
            "APPROVED",
            9_000_000_000,
            RUN_DATE,
        )
    ]


def test_fact_filters_transactions_by_receipt_load_date():
    same_day = 1
    other_day_only = 2
    both_days = 3
    no_receipt = 4
    loaded_earlier = 5
    sales_rows = [
        transaction(n) for n in (same_day, other_day_only, both_days, no_receipt, None)
    ]
    receipt_rows = [
        make_receipt_row("1"),
        make_receipt_row("2", on=november_date(14)),
        make_receipt_row("3"),
        make_receipt_row("3", on=november_date(12)),
    ]
    fact_df = build_transaction_fact(
        transactions(*sales_rows, transaction(loaded_earlier, on=november_date(12))),
        receipts(
            *receipt_rows,
            make_receipt_row("4.0"),
            make_receipt_row(None),
            make_receipt_row("5"),
        ),
        build_registration_dim(registrations()),
        RUN_DATE,
    )
    assert collect_multiset(fact_df, "txn_id", "txn_item_qty") == collect_multiset(
        [("1", 2), ("3", 2), ("4", -1), (None, -1)]
    )


def test_duplicates_and_shared_cards_fan_out_fact_rows_with_unique_keys():
    registrations_df = registrations(
        make_registration_row("C1"),
        make_registration_row("C2"),
        make_registration_row("C3", card=None),
    )
    fact_df = build_transaction_fact(
        transactions(transaction(1), transaction(1)),
        receipts(
            make_receipt_row("1"),
            make_receipt_row("1"),
            make_receipt_row("1", card=None),
            make_receipt_row("1", card="l1"),
        ),
        build_registration_dim(registrations_df),
        RUN_DATE,
    )
    assert collect_multiset(fact_df, "cnsm_id") == {("C1",): 4, ("C2",): 4, (None,): 4}
    assert len(collect_multiset(fact_df, "rtl_txn_key")) == 12


@pytest.mark.parametrize("flooded", ["transactions", "receipts", "holders"])
def test_fact_partitions_stay_balanced_with_skewed_join_key(
    spark, like_a_cluster, flooded
):
    feeds = {
        "transactions": transactions(transaction(1)),
        "receipts": receipts(make_receipt_row("1")),
        "holders": build_registration_dim(registrations(make_registration_row("C1"))),
    }
    skewed_df = spark.range(30_000, numPartitions=32).crossJoin(
        F.broadcast(feeds[flooded])
    )
    feeds[flooded] = skewed_df.drop("id")
    with scoped_conf(spark, {"spark.sql.shuffle.partitions": 16}):
        partition_sizes = collect_multiset(
            build_transaction_fact(*feeds.values(), RUN_DATE), F.spark_partition_id()
        )
    assert (
        partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 30_000 / 4
    )


def test_reload_history_overwrites_only_given_dates(spark, tmp_path):
    history_dir = str(tmp_path)
    registrations_df = registrations(make_registration_row("C1", on=november_date(10)))
    sales_df = transactions(
        *[transaction(n, on=november_date(n)) for n in (10, 11, 12)]
    )
    reload_history(history_dir, sales_df, receipts(), registrations_df)
    original_rows = collect_rows(
        read_history(spark, history_dir).filter("txn_id = '12'")
    )

    receipts_df = receipts(
        *[
            make_receipt_row(txn_id, on=november_date(10))
            for txn_id in ("10", "11", "12")
        ]
    )
    reload_history(
        history_dir,
        sales_df,
        receipts_df,
        registrations_df,
        dates=[november_date(10), november_date(11)],
    )
    history_df = read_history(spark, history_dir)
    assert collect_multiset(history_df, "txn_id", "cnsm_id") == collect_multiset(
        [("10", "C1"), ("12", None)]
    )
    assert collect_rows(history_df.filter("txn_id = '12'")) == original_rows


def test_bridge_explodes_latest_product_list():
    receipt_rows = [
        make_receipt_row("1", products="z", on=november_date(12)),
        make_receipt_row("01", products=", b ,a,b"),
    ]
    receipt_rows += [
        make_receipt_row("1", products=None, on=november_date(14)),
        make_receipt_row("2", products=" , "),
        make_receipt_row("x"),
    ]
    assert collect_multiset(
        build_product_bridge(receipts(*receipt_rows))
    ) == collect_multiset([(1, "b", 2, 1, RUN_DATE), (1, "a", 1, 2, RUN_DATE)])


def test_bridge_peak_memory_does_not_grow_with_exploded_row_count(like_a_cluster):
    def measure_bridge_memory(distinct: int) -> int:
        products = ",".join(f"p{n % distinct:03d}" for n in range(500))
        receipts_df = receipts(
            *[make_receipt_row(str(n), products=products) for n in range(200)]
        )
        return measure_peak_memory(build_product_bridge(receipts_df))

    assert 0 < measure_bridge_memory(distinct=500) <= measure_bridge_memory(distinct=1)


def test_bridge_counts_duplicates_in_long_product_list():
    products = ",".join(f"p{n % 40_000}" for n in range(100_000))
    expected = [
        (1, f"p{n}", 3 if n < 20_000 else 2, n + 1, RUN_DATE) for n in range(40_000)
    ]
    assert collect_multiset(
        build_product_bridge(receipts(make_receipt_row("1", products=products)))
    ) == collect_multiset(expected)


def test_fact_export_round_trip_reads_null_markers_as_nulls(spark, snapshot):
    expected = [
        [None if value == "@NULL@" else value for value in row]
        for row in fetch_sql_rows(snapshot, TRANSACTION_FACT_SQL)
    ]
    exported_df = export_fact_bulk_files(spark, snapshot)
    assert collect_multiset(exported_df.drop("rtl_txn_key")) == collect_multiset(
        expected
    )
    assert len(collect_multiset(exported_df, "rtl_txn_key")) == len(expected)


def test_balance_carries_forward_through_inactive_months():
    entries = [(8, 31, 50), (10, 1, -20), (10, 2, 5), (11, 14, 999)]
    sales_rows = [
        transaction(txn_id, points=points, at=datetime(2020, month, day, 23, 59))
        for txn_id, (month, day, points) in enumerate(entries)
    ]
    member_months_df = build_member_months(
        transactions(*sales_rows), as_of=RUN_DATE
    ).drop("internal_member_id")
    assert sorted(collect_rows(member_months_df)) == [
        (date(2020, 8, 1), 1, 1, 50, 0, 0, 50, 0),
        (date(2020, 9, 1), 0, 0, 0, 0, 50, 50, 1),
        (date(2020, 10, 1), 2, 2, 5, 20, 50, 35, 0),
        (date(2020, 11, 1), 0, 0, 0, 0, 35, 35, 1),
    ]


def test_receipt_milestones_track_latest_approval_or_rejection():
    status_history = [
        ("PENDING", 10),
        ("APPROVED", 12),
        ("REJECTED", 14),
        ("APPROVED", 14),
        ("PENDING", 15),
    ]
    receipt_rows = [
        make_receipt_row("01", status=status, on=november_date(day))
        for status, day in status_history
    ]
    receipt_rows += [make_receipt_row("2", status="PENDING"), make_receipt_row("x")]
    sales_df = transactions(
        transaction(1), transaction(1, on=november_date(11)), transaction(3)
    )
    assert sorted(
        collect_rows(build_receipt_milestones(receipts(*receipt_rows), sales_df))
    ) == [
        (
            1,
            5,
            november_date(11),
            november_date(10),
            november_date(10),
            november_date(14),
            "REJECTED",
            2,
            True,
        ),
        (2, 1, None, RUN_DATE, RUN_DATE, None, None, None, False),
    ]
