from datetime import date, datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from stampbook.reports import estimates
from stampbook.reports.activity import count_daily_active_members
from stampbook.reports.points import (
    build_points_ledger,
    compute_unspent_points_by_month,
)
from stampbook.reports.products import find_products_bought_together
from stampbook.reports.profiles import build_consumer_profiles
from stampbook.reports.rfm import compute_rfm_scores
from stampbook.sql_fragments import CURRENT_TRANSACTIONS
from stampbook.storage.scratch import materialize
from tests.support import (
    RUN_DATE,
    NOON,
    addresses,
    collect_multiset,
    november_date,
    create_df,
    collect_rows,
    make_receipt_row,
    receipts,
    make_registration_row,
    registrations,
    count_shuffled_rows,
    fetch_sql_rows,
    transaction,
    transactions,
)


def test_ledger_applies_corrections_and_breaks_ties_by_id():
    rows = [
        transaction(2, points=99, on=november_date(12)),
        transaction(2, points=-30),
        transaction(1),
    ]
    rows += [
        transaction(3, points=None),
        transaction(4, on=november_date(12)),
        transaction(4, member=None),
    ]
    ledger_df = build_points_ledger(transactions(*rows))
    assert sorted(
        collect_rows(ledger_df, "entry_no", "app_transaction_id", "balance")
    ) == [
        (1, 1, 10),
        (2, 2, -20),
        (3, 3, -20),
    ]


def test_ledger_shuffles_entries_twice_and_splits_hot_key(spark, like_a_cluster):
    row_count = 40_000
    is_hot_key = F.col("id") % 2 == 0
    columns = {
        "app_transaction_id": F.col("id"),
        "internal_member_id": F.when(is_hot_key, "guest").otherwise(
            (F.col("id") % 999).cast("string")
        ),
        "transaction_point_value": (F.col("id") % 7 - 3).cast("int"),
        "activity_timestamp": F.col("activity_timestamp")
        + F.make_dt_interval(F.col("id") % 101),
    }
    sales_df = (
        spark.range(row_count)
        .crossJoin(transactions(transaction(0)))
        .withColumns(columns)
    )
    sales_df = materialize(sales_df.drop("id"), "sales")
    member_window = Window.partitionBy("internal_member_id").orderBy(
        "activity_timestamp", sales_df[0]
    )
    running_totals = F.count("*").over(member_window), F.sum(
        "transaction_point_value"
    ).over(member_window)
    ledger_df = build_points_ledger(sales_df)
    assert collect_multiset(
        ledger_df, ledger_df[0], "entry_no", "balance"
    ) == collect_multiset(sales_df, sales_df[0], *running_totals)
    assert (
        max(
            collect_multiset(
                ledger_df, F.spark_partition_id(), F.col("entry_no") > 0
            ).values()
        )
        < 0.35 * row_count
    )
    assert count_shuffled_rows(ledger_df) < 2.05 * row_count


def test_points_are_spent_fifo_per_member_regardless_of_spend_date():
    entries = [
        ("A", 1, -15),
        ("A", 2, 10),
        ("A", 3, 10),
        ("B", 2, 5),
        ("C", 3, 1),
        ("C", 4, -50),
    ]
    rows = [
        transaction(txn_id, member, points, at=datetime(2020, month, 9))
        for txn_id, (member, month, points) in enumerate(entries)
    ]
    assert sorted(
        collect_rows(compute_unspent_points_by_month(transactions(*rows)))
    ) == [
        (date(2020, 2, 1), 15, 5, 2, 1),
        (date(2020, 3, 1), 11, 5, 2, 1),
    ]


def test_tied_values_get_equal_rfm_scores():
    rows = [transaction(n, f"L{n}", value=value) for n, value in enumerate("11123")]
    assert sorted(
        collect_rows(
            compute_rfm_scores(transactions(*rows), RUN_DATE), "m_score", "f_score"
        )
    ) == [
        *[(1, 1)] * 3,
        (4, 1),
        (5, 1),
    ]


def test_inactive_days_count_toward_rolling_windows():
    activity = [("A", 0), ("B", 6), ("B", 7), ("B", 29), ("B", 30)]
    rows = [
        transaction(None, member, at=NOON + timedelta(day_offset))
        for member, day_offset in activity
    ]
    counts = [
        row[1:]
        for row in sorted(collect_rows(count_daily_active_members(transactions(*rows))))
    ]
    assert counts == [
        (1, 1, 1, 1),
        (1, 2, 2, 1),
        (1, 1, 2, 0),
        (1, 1, 2, 0),
        (1, 1, 1, 0),
    ]


def test_itemset_min_support_is_inclusive_and_baskets_span_receipts():
    receipt_rows = [
        make_receipt_row(str(n), products=products)
        for n in range(10)
        for products in ("a,b,a", "c")
    ]
    receipt_rows += [make_receipt_row(str(n), products="x,y") for n in range(10, 19)]
    receipt_rows += [make_receipt_row("19", products="x")]
    assert collect_multiset(
        find_products_bought_together(receipts(*receipt_rows)),
        "product_set",
        "baskets",
        "lift",
    ) == collect_multiset(
        [("a,b", 10, 2.0), ("a,c", 10, 2.0), ("b,c", 10, 2.0), ("a,b,c", 10, 4.0)]
    )


def test_itemset_mining_handles_basket_with_all_frequent_products():
    products = [f"p{n:04}" for n in range(1500)]
    receipt_rows = [
        make_receipt_row(str(n), products=product) for n, product in enumerate(products)
    ]
    receipt_rows += [
        make_receipt_row("-1", products=",".join(products)),
        make_receipt_row("-2", products="p1499,p0000"),
    ]
    itemsets_df = find_products_bought_together(
        receipts(*receipt_rows), min_baskets=2, one_in=10_000
    )
    assert collect_rows(itemsets_df, "product_set", "baskets") == [("p0000,p1499", 2)]


def test_profiles_count_distinct_devices_across_cards_with_hot_shared_card():
    registration_rows = [
        make_registration_row(f"C{n}", "GUEST") for n in range(20_000)
    ] + [make_registration_row("C0", "own")]
    receipt_rows = [
        make_receipt_row("1", "GUEST", device=f"d{n}") for n in range(20_000)
    ]
    receipt_rows += [
        make_receipt_row("1", "own", device=device)
        for device in ("d1", "private", None)
    ]
    profiles_df = build_consumer_profiles(
        registrations(*registration_rows),
        addresses(),
        transactions(),
        receipts(*receipt_rows),
    )
    assert collect_multiset(profiles_df, "cards", "devices") == {
        (1, 20_000): 19_999,
        (2, 20_001): 1,
    }


def assert_member_counts_close(estimated, exact):
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert all(
            abs(a - b) <= max(0.03 * b, 2)
            for a, b in zip(estimated_row[2:], exact_row[2:])
        )


def test_approx_active_members_are_close_to_exact_counts(spark, snapshot):
    exact_sql = """
        WITH active AS (
            SELECT internal_member_id AS member,
                   date_trunc('month', activity_timestamp)::DATE AS month
            FROM staged_transactions WHERE member NOTNULL AND activity_timestamp NOTNULL
        )
        SELECT month, count(*), count(DISTINCT member),
               (SELECT count(DISTINCT member) FROM active earlier
                WHERE earlier.month <= active.month AND year(earlier.month) = year(active.month))
        FROM active GROUP BY month ORDER BY month
    """
    estimated = sorted(collect_rows(estimates.approx_active_members(spark, snapshot)))
    assert_member_counts_close(estimated, fetch_sql_rows(snapshot, exact_sql))


def test_high_cardinality_sketches_merge_across_loads_and_reloads(staging):
    rows = [transaction(1, f"L{n}", on=november_date(12)) for n in range(30_000)]
    rows += [transaction(1, f"L{n}") for n in range(20_000, 50_000)]
    for load_date in (november_date(12), RUN_DATE, RUN_DATE):
        estimates.store_member_sketches(staging, transactions(*rows), load_date)
    exact = [(date(2020, 6, 1), 60_000, 50_000, 50_000)]
    assert_member_counts_close(
        collect_rows(estimates.estimate_monthly_members(staging)), exact
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, snapshot):
    exact_sql = f"""
        SELECT date_trunc('month', activity_timestamp)::DATE, transaction_external_reference,
               list(transaction_retail_value)
        FROM ({CURRENT_TRANSACTIONS})
        WHERE transaction_retail_value > 0 AND activity_timestamp NOTNULL GROUP BY 1, 2
    """
    groups = {
        (month, kind): values
        for month, kind, values in fetch_sql_rows(snapshot, exact_sql)
    }
    estimated = collect_rows(estimates.approx_spend_quantiles(spark, snapshot))
    assert collect_multiset(row[:3] for row in estimated) == collect_multiset(
        (*key, len(v)) for key, v in groups.items()
    )
    for month, kind, row_count, *quantiles in estimated:
        values = groups[month, kind]
        for probability, quantile in zip(estimates.QUANTILES.values(), quantiles):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.001) * row_count + 1
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.001) * row_count - 1
            )


def test_approx_hot_keys_match_exact_heavy_hitters(spark, snapshot):
    exact_sql = """
        WITH cells (name, cell) AS (
            SELECT 'internal_member_id', internal_member_id FROM staged_transactions
            UNION ALL SELECT 'loyalty_id', loyalty_id FROM staged_receipts
            UNION ALL SELECT 'mobile_uid', mobile_uid FROM staged_receipts
        )
        SELECT name, cell, count(*), sum(count(*)) OVER (PARTITION BY name) AS total
        FROM cells WHERE cell NOTNULL GROUP BY name, cell QUALIFY count(*) * 200 >= total
    """
    assert collect_multiset(
        estimates.approx_hot_keys(spark, snapshot)
    ) == collect_multiset(fetch_sql_rows(snapshot, exact_sql))


def test_heavy_hitter_at_frequency_threshold_is_found_among_rare_keys():
    keys = [{0: "at", 1: "under"}.get(n % 200, str(n)) for n in range(2, 40_001)] + [
        "last",
        None,
    ]
    heavy_hitters_df = estimates.find_heavy_hitters(
        create_df("card string", zip(keys)).repartition(7), "card"
    )
    assert collect_rows(heavy_hitters_df) == [("card", "at", 200, 40_000)]
