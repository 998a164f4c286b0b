from datetime import timedelta
from random import Random

from stampbook.abuse import rings
from stampbook.abuse.anomalies import (
    FEATURES,
    compute_anomaly_scores,
    member_anomaly_scores,
)
from stampbook.abuse.bursts import detect_bursts
from stampbook.abuse.resubmissions import find_repeated_baskets
from stampbook.abuse.rings import compute_distance_to_flagged
from stampbook.snapshot import Snapshot
from stampbook.sql_fragments import CURRENT_TRANSACTIONS
from stampbook.storage.scratch import materialize
from tests.support import (
    NOON,
    collect_multiset,
    collect_rows,
    make_receipt_row,
    receipts,
    count_shuffled_rows,
    fetch_sql_rows,
    transaction,
    transactions,
)


def test_resubmission_requires_distinct_ids_and_ignores_product_order():
    receipt_rows = [
        make_receipt_row("1", products="b,a,a"),
        make_receipt_row("2", "L2", "a, b,a,"),
    ]
    receipt_rows += [make_receipt_row("3", products="a,b")]
    receipt_rows += [
        make_receipt_row(raw_id, products="x,y,z") for raw_id in ("4", "04")
    ]
    assert collect_rows(find_repeated_baskets(receipts(*receipt_rows))) == [
        ("d1", "a,a,b", 2, 1, 2, 2)
    ]


def test_bursts_match_brute_force_for_high_volume_card(like_a_cluster):
    rng = Random(0)
    timestamps = [
        NOON
        + timedelta(minutes=rng.randrange(0, 900, 5), microseconds=rng.randrange(2))
        for _ in range(400)
    ]
    windows = [
        [
            n
            for n, ts in enumerate(timestamps)
            if window_end - timedelta(minutes=10) <= ts <= window_end
        ]
        for window_end in timestamps
    ]
    expected = [
        (n, len(window), sum(window))
        for n, window in enumerate(windows)
        if len(window) >= 5
    ]
    bursts_df = detect_bursts(
        transactions(
            *[transaction(n, points=n, at=ts) for n, ts in enumerate(timestamps)]
        )
    )
    assert collect_multiset(
        bursts_df, "app_transaction_id", "window_transactions", "window_points"
    ) == collect_multiset(expected)


def test_finds_nearest_flagged_card_through_chains_and_high_degree_devices():
    chain = ["Z", "c1", "c2", "c3", "c4", "c5", "A"]
    edges = [
        (card, f"d{n + offset}") for n, card in enumerate(chain) for offset in (0, 1)
    ]
    receipt_rows = [
        make_receipt_row("1", card, device=device) for card, device in edges
    ]
    receipt_rows += [
        make_receipt_row("1", card, device="", status="FLAGGED")
        for card in ("Z", "A", "alone")
    ]
    kiosk_cards = [f"k{n}" for n in range(20_000)]
    receipt_rows += [
        make_receipt_row("1", card, device="kiosk") for card in ["c3", *kiosk_cards]
    ]
    receipt_rows += [
        make_receipt_row("1", "apart", device=""),
        make_receipt_row("1", None, device="d1"),
    ]
    expected = [
        ("Z", 0, "Z"),
        ("c1", 1, "Z"),
        ("c2", 2, "Z"),
        ("c3", 3, "A"),
        ("c4", 2, "A"),
    ]
    expected += [("c5", 1, "A"), ("A", 0, "A"), ("alone", 0, "alone")]
    expected += [(card, 4, "A") for card in kiosk_cards]
    assert collect_multiset(
        compute_distance_to_flagged(receipts(*receipt_rows))
    ) == collect_multiset(expected)


def test_each_hop_shuffles_frontier_but_not_edges(like_a_cluster, monkeypatch):
    shuffle_counts = []

    def materialize_spy(df, label):
        if label == "ring":
            shuffle_counts.append(count_shuffled_rows(df))
        return materialize(df, label)

    monkeypatch.setattr(rings, "materialize", materialize_spy)
    receipt_rows = [
        make_receipt_row("1", f"c{n // 2}", device=f"d{(n + 1) // 2}")
        for n in range(4000)
    ]
    flagged_row = make_receipt_row("1", "c0", status="FLAGGED")
    distances_df = compute_distance_to_flagged(
        receipts(flagged_row, *receipt_rows[:5], *receipt_rows[6:])
    )
    assert collect_multiset(distances_df, "loyalty_id", "hops") == collect_multiset(
        [("c0", 0), ("c1", 1), ("c2", 2)]
    )
    assert len(shuffle_counts) == 4 and max(shuffle_counts) < 50


def test_injected_abusers_rank_first_and_high_volume_member_does_not():
    rng = Random(0)
    transaction_rows = []
    receipt_rows = []

    def add_member_activity(
        member, visits=8, points_per_unit=5, spread_days=200, hour=12, devices=1
    ):
        for visit in range(visits):
            value = rng.randrange(5, 40)
            ts = NOON.replace(hour=hour) + timedelta(rng.randrange(spread_days))
            points = value * points_per_unit
            transaction_rows.append(
                transaction(len(transaction_rows), member, points, str(value), at=ts)
            )
            receipt_rows.append(
                make_receipt_row("1", member, device=f"{member}-{visit % devices}")
            )

    for number in range(300):
        add_member_activity(f"L{number}")
    add_member_activity("busy", visits=400)
    add_member_activity("inflates points", points_per_unit=300)
    add_member_activity("night farm", spread_days=1, hour=3, devices=8)
    scores_df = compute_anomaly_scores(
        transactions(*transaction_rows), receipts(*receipt_rows)
    )
    ranked = collect_rows(
        scores_df.orderBy("anomaly_rank"), "internal_member_id", "main_reason"
    )
    assert ranked[0] == ("night farm", "busiest_hour")
    assert ranked[1] == ("inflates points", "points_per_value")
    assert "busy" not in dict(ranked[:150])


def test_every_member_gets_unique_rank_ordered_by_score(spark, snapshot):
    members_sql = f"""
        SELECT internal_member_id FROM ({CURRENT_TRANSACTIONS})
        UNION SELECT loyalty_id FROM staged_receipts EXCEPT SELECT NULL
    """
    scores_pdf = (
        member_anomaly_scores(spark, snapshot)
        .orderBy("anomaly_rank")
        .toArrow()
        .to_pandas()
    )
    assert collect_multiset(zip(scores_pdf.internal_member_id)) == collect_multiset(
        fetch_sql_rows(snapshot, members_sql)
    )
    assert list(scores_pdf.anomaly_rank) == list(range(1, len(scores_pdf) + 1))
    assert scores_pdf.anomaly_score.is_monotonic_decreasing
    assert scores_pdf.drop(columns="main_reason").notna().all(axis=None)
    assert (
        scores_pdf.main_reason.isin(FEATURES) == (scores_pdf.anomaly_score > 0)
    ).all()


def test_largest_abuser_ranks_first_and_equally_active_legitimate_member_ranks_low(
    spark, medium
):
    rng = Random(0)
    snapshot = Snapshot(spark, medium)
    transaction_rows = []
    receipt_rows = []
    for n in range(5000):
        night_ts = NOON.replace(hour=3) + timedelta(milliseconds=n)
        daytime_ts = NOON + timedelta(
            rng.randrange(150), minutes=rng.randrange(-200, 500)
        )
        transaction_rows.append(
            transaction(-2 * n - 1, "abuser", 900_000, "0.01", at=night_ts)
        )
        transaction_rows.append(
            transaction(-2 * n - 2, "honest", 50, "20.00", at=daytime_ts)
        )
        receipt_rows += [
            make_receipt_row("1", "abuser", device=f"farm {n}"),
            make_receipt_row("1", "honest", device="own"),
        ]
    scores_df = compute_anomaly_scores(
        snapshot.transactions.union(transactions(*transaction_rows)),
        snapshot.receipts.union(receipts(*receipt_rows)),
    )
    ranks = dict(collect_rows(scores_df, "internal_member_id", "anomaly_rank"))
    assert ranks["abuser"] == 1 and ranks["honest"] > len(ranks) / 2
