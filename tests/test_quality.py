from bisect import bisect_left, bisect_right
from random import Random

import pytest
from pyspark.sql import functions as F

from stampbook.feeds import ADDRESSES, RECEIPTS
from stampbook.plans.addresses import create_temp_collection
from stampbook.plans.ingest import INGESTED_RECEIPTS_SQL
from stampbook.quality.address_lines import append_valid_addresses, profile_json_fields
from stampbook.quality.drift import compute_value_drift
from stampbook.quality.integer_casts import count_cast_outcomes
from stampbook.quality.receipt_lines import validate_receipt_lines, stage_valid_receipts
from stampbook.quality.reconciliation import compute_control_totals
from stampbook.quality.star_audit import audit_tables
from stampbook.quality.transaction_ids import (
    extract_key_ranges,
    find_partial_gaps,
    find_id_gaps,
    compute_key_ranges,
)
from stampbook.snapshot import Snapshot
from stampbook.sources.lines import LINES_SCHEMA
from stampbook.storage.staging import Staging
from tests.support import (
    RUN_DATE,
    collect_multiset,
    november_date,
    create_df,
    make_line_rows,
    collect_rows,
    get_physical_plan,
    make_receipt_row,
    receipts,
    make_registration_row,
    registrations,
    fetch_sql_rows,
    transaction,
    transactions,
)


def test_receipt_rejection_reason_is_first_failed_check():
    # The invalid lines are synthetic test data.
    expected_reasons = {
        '" 1"|"L|1"|"a|b"|||||': None,
        "x|||||||||": "too_many_fields",
        '1|L1|"a|b"||||': "too_few_fields",
        "\t": "too_few_fields",
        "9223372036854775808|||||||x": "bad_transaction_id",
        '1|""||||||x': "missing_loyalty_id",
        "1| |||||| ": "bad_msg_code",
    }
    validated_df = validate_receipt_lines(
        create_df(LINES_SCHEMA, make_line_rows("header", "", "  ", *expected_reasons))
    )
    assert dict(collect_rows(validated_df, "line_text", "reason")) == expected_reasons


def test_every_receipt_line_is_staged_or_quarantined(spark, staging, tmp_path, odd):
    quarantine = Staging(spark, tmp_path / "quarantine")
    stage_valid_receipts(
        Snapshot(spark, odd).receipt_lines, staging, quarantine, november_date(17)
    )
    staged_rows = collect_multiset(staging.read(RECEIPTS))
    source_rows = collect_multiset(fetch_sql_rows(odd, INGESTED_RECEIPTS_SQL))
    assert staged_rows and staged_rows < source_rows
    assert (
        staged_rows.total() + quarantine.read(RECEIPTS).count() == source_rows.total()
    )


def test_only_valid_addresses_are_appended_to_collection(spark, staging):
    # The addresses, including the invalid ones, are synthetic test data.
    address = '{"state": " ", "city": "\\u00c4sh", "street": 12}'
    expected_reasons = {
        f'{{"consumer_id": "C1", "address": {address}}} trailing': "malformed",
        f'{{"Consumer_id": "C1", "address": {address}}}': "missing_consumer",
        '{"consumer_id": "C1", "address": "{}"}': "missing_address",
        '{"consumer_id": "C1", "address": {"state": "N", "city": ""}}': "incomplete_address",
    }
    valid_line = (
        f'{{"mobile-no": 1234567, "address": {address}, "consumer_id": "s\\"1"}}'
    )
    collection = create_temp_collection(spark)
    lines_df = create_df(
        LINES_SCHEMA, make_line_rows(valid_line, "\t", *expected_reasons)
    )
    append_valid_addresses(lines_df, collection, staging, RUN_DATE)
    ((document_id, *fields),) = collect_rows(collection.read(spark))
    assert len(document_id) == 24 and fields == ['s"1', " ", "Äsh", "12", "1234567"]
    assert (
        dict(collect_rows(staging.read(ADDRESSES), "line_text", "reason"))
        == expected_reasons
    )


def test_json_profile_counts_duplicate_key_once_per_line():
    profile_df = profile_json_fields(
        create_df(LINES_SCHEMA, make_line_rows('{"a": 1, "a": 2, "b": {"c": 1}}'))
    )
    assert collect_multiset(profile_df) == collect_multiset(
        [("a", "number", 1, 1), ("b", "object", 1, 1)]
    )


def test_integer_casts_are_classified_by_outcome():
    raw_values = [None, "7", "7", "-7", "-0", "+7", " 7", "70000", "", "7.0"]
    outcomes_df = count_cast_outcomes(
        create_df("code string", zip(raw_values)), {"code": "smallint"}
    )
    assert collect_multiset(outcomes_df.drop("column_name")) == collect_multiset(
        [("missing", 1, 0, None), ("clean", 3, 2, "-7"), ("reformatted", 3, 3, " 7")]
        + [("out_of_range", 1, 1, "70000"), ("malformed", 2, 2, "")]
    )


def test_control_totals_handle_join_fanout_too_large_to_materialize():
    totals_df = compute_control_totals(
        transactions(*[transaction(1)] * 3000),
        receipts(*[make_receipt_row("1")] * 3000),
        registrations(*[make_registration_row(f"C{n}") for n in range(3000)]),
    )
    assert collect_rows(totals_df, "matched_rows", "fact_rows", "fact_value") == [
        (3000, 3000**3, 3000**3)
    ]


def test_id_gaps_cover_full_bigint_range():
    known_df = create_df("id bigint", zip([-(2**63), -5, -4, -4, None, 0, 2**63 - 1]))
    referenced_df = create_df("id bigint", zip([-5, -3, -3, -1, None]))
    assert sorted(collect_rows(find_id_gaps(known_df, referenced_df))) == [
        (1 - 2**63, -6, 2**63 - 6, 0),
        (-3, -1, 3, 2),
        (1, 2**63 - 2, 2**63 - 2, 0),
    ]


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions():
    values_by_day = {1: ["a", None], 3: ["a", "a", None, None], 4: ["b"]}
    df = create_df(
        "ins_dt date, os string",
        [
            (november_date(day), v)
            for day, values in values_by_day.items()
            for v in values
        ],
    )
    assert sorted(collect_rows(compute_value_drift(df, ["os"]))) == [
        ("os", november_date(3), november_date(1), 0.0, 0, 0),
        ("os", november_date(4), november_date(3), 1.0, 1, 2),
    ]


def assert_balanced(ranges, ids):
    ids, ranges = sorted(ids), sorted(collect_rows(ranges))
    assert [range_no for range_no, _, _ in ranges] == (
        list(range(1, 17)) if ids else []
    )
    cumulative_count = 0
    for range_no, upper_id, row_count in ranges:
        cumulative_count += row_count
        assert cumulative_count == bisect_right(ids, upper_id) and upper_id in ids
        assert bisect_left(ids, upper_id) <= (range_no / 16 + 0.002) * len(ids) + 1
        assert cumulative_count >= (range_no / 16 - 0.002) * len(ids) - 1
    assert cumulative_count == len(ids)


def test_transaction_source_key_ranges_are_balanced(spark, snapshot):
    ids_sql = "SELECT app_transaction_id AS id FROM transaction_sync WHERE id NOTNULL"
    ids = fetch_sql_rows(snapshot, ids_sql)
    assert_balanced(extract_key_ranges(spark, snapshot), [key for (key,) in ids])


@pytest.mark.parametrize(
    "ids",
    [[5], [*range(40_000), *[777] * 20_000], [0, *range(2**62, 2**62 + 500)]],
    ids=["one row", "dominant id", "beyond doubles"],
)
def test_key_ranges_are_balanced_for_edge_case_ids(ids):
    assert_balanced(
        compute_key_ranges(create_df("id bigint", zip([*ids, None])), "id", 16), ids
    )


def test_audit_counts_failures_per_check(like_a_cluster):
    # The invalid tables are synthetic test data.
    registration_rows = [
        ("a", "C1", RUN_DATE),
        ("b", "C1", november_date(12)),
        ("c", None, None),
    ]
    fact_rows = [
        ("k", "C1", RUN_DATE),
        ("k", "C9", RUN_DATE),
        ("k", "C9", RUN_DATE),
        (None, None, RUN_DATE),
    ]
    tables = {
        "REGIS_DIM": create_df(
            "regis_key string, cnsm_id string, ins_dt date", registration_rows
        ),
        "CHILD_DIM": create_df(
            "child_key string, regis_cnsm_id string, ins_dt date", []
        ),
        "RTL_TXN_FCT": create_df(
            "rtl_txn_key string, cnsm_id string, ins_ts date", fact_rows
        ),
    }
    assert sorted(
        collect_rows(audit_tables(tables, RUN_DATE).filter("failures > 0"))
    ) == [
        ("CHILD_DIM", "empty_table", 0, 1, False),
        ("REGIS_DIM", "no_consumer", 3, 1, True),
        ("REGIS_DIM", "other_load_date", 3, 2, False),
        ("RTL_TXN_FCT", "missing_key", 4, 1, False),
        ("RTL_TXN_FCT", "no_consumer", 4, 1, True),
        ("RTL_TXN_FCT", "repeated_key", 4, 2, False),
        ("RTL_TXN_FCT", "unregistered_consumer", 4, 2, False),
    ]


def test_id_gaps_across_buckets_match_sort_based_reference(like_a_cluster):
    rng = Random(0)
    boundaries = [
        sign * 2**bits * n
        for sign in (1, -1)
        for bits in (21, 42, 60)
        for n in range(4)
    ]
    sampled_ids = [rng.choice(boundaries) + rng.randint(-3, 3) for _ in range(100)]
    known_ids = set(sampled_ids[:30])
    referenced_ids = set(sampled_ids[30:])
    sorted_ids = sorted(known_ids)
    expected = [
        (
            low + 1,
            high - 1,
            high - low - 1,
            sum(low < ref_id < high for ref_id in referenced_ids),
        )
        for low, high in zip(sorted_ids, sorted_ids[1:])
        if high > low + 1
    ]
    gaps_df = find_id_gaps(
        create_df("id long", zip(known_ids)), create_df("id long", zip(referenced_ids))
    )
    assert collect_multiset(gaps_df) == collect_multiset(expected)


def test_find_partial_gaps_uses_two_shuffles(spark):
    ids_df = spark.range(10).withColumn("id", F.col("id") * 3)
    assert get_physical_plan(find_partial_gaps(ids_df, ids_df)).count("Exchange") == 2
