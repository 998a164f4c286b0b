from collections import Counter, defaultdict
from itertools import cycle

import pytest

from stampbook.llm import mixing
from stampbook.llm.mixing import (
    allocate_copies,
    assign_cyclic_weights,
    measure_sizes,
    mix_corpus,
    plan_mix,
    source_mix,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    compute_reference_targets,
    read_table_rows,
    add_conflicting_columns,
    words_of,
)
from tests.support import collect_multiset, create_df, collect_rows

SIZES_SCHEMA = "doc_id long, source string, size long"


def weights(**by_source):
    return create_df("source string, weight double", by_source.items())


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes_df = create_df(
        SIZES_SCHEMA, [(1, "a", 10), (2, "b", 120), (3, "c", 870), (4, "d", 0)]
    )
    plan_df = plan_mix(sizes_df, weights(a=5, b=2, c=1, d=4))
    assert collect_multiset(plan_df, "source", "target") == collect_multiset(
        [("a", 30), ("b", 360), ("c", 610), ("d", 0)]
    )


def test_oversized_budget_is_capped_and_unweighted_sources_get_no_copies():
    sizes_df = create_df(
        SIZES_SCHEMA, [(1, "a", 10), (2, "b", 10), (3, "c", 10), (4, None, 10)]
    )
    plan_df = plan_mix(
        sizes_df, weights(a=1, b=0, c=None), budget_share=9, max_epochs=2
    )
    expected = [(1, 20, 2), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    assert collect_multiset(
        allocate_copies(sizes_df, plan_df), "doc_id", "target", "copies"
    ) == collect_multiset(expected)


@pytest.mark.parametrize("bucket_bits", [2, 12])
def test_skewed_sources_meet_targets_regardless_of_partitioning(
    like_a_cluster, monkeypatch, bucket_bits
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
    sizes_df = create_df(
        SIZES_SCHEMA,
        [(id, "hot" if id % 3 else "cold", 1 + id % 20) for id in range(6000)],
    )

    def allocate(df, seed):
        return by_id(
            allocate_copies(df, plan_mix(df, weights(hot=1, cold=1.3), seed=seed))
        )

    allocation = allocate(sizes_df, seed=0)
    assert (
        allocation
        == allocate(sizes_df.repartition(7), seed=0)
        != allocate(sizes_df, seed=1)
    )
    for source, copies in (("hot", {0, 1}), ("cold", {1, 2})):
        source_rows = [row for row in allocation.values() if row["source"] == source]
        assert {row["copies"] for row in source_rows} == copies
        assert (
            abs(
                sum(row["copies"] * row["size"] for row in source_rows)
                - source_rows[0]["target"]
            )
            <= 10
        )


def test_cyclic_weights_are_assigned_in_code_point_order():
    sources = ["B", "a", "a1", "é", "\uffff", "😀", None]
    sizes_df = create_df(
        SIZES_SCHEMA, [(0, source, 1) for source in reversed(sources * 2)]
    )
    assert collect_multiset(assign_cyclic_weights(sizes_df)) == collect_multiset(
        zip(sources, cycle([5, 2, 1]))
    )


def test_handles_edge_cases_duplicates_column_conflicts_and_empty_input():
    edge_case_df = make_documents(EDGE_CASE_TEXTS, source=None)
    expected_sizes = [
        (id, len(words_of(text))) for id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_multiset(
        measure_sizes(edge_case_df), "doc_id", "size"
    ) == collect_multiset(expected_sizes)

    docs_df = add_conflicting_columns(
        edge_case_df.union(edge_case_df), "copies", "document", "target", "seed"
    )
    sizes_df = measure_sizes(docs_df)
    doubled_df = mix_corpus(
        docs_df, plan_mix(sizes_df, assign_cyclic_weights(sizes_df), budget_share=2)
    )
    assert doubled_df.columns == docs_df.columns and collect_multiset(
        doubled_df
    ) == collect_multiset(collect_rows(docs_df) * 2)

    empty_sizes_df = measure_sizes(make_documents([]))
    assert (
        mix_corpus(
            make_documents([]),
            plan_mix(empty_sizes_df, assign_cyclic_weights(empty_sizes_df)),
        ).collect()
        == []
    )


def test_corpus_mix_matches_reference_targets(spark, medium):
    mixed = by_id(source_mix(spark, medium))
    sizes, by_source = Counter(), defaultdict(list)
    for row in read_table_rows(medium, "documents"):
        assert mixed[row["doc_id"]]["size"] == len(words_of(row["text"]))
        sizes[row["source"]] += mixed[row["doc_id"]]["size"]
        by_source[row["source"]].append(mixed[row["doc_id"]])
    targets = compute_reference_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), sizes.total()
    )
    for source, rows in by_source.items():
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert all(row["source_size"] == sizes[source] for row in rows)
        assert all(row["taken"] <= 3 * row["size"] for row in rows)
        deviation = abs(sum(row["taken"] for row in rows) - targets[source])
        assert deviation <= max(row["size"] for row in rows) / 2
