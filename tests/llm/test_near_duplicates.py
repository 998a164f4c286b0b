import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stampbook.llm import near_duplicates
from stampbook.llm.darts import (
    ELEMENT_BITS,
    WeightedSets,
    build_shingle_sets,
    compute_signatures,
    similarities,
)
from stampbook.llm.link_classes import find_connected_components
from stampbook.llm.near_duplicates import (
    SimilarityConfig,
    document_classes,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
    words_of,
)
from tests.support import collect_multiset, create_df, collect_rows


def plain_shingles(text: str | None) -> dict:
    words = [word.encode().lower() for word in words_of(text)]
    counts = Counter(
        hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarities(left: dict, right: dict) -> tuple[float, float]:
    intersection = left.keys() & right.keys()
    shared_weight = sum(min(left[shingle], right[shingle]) for shingle in intersection)
    weighted_jaccard = shared_weight and shared_weight / (
        sum(left.values()) + sum(right.values()) - shared_weight
    )
    return weighted_jaccard, len(intersection) / (
        len(left) + len(right) - len(intersection)
    )


def reference_duplicate_classes(texts: list) -> list[tuple]:
    shingle_sets, cluster_ids = list(map(plain_shingles, texts)), list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if max(reference_similarities(shingle_sets[i], shingle_sets[j])) >= 0.8:
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [min_id if id == max_id else id for id in cluster_ids]
    return list(enumerate(cluster_ids))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"e{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("size", [1, 3, 200, 5000])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    weights = np.random.default_rng(size).uniform(0.2, 4, (2, size))
    keys = np.arange(2, dtype=np.uint64)[:, None] << ELEMENT_BITS | np.arange(
        size, dtype=np.uint64
    )
    left, right = compute_signatures(
        WeightedSets(keys.ravel(), weights.ravel(), 2), 4096
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left == right).mean() == pytest.approx(similarity, abs=0.03)


def test_signatures_are_independent_of_batching():
    texts = pa.array([text or "" for text in (*EDGE_CASE_TEXTS, generate_text(0, 900))])
    unbatched = [
        compute_signatures(build_shingle_sets(texts[i : i + 1], 5), 128)[0]
        for i in range(len(texts))
    ]
    assert (compute_signatures(build_shingle_sets(texts, 5), 128) == unbatched).all()


def test_similarities_match_brute_force():
    rng = random.Random(0)
    left, right = (
        [" ".join(rng.choices("aAb", k=n % 40)) for n in range(200)] for _ in "lr"
    )
    actual = similarities(
        *[build_shingle_sets(pa.array(side), 5) for side in (left, right)]
    )
    expected = [
        reference_similarities(*map(plain_shingles, pair)) for pair in zip(left, right)
    ]
    assert actual.T == pytest.approx(np.array(expected))


@pytest.mark.parametrize("links_per_task", [1000, 10])
def test_connected_components_match_for_single_and_multiple_tasks(links_per_task):
    chain = random.Random(0).sample(range(40), 40)
    edges_df = create_df(
        "doc_id long, other long", [*zip(chain, chain[1:]), (51, 50), (50, 51)]
    )
    expected = [(id, 0) for id in chain] + [(50, 50), (51, 50)]
    assert collect_multiset(
        find_connected_components(edges_df, links_per_task)
    ) == collect_multiset(expected)


@pytest.mark.parametrize("first_partners", [0, 3])
def test_large_clusters_chains_and_shared_passages_match_brute_force(
    like_a_cluster, monkeypatch, first_partners
):
    monkeypatch.setattr(near_duplicates, "FIRST_PARTNERS", first_partners)
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(0, 200), rng.randrange(8), rng)
        for _ in range(150)
    ]
    texts += [
        f"{generate_text(1, 100)} {generate_text(100 + n, rng.randrange(8, 60))}"
        for n in range(150)
    ]
    texts += [generate_text(2, 50)] * 150 + [generate_text(3, 200)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        make_documents(texts).repartition(3), SimilarityConfig(cell_weight=14_000)
    )
    assert collect_multiset(clusters_df) == collect_multiset(
        reference_duplicate_classes(texts)
    )


def test_handles_edge_cases_long_texts_and_similarity_at_threshold():
    long_text = generate_text(0, 400_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        long_text,
        long_text + " more",
        long_text[:20_000] + generate_text(1, 20_000),
    ]
    texts += [
        generate_text(2, 104),
        generate_text(2, 84),
        generate_text(3, 104),
        generate_text(3, 83),
    ]
    texts += [generate_text(4, 100), f"{generate_text(4, 100)} {generate_text(4, 45)}"]
    clusters = collect_multiset(cluster_near_duplicates(make_documents(texts)))
    assert clusters == collect_multiset(reference_duplicate_classes(texts))
    assert {(2, 0), (8, 3), (10, 9), (11, 11), (13, 12), (15, 15), (17, 16)} <= set(
        clusters
    )


def test_keeps_one_row_per_cluster_with_duplicates_null_ids_and_column_conflicts():
    rows = [(id, text, None, None, None) for id, text in zip([2, 1, 3, None], "aaba")]
    docs_df = add_conflicting_columns(
        create_df(DOCUMENT_SCHEMA, rows + rows[:2]), "class_id", "digest", "row", "n"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_multiset(
        deduplicated_df
    ) == collect_multiset(collect_rows(docs_df)[1:4])


def test_drop_near_duplicates_handles_empty_input():
    assert drop_near_duplicates(make_documents([])).collect() == []


def test_corpus_clusters_match_brute_force(spark, small):
    rows = sorted(read_table_rows(small, "documents"), key=lambda row: row["doc_id"])
    expected = reference_duplicate_classes([row["text"] for row in rows])
    expected = [
        (rows[i]["doc_id"], rows[root]["doc_id"], i == root) for i, root in expected
    ]
    assert collect_multiset(document_classes(spark, small)) == collect_multiset(
        expected
    )
