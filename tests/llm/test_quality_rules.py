import random
import re
from collections import Counter

import numpy as np
import pytest

from stampbook.llm.quality_rules import (
    COUNT_COLUMNS,
    document_quality,
    evaluate_quality,
    filter_by_quality,
    compute_quality_metrics,
)
from stampbook.llm.quantiles import (
    RELATIVE_ERROR,
    merge_sketches,
    estimate_quantiles,
    build_sketches,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
    words_of,
)
from tests.support import collect_multiset, create_df, collect_rows


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def marked(seed: int) -> str:
    return generate_text(seed, 80).replace(" ", " #")


def test_quality_metrics_match_brute_force():
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab# \n", k=rng.randrange(60))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(0, 500_000, vocabulary=150),
        generate_text(1, 49),
        generate_text(2, 50),
    ]
    actual = collect_multiset(
        compute_quality_metrics(make_documents(texts)),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
    )
    assert actual == collect_multiset(
        (id, *reference_quality_metrics(text)) for id, text in enumerate(texts)
    )


def test_merged_sketches_estimate_global_quantiles():
    values = np.append(np.random.default_rng(0).lognormal(size=3000), np.zeros(1000))
    df = create_df(
        "half int, value double", [(i % 2, value) for i, value in enumerate(values)]
    )
    merged_df = merge_sketches(build_sketches(df, ["half"], "value"), [])
    assert collect_multiset(merged_df) == collect_multiset(
        build_sketches(df, [], "value")
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert collect_rows(estimate_quantiles(merged_df, [], probabilities)) == [
        pytest.approx((4000, *exact), RELATIVE_ERROR)
    ]


def test_outlier_thresholds_are_per_group_with_language_fallback_for_small_groups(
    like_a_cluster,
):
    docs_df = (
        make_documents(
            [marked(0), *[generate_text(seed, 80) for seed in range(300)]], "en", "news"
        )
        .union(make_documents(map(marked, range(60)), "en", "forum", first_id=1000))
        .union(make_documents(map(marked, range(60)), None, None, first_id=2000))
        .union(make_documents([marked(0)], "en", "tiny", first_id=3000))
        .union(make_documents([marked(0)], None, "tiny", first_id=4000))
        .union(
            make_documents(
                [generate_text(0, 80).replace("w", "w" * 9)],
                "xx",
                "tiny",
                first_id=5000,
            )
        )
    )
    rejected = dict(
        collect_rows(evaluate_quality(docs_df).filter("NOT kept"), "doc_id", "outliers")
    )
    assert rejected == {0: ["symbols"], 3000: ["symbols"], 5000: ["word_length"]}


def test_handles_edge_cases_duplicates_column_conflicts_and_empty_input():
    valid_df = make_documents([generate_text(0, 80)], first_id=100)
    docs_df = add_conflicting_columns(
        make_documents(EDGE_CASE_TEXTS).union(valid_df).union(valid_df),
        "kept",
        "n_words",
        "counts",
    )
    expected = [(id, False) for id in range(len(EDGE_CASE_TEXTS))] + [(100, True)] * 2
    quality_df = evaluate_quality(docs_df)
    reordered_df = docs_df.select("text", "kept", "doc_id")
    assert collect_multiset(quality_df, "doc_id", "kept") == collect_multiset(expected)
    assert (
        collect_rows(filter_by_quality(reordered_df, quality_df))
        == [(generate_text(0, 80), "clash", 100)] * 2
    )
    assert collect_rows(
        evaluate_quality(make_documents([None])), "outliers", "kept"
    ) == [([], False)]
    assert evaluate_quality(make_documents([])).collect() == []


def test_corpus_quality_matches_reference_metrics_and_labels(spark, medium):
    quality_by_id = by_id(document_quality(spark, medium))
    for row in read_table_rows(medium, "documents"):
        actual = tuple(
            quality_by_id[row["doc_id"]][name]
            for name in (*COUNT_COLUMNS, "base_failed")
        )
        assert actual == reference_quality_metrics(row["text"])
    labelled = [
        (quality_by_id[row["doc_id"]], row["quality"])
        for row in read_table_rows(medium, "labels")
    ]
    label_matches = [
        row["kept"] == label for row, label in labelled if not row["base_failed"]
    ]
    assert np.mean(label_matches) > 0.99
