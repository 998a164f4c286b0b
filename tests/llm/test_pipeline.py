"""The email address in these tests is synthetic."""

import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from corpus_pipeline import STAGES, run_pipeline
from stampbook.llm.corpus import read_documents
from stampbook.storage.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    compute_reference_targets,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
    words_of,
)
from tests.support import collect_multiset, create_df, collect_rows


def sizes_by_source(docs_df) -> dict[str, list[int]]:
    sizes = defaultdict(list)
    for source, text in collect_rows(docs_df, "source", "text"):
        sizes[source].append(len(words_of(text)))
    return sizes


def test_each_stage_transforms_previous_stage_output(spark, medium):
    stage_dfs = [read_documents(spark, medium)]
    for name, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], medium), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, clean, deduplicated, redacted = map(by_id, stage_dfs[:4])
    mixed_df, tokens_df = stage_dfs[4:]

    confusion_matrix = Counter(
        (row["toxic"], row["doc_id"] in clean)
        for row in read_table_rows(medium, "labels")
    )
    assert (
        confusion_matrix[1, False] > 5 * confusion_matrix[1, True]
        and confusion_matrix[0, True] > 50 * confusion_matrix[0, False]
    )
    assert deduplicated.keys() < clean.keys() and all(
        row == raw[id] for id, row in deduplicated.items()
    )
    assert len({row["text"] for row in deduplicated.values()}) == len(deduplicated)
    assert redacted.keys() == deduplicated.keys() and redacted != deduplicated
    assert not any(re.search(r"\w@\w", row["text"]) for row in redacted.values())
    assert all(row["n_chars"] == len(row["text"]) for row in redacted.values())
    assert 1 < max(collect_multiset(mixed_df).values()) <= 3 and set(
        collect_multiset(mixed_df)
    ) < set(collect_multiset(stage_dfs[3]))
    input_sizes = sizes_by_source(stage_dfs[3])
    sampled_sizes = sizes_by_source(mixed_df)
    source_totals = {source: sum(input_sizes[source]) for source in sorted(input_sizes)}
    targets = compute_reference_targets(
        source_totals,
        dict(zip(source_totals, cycle([5, 2, 1]))),
        sum(source_totals.values()),
    )
    assert all(
        abs(sum(sampled_sizes[name]) - targets[name]) <= max(input_sizes[name]) / 2
        for name in source_totals
    )
    assert collect_multiset(
        tokens_df.filter("round_trip"), "doc_id"
    ) == collect_multiset(mixed_df, "doc_id")


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, "to a@b.cd", generate_text(0, 100_000)]]
)
def test_pipeline_handles_edge_cases_and_empty_corpus(spark, tmp_path, texts):
    rows = [(id, text, None, None, None) for id, text in enumerate(texts)]
    docs_df = add_conflicting_columns(
        create_df(DOCUMENT_SCHEMA, rows * 2), "score", "class_id", "copies", "token_ids"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    create_df("doc_id long, toxic int", [(0, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    blank_duplicate_ids = {1, 2}
    expected = [(id, True) for id in range(len(texts)) if id not in blank_duplicate_ids]
    assert (
        sorted(collect_rows(run_pipeline(spark, str(tmp_path)), "doc_id", "round_trip"))
        == expected
    )
