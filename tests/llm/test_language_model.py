import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from stampbook.llm.gru import END_SYMBOL, Gru
from stampbook.llm.language_model import (
    LanguageModel,
    ModelSettings,
    document_likelihoods,
    score_documents,
    train_language_model,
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
from tests.support import collect_multiset, collect_rows

FAST_MODEL_SETTINGS = ModelSettings(symbols=20, units=8, rounds=2)
BASELINE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


@pytest.fixture(scope="module")
def network():
    bounds = np.array([0, 1, 4, 9])
    num_parameters = len(Gru(bounds, 3).parameters)
    return Gru(bounds, 3, np.random.default_rng(0).normal(0, 0.7, num_parameters))


def reference_log_likelihood(network: Gru, symbols) -> float:
    def log_softmax(weights, state):
        logits = weights @ np.append(state, 1)
        return logits - np.log(np.exp(logits).sum())

    total, state = 0.0, None
    for prev_symbol, symbol in zip([END_SYMBOL, *symbols], symbols):
        state = np.zeros(network.units) if prev_symbol == END_SYMBOL else state
        input_proj = (
            network.from_input @ np.append(network.embedding[prev_symbol], 1)
        ).reshape(3, -1)
        state_proj = (network.from_state @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_index = np.searchsorted(network.bounds, symbol, side="right") - 1
        start, end = network.bounds[class_index : class_index + 2]
        total += log_softmax(network.to_class, state)[class_index]
        total += log_softmax(network.to_symbol[start:end], state)[symbol - start]
    return total


def reference_baseline_scores(rows: list[tuple]) -> list[tuple]:
    sequences = [
        [word.encode().lower() for word in words_of(text)] + [None]
        for _, _, text in rows
    ]
    counts = Counter(
        token for row, tokens in zip(rows, sequences) if not row[1] for token in tokens
    )
    total = counts.total()
    vocab_size = len(counts) + 1
    return [
        (
            *row[:2],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 1) / (total + vocab_size))
                for token in tokens
            ),
        )
        for row, tokens in zip(rows, sequences)
    ]


def test_batched_log_likelihoods_match_per_document_reference(network):
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, 9, n), END_SYMBOL)
        for n in (0, 3000, *rng.integers(0, 40, 700))
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, sequence) for sequence in sequences]
    )


def test_gradient_matches_finite_differences(network):
    sequences = [[3, 8, END_SYMBOL, 1, 5, 5], [7, 2, 4]]
    targets = np.array([sequences[0], sequences[1] + [6] * 3]).T
    mask = np.arange(6)[:, None] < [6, 3]
    inputs = np.vstack([[END_SYMBOL, END_SYMBOL], targets[:-1]])
    gradient, _ = network.gradient(inputs, targets, mask, np.zeros((3, 2)))

    def loss(parameters):
        perturbed = Gru(network.bounds, 3, parameters)
        return (
            -sum(
                reference_log_likelihood(perturbed, sequence) for sequence in sequences
            )
            / mask.sum()
        )

    steps = np.eye(len(gradient)) * 1e-6
    numerical_gradient = [
        (loss(network.parameters + d) - loss(network.parameters - d)) / 2e-6
        for d in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_model_averaged_across_shards_learns_word_order():
    settings = replace(FAST_MODEL_SETTINGS, tokens_per_shard=15_000)
    model = train_language_model(make_documents(["a b c d " * 10] * 1500), settings)
    scored = by_id(model.score(make_documents(["a b c d " * 10, "d c b a " * 10])))
    assert scored[0]["base_score"] == pytest.approx(scored[1]["base_score"])
    assert 3 * scored[0]["score"] > scored[0]["base_score"] > scored[1]["score"]


def test_edge_case_counts_are_exact_with_and_without_broadcast(like_a_cluster):
    frequent_words = " ".join(f"c{i % 30}" for i in range(30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        frequent_words,
        *[generate_text(seed, 100, 2000) for seed in range(30)],
    ]
    docs_df = add_conflicting_columns(
        make_documents(texts).union(make_documents(texts[:5])),
        "held_out",
        "row",
        "score",
    )
    rows = [
        (id, id % 3 == 0, text) for id, text in collect_rows(docs_df, "doc_id", "text")
    ]
    results = [
        collect_rows(
            score_documents(
                docs_df,
                F.col("doc_id") % 3 == 0,
                replace(FAST_MODEL_SETTINGS, broadcast_words=n),
            )
        )
        for n in (100, 10**6)
    ]
    assert all(
        collect_multiset(row[:-1] for row in result)
        == collect_multiset(reference_baseline_scores(rows))
        for result in results
    )
    join_scores, broadcast_scores = (
        [row[-1] for row in sorted(result)] for result in results
    )
    assert (
        join_scores == pytest.approx(broadcast_scores, rel=1e-4)
        and max(join_scores) < 0
    )


def test_empty_and_single_word_probabilities_sum_to_at_most_one():
    words = [f"w{i:04}" for i in range(60)]
    held_out_texts = ["", "unseen", *words]
    texts = held_out_texts + [generate_text(seed, 1, 60) for seed in range(20_000)]
    scored_df = score_documents(
        make_documents(texts),
        F.col("doc_id") < len(held_out_texts),
        FAST_MODEL_SETTINGS,
    )
    assert (
        0.98
        < sum(
            10**score
            for (score,) in collect_rows(scored_df.filter("held_out"), "score")
        )
        < 1.00001
    )


def test_handles_empty_training_set_and_empty_input():
    untrained_rows = collect_rows(
        score_documents(make_documents([None, "a b"]), F.lit(True), FAST_MODEL_SETTINGS)
    )
    assert collect_multiset(row[:-1] for row in untrained_rows) == collect_multiset(
        [(0, True, 1, 0, 0, 0), (1, True, 3, 0, 0, 0)]
    )
    assert all(-9 < row[-1] < 0 for row in untrained_rows)
    assert (
        score_documents(make_documents([]), F.lit(None), FAST_MODEL_SETTINGS).collect()
        == []
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium):
    scored = list(by_id(document_likelihoods(spark, medium)).values())
    rows = [
        (row["doc_id"], zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2, row["text"])
        for row in read_table_rows(medium, "documents")
    ]
    assert collect_multiset(
        [row[name] for name in BASELINE_COLUMNS] for row in scored
    ) == collect_multiset(reference_baseline_scores(rows))
    held_out_rows = [row for row in scored if row["held_out"]]
    gain = sum(row["score"] - row["base_score"] for row in held_out_rows)
    assert gain / sum(row["n_tokens"] for row in held_out_rows) > 0.5


def test_save_and_load_preserves_settings_and_scores(spark, tmp_path):
    settings = ModelSettings(symbols=4, units=3, rounds=1, broadcast_words=25)
    model = train_language_model(make_documents(EDGE_CASE_TEXTS), settings)
    model.save(spark, f"{tmp_path}/model")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model")
    eval_df = make_documents([*EDGE_CASE_TEXTS, "a b unseen one"])
    assert loaded.settings == settings
    assert by_id(loaded.score(eval_df)) == by_id(model.score(eval_df))


@pytest.mark.parametrize("symbols", [1, 65_537])
def test_rejects_out_of_range_symbol_count(symbols):
    with pytest.raises(ValueError, match="symbols"):
        ModelSettings(symbols=symbols)
