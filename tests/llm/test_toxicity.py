"""The toxic words and phrases in these tests are synthetic."""

import math

import numpy as np
import pytest

from stampbook.llm.toxicity import (
    FEATURES,
    FIRST_PAIR,
    SKIP_GRAM_VALUE,
    THRESHOLD,
    Ftrl,
    ToxicityModel,
    text_features,
    toxicity_scores,
    train_toxicity,
    training_labels,
)
from stampbook.llm.words import mix_uint64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import collect_multiset, create_df, collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def surround_with_prose(seed: int, phrase: str) -> str:
    return f"{generate_text(seed, 20, 200)} {phrase} {generate_text(seed + 10**6, 20, 200)}"


def train_test_model(make_toxic_phrase, make_clean_phrase, count=600, **options):
    texts = [
        surround_with_prose(
            id, make_clean_phrase(id) if id % 4 else make_toxic_phrase(id)
        )
        for id in range(count)
    ]
    labels_df = create_df(
        LABELS_SCHEMA, [(id, int(id % 4 == 0)) for id in range(count)]
    )
    return train_toxicity(make_documents(texts), labels_df, **options)


@pytest.fixture(scope="module")
def model():
    return train_test_model(
        lambda id: "Grumpf!", lambda id: "", bytes_per_learner=60_000
    )


def score_texts(model, texts) -> list[float]:
    return [
        score for (score,) in collect_rows(model.score(make_documents(texts)), "score")
    ]


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(0)
    ftrl = Ftrl(alpha=0.3, beta=0.7, l1=0.5, l2=0.2, epochs=2)
    features = np.array([1, 2, 3, 4, FIRST_PAIR, FIRST_PAIR + 1])
    examples = [
        (features[rng.random(6) < 0.6], int(rng.random() < 0.3)) for _ in range(40)
    ]
    z = dict.fromkeys(features, 0.0)
    n = dict.fromkeys(features, 0.0)

    def compute_weight(i):
        soft_thresholded = math.copysign(max(abs(z[i]) - ftrl.l1, 0), -z[i])
        return soft_thresholded / ((ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2)

    for active_features, label in examples * 2:
        x = {i: SKIP_GRAM_VALUE if i >= FIRST_PAIR else 1 for i in active_features}
        error = 1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in x))) - label
        for i in x:
            g = error * x[i]
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / ftrl.alpha * compute_weight(i)
            n[i] += g * g
    fitted = ftrl.fit(lambda: examples)
    weights = np.zeros(FEATURES)
    weights[fitted.features] = fitted.weights
    assert weights[features] == pytest.approx(
        list(map(compute_weight, features)), abs=1e-5
    )


def test_text_features_include_unigrams_and_skip_grams():
    counts = [
        len(text_features(np.uint32(mix_uint64(np.arange(n, dtype=np.uint64)))))
        for n in (5, 0, 2)
    ]
    assert counts == [1 + 5 + 4 + 3 + 2, 1, 1 + 2 + 1]


def test_distributed_training_yields_sparse_model_that_scores_full_text(model):
    long_text = "fine " * 300_000
    toxic_score, clean_score, long_toxic_score, long_clean_score = score_texts(
        model,
        [
            surround_with_prose(7000, "GRUMPF"),
            surround_with_prose(7000, ""),
            long_text + "grumpf",
            long_text,
        ],
    )
    assert (
        min(toxic_score, long_toxic_score)
        > THRESHOLD
        > max(clean_score, long_clean_score)
    )
    assert len(model.features) < 50


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    texts = ["grumpf", surround_with_prose(1, "")]
    assert score_texts(
        ToxicityModel.load(spark, f"{tmp_path}/model"), texts
    ) == score_texts(model, texts)


def test_skip_grams_capture_word_order():
    model = train_test_model(
        lambda id: f"you x{id} turnip", lambda id: f"turnip x{id} you", count=2000
    )
    toxic_score, clean_score = score_texts(
        model,
        [
            surround_with_prose(7000, "you old turnip"),
            surround_with_prose(7000, "turnip for you"),
        ],
    )
    assert toxic_score > THRESHOLD > clean_score


def test_handles_edge_cases_duplicates_column_conflicts_and_empty_input(model):
    null_score, empty_score, *other_scores = score_texts(model, EDGE_CASE_TEXTS)
    assert null_score == empty_score and all(
        0 < score < THRESHOLD for score in (empty_score, *other_scores)
    )
    docs_df = add_conflicting_columns(
        make_documents([None, "grumpf"]), "score", "toxic", "terms"
    )
    assert collect_multiset(
        model.keep_clean(docs_df.union(docs_df))
    ) == collect_multiset(collect_rows(docs_df)[:1] * 2)
    assert model.score(make_documents([])).collect() == []


def test_training_handles_edge_case_labels_and_empty_input():
    docs_df = add_conflicting_columns(
        make_documents(EDGE_CASE_TEXTS), "toxic", "terms", "draw"
    )
    edge_case_labels_df = create_df(
        LABELS_SCHEMA, [(0, 0), (0, 1), (1, 0), (1, 0), (2, None), (None, 1), (99, 1)]
    )
    assert len(
        collect_rows(
            train_toxicity(docs_df.union(docs_df), edge_case_labels_df).score(docs_df)
        )
    ) == len(EDGE_CASE_TEXTS)
    for train_df, labels_df in (
        (docs_df, create_df(LABELS_SCHEMA, [])),
        (make_documents([]), edge_case_labels_df),
    ):
        assert collect_multiset(
            train_toxicity(train_df, labels_df).keep_clean(docs_df)
        ) == collect_multiset(docs_df)


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark, large):
    scored = by_id(toxicity_scores(spark, large))
    assert len(scored) == len(read_table_rows(large, "documents"))
    assert not any(
        scored[id]["held_out"] for id in by_id(training_labels(spark, large))
    )
    labelled = [
        (scored[row["doc_id"]], row["toxic"])
        for row in read_table_rows(large, "labels")
    ]
    y_pred, y_true = np.array(
        [(row["predicted"], y) for row, y in labelled if row["held_out"]]
    ).T
    assert y_pred[y_true == 1].mean() > 0.8 and y_pred[y_true == 0].mean() < 0.01
