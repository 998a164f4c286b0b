import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stampbook.llm import lookups
from stampbook.llm.corpus import in_fold, sanitize_text
from stampbook.llm.expressions import offsets
from stampbook.llm.words import (
    to_binary_array,
    from_binary_array,
    slice_by_size,
    split_terms,
    split_words,
)
from tests.llm.support import words_of
from tests.support import collect_multiset, create_df, collect_rows, get_physical_plan


def decode_words(words) -> list[list[str]]:
    word_iter = iter(words.vocabulary.take(words.codes).to_pylist())
    return [[next(word_iter) for _ in range(length)] for length in words.lengths]


@settings(database=None, deadline=None)
@given(st.lists(st.text("aB é\t\n\x0b\x0c\r\x1c\x85\u00a0😀", max_size=12), min_size=2))
def test_split_words_splits_on_ascii_whitespace(texts):
    assert decode_words(split_words(pa.array(texts)[1:])) == [
        words_of(text) for text in texts[1:]
    ]


def test_split_terms_lowercases_and_strips_punctuation():
    texts = pa.array(["skipped", "Stop!!! «Élan», it's", "", "..."])[1:]
    assert decode_words(split_terms(texts)) == [["stop", "élan", "it", "s"], [], []]
    assert len(set(split_terms(pa.array(["Élan élan ÉLAN."])).hashes())) == 1
    assert decode_words(split_terms(pa.array([""]))) == [[]]


def test_slice_by_size_covers_all_items_and_isolates_oversized_items():
    bounds = [
        (part.start, part.stop)
        for part in slice_by_size(np.array([2, 3, 9, 0, 1, 4, 1]), 5)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 6), (6, 7)]


def test_binary_array_round_trip():
    values = np.arange(5, dtype=np.uint16)
    lengths = np.array([2, 0, 3])
    decoded_values, decoded_lengths = from_binary_array(
        to_binary_array(values, lengths), np.uint16
    )
    assert (
        decoded_values.tolist() == values.tolist()
        and decoded_lengths.tolist() == lengths.tolist()
    )


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 3000])
def test_offsets_are_exclusive_prefix_sums(count):
    lengths = [i % 7 for i in range(count)]
    df = create_df("lengths array<int>", [(lengths,)])
    assert collect_rows(df, offsets(F.col("lengths"))) == [
        ([0, *accumulate(lengths)][:-1],)
    ]


def test_folds_are_assigned_by_crc32_of_doc_id():
    ids = [*range(-5, 20), None]
    expected = [
        (id is not None and zlib.crc32(str(id).encode()) % 4 == 2,) for id in ids
    ]
    assert (
        collect_rows(create_df("doc_id long", [(id,) for id in ids]), in_fold(2, 4))
        == expected
    )


def test_sanitize_text_replaces_invalid_utf8(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert collect_rows(invalid_df, sanitize_text()) == [("a\ufffdb",)]


@pytest.mark.parametrize("bound, broadcast", [(3, True), (2, False)])
def test_ids_are_broadcast_only_within_threshold(
    spark, like_a_cluster, monkeypatch, bound, broadcast
):
    monkeypatch.setattr(lookups, "BROADCAST_IDS", bound)
    docs_df = spark.range(5).toDF("doc_id")
    ids_df = spark.range(3).toDF("doc_id")
    unmatched_df = lookups.join_on_doc_id(docs_df, ids_df, "left_anti")
    assert ("Broadcast" in get_physical_plan(unmatched_df)) == broadcast
    assert collect_multiset(unmatched_df) == collect_multiset([(3,), (4,)])
