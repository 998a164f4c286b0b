import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stampbook.llm.byte_pairs import (
    RANK_FILE,
    SPLIT_PATTERN,
    BytePairCodec,
    read_ranks,
    split_at_safe_boundaries,
    token_round_trips,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import collect_multiset, create_df, collect_rows, get_physical_plan


@pytest.fixture(scope="module")
def library():
    ranks = read_ranks(Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark)


def pack_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


@settings(database=None, max_examples=1000)
@given(st.text("as't1 \n\t\u00a0\x1c,_é日。²", max_size=40), st.integers(1, 6))
def test_chunking_preserves_pretokenization(text, chunk_size):
    chunks = split_at_safe_boundaries(text, chunk_size)
    matches = [
        match for chunk in chunks for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(1, 60_000),
        "é" * 140_000 + "1" + " " * 9 + "x",
    ]
    actual = by_id(codec.decode(codec.encode(make_documents(texts))))
    for doc_id, text in enumerate(texts):
        token_ids = library.encode_ordinary(text or "")
        assert (actual[doc_id]["token_ids"], actual[doc_id]["n_tokens"]) == (
            pack_ids(token_ids),
            len(token_ids),
        )
        assert actual[doc_id]["decoded"] == (text or "").encode()


def test_long_whitespace_run_round_trips(codec):
    text = "a" + " " * 2_000_000 + "b"
    assert collect_rows(
        codec.decode(codec.encode(make_documents([text]))), "decoded"
    ) == [(text.encode(),)]


def test_incomplete_utf8_sequence_decodes_to_raw_bytes(codec, library):
    df = create_df(
        "token_ids binary",
        [(pack_ids([library.encode_single_token(b"\xf0")]),), (None,)],
    )
    assert collect_rows(codec.decode(df), "decoded") == [(b"\xf0",), (b"",)]


def test_handles_duplicates_conflicting_columns_and_empty_input(codec):
    duplicates = add_conflicting_columns(
        make_documents(["a b"]).union(make_documents(["a b"])), "token_ids", "n_tokens"
    )
    assert (
        collect_rows(codec.encode(duplicates), "n_tokens", "key") == [(2, "clash")] * 2
    )
    assert codec.decode(codec.encode(make_documents([]))).collect() == []


def test_corpus_round_trip_encodes_and_decodes_once(spark, medium, library):
    expected = []
    for row in read_table_rows(medium, "documents"):
        token_ids = library.encode_ordinary(row["text"])
        digests = [
            sha256(data).hexdigest()
            for data in (pack_ids(token_ids), row["text"].encode())
        ]
        expected.append((row["doc_id"], len(token_ids), *digests))
    result = token_round_trips(spark, medium)
    plan = get_physical_plan(result)
    assert plan.count("encode_texts(") == plan.count("ArrowEvalPython") == 1
    assert collect_multiset(result) == collect_multiset(expected)
