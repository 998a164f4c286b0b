import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stampbook.llm.search import Bm25, build_index, most_similar_documents, search
from stampbook.llm.wand import SHARD_DOCS, ShardSearcher, build_shards, build_postings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import create_df, collect_rows

QUERIES_SCHEMA = "query_id long, text string"


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x09-\x0D -/:-@\[-`{-~]+", (text or "").lower())


def reference_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    doc_stats = [
        (id, Counter(reference_tokenize(text)), len(reference_tokenize(text)))
        for id, text in docs
    ]
    doc_frequencies = Counter(term for _, counts, _ in doc_stats for term in counts)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_frequencies.items()
    }
    avg_length = sum(length for *_, length in doc_stats) / len(docs)
    hits = []
    for query_id, text in queries:
        terms, scores = set(reference_tokenize(text)), []
        for id, counts, length in doc_stats:
            length_norm = 1.2 * (0.25 + 0.75 * length / avg_length)
            matched_terms = counts.keys() & terms
            term_scores = [
                idf[term] * 2.2 * counts[term] / (counts[term] + length_norm)
                for term in matched_terms
            ]
            scores += [(-math.fsum(term_scores), id)] if term_scores else []
        hits += [
            (query_id, n, id, -score)
            for n, (score, id) in enumerate(sorted(scores)[:k], 1)
        ]
    return hits


def assert_same_hits(actual, expected):
    actual, expected = sorted(collect_rows(actual)), sorted(expected)
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], abs=1e-5
    )


def generate_zipf_texts(count: int, seed: int, longest: int = 120) -> list[str]:
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, longest, count)
    return [" ".join(f"t{term % 3000}" for term in rng.zipf(1.2, n)) for n in lengths]


def build_test_shards(texts: list[str], shard_postings: int) -> list[pa.RecordBatch]:
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return list(build_shards([batch], shard_postings))


@pytest.mark.parametrize("partitions, k", [(1, 1), (30, 7)])
def test_sharded_batched_search_matches_brute_force_with_ties(tmp_path, partitions, k):
    texts = generate_zipf_texts(1500, seed=0)
    texts += [texts[3]] * 700
    queries = list(
        enumerate([*texts[:20], *generate_zipf_texts(40, seed=1, longest=5), "t1"])
    )
    build_index(make_documents(texts).repartition(partitions), f"{tmp_path}/index")
    hits_df = search(
        create_df(QUERIES_SCHEMA, queries), f"{tmp_path}/index", k, block_terms=600
    )
    assert_same_hits(hits_df, reference_search(list(enumerate(texts)), queries, k))


def test_search_covers_all_shards_of_a_single_partition(tmp_path):
    texts = [f"common w{id % 9000} v{id % 7}" for id in range(SHARD_DOCS + 500)]
    shard_sizes = [
        shard["n_docs"][0].as_py() for shard in build_test_shards(texts, 10**9)
    ]
    assert sum(shard_sizes) == len(texts) and len(shard_sizes) == 2
    queries = [(0, "w8999 v3"), (1, "common")]
    build_index(
        make_documents(texts).coalesce(1), f"{tmp_path}/index", shard_postings=50_000
    )
    hits_df = search(create_df(QUERIES_SCHEMA, queries), f"{tmp_path}/index")
    assert_same_hits(hits_df, reference_search(list(enumerate(texts)), queries, 10))


def test_skips_posting_lists_of_common_terms():
    texts = [f"the of and {'needle' if id % 100 == 0 else 'hay'}" for id in range(2000)]
    query_terms = build_postings(pa.array(["the of and needle"]))[0].terms
    (shard,) = build_test_shards(texts, 10**9)[0].to_struct_array()
    doc_frequencies = dict(zip(shard["terms"].as_py(), shard["frequencies"].as_py()))
    idf = Bm25().idf(
        len(texts), np.array([doc_frequencies[term] for term in query_terms])
    )
    searcher = ShardSearcher(shard, query_terms, idf, 4, 1.2, 0.75)
    assert searcher.top(np.arange(4), 3, 0)[0].tolist() == [0, 100, 200]
    assert searcher.postings_walked == 20


def test_handles_edge_cases_long_texts_duplicates_and_column_conflicts(tmp_path):
    rows = list(enumerate([*EDGE_CASE_TEXTS, "hay " * 700_000 + "needle", "!!!"]))
    queries = [*rows, (50, "NEEDLE?"), (51, "absent")]
    docs_df = create_df("doc_id long, text string", [*rows, rows[3], (None, "one")])
    build_index(add_conflicting_columns(docs_df, "terms", "docs"), f"{tmp_path}/index")
    hits_df = search(
        add_conflicting_columns(
            create_df(QUERIES_SCHEMA, queries * 2), "rank", "block"
        ),
        f"{tmp_path}/index",
    )
    assert_same_hits(hits_df, reference_search([*rows, rows[3]], queries, 10))


@pytest.mark.parametrize(
    "texts, queries", [("", "a"), ([None], "a"), ("a", ""), ("a", "b")]
)
def test_returns_no_hits_for_empty_input_or_unmatched_queries(tmp_path, texts, queries):
    build_index(make_documents(texts), f"{tmp_path}/index")
    assert (
        search(
            create_df(QUERIES_SCHEMA, enumerate(queries)), f"{tmp_path}/index"
        ).collect()
        == []
    )


def test_most_similar_documents_match_brute_force(spark, medium):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium, "documents")
    ]
    expected = reference_search(docs, [row for row in docs if row[0] % 100 == 0], 10)
    assert_same_hits(most_similar_documents(spark, medium), expected)
