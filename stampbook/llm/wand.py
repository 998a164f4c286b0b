"""Inverted index shards and block-max WAND search over them (Ding and Suel, 2011).

A document can only enter the top k if its terms' upper bounds add up to at least the current k-th
best score. The posting lists with the lowest bounds, which together stay below that threshold, are
therefore never scanned: candidates come from the lists beyond this pivot. Each candidate gets a
tighter bound from the skipped lists' block maxima, and is looked up in those lists only if it can
still qualify. Traversal is vectorized, since a Python iteration per posting would cancel the gain.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stampbook.llm.words import (
    ranges,
    run_starts,
    split_terms,
    count_unique_values,
    text_slices,
)

SHARD_SCHEMA = (
    "n_docs long, n_terms long, doc_ids binary, lengths binary, "
    "terms array<long>, frequencies array<long>, docs binary, counts binary"
)
# Document indices within a shard are 16-bit.
SHARD_DOCS = 1 << 16
BLOCK_DOCS = 16
# Scores are quantized to multiples of this, so sums are exact in any order and ties are preserved.
SCORE_UNIT = 2.0**-30
# The skipped lists' bounds may add up to this fraction of the threshold. Any value below 1 gives
# exact results; near 1, looking up the many candidates costs more than scanning the lists.
SKIP_FRACTION = 0.25


class Postings(NamedTuple):
    """Term frequencies (`counts`) for pairs of `terms` and `docs`, sorted by term and document."""

    terms: np.ndarray
    docs: np.ndarray
    counts: np.ndarray


def build_postings(texts: pa.Array) -> tuple[Postings, np.ndarray]:
    """Return the postings for a slice of texts, and each text's term count."""
    tokens = split_terms(texts)
    terms, codes = np.unique(
        tokens.vocabulary_hashes().view(np.int64), return_inverse=True
    )
    keys, counts = count_unique_values(
        codes[tokens.codes] * SHARD_DOCS + tokens.owners()
    )
    docs = keys.astype(np.uint16)
    return (
        Postings(terms[keys // SHARD_DOCS], docs, counts.astype(np.uint32)),
        tokens.lengths,
    )


def build_shards(
    batches: Iterator[pa.RecordBatch], target_postings: int
) -> Iterator[pa.RecordBatch]:
    """Index a stream of `doc_id` and `text` batches into shards of about `target_postings` each."""
    parts, num_docs, num_postings = [], 0, 0
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        if num_postings >= target_postings or num_docs + len(rows) > SHARD_DOCS:
            yield _to_shard_batch(*zip(*parts))
            parts, num_docs, num_postings = [], 0, 0
        postings, lengths = build_postings(rows["text"])
        doc_ids = rows["doc_id"].to_numpy().copy()
        parts.append(
            (
                doc_ids,
                lengths,
                postings.terms,
                postings.docs + num_docs,
                postings.counts,
            )
        )
        num_docs = num_docs + len(rows)
        num_postings = num_postings + len(postings.docs)
    if parts:
        yield _to_shard_batch(*zip(*parts))


def _to_shard_batch(*columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    doc_ids, lengths, terms, docs, counts = map(np.concatenate, columns)
    order = np.argsort(terms, kind="stable")
    unique_terms, frequencies = count_unique_values(terms)
    fields = {
        "n_docs": len(doc_ids),
        "n_terms": lengths.sum(),
        "doc_ids": doc_ids.tobytes(),
        "lengths": lengths.tobytes(),
        "terms": unique_terms,
        "frequencies": frequencies,
        "docs": docs[order].tobytes(),
        "counts": counts[order].tobytes(),
    }
    return pa.record_batch({name: pa.array([value]) for name, value in fields.items()})


class ShardSearcher:
    """Search a shard's posting lists for `query_terms`, using BM25 with corpus-wide statistics."""

    def __init__(
        self,
        shard: pa.StructScalar,
        query_terms: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
        k1: float,
        b: float,
    ):
        def read_array(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(shard[name].as_buffer(), dtype)

        terms, frequencies = (
            shard[name].values.to_numpy() for name in ("terms", "frequencies")
        )
        _, query_idx, term_idx = np.intersect1d(
            query_terms, terms, assume_unique=True, return_indices=True
        )
        self.doc_ids = read_array("doc_ids", np.int64)
        self.postings_walked = 0
        self._list_of = np.full(len(query_terms), -1)
        self._list_of[query_idx] = np.arange(len(query_idx))

        self._sizes = frequencies[term_idx]
        self._starts = run_starts(self._sizes)
        offsets = ranges(run_starts(frequencies)[term_idx], self._sizes)
        self._docs = read_array("docs", np.uint16)[offsets]
        counts = read_array("counts", np.uint32)[offsets]
        length_norm = k1 * (1 - b + b * read_array("lengths", np.int64) / mean_length)
        self._gains = np.repeat(idf[query_idx] * (k1 + 1) / SCORE_UNIT, self._sizes)
        self._gains *= counts / (counts + length_norm[self._docs])
        np.ceil(self._gains, out=self._gains)
        self._index_long_lists()

    def _index_long_lists(self) -> None:
        """Build block maxima and lookup keys for the posting lists worth skipping.

        These are the lists that average at least one posting per block.
        """
        num_blocks = -(-len(self.doc_ids) // BLOCK_DOCS)
        long_ids = np.flatnonzero(self._sizes >= num_blocks)
        self._row_of = np.full(len(self._sizes), -1)
        self._row_of[long_ids] = np.arange(len(long_ids))
        rows = np.repeat(np.arange(len(long_ids)), self._sizes[long_ids])
        offsets = ranges(self._starts[long_ids], self._sizes[long_ids])
        docs, self._long_gains = self._docs[offsets], self._gains[offsets]
        self._long_keys = rows * SHARD_DOCS + docs
        ends = np.cumsum(self._sizes[long_ids])
        self._long_lists = list(
            zip(np.split(docs, ends), np.split(self._long_gains, ends))
        )
        maxima = np.zeros(len(long_ids) * num_blocks)
        np.maximum.at(maxima, rows * num_blocks + docs // BLOCK_DOCS, self._long_gains)
        self._block_maxima = maxima.reshape(len(long_ids), num_blocks)
        self._list_maxima = self._block_maxima.max(axis=1)

    def top(
        self, query: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top k documents that match a term and reach the threshold.

        `query` holds indices into `query_terms`. Scores are in `SCORE_UNIT`s, and ties go to the
        lower id.
        """
        list_ids = self._list_of[query]
        list_ids = list_ids[list_ids >= 0]
        rows = self._row_of[list_ids]
        short_ids, rows = list_ids[rows < 0], rows[rows >= 0]
        offsets = ranges(self._starts[short_ids], self._sizes[short_ids])
        partial_scores = self._walk(self._docs[offsets], self._gains[offsets])
        if not threshold and len(partial_scores) > k:
            seed_docs = np.sort(np.argpartition(partial_scores, -k)[-k:])
            threshold = (
                partial_scores[seed_docs] + self._look_up(rows, seed_docs)
            ).min()

        rows = rows[np.argsort(self._list_maxima[rows])]
        pivot = np.searchsorted(
            np.cumsum(self._list_maxima[rows]), SKIP_FRACTION * threshold
        )
        skipped = rows[:pivot]
        to_scan = [self._long_lists[row] for row in rows[pivot:].tolist()]
        if to_scan:
            partial_scores = partial_scores + self._walk(
                *map(np.concatenate, zip(*to_scan))
            )
        block_bounds = self._block_maxima[skipped].sum(axis=0)
        upper_bounds = (
            partial_scores + np.repeat(block_bounds, BLOCK_DOCS)[: len(partial_scores)]
        )
        candidates = np.flatnonzero(upper_bounds >= max(threshold, 1))
        candidates = candidates[np.argsort(-upper_bounds[candidates])]

        ids = self.doc_ids[:0]
        scores = np.empty(0)
        batch_size = 2 * k
        while len(candidates):
            docs = np.sort(candidates[:batch_size])
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            ids = np.append(ids, self.doc_ids[docs])
            scores = np.append(
                scores, partial_scores[docs] + self._look_up(skipped, docs)
            )
            top_k = np.lexsort((ids, -scores))[:k]
            top_k = top_k[scores[top_k] >= threshold]
            ids, scores = ids[top_k], scores[top_k]
            threshold = scores[-1] if len(top_k) == k else threshold
            candidates = candidates[upper_bounds[candidates] >= threshold]
        return ids, scores

    def _walk(self, docs: np.ndarray, term_scores: np.ndarray) -> np.ndarray:
        self.postings_walked += len(docs)
        return np.bincount(docs, term_scores, len(self.doc_ids))

    def _look_up(self, rows: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Sum each document's term scores over the given long lists, using binary search."""
        keys = rows[:, None] * SHARD_DOCS + docs
        idx = np.searchsorted(self._long_keys, keys, side="right") - 1
        return (self._long_gains[idx] * (self._long_keys[idx] == keys)).sum(axis=0)
