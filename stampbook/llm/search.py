"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes its own partition, so texts and postings are never shuffled. All shards score
with corpus-wide document frequencies and mean length, which makes their scores comparable and the
merge exact. Queries are broadcast to the shards in blocks of bounded size. Shards are searched in
waves of increasing size. Each wave uses the k-th best scores so far as thresholds, so later shards
prune more documents and return very few hits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.llm.corpus import (
    read_documents,
    configure_arrow_batch_size,
    sanitize_text,
)
from stampbook.llm.wand import (
    SCORE_UNIT,
    SHARD_SCHEMA,
    ShardSearcher,
    build_shards,
    build_postings,
)
from stampbook.llm.words import to_binary_array, from_binary_array, apply_in_slices
from stampbook.operators.running import add_running_totals
from stampbook.storage.scratch import materialize, create_temp_folder

SHARD_POSTINGS = 4_000_000
# A query block holds this many terms (at most 24 bytes each), plus up to one extra query.
BLOCK_TERMS = 2_000_000
WAVE_GROWTH = 4
HITS_SCHEMA = "query long, doc_id long, score double"
RESULTS_SCHEMA = "query_id long, rank int, doc_id long, score double"
QUERY_SAMPLE_INTERVAL = 100


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring parameters.

    Each term contributes idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length)).
    """

    k1: float = 1.2
    b: float = 0.75

    def idf(self, num_docs: int, frequencies: np.ndarray) -> np.ndarray:
        return np.log1p((num_docs - frequencies + 0.5) / (frequencies + 0.5))


def build_index(
    docs: DataFrame, folder: str, shard_postings: int = SHARD_POSTINGS
) -> None:
    """Index each full `text` and write the result to a new folder, one shard per Parquet row.

    Terms are lowercase words without punctuation, identified by a 64-bit hash. Null or empty texts
    count as documents but never match. Duplicate rows are each indexed, rows with a null `doc_id`
    are skipped, and other columns are ignored. Empty input produces an empty index.
    """
    configure_arrow_batch_size(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).dropna()
    shards = rows.mapInArrow(
        lambda batches: build_shards(batches, shard_postings), SHARD_SCHEMA
    )
    shards.write.parquet(folder)


def search(
    queries: DataFrame,
    folder: str,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the `rank`, `doc_id` and `score` of the top k indexed documents per `query_id`.

    Each distinct term in a query's `text` counts once, regardless of query length. Ties are broken
    by lowest id. A document must contain at least one query term, so a null or empty query returns
    no rows. Queries are deduplicated, and other columns are ignored.
    """
    spark = queries.sparkSession
    index = spark.read.schema(SHARD_SCHEMA).parquet(folder)
    num_docs, num_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    blocks = _build_query_blocks(queries, block_terms)
    results_dir = create_temp_folder(spark, "search-results")
    for (block_id,) in blocks.select("block").distinct().collect() if num_terms else ():
        block = (
            blocks.filter(F.col("block") == block_id)
            .select("query_id", "terms")
            .toArrow()
        )
        query_terms, lengths = from_binary_array(
            block["terms"].combine_chunks(), np.int64
        )
        unique_terms, codes = np.unique(query_terms, return_inverse=True)
        idf = bm25.idf(num_docs, _document_frequencies(index, unique_terms))
        block_bc = spark.sparkContext.broadcast(
            (codes, lengths, (unique_terms, idf, num_terms / num_docs, bm25.k1, bm25.b))
        )
        query_ids = pa.table(
            {"query": np.arange(len(block)), "query_id": block["query_id"]}
        )
        hits = _search_in_waves(index, block_bc, k)
        results = hits.join(F.broadcast(spark.createDataFrame(query_ids)), "query")
        score = (F.col("score") * SCORE_UNIT).alias("score")
        results.select("query_id", "rank", "doc_id", score).write.mode(
            "append"
        ).parquet(results_dir)
        block_bc.destroy()
    return spark.read.schema(RESULTS_SCHEMA).parquet(results_dir)


def _build_query_blocks(queries: DataFrame, block_terms: int) -> DataFrame:
    """Tokenize queries into `terms`, drop those with none, and assign each a `block` number."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        postings, _ = build_postings(texts)
        terms_by_text = postings.terms[np.argsort(postings.docs, kind="stable")]
        return to_binary_array(
            terms_by_text, np.bincount(postings.docs, minlength=len(texts))
        )

    @F.arrow_udf("binary")
    def query_terms_udf(texts: pa.Array) -> pa.Array:
        return apply_in_slices(extract_distinct_terms, texts)

    terms = query_terms_udf(sanitize_text()).alias("terms")
    parsed = queries.select(F.col("query_id").cast("long"), terms)
    num_terms = F.expr("length(terms) div 8")
    parsed = materialize(parsed.distinct(), "queries").filter(num_terms > 0)
    with_totals = add_running_totals(
        parsed, [], ["query_id", "terms"], {"so_far": num_terms}
    )
    return with_totals.withColumn("block", F.floor(F.col("so_far") / block_terms))


def _document_frequencies(index: DataFrame, sorted_terms: np.ndarray) -> np.ndarray:
    """Return the document frequency across all shards for each of a block's sorted terms."""
    terms_df = F.broadcast(
        index.sparkSession.createDataFrame(pa.table({"terms": sorted_terms}))
    )
    entries = index.select(F.inline(F.arrays_zip("terms", "frequencies")))
    sums = (
        entries.join(terms_df, "terms", "left_semi")
        .groupBy("terms")
        .sum("frequencies")
        .toArrow()
    )
    frequencies = np.zeros(len(sorted_terms))
    frequencies[np.searchsorted(sorted_terms, sums[0].to_numpy())] = sums[1].to_numpy()
    return frequencies


def _search_in_waves(index: DataFrame, block_bc: Broadcast, k: int) -> DataFrame:
    """Materialize the top k hits for each `query`, identified by its position in the block."""
    spark = index.sparkSession
    files = sorted(index.inputFiles())
    wave_size = spark.sparkContext.defaultParallelism
    window = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top_hits = None
    thresholds = np.zeros(len(block_bc.value[1]))
    while files:
        wave_files = files[:wave_size]
        files = files[wave_size:]
        wave_size = wave_size * WAVE_GROWTH
        thresholds_bc = spark.sparkContext.broadcast(thresholds)
        hits = _search_shards(
            spark.read.schema(SHARD_SCHEMA).parquet(*wave_files),
            block_bc,
            thresholds_bc,
            k,
        )
        hits = hits if top_hits is None else hits.union(top_hits.drop("rank"))
        ranked = hits.withColumn("rank", F.row_number().over(window))
        top_hits = materialize(ranked.filter(F.col("rank") <= k), "best-hits")
        thresholds_bc.destroy()
        kth_hits = top_hits.filter(F.col("rank") == k).toArrow()
        thresholds[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
    return top_hits


def _search_shards(
    shards: DataFrame, block_bc: Broadcast, thresholds_bc: Broadcast, k: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, lengths, statistics = block_bc.value
        queries, thresholds = (
            np.split(codes, np.cumsum(lengths)[:-1]),
            thresholds_bc.value.copy(),
        )
        for shard in (row for batch in batches for row in batch.to_struct_array()):
            searcher = ShardSearcher(shard, *statistics)
            doc_ids, scores = zip(
                *[
                    searcher.top(q, k, threshold)
                    for q, threshold in zip(queries, thresholds)
                ]
            )
            thresholds = [
                top[-1] if len(top) == k else prev
                for top, prev in zip(scores, thresholds)
            ]
            query_indices = np.repeat(np.arange(len(queries)), list(map(len, doc_ids)))
            hits = [query_indices, np.concatenate(doc_ids), np.concatenate(scores)]
            yield pa.record_batch(hits, ["query", "doc_id", "score"])

    return shards.mapInArrow(search_partition, HITS_SCHEMA)


def most_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 corpus matches for every 100th document, including self-matches."""
    docs = read_documents(spark, data_dir)
    folder = f"{create_temp_folder(spark, 'index')}/shards"
    build_index(docs, folder)
    queries = docs.filter(F.col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search(queries.select(F.col("doc_id").alias("query_id"), "text"), folder)
