"""Quality rules with adaptive thresholds per language and source.

Baselines vary: German words are long, and forums contain more symbols than newspapers. Each signal
is therefore sketched per language and source, and documents far outside their group's quartiles
are rejected. Unlike a fixed percentile cutoff, these IQR bounds remove nothing from a clean group.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.llm.corpus import (
    read_documents,
    configure_arrow_batch_size,
    sanitize_text,
)
from stampbook.llm.lookups import enrich_with_lookup, exclude_doc_ids, group_key
from stampbook.llm.quantiles import merge_sketches, estimate_quantiles, build_sketches
from stampbook.llm.words import TokenizedBatch, apply_in_slices, mix_uint64, split_words
from stampbook.operators.joins import salted_join
from stampbook.storage.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Tukey's fence for extreme outliers, in interquartile ranges beyond a quartile.
IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCUMENTS = 50


class QualitySignal(NamedTuple):
    """A quality metric defined as the ratio of two count columns.

    Most documents have no symbols or repetition, so the IQR can be zero. `min_spread` sets a floor
    on the IQR; without it, a single symbol would make a document an outlier.
    """

    part: str
    whole: str
    min_spread: float
    low_is_bad: bool = False

    def value(self) -> Column:
        return F.try_divide(self.part, self.whole)


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, low_is_bad=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.04),
    "repeated_lines": QualitySignal("n_dup_lines", "n_lines", 0.15),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.15),
}


def evaluate_quality(
    docs: DataFrame,
    signals: Mapping[str, QualitySignal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Evaluate each document against the base rules and its group's thresholds.

    Returns `doc_id`, `lang`, `source`, the `COUNT_COLUMNS`, `base_failed`, `outliers` and `kept`.

    A document fails the base rules if it has fewer than `MIN_WORDS` words (including null and empty
    texts) or if most of its words are repeats. Thresholds are computed from the other documents.
    `outliers` lists the out-of-range signals; `kept` is true if it is empty and the base rules pass.

    Thresholds are inclusive. A null language or source forms its own group. Duplicate rows are
    preserved and each is counted, empty input returns no rows, and other columns are ignored.
    Texts of any length are read once, in full, and are never shuffled.
    """
    metrics = materialize(compute_quality_metrics(docs), "quality-counts")
    thresholds = compute_thresholds(
        sketch_signals(metrics, signals), signals, iqr_multiplier, min_group_size
    )
    outliers = [
        F.when(~signal.value().between(F.col(name)["low"], F.col(name)["high"]), name)
        for name, signal in signals.items()
    ]
    join_key = group_key("lang", "source").alias("group")
    thresholds = materialize(thresholds.select(join_key, *signals), "quality-limits")
    results = salted_join(
        metrics.select("*", join_key), thresholds, ["group"], "left", "doc_id"
    )
    results = results.select(
        *metrics.columns, F.array_compact(F.array(*outliers)).alias("outliers")
    )
    return results.withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))


def filter_by_quality(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the documents that `evaluate_quality` did not reject, unchanged.

    Matching is by `doc_id`, so rows sharing an id are dropped together and null ids are kept.
    """
    rejected = materialize(
        results.filter(~F.col("kept")).select("doc_id").distinct(), "rejected"
    )
    return exclude_doc_ids(docs, rejected)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's id, language, source, `COUNT_COLUMNS` and `base_failed` flag."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def counts_udf(texts: pa.Array) -> pa.Array:
        return apply_in_slices(_compute_text_counts, texts)

    configure_arrow_batch_size(docs.sparkSession)
    counts = docs.select(
        "doc_id", "lang", "source", counts_udf(sanitize_text()).alias("counts")
    )
    num_words = F.col("n_words")
    failed = (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )
    return counts.select("doc_id", "lang", "source", "counts.*").withColumn(
        "base_failed", failed
    )


def sketch_signals(
    metrics: DataFrame, signals: Mapping[str, QualitySignal] = SIGNALS
) -> DataFrame:
    """Build quantile sketches per `lang`, `source` and `signal`; batches can be unioned."""
    values = [signal.value().alias(name) for name, signal in signals.items()]
    passed = metrics.filter(~F.col("base_failed")).select("lang", "source", *values)
    unpivoted = passed.unpivot(["lang", "source"], list(signals), "signal", "value")
    return build_sketches(unpivoted, ["lang", "source", "signal"], "value")


def compute_thresholds(
    sketches: DataFrame,
    signals: Mapping[str, QualitySignal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute `low` and `high` thresholds per `lang` and `source`, with one column per signal.

    Groups with fewer than `min_group_size` documents fall back to their language's merged sketches,
    or to the whole corpus if the language is also too small.
    """
    sketches = materialize(sketches, "quality-sketches").withColumn("corpus", F.lit(""))

    def compute_quartiles(*group_cols: str) -> DataFrame:
        keys = [*group_cols, "signal"]
        estimates = estimate_quantiles(
            merge_sketches(sketches, keys), keys, {"lower": 0.25, "upper": 0.75}
        )
        entries = F.collect_list(F.struct("signal", F.struct("lower", "upper")))
        return estimates.groupBy(*group_cols).agg(
            F.max("count").alias("count"),
            F.map_from_entries(entries).alias("quartiles"),
        )

    reliable_quartiles = F.when(F.col("count") >= min_group_size, F.col("quartiles"))
    groups = compute_quartiles("corpus", "lang", "source").withColumn(
        "of_source", reliable_quartiles
    )
    for level, fallback in (
        ("lang", reliable_quartiles),
        ("corpus", F.col("quartiles")),
    ):
        lookup = compute_quartiles(level).withColumn("key", group_key(level))
        groups = enrich_with_lookup(
            groups, {"key": group_key(level)}, lookup, {f"of_{level}": fallback}
        )
    quartiles = F.coalesce("of_source", "of_lang", "of_corpus")
    bounds = [
        _outlier_bounds(quartiles[name], signal, iqr_multiplier).alias(name)
        for name, signal in signals.items()
    ]
    return groups.select("lang", "source", *bounds)


def _outlier_bounds(
    quartiles: Column, signal: QualitySignal, iqr_multiplier: float
) -> Column:
    margin = iqr_multiplier * F.greatest(
        quartiles["upper"] - quartiles["lower"], F.lit(signal.min_spread)
    )
    low = quartiles["lower"] - margin if signal.low_is_bad else F.lit(0.0)
    return F.struct(low.alias("low"), (quartiles["upper"] + margin).alias("high"))


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    char_counts = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = pc.count_substring_regex(
        words.vocabulary, SYMBOL_PATTERN
    ).to_numpy()
    counts = [
        words.lengths,
        words.sum_by_text(char_counts[words.codes]),
        words.sum_by_text(symbol_counts[words.codes]),
        *_count_lines(texts),
        words.sum_by_text(_in_repeated_trigram(words)),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(count, pa.int64()) for count in counts], COUNT_COLUMNS
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    text_idx = pc.list_parent_indices(lines).filter(non_blank).to_numpy()
    codes = lines.flatten().filter(non_blank).dictionary_encode().indices.to_numpy()
    total = np.bincount(text_idx, minlength=len(texts))
    return total, total - np.bincount(
        np.unique(text_idx << 32 | codes) >> 32, minlength=len(texts)
    )


def _in_repeated_trigram(words: TokenizedBatch) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within their text."""
    text_idx = words.owners().astype(np.uint64)
    codes = words.codes.astype(np.uint64)
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    hashes = (
        mix_uint64(text_idx << 32 | codes)[:-2] + (codes[1:-1] << 32 | codes[2:])
    )[starts]
    order = np.argsort(hashes)
    same_as_next = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = starts[order[np.concatenate([same_as_next, same_as_next + 1])]]
    mask = np.zeros(len(codes), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    results = evaluate_quality(read_documents(spark, data_dir))
    outliers = F.array_join("outliers", ",").alias("outliers")
    return results.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", outliers)
