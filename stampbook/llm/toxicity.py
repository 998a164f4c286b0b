"""A toxicity classifier: logistic regression over hashed n-grams and skip-grams, trained with FTRL.

FTRL-proximal (McMahan et al., 2013) uses per-feature learning rates, so a rare insult is learned
from a few examples, and its L1 penalty leaves nearly all weights at exactly zero. The labelled
texts are partitioned across as many learners as their size requires, and the learners' weights are
averaged. Scoring is a map-only step that uses a broadcast of the sparse weights.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.llm.corpus import (
    in_fold,
    read_documents,
    read_table,
    configure_arrow_batch_size,
    sanitize_text,
)
from stampbook.llm.lookups import join_on_doc_id
from stampbook.llm.words import to_binary_array, apply_in_slices, split_terms

# Unigrams hash into the lower half of the feature space and word pairs into the upper half, so the
# far more numerous pairs cannot collide with them. A model has at most `FEATURES` weights.
FEATURE_BITS = 22
FEATURES = 1 << FEATURE_BITS
FIRST_PAIR = 1 << FEATURE_BITS - 1
INTERCEPT = 0
# Pairs are bigrams and skip-grams that skip one or two words. Each distance has its own odd
# multiplier for the first word's hash.
SKIP_GRAM_MULTIPLIERS = {1: 0x9E3779B1, 2: 0x85EBCA77, 3: 0xC2B2AE3D}
# Each word occurs in six pairs; scale them down so they do not absorb the unigram's weight.
SKIP_GRAM_VALUE = 0.25
# Scale up the intercept so it learns faster and is penalised less; otherwise common words would
# act as the bias term.
INTERCEPT_VALUE = 4.0
THRESHOLD = 0.3
HELD_OUT_FOLD = (2, 4)
BYTES_PER_LEARNER = 48 << 20


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with a per-feature learning rate `alpha / (beta + norm of past gradients)`."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.0
    epochs: int = 12

    def weights(self, sums: np.ndarray, norms: np.ndarray) -> np.ndarray:
        thresholded = sums.clip(-self.l1, self.l1) - sums
        return thresholded / (norms / self.alpha + (self.beta / self.alpha + self.l2))

    def fit(
        self, examples: Callable[[], Iterable[tuple[np.ndarray, int]]]
    ) -> "ToxicityModel":
        """Train on `examples()`, which yields each example's distinct features and label."""
        state = np.zeros(FEATURES, [("sum", np.float32), ("norm", np.float32)])
        for _ in range(self.epochs):
            for features, label in examples():
                active_state = state.take(features)
                values = feature_values(features)
                weights = self.weights(active_state["sum"], active_state["norm"])
                gradient = (_sigmoid(weights @ values) - label) * values
                norms = np.sqrt(active_state["norm"] ** 2 + gradient**2)
                active_state["sum"] += (
                    gradient - (norms - active_state["norm"]) / self.alpha * weights
                )
                active_state["norm"] = norms
                state.put(features, active_state)
        selected = np.union1d(
            np.flatnonzero(np.abs(state["sum"]) > self.l1), [INTERCEPT]
        )
        return ToxicityModel(
            selected, self.weights(state["sum"][selected], state["norm"][selected])
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: the `features` with non-zero weight, and their `weights`."""

    features: np.ndarray
    weights: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the weights to a new Parquet folder."""
        weights = pa.table({"feature": self.features, "weight": self.weights})
        spark.createDataFrame(weights).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        weights = spark.read.parquet(folder).toArrow()
        return cls(weights["feature"].to_numpy(), weights["weight"].to_numpy())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column: the probability that the row's full `text` is toxic.

        The score depends only on the text, so identical texts score the same. Null and empty
        texts get the intercept-only score. Duplicate rows are preserved, empty input gives empty
        output, and an existing `score` column is overwritten.
        """
        return docs.withColumn("score", self._score(docs.sparkSession))

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return docs.filter(self._score(docs.sparkSession) < threshold)

    def _score(self, spark: SparkSession) -> Column:
        configure_arrow_batch_size(spark)
        scaled_weights = self.weights * feature_values(self.features)
        broadcast_weights = spark.sparkContext.broadcast(
            (self.features, scaled_weights)
        )

        @F.arrow_udf("double")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dense = np.zeros(FEATURES, np.float32)
            dense.put(*broadcast_weights.value)

            def score_slice(texts: pa.Array) -> pa.Array:
                terms, lengths = _term_hashes(texts)
                features = map(text_features, np.split(terms, np.cumsum(lengths)[:-1]))
                return pa.array(
                    _sigmoid(np.array([dense[f].sum(dtype=float) for f in features]))
                )

            return (apply_in_slices(score_slice, texts) for texts in batches)

        return score_texts(sanitize_text())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    optimizer: Ftrl = Ftrl(),
    bytes_per_learner: int = BYTES_PER_LEARNER,
) -> ToxicityModel:
    """Train on every document whose `doc_id` has a `toxic` label of 0 or 1.

    Null labels and ids are ignored, and conflicting labels for a document resolve to 1. Examples
    are deduplicated, so copies of a text cannot dominate training or skew a partition. With no
    examples, the result is an intercept-only model that rejects nothing.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labels = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    labels = labels.agg(F.max("toxic").cast("int").alias("toxic"))
    labelled = join_on_doc_id(
        docs.select("doc_id", sanitize_text().alias("text")), labels, "inner"
    )
    total_bytes = labelled.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    if not total_bytes:
        return ToxicityModel(np.array([INTERCEPT]), np.array([-2.0]))
    num_learners = math.ceil(total_bytes / bytes_per_learner)

    @F.arrow_udf("binary")
    def hash_terms(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            lambda chunk: to_binary_array(*_term_hashes(chunk)), texts
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Recompute features in each epoch, since they take four times as much memory as terms.
        samples = [
            (row["terms"], row["toxic"])
            for batch in batches
            for row in batch.to_pylist()
        ]
        if samples:
            model = optimizer.fit(
                lambda: (
                    (text_features(np.frombuffer(terms, np.uint32)), y)
                    for terms, y in samples
                )
            )
            yield pa.record_batch({"feature": model.features, "weight": model.weights})

    examples = labelled.select(hash_terms("text").alias("terms"), "toxic").distinct()
    sums = (
        examples.withColumn("draw", F.xxhash64("terms", "toxic"))
        .repartitionById(num_learners, F.pmod("draw", F.lit(num_learners)).cast("int"))
        .sortWithinPartitions("draw")
        .mapInArrow(train_partition, "feature long, weight float")
        .groupBy("feature")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("learners"))
        .toArrow()
        .sort_by("feature")
    )
    active_learners = sums["learners"][INTERCEPT].as_py()
    return ToxicityModel(
        sums["feature"].to_numpy(), sums["weight"].to_numpy() / active_learners
    )


def text_features(terms: np.ndarray) -> np.ndarray:
    """Return a text's sorted, distinct feature indices from its 32-bit term hashes."""
    shift = 33 - FEATURE_BITS
    pairs = [
        terms[:-distance] * multiplier + terms[distance:]
        for distance, multiplier in SKIP_GRAM_MULTIPLIERS.items()
    ]
    parts = (
        np.uint32([INTERCEPT]),
        terms >> shift,
        np.concatenate(pairs) >> shift | FIRST_PAIR,
    )
    features = np.sort(np.concatenate(parts))
    return features[np.append(True, features[1:] != features[:-1])].astype(np.intp)


def feature_values(features: np.ndarray) -> np.ndarray:
    values = np.where(features < FIRST_PAIR, np.float32(1), np.float32(SKIP_GRAM_VALUE))
    values[features == INTERCEPT] = INTERCEPT_VALUE
    return values


def _term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    terms = split_terms(texts)
    return terms.hashes().astype(np.uint32), terms.lengths


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus labels, excluding the quarter held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(*HELD_OUT_FOLD))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity(docs, training_labels(spark, data_dir))
    return model.score(docs).select(
        "doc_id",
        in_fold(*HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
