"""Score whole documents with a recurrent language model trained on the corpus itself.

Tokens are ASCII-lowercased words plus one end token per text, identified by a 64-bit hash. The
network predicts the most frequent tokens and one out-of-vocabulary (OOV) symbol for the rest. The
OOV probability is split among those words by their discounted counts, and the mass freed by
discounting is the probability of an unseen word, so all probabilities sum to 1.

Every training text contributes to both the counts and the network. In each of a few rounds, tasks
start from the same weights and train on one shard each, and the resulting weights are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stampbook.llm.corpus import (
    in_fold,
    read_documents,
    configure_arrow_batch_size,
    sanitize_text,
)
from stampbook.llm.gru import END_SYMBOL, Gru
from stampbook.llm.words import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    apply_in_slices,
    split_words,
    sum_runs,
    text_slices,
)
from stampbook.operators.joins import disable_broadcast, salted_join
from stampbook.storage.scratch import materialize

HELD_OUT_FOLD = (2, 7)
# The end token is the hash of the empty string, which never occurs as a word.
END_TOKEN = int(np.uint64(xxh3_64_intdigest(b"")).view(np.int64))
OOV_SYMBOL = 1
# Texts are stored with 16 bits per symbol.
MAX_SYMBOLS = 1 << 16
DISCOUNT = 0.75
ENCODED_SCHEMA = "symbols binary, n_tokens long, n_known long, add_one double, own double, rare array<long>"


@dataclass(frozen=True)
class ModelSettings:
    """Network and training hyperparameters.

    `symbols`, at most 65,536, includes the end and OOV symbols. Each of the `rounds` uses twice as
    many texts as the previous one. Fewer than `broadcast_words` counts (18 bytes each) are
    broadcast, and rarer words are looked up with a join; this limit does not affect results.
    """

    symbols: int = 4096
    units: int = 16
    rounds: int = 4
    rate: float = 0.03
    tokens_per_shard: int = 2_000_000
    broadcast_words: int = 1 << 22
    seed: int = 0

    def __post_init__(self) -> None:
        if not OOV_SYMBOL < self.symbols <= MAX_SYMBOLS:
            raise ValueError(
                f"A network has 2 to {MAX_SYMBOLS} symbols, not {self.symbols}."
            )


@dataclass(frozen=True)
class Vocabulary:
    """Training token totals, and the sorted frequent `tokens` with their counts and symbols."""

    total: int
    distinct: int
    tokens: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    def symbol_counts(self) -> np.ndarray:
        counts = np.bincount(self.symbols, self.counts, OOV_SYMBOL + 1)
        counts[OOV_SYMBOL] += self.total - counts.sum()
        return counts

    def unseen_count(self) -> float:
        """Return the total count discounted from OOV words, plus 1 so that it is never zero."""
        num_in_vocab = np.count_nonzero(self.counts[self.symbols != OOV_SYMBOL])
        return DISCOUNT * (self.distinct - num_in_vocab) + 1


@dataclass(frozen=True)
class LanguageModel:
    """Materialized `counts` of all tokens, the frequent-token vocabulary and a trained network."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: Gru
    settings: ModelSettings

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the counts and the network to new Parquet tables in a folder."""
        self.counts.write.parquet(f"{folder}/counts")
        weights = {"bounds": self.network.bounds, "parameters": self.network.parameters}
        network = pa.Table.from_pylist([asdict(self.settings) | weights])
        spark.createDataFrame(network).write.parquet(f"{folder}/network")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        counts = spark.read.parquet(f"{folder}/counts")
        stored = spark.read.parquet(f"{folder}/network").first().asDict()
        bounds = np.array(stored.pop("bounds"))
        parameters = np.float32(stored.pop("parameters"))
        settings = ModelSettings(**stored)
        network = Gru(bounds, settings.units, parameters)
        return cls(counts, _build_vocabulary(counts, settings), network, settings)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents as held out, returning the same columns as `score_documents`."""
        return _score_encoded(
            self, _encode(_select_texts(docs, F.lit(True)), self.vocabulary)
        )


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train on the full `text` of every row, for example of a high-quality reference corpus."""
    return _fit(_select_texts(docs, F.lit(False)), settings)[0]


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows that are not `held_out`, and score the full `text` of every row.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens`, the
    log10 probability `score`, and the add-one unigram baseline `base_score`. A null or empty text
    has only the end token, and a null `held_out` is treated as false. Without training rows, the
    untrained network is used. Duplicate rows and null ids are kept and counted individually, empty
    input returns no rows, and other input columns are ignored.
    """
    model, encoded = _fit(_select_texts(docs, held_out), settings)
    return _score_encoded(model, encoded)


def _select_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    held_out = held_out.eqNullSafe(True).alias("held_out")
    return docs.select("doc_id", held_out, sanitize_text().alias("text"))


def _fit(texts: DataFrame, settings: ModelSettings) -> tuple[LanguageModel, DataFrame]:
    """Fit a model on the texts that are not held out, and return it with all texts encoded."""
    is_train = ~F.col("held_out")
    counts = materialize(_count_tokens(texts.filter(is_train)), "token-counts")
    vocabulary = _build_vocabulary(counts, settings)
    encoded = _encode(texts, vocabulary)
    network = _train(encoded.filter(is_train), vocabulary, settings)
    return LanguageModel(counts, vocabulary, network, settings), encoded


def _score_encoded(model: LanguageModel, encoded: DataFrame) -> DataFrame:
    vocabulary = model.vocabulary
    scored = encoded.withColumn(
        "network", _log10_likelihood(encoded.sparkSession, model.network)
    )
    joined = scored.join(
        _aggregate_rare_words(encoded, model.counts, vocabulary), "row", "left"
    )

    def sum_with_rare(name: str) -> Column:
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))

    log_normalizer = math.log10(vocabulary.total + vocabulary.distinct + 1)
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        sum_with_rare("n_known").alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (sum_with_rare("add_one") - F.col("n_tokens") * log_normalizer).alias(
            "base_score"
        ),
        (F.col("network") + sum_with_rare("own")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's index into them, and the token count per text."""
    words = split_words(pc.ascii_lower(texts))
    distinct = np.append(words.vocabulary_hashes().view(np.int64), END_TOKEN)
    codes = np.insert(words.codes, np.cumsum(words.lengths), len(distinct) - 1)
    return distinct, codes.astype(np.intp), words.lengths + 1


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            parts = (_tokenize(texts[part]) for part in text_slices(texts))
            tables = [
                pa.table({"token": vocab, "n": np.bincount(idx)})
                for vocab, idx, _ in parts
            ]
            grouped = pa.concat_tables(tables).group_by("token", use_threads=False)
            yield from grouped.aggregate([("n", "sum")]).to_batches()

    partial_counts = docs.select("text").mapInArrow(
        count_per_batch, "token long, n_sum long"
    )
    return partial_counts.groupBy("token").agg(F.sum("n_sum").alias("count"))


def _build_vocabulary(counts: DataFrame, settings: ModelSettings) -> Vocabulary:
    """Build the vocabulary from words with relative frequency above 1 / `broadcast_words`.

    Fewer than `broadcast_words` words can exceed that threshold, which bounds the collected size.
    """
    is_end = F.col("token") == END_TOKEN
    stats = counts.agg(
        F.sum("count"), F.count("*"), F.sum(F.when(is_end, F.col("count")))
    )
    total, distinct, end_count = (stat or 0 for stat in stats.first())
    frequent = counts.filter(
        ~is_end & (F.col("count") > total / settings.broadcast_words)
    ).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = np.append(END_TOKEN, frequent["token"].to_numpy())
    ranks = np.arange(len(frequent)) + OOV_SYMBOL + 1
    symbols = np.append(
        END_SYMBOL, np.where(ranks < settings.symbols, ranks, OOV_SYMBOL)
    ).astype(np.uint16)
    order = np.argsort(tokens)
    token_counts = np.append(end_count, frequent["count"].to_numpy())
    return Vocabulary(
        total, distinct, tokens[order], token_counts[order], symbols[order]
    )


def _encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as `symbols`, with sums over its frequent tokens and a list of `rare` ones.

    `add_one` sums log10(count + 1), and `own` sums log10 P(word | symbol).
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.tokens, vocabulary.counts, vocabulary.symbols)
    )
    oov_total = vocabulary.symbol_counts()[OOV_SYMBOL] + 1

    def encode(texts: pa.Array) -> pa.Array:
        tokens, all_counts, all_symbols = broadcast_vocab.value
        distinct, codes, lengths = _tokenize(texts)
        idx = np.searchsorted(tokens, distinct).clip(max=len(tokens) - 1)
        frequent = tokens[idx] == distinct
        counts = all_counts[idx] * frequent
        symbols = np.where(frequent, all_symbols[idx], OOV_SYMBOL)
        probs = np.where(
            frequent & (symbols == OOV_SYMBOL), (counts - DISCOUNT) / oov_total, 1
        )
        rare = ~frequent[codes]
        fields = {
            "symbols": to_binary_array(symbols[codes], lengths),
            "n_tokens": lengths,
            "n_known": sum_runs((counts > 0)[codes], lengths),
            "add_one": sum_runs(np.log10(counts + 1)[codes], lengths),
            "own": sum_runs(np.log10(probs)[codes], lengths),
            "rare": to_list_array(distinct[codes[rare]], sum_runs(rare, lengths)),
        }
        return pa.record_batch(fields).to_struct_array()

    @F.arrow_udf(ENCODED_SCHEMA)
    def encode_texts(texts: pa.Array) -> pa.Array:
        return apply_in_slices(encode, texts)

    row_id = F.monotonically_increasing_id().alias("row")
    encoded = docs.withColumn("encoded", encode_texts("text"))
    return materialize(
        encoded.select(row_id, "doc_id", "held_out", "encoded.*"), "symbols"
    )


def _aggregate_rare_words(
    encoded: DataFrame, counts: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute the same sums as `_encode` over each row's rare and unseen words."""
    words = disable_broadcast(encoded.select("row", F.explode("rare").alias("token")))
    count = F.col("count")
    discounted = F.coalesce(count - DISCOUNT, F.lit(vocabulary.unseen_count()))
    prob = discounted / float(vocabulary.symbol_counts()[OOV_SYMBOL] + 1)
    return (
        salted_join(words, counts, ["token"], "left", spread_by="row")
        .groupBy("row")
        .agg(
            F.count(count).alias("rare_n_known"),
            F.sum(F.log10(count + 1)).alias("rare_add_one"),
            F.sum(F.log10(prob)).alias("rare_own"),
        )
    )


def _train(encoded: DataFrame, vocabulary: Vocabulary, settings: ModelSettings) -> Gru:
    network = Gru.from_counts(vocabulary.symbol_counts(), settings.units, settings.seed)
    sampling_key = F.xxhash64(F.lit(settings.seed), "doc_id").alias("draw")
    texts = encoded.select(sampling_key, "row", "symbols")
    total_buckets = 2**settings.rounds - 1
    for buckets in (2**round_idx for round_idx in range(settings.rounds)):
        shards = max(
            1,
            math.ceil(
                vocabulary.total * buckets / total_buckets / settings.tokens_per_shard
            ),
        )
        sample = texts.filter(
            F.pmod("draw", F.lit(total_buckets)).between(buckets - 1, 2 * buckets - 2)
        )
        sample = sample.repartitionById(shards, F.pmod(F.hash("row"), F.lit(shards)))
        _train_round(
            network,
            sample.sortWithinPartitions("draw").select("symbols"),
            settings.rate,
        )
    return network


def _train_round(network: Gru, shards: DataFrame, lr: float) -> None:
    """Train one replica per partition, then set the network to their token-weighted average."""
    initial_params = shards.sparkSession.sparkContext.broadcast(network.parameters)
    bounds, units = network.bounds, network.units

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := [
            from_binary_array(batch["symbols"], np.uint16)[0] for batch in batches
        ]:
            replica = Gru(bounds, units, initial_params.value.copy())
            stream = np.concatenate(parts)
            replica.train(stream, lr)
            indices = np.arange(len(replica.parameters))
            tokens = np.full_like(indices, len(stream))
            yield pa.record_batch(
                {"place": indices, "value": replica.parameters, "tokens": tokens}
            )

    params = shards.mapInArrow(
        train_partition, "place long, value float, tokens long"
    ).groupBy("place")
    weighted_mean = F.sum(F.col("value").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    means = params.agg(weighted_mean.alias("value")).toArrow()
    network.parameters[means["place"].to_numpy()] = means["value"].to_numpy()
    initial_params.destroy()


def _log10_likelihood(spark: SparkSession, network: Gru) -> Column:
    broadcast = spark.sparkContext.broadcast(
        (network.bounds, network.units, network.parameters)
    )

    @F.arrow_udf("double")
    def score_symbols(texts: pa.Array) -> pa.Array:
        log_probs = Gru(*broadcast.value).log_likelihoods(
            *from_binary_array(texts, np.uint16)
        )
        return pa.array(log_probs / math.log(10))

    return score_symbols("symbols")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 6/7 of the corpus."""
    return score_documents(read_documents(spark, data_dir), in_fold(*HELD_OUT_FOLD))
