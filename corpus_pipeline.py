"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Its
result is materialized as Parquet to truncate the lineage between stages. All stages except the last
return the columns of `documents`.

Every stage handles texts of any length without truncation and returns empty output for empty input.
Extra columns, regardless of name, pass through unchanged in all stages except the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.llm.byte_pairs import BytePairCodec
from stampbook.llm.corpus import read_documents, sanitize_text
from stampbook.llm.mixing import (
    assign_cyclic_weights,
    measure_sizes,
    mix_corpus,
    plan_mix,
)
from stampbook.llm.near_duplicates import drop_near_duplicates
from stampbook.llm.personal_data import redact
from stampbook.llm.toxicity import train_toxicity, training_labels
from stampbook.storage.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in `sf_dir`.

    A score equal to the threshold counts as toxic. Null text is scored as empty text, and duplicate
    rows are kept or dropped together. If there are no usable labels, no rows are dropped.
    """
    return train_toxicity(docs, training_labels(spark, sf_dir)).keep_clean(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster. Duplicate rows collapse to one; rows with a null id are
    all kept.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute `n_chars`.

    Null text stays null and has length 0. Overlapping spans are merged. No rows are dropped.
    """
    return redact(docs).withColumn("n_chars", F.length(sanitize_text()).cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match each source's target weight.

    Copies keep their id, and rows with the same id are sampled together. A null source sorts last,
    and null and empty texts have size 0.
    """
    sizes = measure_sizes(docs)
    return mix_corpus(docs, plan_mix(sizes, assign_cyclic_weights(sizes)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids and flag whether they decode back to that text.

    Null and empty texts produce no tokens. Duplicate rows are each encoded.
    """
    round_trip_ok = (F.col("decoded") == sanitize_text().cast("binary")).alias(
        "round_trip"
    )
    decoded = BytePairCodec(spark).round_trip(docs)
    return decoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trip_ok
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_per_class),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`; empty input gives an empty result."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
