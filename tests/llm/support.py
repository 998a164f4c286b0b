"""Helpers for building small test corpora, and edge cases that every operator must handle."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Leading and TRAILING \n",
    "naïve Ünïcode 日本語 😀 no\u00a0break\u2028line \x00 nul \x1c",
    "same line\nsame line\n\n \n \nsame line\r\nother",
    "a b c a b c d a b",
)


def make_documents(
    texts: Iterable[str | None], lang="en", source="web", first_id=0
) -> DataFrame:
    indexed_texts = enumerate(texts, first_id)
    return create_df(
        DOCUMENT_SCHEMA,
        [
            (doc_id, text, lang, source, len(text or ""))
            for doc_id, text in indexed_texts
        ],
    )


def add_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names and with names that operators use internally."""
    internal_names = ("_row", "_salt", "key", "count", "Size", "bucket", "a.b")
    return rows.withColumns(
        {name: F.lit("clash") for name in (*names, *internal_names)}
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):04}" for _ in range(num_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def by_id(rows: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    records = rows.toArrow().to_pylist()
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}


def compute_reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float = 3
) -> dict:
    targets, remaining_sources = {}, set(sizes)
    while remaining_sources:
        scale = (budget - sum(targets.values())) / sum(
            weights[name] for name in remaining_sources
        )
        capped_sources = {
            name
            for name in remaining_sources
            if scale * weights[name] > max_epochs * sizes[name]
        }
        for name in capped_sources or remaining_sources:
            targets[name] = min(scale * weights[name], max_epochs * sizes[name])
        remaining_sources -= set(targets)
    return targets
