"""Byte-level BPE with tiktoken: encode text to token ids, and decode token ids to raw bytes.

Ids are stored as little-endian unsigned 32-bit integers in one binary value per text, the layout
that training data loaders memory-map. Both directions are narrow transformations with no shuffle.
"""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.llm.corpus import (
    read_documents,
    configure_arrow_batch_size,
    sanitize_text,
)
from stampbook.llm.expressions import evaluate_once
from stampbook.llm.words import apply_in_slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern used to build the rank files. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A `SPLIT_PATTERN` match always ends before whitespace that follows non-whitespace, and before
# punctuation that follows a letter or digit.
SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[!-/:-@、。，]")
CHUNK_CHARS = 1 << 15
# Whitespace runs much longer than this overflow the stack of tiktoken's regex engine.
MATCHER_CHARS = 1 << 17
ID_TYPE = np.dtype("<u4")


class BytePairCodec:
    """BPE tokenizer whose vocabulary is read from a rank file on the driver and broadcast.

    The file defaults to `RANK_FILE` in the directory given by `TOKENIZER_DIR`.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        chunk_chars: int = CHUNK_CHARS,
    ):
        configure_arrow_batch_size(spark)
        ranks = read_ranks(rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
        self._chunk_chars = chunk_chars
        self._splitting, self._unsplit = (
            spark.sparkContext.broadcast(
                tiktoken.Encoding(
                    "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
                )
            )
            for pattern in (SPLIT_PATTERN, r"[\s\S]+")
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row's full `text`, adding `token_ids` and the token count `n_tokens`.

        Null or empty text yields no tokens. Special-token strings are treated as ordinary text.
        Long text is encoded in chunks, with identical results. Duplicate rows are preserved, empty
        input yields empty output, and existing columns with the output names are overwritten.
        """

        @F.arrow_udf("binary")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return apply_in_slices(self._encoded, texts)

        return _add_token_count(
            docs.withColumn("token_ids", evaluate_once(encode_texts(sanitize_text())))
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's `token_ids` into a `decoded` column; null ids yield empty bytes.

        The result is binary, since a truncated token sequence may end mid-character. An
        out-of-vocabulary id raises an error.
        """

        @F.arrow_udf("binary")
        def decode_ids(sequences: pa.Array) -> pa.Array:
            return apply_in_slices(self._decoded, sequences.fill_null(b""))

        return encoded.withColumn("decoded", decode_ids("token_ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute `decode(encode(docs))` with one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encoded(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decoded(ids)], ["token_ids", "decoded"]
            )

        @F.arrow_udf("token_ids binary, decoded binary")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return apply_in_slices(encode_and_decode, texts)

        round_tripped = docs.withColumn(
            "token_ids", evaluate_once(encode_texts(sanitize_text()))
        )
        output_cols = {
            name: F.col("token_ids")[name] for name in ("token_ids", "decoded")
        }
        return _add_token_count(round_tripped.withColumns(output_cols))

    def _encoded(self, texts: pa.Array) -> pa.Array:
        chunked = (
            split_at_safe_boundaries(text.as_py(), self._chunk_chars) for text in texts
        )
        return pa.array(
            [b"".join(map(self._chunk_ids, chunks)) for chunks in chunked], pa.binary()
        )

    def _chunk_ids(self, chunk: str) -> bytes:
        if len(chunk) <= MATCHER_CHARS:
            ids = self._splitting.value.encode_ordinary(chunk)
        else:
            ids_per_match = map(
                self._unsplit.value.encode_ordinary, regex.findall(SPLIT_PATTERN, chunk)
            )
            ids = [token_id for match_ids in ids_per_match for token_id in match_ids]
        return np.array(ids, ID_TYPE).tobytes()

    def _decoded(self, sequences: pa.Array) -> pa.Array:
        ids = (
            np.frombuffer(sequence.as_py(), ID_TYPE).tolist() for sequence in sequences
        )
        return pa.array(list(map(self._splitting.value.decode_bytes, ids)), pa.binary())


def _add_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn(
        "n_tokens", (F.length("token_ids") / ID_TYPE.itemsize).cast("long")
    )


def read_ranks(rank_file: str | Path) -> dict[bytes, int]:
    """Parse a rank file with one line per token: its base64-encoded bytes and its id."""
    lines = map(bytes.split, filter(None, Path(rank_file).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `chunk_chars` characters."""
    start = 0
    while boundary := SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded bytes."""
    round_tripped = BytePairCodec(spark).round_trip(read_documents(spark, data_dir))
    return round_tripped.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
