"""Batch tokenization and NumPy array helpers for operators that run inside Spark tasks."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Tasks process this much text at a time, regardless of Spark's batch size.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 14
# Non-ASCII quotes, dashes and other punctuation, trimmed from both ends of terms.
TYPOGRAPHIC_MARKS = "«»‹›‘’‚“”„–—…¡¿·、。，"
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class TokenizedBatch(NamedTuple):
    """A batch's tokens in order, as `codes` into a `vocabulary`; `lengths` counts them per text."""

    codes: np.ndarray
    vocabulary: pa.Array
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across tasks."""
        return self.vocabulary_hashes()[self.codes]

    def vocabulary_hashes(self) -> np.ndarray:
        token_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )

    def sum_by_text(self, token_values: np.ndarray) -> np.ndarray:
        return sum_runs(token_values, self.lengths)


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize on ASCII whitespace, without normalization. `texts` must not contain nulls."""
    trimmed = pc.ascii_trim_whitespace(texts)
    tokens = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = tokens.flatten().dictionary_encode()
    lengths = pc.list_value_length(tokens).fill_null(0).to_numpy().astype(np.int64)
    return TokenizedBatch(encoded.indices.to_numpy(), encoded.dictionary, lengths)


def split_terms(texts: pa.Array) -> TokenizedBatch:
    """Tokenize on whitespace and punctuation, and lowercase the terms for matching."""
    validity, offsets, data = pa.concat_arrays([texts]).buffers()
    cleaned = pa.py_buffer(data.to_pybytes().translate(PUNCTUATION_TO_SPACE))
    words = split_words(
        pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, cleaned])
    )
    terms = pc.utf8_lower(pc.utf8_trim(words.vocabulary, TYPOGRAPHIC_MARKS))
    return TokenizedBatch(words.codes, terms, words.lengths)


def text_slices(*columns: pa.Array) -> Iterator[slice]:
    """Slice rows to fit `SLICE_BYTES` and `SLICE_ROWS`. An oversized text gets its own slice."""
    sizes = sum(pc.binary_length(texts).to_numpy() for texts in columns)
    return slice_by_size(sizes + SLICE_BYTES // SLICE_ROWS, SLICE_BYTES)


def apply_in_slices(func: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply `func` to the columns one slice at a time, to keep intermediate arrays small."""
    chunks = (
        [texts[row_slice] for texts in columns] for row_slice in text_slices(*columns)
    )
    result = pa.concat_arrays(
        [func(*chunk) for chunk in chunks], pa.system_memory_pool()
    )
    release_memory()
    return result


def release_memory() -> None:
    """Release unused Arrow memory. Workers are reused and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`. A larger item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
        )
        yield slice(start, start := max(stop, start + 1))


def mix_uint64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN
    values ^= values >> 30
    values *= MIX_FIRST
    values ^= values >> 27
    values *= MIX_SECOND
    values ^= values >> 31
    return values


def count_unique_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    return np.unique(values, return_counts=True)


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return ranges(np.zeros_like(lengths), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    shifts = np.repeat(starts - run_starts(lengths), lengths)
    return shifts + np.arange(len(shifts))


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the values in each run; an empty run sums to 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, run_starts(lengths)[non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Convert runs of values to an Arrow list array, with one list per run."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialize runs to an Arrow binary array, which Spark transfers far faster than lists."""
    offsets = (np.append(0, np.cumsum(lengths)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary_array(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `to_binary_array` into its values and run lengths."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return (
        values,
        pc.binary_length(column).to_numpy().astype(np.int64) // values.itemsize,
    )
