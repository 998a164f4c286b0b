"""Bounded Levenshtein distance for strings of any length that differ by one or two edits."""

from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EDIT_DISTANCE = 2
# Even with a threshold, Spark's `levenshtein` takes time quadratic in the string length.
LONG_TEXT_CHARS = 500
# Characters consumed from each string by a substitution, a deletion and an insertion.
_EDIT_OFFSETS = ((1, 1), (1, 0), (0, 1))


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two different strings."""
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    return F.array_position(F.array_append(char_matches, False), False).cast("int") - 1


def strip_affixes(text: Column, prefix_len: Column, suffix_len: Column) -> Column:
    """Remove the first `prefix_len` and last `suffix_len` characters from a string."""
    return F.substr(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)


def bounded_edit_distance(left: Column, right: Column) -> Column:
    """Return the edit distance between two different strings, or -1 if it exceeds two."""
    prefix_len = common_prefix_length(left, right)
    suffix_len = common_prefix_length(F.reverse(left), F.reverse(right))
    # Bind the affix lengths to a lambda argument so they are evaluated once, not at every use.
    distances = F.transform(
        F.array(F.array(prefix_len, suffix_len)),
        lambda lengths: _inner_edit_distance(left, right, lengths[0], lengths[1]),
    )
    is_short = F.length(left) < LONG_TEXT_CHARS
    return F.when(is_short, F.levenshtein(left, right, MAX_EDIT_DISTANCE)).otherwise(
        distances[0]
    )


def _inner_edit_distance(
    left: Column, right: Column, prefix_len: Column, suffix_len: Column
) -> Column:
    """Compute the bounded edit distance after stripping the common prefix and suffix.

    The remaining substrings differ in their first and last characters, so the edits must be there.
    """
    suffix_len = F.least(
        suffix_len, F.length(left) - prefix_len, F.length(right) - prefix_len
    )
    inner_matches = [
        strip_affixes(left, prefix_len + first_edit[0], suffix_len + last_edit[0])
        == strip_affixes(right, prefix_len + first_edit[1], suffix_len + last_edit[1])
        for first_edit, last_edit in product(_EDIT_OFFSETS, repeat=MAX_EDIT_DISTANCE)
    ]
    diff_len = F.greatest(F.length(left), F.length(right)) - prefix_len - suffix_len
    return (
        F.when(diff_len == 1, 1)
        .when(reduce(or_, inner_matches), MAX_EDIT_DISTANCE)
        .otherwise(-1)
    )
