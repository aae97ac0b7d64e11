"""Jaro-Winkler similarity (Winkler 1990), which Spark lacks, and bounds that avoid most UDF calls."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

_PREFIX_LENGTH = 4
_PREFIX_WEIGHT = 0.1
_BONUS_THRESHOLD = 0.7
# Real names score exactly 0.70 and 0.90, where floating-point error must not affect the result.
_EPSILON = 1e-9


def jaro_winkler(text: Column, token: Column) -> Column:
    """Compute similarity over code points as a percentage, rounded down; 0 if either is empty."""
    return F.arrow_udf(jaro_winkler_batch, IntegerType())(text, token)


def letter_mask(column: str) -> Column:
    """Return a bitmask of the letters a to z that occur in a string column."""
    letters = enumerate(string.ascii_lowercase)
    return F.expr(
        " | ".join(f"(int(contains({column}, '{c}')) << {bit})" for bit, c in letters)
    )


def max_common_chars(
    length: Column, mask: Column, other_length: Column, other_mask: Column
) -> Column:
    """Return an upper bound on the characters two strings share, given their ``letter_mask``."""
    return F.least(
        length - F.bit_count(mask.bitwiseAND(F.bitwise_not(other_mask))),
        other_length - F.bit_count(other_mask.bitwiseAND(F.bitwise_not(mask))),
    )


def can_reach_similarity(
    min_percent: int,
    match_count: Column,
    length: Column,
    other_length: Column,
    same_first_char: Column,
) -> Column:
    """Return false if ``match_count`` is too low for ``jaro_winkler`` to reach ``min_percent``.

    The bound assumes no transpositions and, if the first characters match, the full prefix bonus.
    """

    def can_reach_with_bonus(bonus: float) -> Column:
        min_jaro = (min_percent / 100 - 2 * _EPSILON - bonus) / (1 - bonus)
        return (
            match_count * (length + other_length)
            >= (3 * min_jaro - 1) * length * other_length
        )

    return can_reach_with_bonus(_PREFIX_LENGTH * _PREFIX_WEIGHT) & (
        can_reach_with_bonus(0.0) | same_first_char
    )


def jaro_winkler_batch(texts: pa.Array, tokens: pa.Array) -> pa.Array:
    """Compute ``jaro_winkler`` for one Arrow batch."""
    text_lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    token_lengths = pc.utf8_length(tokens).fill_null(0).to_numpy()
    scores = np.zeros(len(texts), dtype=np.int32)
    # Rows are padded to a common width, so bucket them by text length to limit the padding.
    length_buckets = np.frexp(text_lengths)[1] * (token_lengths > 0)
    for bucket in np.unique(length_buckets[length_buckets > 0]):
        row_indices = np.flatnonzero(length_buckets == bucket)
        similarity = _vectorized_jaro_winkler(
            _to_code_point_matrix(texts.take(row_indices), padding=-1),
            _to_code_point_matrix(tokens.take(row_indices), padding=-2),
            text_lengths[row_indices],
            token_lengths[row_indices],
        )
        scores[row_indices] = np.floor(100 * similarity + _EPSILON)
    return pa.array(scores)


def _to_code_point_matrix(texts, padding):
    """Build a matrix with one column of code points per string, padded with a non-matching value."""
    # Labels and tokens repeat across pairs, so decode only the distinct values.
    encoded = texts.dictionary_encode()
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    concatenated = "".join(encoded.dictionary.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), dtype="<i4")
    matrix = np.full(
        (len(lengths), lengths.max()),
        padding,
        dtype=_smallest_signed_dtype(code_points.max()),
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = code_points
    return matrix.T.take(encoded.indices.to_numpy(), axis=1)


def _smallest_signed_dtype(max_value):
    """Return the smallest signed integer dtype that can hold ``max_value``."""
    return np.min_scalar_type(-1 - max_value)


def _vectorized_jaro_winkler(text, token, text_lengths, token_lengths):
    """Compute the column-wise similarity of two code point matrices, one token position at a time.

    There are many pairs of short strings, so the computation is vectorized across pairs.
    """
    index_dtype = _smallest_signed_dtype(max(len(text), len(token)))
    positions = np.arange(len(text), dtype=index_dtype)[:, None]
    distance_from_end = len(text) - positions
    match_window = np.maximum(
        np.maximum(text_lengths, token_lengths) // 2 - 1, 0
    ).astype(index_dtype)
    text_unmatched = np.ones(text.shape, dtype=bool)
    token_matched = np.zeros(token.shape, dtype=bool)
    for position, token_chars in enumerate(token):
        candidates = (text == token_chars) & text_unmatched
        candidates &= np.abs(positions - position) <= match_window
        # The first candidate is the one furthest from the end; 0 means no match.
        first_match = (candidates * distance_from_end).max(axis=0)
        token_matched[position] = first_match > 0
        text_unmatched &= distance_from_end != first_match

    match_counts = token_matched.sum(axis=0)
    out_of_order = np.extract(~text_unmatched.T, text.T) != np.extract(
        token_matched.T, token.T
    )
    pair_indices = np.arange(len(match_counts))
    transpositions = (
        np.bincount(
            np.repeat(pair_indices, match_counts),
            out_of_order,
            minlength=len(pair_indices),
        )
        // 2
    )
    in_order_ratio = (match_counts - transpositions) / np.maximum(match_counts, 1)
    jaro = (
        match_counts / text_lengths + match_counts / token_lengths + in_order_ratio
    ) / 3

    max_prefix_length = min(_PREFIX_LENGTH, len(text), len(token))
    prefix_lengths = np.logical_and.accumulate(
        text[:max_prefix_length] == token[:max_prefix_length]
    ).sum(axis=0)
    bonus = prefix_lengths * _PREFIX_WEIGHT * (1 - jaro)
    return np.where(jaro > _BONUS_THRESHOLD + _EPSILON, jaro + bonus, jaro)
