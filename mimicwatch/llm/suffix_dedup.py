"""Remove long byte strings that occurred earlier in the corpus, using suffix arrays.

``passages`` groups candidate duplicate text into shards of bounded size. Each shard is
suffix-sorted, and ``bwt`` uses its Burrows-Wheeler transform to find adjacent suffixes with a
common prefix of the minimum length. In each such run, all suffixes but the earliest are duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimicwatch.llm.arrays import segment_ids, run_bounds, window_starts
from mimicwatch.llm.bwt import compute_lcp_array, build_suffix_array
from mimicwatch.llm.passages import COPIES_PER_SHARD, RepeatSearch, TokenizedTexts
from mimicwatch.llm.texts import to_utf8_buffer

_SEPARATOR = 256


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, copies_per_shard: int = COPIES_PER_SHARD
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one, overlaps
    included. Matches never cross documents. Different texts sharing an id are ordered by text hash.

    Returns each row's ``doc_id``, its UTF-8 size ``n_bytes``, the maximal removed ``spans`` as
    ``start`` and exclusive ``end``, and the ``kept`` bytes, which may end inside a character.
    Nothing is removed from null, empty or short texts. ``copies_per_shard`` affects only how the
    work is partitioned.
    """
    search = RepeatSearch(
        _to_byte_units, _earliest, min_bytes, 1, True, copies_per_shard
    )
    text_bytes = F.col("text").cast("binary")
    return search.spans(docs).select(
        "doc_id",
        F.octet_length(text_bytes).cast("long").alias("n_bytes"),
        "spans",
        F.arrow_udf(_remove_spans, "binary")(text_bytes, "spans").alias("kept"),
    )


def _to_byte_units(texts: pa.Array) -> TokenizedTexts:
    data, bounds = to_utf8_buffer(texts)
    return TokenizedTexts(
        data.astype(np.uint64), bounds, data, np.arange(len(data) + 1)
    )


def _earliest(units: TokenizedTexts, width: int) -> np.ndarray:
    symbols = np.insert(units.data.astype(np.uint16), units.bounds[1:], _SEPARATOR)
    suffix_array = build_suffix_array(symbols, width)
    group_bounds = run_bounds(
        compute_lcp_array(symbols[suffix_array - 1], width) < width
    )
    earliest = np.empty_like(suffix_array)
    earliest[suffix_array] = np.repeat(
        np.minimum.reduceat(suffix_array, group_bounds[:-1]), np.diff(group_bounds)
    )

    starts = window_starts(units.bounds, width)
    first_positions = earliest[starts + segment_ids(units.bounds)[starts]]
    return first_positions - np.cumsum(symbols == _SEPARATOR)[first_positions]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, removed_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in removed_spans)]
        ends = [*(span["start"] for span in removed_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    return pa.array(
        (remove_from_text(t.as_py(), s.as_py()) for t, s in zip(texts, spans)),
        pa.binary(),
    )
