"""Reading Arrow batches of text inside tasks, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from mimicwatch.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    combine,
    mix64,
    concat_ranges,
    run_bounds,
)

CHUNK_BYTES = 1 << 19
NUM_CODE_POINTS = 0x110000


class WordSpans(NamedTuple):
    """The words of some texts: where each lies in ``data``, and the ``bounds`` of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def map_text_chunks(
    function: Callable[[pa.Array], pa.Array],
    returns: DataType | str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to chunks of a text column. It sees no nulls and only valid UTF-8."""

    def in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in chunks(batch, chunk_bytes):
                yield function(batch[part])

    return F.arrow_udf(in_chunks, returns)(
        F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Cut a column between rows, so that no part exceeds ``chunk_bytes`` but by its last text."""
    offsets = lengths_to_bounds(pc.binary_length(texts).to_numpy())
    cuts = run_bounds(flag_run_starts(offsets[:-1] // chunk_bytes)).tolist()
    return [slice(start, end) for start, end in zip(cuts, cuts[1:])]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the bounds of each."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``utf8``: consecutive slices of bytes as an Arrow column, without copying."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.int32)


def build_character_table() -> pa.Array:
    """Each code point as a string, to build class tables from; surrogates become U+FFFD."""
    points = np.arange(NUM_CODE_POINTS, dtype=np.uint32)
    points[0xD800:0xE000] = 0xFFFD
    data = np.frombuffer(str(points, "utf-32-le").encode(), np.uint8)
    return from_utf8_buffer(data, run_bounds(is_char_start(data))).cast(
        pa.large_string()
    )


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Flag the first byte of each code point."""
    return (data & 0xC0) != 0x80


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Flag ASCII white space: the bytes 9 to 13, and 32."""
    return (data == 32) | (data - np.uint8(9) <= 4)


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts at ASCII white space."""
    data, bounds = to_utf8_buffer(texts)
    blank = np.concatenate([[True], is_whitespace(data), [True]])
    follows_break = blank[:-1].copy()
    precedes_break = blank[1:].copy()
    follows_break[bounds] = precedes_break[bounds] = True
    starts = np.flatnonzero(follows_break & ~blank[1:])
    ends = np.flatnonzero(precedes_break & ~blank[:-1])
    return WordSpans(data, starts, ends, np.searchsorted(starts, bounds))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes, which is read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    counts = (lengths + 7) >> 3
    bounds = lengths_to_bounds(counts)
    steps = concat_ranges(np.zeros_like(counts), counts)
    parts = eights[np.repeat(starts, counts) + 8 * steps]
    parts[bounds[1:] - 1] <<= (8 * (-lengths & 7)).astype(np.uint64)
    return mix64(
        combine(lengths, np.add.reduceat(mix64(combine(steps + 1, parts)), bounds[:-1]))
    )
