"""Byte-level BPE: encode text to token ids with byte offsets, and decode ids back to bytes.

Encoding is a map-side step. ``pretokenize`` splits a chunk of texts into pieces, and merges run only
on distinct pieces missing from the task's cache. The vocabulary is loaded, never trained.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimicwatch.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    to_list_array,
    segment_ids,
    run_bounds,
    to_struct_array,
)
from mimicwatch.llm.pretokenize import PreTokenizer
from mimicwatch.llm.texts import map_text_chunks, from_utf8_buffer, to_utf8_buffer

CACHED_PIECES = 1 << 17
# Pieces of up to this many bytes use the vectorized merge and are cached.
SHORT_PIECE_LENGTH = 64
_CHUNK_SIZE = 1 << 20
_NO_MERGE = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, and the UTF-8 byte ``offsets`` of token starts.

    There are no special tokens. Null or empty text yields empty arrays, and long text is never
    truncated. Rows are encoded independently, so duplicate rows and null ids pass through.
    """
    tokens = map_text_chunks(
        _Encoder(ranks), "ids array<int>, offsets array<int>", "text", _CHUNK_SIZE
    )
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


def decode(ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode arrays of token ids to bytes. A null array yields empty bytes; an unknown id raises.

    A slice of the ids decodes to the bytes between the corresponding offsets.
    """
    decode_table = _build_decode_table(ranks)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            bounds = lengths_to_bounds(batch.value_lengths().fill_null(0).to_numpy())
            chunk_bounds = run_bounds(flag_run_starts(bounds[:-1] // _CHUNK_SIZE))
            for start, end in zip(chunk_bounds, chunk_bounds[1:]):
                yield _decode_token_ids(decode_table, batch[start:end])

    return F.arrow_udf(decode_batches, "binary")(ids)


def round_trip(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return each row's ``doc_id``, its ``ids`` from ``encode``, and their ``decoded`` bytes.

    This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
    """
    encoder = _Encoder(ranks)
    decode_table = _build_decode_table(ranks)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts).field("ids")
        return to_struct_array(ids=ids, decoded=_decode_token_ids(decode_table, ids))

    tokens = map_text_chunks(
        encode_and_decode, "ids array<int>, decoded binary", "text", _CHUNK_SIZE
    )
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


def _decode_token_ids(decode_table: pa.Array, ids: pa.Array) -> pa.Array:
    tokens = decode_table.take(ids.flatten())
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    data, offsets = to_utf8_buffer(tokens)
    bounds = lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
    return from_utf8_buffer(data, offsets[bounds]).cast(pa.binary())


def _build_decode_table(ranks: Mapping[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
    )


class _Encoder:
    """Encodes chunks of texts. Each task has its own copy, and therefore its own cache.

    The cache is seeded with the vocabulary, so a piece that matches a token encodes to that token
    even if no sequence of merges produces it.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._splitter = PreTokenizer()
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._lengths = (
            pc.binary_length(_build_decode_table(ranks)).fill_null(0).to_numpy()
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE)]
        ).T.copy()
        self._cached_pieces = pa.array(ranks.keys(), pa.large_binary())
        self._cached_ids = to_list_array(
            np.arange(len(ranks) + 1), pa.array(ranks.values(), pa.int32())
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, bounds = to_utf8_buffer(texts)
        pieces = from_utf8_buffer(
            data, self._splitter.piece_bounds(data, bounds)
        ).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices).flatten()
        token_starts = lengths_to_bounds(self._lengths.take(ids.to_numpy()))[:-1]
        row_bounds = np.searchsorted(token_starts, bounds)
        offsets = token_starts - np.repeat(bounds[:-1], np.diff(row_bounds))
        return to_struct_array(
            ids=to_list_array(row_bounds, ids),
            offsets=to_list_array(row_bounds, offsets.astype(np.int32)),
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids for distinct pieces, running merges only on cache misses."""
        indices = (
            pc.index_in(pieces, self._cached_pieces).fill_null(-1).to_numpy().copy()
        )
        is_short = pc.binary_length(pieces).to_numpy() <= SHORT_PIECE_LENGTH
        short_misses, long_misses = (
            np.flatnonzero((indices < 0) & mask) for mask in (is_short, ~is_short)
        )
        long_piece_ids = [
            self._merge_one(piece) for piece in pieces.take(long_misses).to_pylist()
        ]
        ids = pa.concat_arrays(
            [
                self._cached_ids,
                self._merge_many(pieces.take(short_misses)),
                pa.array(long_piece_ids, self._cached_ids.type),
            ]
        )
        indices[np.concatenate([short_misses, long_misses])] = np.arange(
            len(self._cached_ids), len(ids)
        )

        # Frequent pieces tend to appear early, so nothing is evicted once the cache is full.
        pieces_to_cache = pieces.take(
            short_misses[: len(self._ranks) + CACHED_PIECES - len(self._cached_pieces)]
        )
        if len(pieces_to_cache):
            self._cached_pieces = pa.concat_arrays(
                [self._cached_pieces, pieces_to_cache]
            )
            self._cached_ids = ids[: len(self._cached_pieces)]
        return ids.take(indices)

    def _rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_MERGE
        )

    def _merge_many(self, pieces: pa.Array) -> pa.Array:
        """Run vectorized BPE, merging each piece's leftmost lowest-rank pair in every round."""
        data, bounds = to_utf8_buffer(pieces)
        ids, piece_index = self._byte_ids[data], np.append(segment_ids(bounds), -1)
        pair_ranks = np.full(len(ids), _NO_MERGE, np.int64)
        stale = np.arange(len(ids))
        while len(stale):
            stale = stale[piece_index[stale] == piece_index[stale + 1]]
            pair_ranks[stale] = self._rank_of_pairs(ids[stale], ids[stale + 1])
            candidates = np.flatnonzero(pair_ranks != _NO_MERGE)
            group_starts = np.flatnonzero(flag_run_starts(piece_index[candidates]))
            merge_at = (
                np.minimum.reduceat(
                    pair_ranks[candidates] << 32 | candidates, group_starts
                )
                & 0xFFFFFFFF
            )
            ids[merge_at], pair_ranks[merge_at] = pair_ranks[merge_at], _NO_MERGE
            ids, piece_index, pair_ranks = (
                np.delete(column, merge_at + 1)
                for column in (ids, piece_index, pair_ranks)
            )
            merge_at -= np.arange(len(merge_at))
            stale = np.concatenate([merge_at - 1, merge_at])
        return to_list_array(
            np.searchsorted(piece_index[:-1], np.arange(len(bounds))),
            ids.astype(np.int32),
        )

    def _merge_one(self, piece: bytes) -> list[int]:
        """Merge a long piece with a heap, in the same order as ``_merge_many``.

        The vectorized version would need too many rounds for long pieces.
        """
        size = len(piece)
        token_end = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            end = token_end[token_end[start]]
            if end <= size and (rank := self._ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_end[start]
            if middle and token_end[middle] == end:
                token_end[start], token_end[middle], prev_start[end] = end, 0, start
                push_candidate(start)
                if start:
                    push_candidate(prev_start[start])
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(token_end[:size])
            if end
        ]
