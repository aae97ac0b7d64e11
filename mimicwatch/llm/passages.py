"""Co-locate candidate duplicate passages in one task so that a matcher can compare them.

A window is a fixed number of consecutive units (bytes or words). Its anchor is the minimum hash of
the shorter n-grams inside it (winnowing; Schleimer et al., 2003). Equal windows have equal anchors,
so a window can be a duplicate only if its anchor repeats, and only of windows with that anchor.

1. Count anchors across all documents and join the counts back to the documents.
2. Extract the windows with a shared anchor as passages. Each anchor uses one of the document blocks
   it occurs in as its shard key. Adjacent anchors of a copied text pick the same block, so their
   windows stay together in one passage.
3. Within each shard, run exact matching to find the first occurrence of every window.
4. Salt frequent anchors across many shards to avoid skew. The first occurrences in salted shards
   (leaders) are then compared across shards by their SHA-256.

Shard size does not grow with the corpus or the number of copies of a text, and no duplicate is
missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimicwatch.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    combine,
    mix64,
    segment_ids,
    concat_ranges,
    run_bounds,
    sliding_reduce,
    segment_sums,
    window_starts,
)
from mimicwatch.llm.census import (
    GlobalKeyCounts,
    KeyOccurrences,
    repartition_by_modulo,
    releasing_shuffles,
    map_with_global_counts,
)
from mimicwatch.llm.identity import DOC_KEY_COLUMNS, select_with_doc_key
from mimicwatch.llm.texts import from_utf8_buffer
from mimicwatch.operators.keys import lookup_join
from mimicwatch.sources.scratch import ScratchSpace, materialize

# Approximate upper bound on the occurrences of one anchor sent to a shard.
COPIES_PER_SHARD = 64
# Size of a document block (a "place"), in window widths.
WINDOWS_PER_PLACE = 32
# Small shards are batched for matching until they reach this many bytes of text.
MATCH_BYTES = 1 << 17

_PASSAGE_SCHEMA = (
    "shard long, salted boolean, doc long, variant long, start long, text binary"
)
_MATCH_SCHEMA = "doc long, variant long, start long, end long, leader binary"


class TokenizedTexts(NamedTuple):
    """Texts as sequences of units. Unit ``i`` is ``data[offsets[i] : offsets[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the text of each span of units as a binary array."""
        lengths = self.offsets[ends] - self.offsets[starts]
        span_bytes = self.data[concat_ranges(self.offsets[starts], lengths)]
        return from_utf8_buffer(span_bytes, lengths_to_bounds(lengths)).cast(
            pa.binary()
        )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, with their row, first unit and window count."""

    anchors: KeyOccurrences
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class RepeatSearch:
    """A search for duplicate windows with a pluggable tokenizer and matcher.

    ``split`` tokenizes texts into units. ``earliest`` takes the units and the window width and, for
    each of their ``window_starts``, returns the start of that window's first occurrence.
    """

    split: Callable[[pa.Array], TokenizedTexts]
    earliest: Callable[[TokenizedTexts, int], np.ndarray]
    width: int
    bytes_per_unit: float
    keep_first: bool
    copies_per_shard: int = COPIES_PER_SHARD

    def __post_init__(self):
        if self.width < 1 or self.copies_per_shard < 1:
            raise ValueError(
                "the width of a window and the copies per shard must be positive"
            )

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``text`` and maximal ``spans`` of duplicated units."""
        bytes_per_anchor = self.bytes_per_unit * max(self.width / 4, 1)
        passages = map_with_global_counts(
            docs, self._anchors, bytes_per_anchor, self._passages, _PASSAGE_SCHEMA
        )
        partitioned = repartition_by_modulo(
            passages, F.expr(f"int(pmod(shard, {1 << 31}))")
        )
        matches = partitioned.sortWithinPartitions("shard").mapInArrow(
            self._match_shards, _MATCH_SCHEMA
        )
        spark = docs.sparkSession
        with ScratchSpace(spark, "repeats") as scratch, releasing_shuffles(spark):
            matches = scratch.keep(
                matches.withColumn("leader", F.unhex(F.sha2("leader", 256)))
            )
            within_shard = matches.filter("leader IS NULL").drop("leader")
            cross_shard = self._across_shards(matches.filter("leader IS NOT NULL"))
            spans = materialize(
                _merge_document_spans(
                    within_shard.union(cross_shard.select(within_shard.columns))
                )
            )
        empty_spans = F.array().cast(spans.schema["spans"].dataType)
        joined = select_with_doc_key(docs).join(spans, DOC_KEY_COLUMNS, "left")
        return joined.select(
            "doc_id", "text", F.coalesce("spans", empty_spans).alias("spans")
        )

    def _runs(self, docs: pa.RecordBatch, units: TokenizedTexts) -> _AnchorRuns:
        ngram_size = anchor_length(self.width)
        ngrams_per_window = self.width - ngram_size + 1
        ngram_hashes = mix64(sliding_reduce(units.hashes, ngram_size))
        starts = window_starts(units.bounds, self.width)
        anchors = sliding_reduce(ngram_hashes, ngrams_per_window, np.minimum)[starts]

        window_counts = np.maximum(np.diff(units.bounds) - self.width + 1, 0)
        window_bounds = lengths_to_bounds(window_counts)
        is_run_start = flag_run_starts(anchors)
        is_run_start[window_bounds[:-1][window_counts > 0]] = True
        # In periodic text an anchor can recur while still the minimum; count those occurrences too.
        occurrences = np.flatnonzero(
            is_run_start | (ngram_hashes[ngrams_per_window - 1 :][starts] == anchors)
        )
        block_size = WINDOWS_PER_PLACE * self.width
        block_counts = -(-window_counts // block_size)
        block_indices = concat_ranges(np.zeros_like(block_counts), block_counts)
        is_run_start[
            np.repeat(window_bounds[:-1], block_counts) + block_indices * block_size
        ] = True

        bounds = run_bounds(is_run_start)
        rows = np.searchsorted(window_bounds, bounds[:-1], "right") - 1
        doc_keys = combine(docs["doc"].to_numpy(), docs["variant"].to_numpy())
        block_keys = mix64(
            combine(doc_keys[rows], (bounds[:-1] - window_bounds[rows]) // block_size)
        )
        weights = np.diff(np.searchsorted(occurrences, bounds))
        anchor_occurrences = KeyOccurrences(
            mix64(anchors[bounds[:-1]]), weights, block_keys.view(np.int64)
        )
        return _AnchorRuns(
            anchor_occurrences, rows, starts[bounds[:-1]], np.diff(bounds)
        )

    def _anchors(self, docs: pa.RecordBatch) -> KeyOccurrences:
        return self._runs(docs, self.split(docs["text"])).anchors

    def _passages(
        self, docs: pa.RecordBatch, census: GlobalKeyCounts
    ) -> pa.RecordBatch:
        units = self.split(docs["text"])
        runs = self._runs(docs, units)
        counts = census.counts(runs.anchors.keys)
        is_shared = counts > 1
        rows = runs.rows[is_shared]
        starts = runs.starts[is_shared]
        ends = starts + runs.lengths[is_shared]

        # Round up to a power of two so that adjacent anchors with similar counts get the same salt.
        num_salts = 1 << np.ceil(
            np.log2(-(-counts[is_shared] // self.copies_per_shard))
        ).astype(np.int64)
        shards = (
            census.least_tags(runs.anchors.keys[is_shared])
            + runs.anchors.tags[is_shared] % num_salts
        )
        bounds = run_bounds(
            flag_run_starts(shards, num_salts > 1, rows) | (starts != np.roll(ends, 1))
        )
        first, last = bounds[:-1], bounds[1:] - 1
        return pa.record_batch(
            {
                "shard": shards[first],
                "salted": num_salts[first] > 1,
                "doc": docs["doc"].take(rows[first]),
                "variant": docs["variant"].take(rows[first]),
                "start": starts[first] - units.bounds[rows[first]],
                "text": units.cut(starts[first], ends[last] + self.width - 1),
            }
        )

    def _match_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Match passages sorted by shard, buffering only the last, possibly incomplete, chunk."""
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            shard_bounds = run_bounds(flag_run_starts(buffer["shard"].to_numpy()))
            shard_sizes = segment_sums(
                pc.binary_length(buffer["text"]).to_numpy(), shard_bounds
            )
            chunk_starts = shard_bounds[:-1][
                flag_run_starts(lengths_to_bounds(shard_sizes)[:-1] // MATCH_BYTES)
            ]
            for start, end in zip(chunk_starts, chunk_starts[1:]):
                yield from self._match(buffer[start:end])
            buffer = buffer[chunk_starts[-1] :]
        if buffer is not None:
            yield from self._match(buffer)

    def _match(self, passages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans, then the ``leader`` windows that may also occur in other shards."""
        passages = passages.sort_by(
            [(column, "ascending") for column in (*DOC_KEY_COLUMNS, "start")]
        )
        units = self.split(passages["text"])
        starts = window_starts(units.bounds, self.width)
        passage_ids = segment_ids(units.bounds)
        earliest = self.earliest(units, self.width)
        is_first = earliest == starts

        def build_match_batch(
            first: np.ndarray, last: np.ndarray, leader: pa.Array
        ) -> pa.RecordBatch:
            rows = passage_ids[first]
            offset = passages["start"].to_numpy()[rows] - units.bounds[rows]
            key_columns = {
                column: passages[column].take(rows) for column in DOC_KEY_COLUMNS
            }
            span = {"start": first + offset, "end": last + offset + self.width}
            return pa.record_batch({**key_columns, **span, "leader": leader})

        is_duplicate = np.zeros(len(units.hashes), bool)
        is_duplicate[starts[~is_first]] = True
        if not self.keep_first:
            is_duplicate[earliest[~is_first]] = True
        duplicates = np.flatnonzero(is_duplicate)
        runs = run_bounds(
            flag_run_starts(
                duplicates - np.arange(len(duplicates)), passage_ids[duplicates]
            )
        )
        null_leaders = pa.nulls(len(runs) - 1, pa.binary())
        yield build_match_batch(
            duplicates[runs[:-1]], duplicates[runs[1:] - 1], null_leaders
        )

        leaders = starts[is_first & np.asarray(passages["salted"])[passage_ids[starts]]]
        for chunk in np.array_split(
            leaders, len(leaders) * self.width // MATCH_BYTES + 1
        ):
            yield build_match_batch(chunk, chunk, units.cut(chunk, chunk + self.width))

    def _across_shards(self, leaders: DataFrame) -> DataFrame:
        position = F.struct(*DOC_KEY_COLUMNS, "start")
        groups = leaders.groupBy("leader").agg(
            F.min(position).alias("first"), F.count("*").alias("shards")
        )
        duplicates = lookup_join(leaders, groups.filter("shards > 1"), ["leader"])
        return (
            duplicates.filter(position != F.col("first"))
            if self.keep_first
            else duplicates
        )


def anchor_length(width: int) -> int:
    """Return half the window width: long enough to rarely match by chance, short enough to be sparse."""
    return (width + 1) // 2


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous
    end.
    """
    endpoints = spans.groupBy(*DOC_KEY_COLUMNS).agg(
        *(
            F.sort_array(F.collect_list(column)).alias(f"{column}s")
            for column in ("start", "end")
        )
    )
    merged_starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    merged_spans = F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))
    return endpoints.select(*DOC_KEY_COLUMNS, merged_spans.alias("spans"))
