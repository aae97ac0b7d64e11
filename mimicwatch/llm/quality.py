"""Quality filtering: fixed length and repetition thresholds, then per-line classification.

A linear-chain conditional random field labels each line as content or boilerplate. The best
labelling is found by Viterbi decoding, so an ambiguous line takes the label of its neighbours.
A document is kept if enough of its characters are in content lines. All of this runs map-side.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimicwatch.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    combine,
    to_list_array,
    merge_spans,
    segment_ids,
    concat_ranges,
    run_bounds,
    sliding_reduce,
    to_struct_array,
    segment_sums,
    window_starts,
)
from mimicwatch.llm.line_crf import LineModel, fit_linear_chain_crf, viterbi
from mimicwatch.llm.texts import (
    WordSpans,
    chunks,
    hash_spans,
    is_whitespace,
    is_char_start,
    map_text_chunks,
    from_utf8_buffer,
    split_words,
    to_utf8_buffer,
)
from mimicwatch.llm.training import sample_excerpt

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
# Common web page boilerplate phrases, matched case-insensitively.
BOILERPLATE_PHRASES = (
    "use cookies|uses cookies|accept cookies|cookie policy|privacy policy|terms of use|"
    "terms of service|all rights reserved|skip to content|skip to main|click here|read more|"
    "subscribe to|sign up for|sign in to|log in to|follow us on|share this|back to top|"
    "enable javascript|powered by|advertisement|lorem ipsum|©"
)
# Prior weight of each line feature; positive values indicate boilerplate. Training starts from these
# weights and is regularised towards them, so a feature absent from the training data keeps its prior.
PRIOR_WEIGHTS = {
    "constant": -0.5,
    "log_words": -0.4,
    "ends_sentence": -1.0,
    "symbols_per_word": 6.0,
    "exclamations_per_word": 2.0,
    "capital_share": 3.0,
    "digit_share": 3.0,
    "repeated_share": 1.0,
    "repeats_a_line": 1.5,
    "short_furniture": 6.0,
}
_PRIOR_TRANSITIONS = ((0.0, -1.0), (-1.0, 0.0))
_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.7


class _LineStats(NamedTuple):
    """Statistics of non-blank lines. ``bounds`` groups them by text; other fields are per line."""

    bounds: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def prior_line_model() -> LineModel:
    """Return the model with hand-tuned prior weights, for use on an unlabelled corpus."""
    return LineModel(
        np.array(list(PRIOR_WEIGHTS.values())), np.array(_PRIOR_TRANSITIONS)
    )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    excerpt_chars: int = 2000,
) -> LineModel:
    """Train the line model from document labels: ``quality`` 1 (good) or 0 per ``doc_id``.

    Samples at most ``max_documents`` labelled documents by hash and takes ``excerpt_chars``
    characters from anywhere in each. Runs of lines from good and bad documents are concatenated
    into mixed sequences, in which each line inherits its document's label. Returns the prior model
    unless both classes are present.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "quality").limit(
        max_documents
    )
    excerpts = docs.select(
        "doc_id", sample_excerpt("text", excerpt_chars).alias("text")
    )
    labelled_excerpts = excerpts.filter("text IS NOT NULL").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sorted_excerpts = labelled_excerpts.orderBy("doc_id", "quality", "text").limit(
        max_documents
    )
    sample = sorted_excerpts.select(
        F.make_valid_utf8("text").alias("text"), "quality"
    ).toArrow()

    texts = sample["text"].combine_chunks()
    chunk_stats = (_compute_line_stats(texts[chunk]) for chunk in chunks(texts))
    doc_features = (
        rows
        for stats in chunk_stats
        for rows in np.split(stats.features, stats.bounds[1:-1])
    )
    content, boilerplate = [], []
    for features, is_good in zip(doc_features, sample["quality"].to_pylist()):
        if len(features):
            (content if is_good else boilerplate).append(features)
    if not (content and boilerplate):
        return prior_line_model()
    return fit_linear_chain_crf(
        *_build_training_sequences(content, boilerplate), prior_line_model()
    )


def quality(
    text: Column | str,
    model: LineModel,
    limits: QualityThresholds = QualityThresholds(),
) -> Column:
    """Return a struct of quality metrics and the filter result. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them.
    - ``n_symbols``: the number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in five-word windows that occur more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``boilerplate_lines``: the zero-based numbers of the lines labelled as boilerplate.
    - ``content_share``: the fraction of ``word_chars`` in all other lines.
    - ``kept``: whether the text passes the base rules and has enough content.

    For a null or blank text, all counts and ``content_share`` are 0 and ``kept`` is false. Ties
    between labellings are resolved as content. Lines and windows are compared by 64-bit hashes.
    """
    return map_text_chunks(
        partial(_evaluate_quality, model, limits), _RESULT_SCHEMA, text
    )


def assess_quality(
    docs: DataFrame, model: LineModel, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return ``doc_id`` and the ``quality`` fields per row, preserving duplicate and null ids."""
    scored_docs = docs.select("doc_id", quality("text", model, limits).alias("quality"))
    return scored_docs.select("doc_id", "quality.*")


def _build_training_sequences(
    content: list[np.ndarray],
    boilerplate: list[np.ndarray],
    n_sequences: int = 400,
    n_lines: int = 24,
) -> tuple[np.ndarray, np.ndarray]:
    """Build features ``[sequence, line, feature]`` and labels from runs of up to eight lines."""
    rng = np.random.default_rng(0)
    runs, labels = [], []
    while len(labels) < n_sequences * n_lines:
        label = int(rng.random() < 0.25)
        pool = boilerplate if label else content
        document = pool[rng.integers(len(pool))]
        start = rng.integers(len(document))
        runs.append(document[start : start + rng.integers(1, 9)])
        labels += [label] * len(runs[-1])
    features = np.concatenate(runs)[: n_sequences * n_lines].reshape(
        n_sequences, n_lines, -1
    )
    return features, np.reshape(labels[: n_sequences * n_lines], (n_sequences, n_lines))


def _flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: keys that duplicate an earlier key, and keys that occur more than once."""
    order = np.argsort(keys, kind="stable")
    equals_previous = ~flag_run_starts(keys[order])
    seen_before, has_duplicate = np.empty((2, len(keys)), bool)
    seen_before[order], has_duplicate[order] = (
        equals_previous,
        equals_previous | np.roll(equals_previous, -1),
    )
    return seen_before, has_duplicate


def _find_repeated_words(words: WordSpans) -> np.ndarray:
    """Return the positions of words in windows that occur more than once in the same text."""
    starts = window_starts(words.bounds, REPEAT_WINDOW)
    window_hashes = sliding_reduce(words.hashes(), REPEAT_WINDOW)[starts]
    starts = starts[
        _flag_duplicates(combine(segment_ids(words.bounds)[starts], window_hashes))[1]
    ]
    starts, ends = merge_spans(starts, starts + REPEAT_WINDOW)
    return concat_ranges(starts, ends - starts)


def _compute_line_stats(texts: pa.Array) -> _LineStats:
    data, text_bounds = to_utf8_buffer(texts)
    words = split_words(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    word_text_ids = segment_ids(words.bounds)
    word_line_ids = np.searchsorted(newlines, words.starts)
    word_bounds = run_bounds(flag_run_starts(word_text_ids, word_line_ids))
    text_ids = word_text_ids[word_bounds[:-1]]
    line_ids = word_line_ids[word_bounds[:-1]]
    line_edges = np.concatenate([[-1], newlines, [len(data)]])
    starts = np.maximum(line_edges[line_ids] + 1, text_bounds[text_ids])
    ends = np.minimum(line_edges[line_ids + 1], text_bounds[text_ids + 1])
    byte_bounds = np.append(starts, len(data))

    def count_per_line(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), byte_bounds))

    n_words = np.diff(word_bounds)
    counts = {
        "n_words": n_words,
        "word_chars": np.diff(byte_bounds)
        - count_per_line(is_whitespace(data) | ~is_char_start(data)),
        "n_symbols": count_per_line(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": _flag_duplicates(
            combine(text_ids, hash_spans(data, starts, ends))
        )[0],
        "n_repeat_words": np.diff(
            np.searchsorted(_find_repeated_words(words), word_bounds)
        ),
    }
    short_indices = np.flatnonzero(n_words <= 30)
    short_lines = (
        from_utf8_buffer(data, byte_bounds).take(short_indices).cast(pa.large_string())
    )
    has_boilerplate_phrase = np.zeros(len(n_words))
    has_boilerplate_phrase[short_indices] = pc.match_substring_regex(
        short_lines, BOILERPLATE_PHRASES, ignore_case=True
    )
    # Standalone symbols, such as menu separators, do not count as words in the symbol-to-word ratio.
    is_symbol = (words.ends - words.starts == 1) & np.isin(
        data[words.starts], list(SYMBOLS)
    )
    n_non_symbol_words = np.maximum(segment_sums(~is_symbol, word_bounds), 1)
    features = {
        "constant": np.ones(len(n_words)),
        "log_words": np.log(np.minimum(n_words, 40)),
        "ends_sentence": np.isin(
            data[words.ends[word_bounds[1:] - 1] - 1], list(b'.?"')
        ),
        "symbols_per_word": np.minimum(counts["n_symbols"] / n_non_symbol_words, 1),
        "exclamations_per_word": np.minimum(
            count_per_line(data == ord("!")) / n_words, 1
        ),
        "capital_share": count_per_line(data - np.uint8(ord("A")) < 26)
        / (counts["word_chars"] + 4),
        "digit_share": count_per_line(data - np.uint8(ord("0")) < 10)
        / counts["word_chars"],
        "repeated_share": counts["n_repeat_words"] / n_words,
        "repeats_a_line": counts["n_dup_lines"],
        "short_furniture": has_boilerplate_phrase,
    }
    return _LineStats(
        np.searchsorted(text_ids, np.arange(len(text_bounds))),
        line_ids - np.searchsorted(newlines, text_bounds)[text_ids],
        counts,
        np.column_stack([features[name] for name in PRIOR_WEIGHTS]),
    )


def _evaluate_quality(
    model: LineModel, limits: QualityThresholds, texts: pa.Array
) -> pa.Array:
    lines = _compute_line_stats(texts)
    totals = {
        name: segment_sums(counts, lines.bounds)
        for name, counts in lines.counts.items()
    }
    is_boilerplate = viterbi(model, lines.features, lines.bounds)
    content_chars = segment_sums(
        lines.counts["word_chars"] * ~is_boilerplate, lines.bounds
    )
    content_share = content_chars / np.maximum(totals["word_chars"], 1)
    is_repetitive = (
        100 * totals["n_repeat_words"] > limits.max_repeat_percent * totals["n_words"]
    )
    base_failed = (totals["n_words"] < limits.min_words) | is_repetitive
    line_numbers = lines.numbers[is_boilerplate].astype(np.int32)
    return to_struct_array(
        **totals,
        base_failed=base_failed,
        kept=~base_failed & (content_share >= limits.min_content_share),
        content_share=content_share,
        boilerplate_lines=to_list_array(
            lengths_to_bounds(is_boilerplate)[lines.bounds], line_numbers
        ),
    )
