"""Language identification with a bidirectional recurrent network over UTF-8 bytes.

The network is trained on a bounded sample. Inference runs map-side and labels every byte of every
text. A document's probabilities are the mean of its per-byte probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimicwatch.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    to_struct_array,
)
from mimicwatch.llm.gru import (
    PAD,
    BiGRUWeights,
    compute_loss_and_gradient,
    predict_label_probabilities,
    init_network,
)
from mimicwatch.llm.texts import map_text_chunks, to_utf8_buffer
from mimicwatch.llm.training import optimize_with_adam, sample_excerpt

UNDETERMINED = "und"
# Long texts are split into segments for batched inference. Each segment includes a margin of
# context on both sides, so the hidden state is warmed up before it reaches the scored positions.
SEGMENT_BYTES = 1024
MARGIN_BYTES = 32
_BATCH_SIZE = 768
_CHUNK_BYTES = 1 << 23
_RESULT_SCHEMA = """
    lang_pred string, score double, probabilities map<string, double>, shares map<string, double>
"""


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and training hyperparameters.

    The sample has about ``rows_per_language`` distinct texts per language and at most ``max_rows``
    in total. Each text contributes an excerpt of ``excerpt_chars`` characters from any position.
    """

    rows_per_language: int = 1000
    max_rows: int = 40_000
    excerpt_chars: int = 400
    units: int = 8
    steps: int = 240
    lanes: int = 64
    sequence_bytes: int = 48
    rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A network and its languages in label order. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: BiGRUWeights | None


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no language or no letters.

    The sample is balanced across languages and selected by a hash of the text, so the model does
    not depend on row order or partitioning.
    """
    sample = _sample_training_texts(labelled_docs, config).toArrow().sort_by("lang")
    if not len(sample):
        return LanguageModel((), None)
    languages, counts = pc.value_counts(sample["lang"]).flatten()
    language_bounds = lengths_to_bounds(counts.to_numpy())
    data, bounds = to_utf8_buffer(sample["excerpt"].combine_chunks())
    rng = np.random.default_rng(config.seed)
    network = init_network(len(languages), config.units, rng)

    def compute_batch_gradient() -> BiGRUWeights:
        labels = rng.integers(len(languages), size=config.lanes)
        rows = rng.integers(language_bounds[labels], language_bounds[labels + 1])
        lengths = np.minimum(bounds[rows + 1] - bounds[rows], config.sequence_bytes)
        starts = rng.integers(bounds[rows], bounds[rows + 1] - lengths + 1)
        return compute_loss_and_gradient(
            network, _to_padded_batch(data, starts, lengths), labels
        )[1]

    optimize_with_adam(network, compute_batch_gradient, config.steps, config.rate)
    return LanguageModel(tuple(languages.to_pylist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language (``lang_pred``) and probability (``score``).

    ``probabilities`` maps each language to its probability. ``shares`` maps it to the fraction of
    bytes labelled with it, which helps detect mixed-language texts. Ties are broken alphabetically.

    The result is ``und`` with score 0 and empty maps if the text is null or has no letters, or if
    the model has no languages. Rows are scored independently, so duplicates and null ids are kept.
    """
    prediction = map_text_chunks(
        partial(_predict_languages, model), _RESULT_SCHEMA, "text", _CHUNK_BYTES
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def _sample_training_texts(
    labelled_docs: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample by a per-language hash threshold, so that unsampled texts are never shuffled."""
    eligible = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    eligible = eligible.select(
        "lang", "text", F.xxhash64("text", F.lit(config.seed)).alias("draw")
    )
    language_counts = eligible.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    with_counts = eligible.join(
        F.broadcast(language_counts.orderBy("lang").limit(config.max_rows)), "lang"
    )
    # Approximate number of texts in the same language with a smaller hash.
    rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("texts")
    sampled = with_counts.filter(rank <= config.rows_per_language).select(
        rank.alias("rank"),
        "lang",
        sample_excerpt("text", config.excerpt_chars).alias("excerpt"),
    )
    return sampled.distinct().orderBy(sampled.columns).limit(config.max_rows)


def _to_padded_batch(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Gather byte ranges into a padded token array of shape ``[step, batch]``."""
    steps = np.arange(lengths.max())[:, None]
    return np.where(
        steps < lengths, data.take(starts + steps, mode="clip"), np.int16(PAD)
    )


def _pool_predictions(network: BiGRUWeights, texts: pa.Array) -> np.ndarray:
    """Return each label's mean probability and share of bytes per text. Texts must be non-empty."""
    data, bounds = to_utf8_buffer(texts)
    sizes = np.diff(bounds)
    segment_counts = -(-sizes // SEGMENT_BYTES)
    text_idx = segment_ids(lengths_to_bounds(segment_counts))
    segment_idx = concat_ranges(np.zeros_like(segment_counts), segment_counts)
    starts, ends = (
        bounds[text_idx] + sizes[text_idx] * n // segment_counts[text_idx]
        for n in (segment_idx, segment_idx + 1)
    )
    context_starts = np.maximum(starts - MARGIN_BYTES, bounds[text_idx])
    lengths = np.minimum(ends + MARGIN_BYTES, bounds[text_idx + 1]) - context_starts

    totals = np.zeros((len(texts), 2, len(network.bias)))
    length_order = np.argsort(lengths, kind="stable")
    for batch_start in range(0, len(length_order), _BATCH_SIZE):
        batch = length_order[batch_start : batch_start + _BATCH_SIZE]
        probabilities = predict_label_probabilities(
            network, _to_padded_batch(data, context_starts[batch], lengths[batch])
        )
        position = context_starts[batch] + np.arange(len(probabilities))[:, None, None]
        in_segment = (position >= starts[batch]) & (position < ends[batch])
        is_top_label = (
            probabilities == probabilities.max(axis=1, keepdims=True)
        ) & in_segment
        probabilities *= in_segment
        pooled = [
            probabilities.sum(axis=0).T,
            is_top_label.sum(axis=0, dtype=np.uint16).T,
        ]
        np.add.at(totals, text_idx[batch], np.stack(pooled, axis=1))
    return (totals / totals.sum(axis=2, keepdims=True)).swapaxes(0, 1)


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    label_names = pa.array([*model.languages, UNDETERMINED])
    num_languages = len(model.languages)
    is_scorable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & (
        num_languages > 0
    )
    best_label = np.full(len(texts), num_languages)
    score = np.zeros(len(texts))
    probabilities = shares = np.zeros(0)
    if is_scorable.any():
        probabilities, shares = _pool_predictions(
            model.network, texts.filter(is_scorable)
        )
        best_label[is_scorable], score[is_scorable] = probabilities.argmax(
            axis=1
        ), probabilities.max(axis=1)
    offsets = pa.array(lengths_to_bounds(is_scorable * num_languages), pa.int32())
    keys = label_names.take(np.tile(np.arange(num_languages), is_scorable.sum()))
    return to_struct_array(
        lang_pred=label_names.take(best_label),
        score=score,
        probabilities=pa.MapArray.from_arrays(offsets, keys, probabilities.ravel()),
        shares=pa.MapArray.from_arrays(offsets, keys, shares.ravel()),
    )
