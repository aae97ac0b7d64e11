"""Detect and redact PII with regex patterns and a skip-chain conditional random field (CRF).

Email addresses, IP addresses, card numbers and international phone numbers are matched by pattern.
The CRF treats those labels as fixed and adds the entities that need context: names, secrets,
account numbers and local phone numbers. Skip edges link similar tokens at any distance, so a name
that follows a title once is detected throughout the document. All processing is map-side.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimicwatch.llm.arrays import flag_run_starts, run_bounds
from mimicwatch.llm.pii_examples import generate_synthetic_examples
from mimicwatch.llm.pii_graph import (
    EDGE_KINDS,
    NUM_FEATURES,
    LABELS,
    LOOSE,
    SKIP_FROM_LAST,
    SKIP_FROM_LEAD,
    TIGHT,
    GraphBuilder,
)
from mimicwatch.llm.pii_patterns import Span, find_pattern_spans
from mimicwatch.llm.skip_chain import Potentials, fit, compute_marginals
from mimicwatch.llm.texts import map_text_chunks

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean, score: double>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class PersonalDataModel:
    """A graph builder and the CRF potentials trained on its graphs."""

    build: GraphBuilder
    potentials: Potentials


def fit_personal_data_model(
    examples: Iterable[tuple[str, list[Span]]],
) -> PersonalDataModel:
    """Train on a few thousand ``(text, spans)`` examples. Span kinds must be in ``LABELS``."""
    texts, spans = zip(*examples)
    builder = GraphBuilder()
    token_graph = builder(pa.array(texts), [find_pattern_spans(text) for text in texts])
    labels = token_graph.graph.fixed.clip(0)
    for node in np.flatnonzero(token_graph.graph.fixed < 0):
        for kind, start, end in spans[token_graph.texts[node]]:
            if start < token_graph.ends[node] and token_graph.starts[node] < end:
                labels[node] = LABELS.index(kind)
    return PersonalDataModel(
        builder, fit(token_graph.graph, labels, *_init_potentials())
    )


@cache
def default_model() -> PersonalDataModel:
    """Return the model trained on the built-in synthetic examples. Training is deterministic."""
    return fit_personal_data_model(generate_synthetic_examples())


def find_personal_data(
    docs: DataFrame, model: PersonalDataModel | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start and then ``LABELS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``by_pattern``
    flag and a ``score``: 1 for pattern matches, otherwise the lowest marginal probability among its
    tokens. Only pattern matches can overlap. Null or empty text has no spans, and each text is a
    single graph regardless of length. Rows are processed independently, so duplicate rows and null
    ids are preserved.
    """
    spans = map_text_chunks(
        partial(_detect_spans_arrow, model or default_model()), _SPANS_SCHEMA, "text"
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact(text: Column | str, model: PersonalDataModel | None = None) -> Column:
    """Replace each PII span with a placeholder for its kind, such as ``<EMAIL>``. Null stays null.

    Overlapping spans are merged and use the first span's placeholder.
    """
    redacted = map_text_chunks(
        partial(_redact_texts, model or default_model()), "string", text
    )
    return F.when(F.isnotnull(text), redacted)


def _init_potentials() -> tuple[Potentials, np.ndarray]:
    """Return the initial potentials and a mask of the trainable edge potentials.

    Chain edges score only entity pairs, and skip edges score only label disagreement, so repeating
    a word does not favour any label. Edges that close cycles are kept weak to limit double-counting
    of evidence around loops.
    """
    num_labels = len(LABELS)
    node_potentials = np.zeros((NUM_FEATURES, num_labels), np.float32)
    node_potentials[:, 1:] = -0.5
    edge_potentials = np.zeros((len(EDGE_KINDS), num_labels, num_labels), np.float32)
    off_diagonal = ~np.eye(num_labels, dtype=bool)
    (
        edge_potentials[SKIP_FROM_LEAD, off_diagonal],
        edge_potentials[SKIP_FROM_LAST, off_diagonal],
    ) = (-5, -1)
    trainable = np.zeros(edge_potentials.shape, bool)
    trainable[[TIGHT, LOOSE], 1:, 1:], trainable[SKIP_FROM_LEAD] = True, off_diagonal
    return Potentials(node_potentials, edge_potentials), trainable


def _detect_spans(model: PersonalDataModel, texts: pa.Array) -> list[list[tuple]]:
    pattern_spans = [find_pattern_spans(text) for text in texts.to_pylist()]
    token_graph = model.build(texts, pattern_spans)
    marginals = compute_marginals(model.potentials, token_graph.graph)
    labels = marginals.argmax(axis=1) * (token_graph.graph.fixed < 0)

    spans_by_text = [[(*span, True, 1.0) for span in spans] for spans in pattern_spans]
    runs = run_bounds(flag_run_starts(labels) | ~token_graph.attached)
    for run in np.flatnonzero(labels[runs[:-1]]):
        first, end = runs[run], runs[run + 1]
        score = float(marginals[first:end, labels[first]].min())
        span = (
            LABELS[labels[first]],
            int(token_graph.starts[first]),
            int(token_graph.ends[end - 1]),
        )
        spans_by_text[token_graph.texts[first]].append((*span, False, score))
    return [
        sorted(spans, key=lambda span: (span[1], LABELS.index(span[0])))
        for spans in spans_by_text
    ]


def _detect_spans_arrow(model: PersonalDataModel, texts: pa.Array) -> pa.Array:
    return pa.array(_detect_spans(model, texts), pa.list_(_SPAN_TYPE))


def _redact_texts(model: PersonalDataModel, texts: pa.Array) -> pa.Array:
    def replace_spans(text: str, spans: list[tuple]) -> str:
        parts, cursor = [], 0
        for kind, start, end, *_ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    return pa.array(
        map(replace_spans, texts.to_pylist(), _detect_spans(model, texts)), pa.string()
    )
