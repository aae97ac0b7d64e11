"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are fake."""

import random
from itertools import product

import numpy as np
import pytest

from mimicwatch.llm import queries
from mimicwatch.llm.pii import find_personal_data, redact
from mimicwatch.llm.pii_examples import generate_synthetic_examples
from mimicwatch.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from mimicwatch.llm.skip_chain import Graph, Potentials, compute_marginals
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    to_sorted_tuples,
    generate_prose,
)


def collect_pii_matches(spark, *texts):
    rows = collect_by_id(find_personal_data(make_documents_df(spark, enumerate(texts))))
    return [
        [(s.kind, texts[n][s.start : s.end]) for s in rows[n].spans]
        for n in sorted(rows)
    ]


def test_patterns_match_reference_implementation():
    fragments = (
        "a@b.c x @ . - _ + ( ) é 1 25 256 0001 1.2.3 4111111111111111 555-0134".split()
    )
    rng = random.Random(0)
    for _ in range(20_000):
        text = "".join(rng.choices([*fragments, " ", " ", "\n"], k=rng.randrange(14)))
        assert find_pattern_spans(text) == plain.find_pii_matches(text), text


@pytest.mark.parametrize("unit", ["a", "7", "0.", "+1", "a@", "1 "])
def test_patterns_run_in_linear_time_on_repetitive_input(unit):
    assert {span.kind for span in find_pattern_spans(unit * 300_000 + "@")} <= {"ip"}


@pytest.mark.parametrize(
    "edges, tolerance", [(3, 0.005), (5, 0.05)], ids=["chain", "cycles"]
)
def test_marginals_match_exact_enumeration(edges, tolerance):
    rng = np.random.default_rng(1)
    potentials = Potentials(rng.normal(size=(4, 3)), rng.normal(0, 0.6, (2, 3, 3)))
    endpoints = np.array([[0, 1, 2, 0, 0], [1, 2, 3, 3, 2]])[:, :edges]
    edge_types = np.array([0, 0, 0, 1, 1])[:edges]
    exact = np.zeros((4, 3))
    for labels in map(np.array, product(range(3), repeat=4)):
        score = potentials.nodes[range(4), labels].sum()
        exact[range(4), labels] += np.exp(
            score + potentials.edges[edge_types, *labels[endpoints]].sum()
        )
    graph = Graph(
        np.arange(4)[:, None], np.ones((4, 1)), np.full(4, -1), endpoints, edge_types
    )
    assert compute_marginals(potentials, graph) == pytest.approx(
        exact / exact[0].sum(), abs=tolerance
    )


def test_labels_propagate_to_distant_similar_tokens_within_document(spark):
    filler = f" {generate_prose(1, 20_000)} "
    assert collect_pii_matches(
        spark,
        f"We met Dr. Okafor there.{filler}so Okafor left",
        "so Okafor left",
        f"Ring +1 (076) 555-8046 now.{filler}or just 5558046 then",
        "or just 5558046 then",
        "Mr Bloom came. " + "Then Bloom ate. " * 200,
    ) == [
        [("name", "Okafor")] * 2,
        [],
        [("phone", "+1 (076) 555-8046"), ("phone", "5558046")],
        [],
        [("name", "Bloom")] * 201,
    ]


def test_context_keywords_detect_pii_without_false_positives(spark):
    assert collect_pii_matches(
        spark,
        "My name is John Smith and my account number is 123456789.",
        'é😀 token = "8ef5f278dec875d2b96fdf291615913d21aee5ca" and password: hunter22',
        "The secret is that the phone rang. Token Ring 2.0 came in 1985.",
        "Der Hund und die Katze sehen den Hund. " * 300,
    ) == [
        [("name", "John Smith"), ("account", "123456789")],
        [
            ("secret", "8ef5f278dec875d2b96fdf291615913d21aee5ca"),
            ("secret", "hunter22"),
        ],
        [],
        [],
    ]


def test_detects_pii_in_held_out_examples(spark):
    texts, spans = zip(*generate_synthetic_examples(200, seed=7))
    rows = find_personal_data(make_documents_df(spark, enumerate(texts))).collect()
    actual = {
        (row.doc_id, *span[:3])
        for row in rows
        for span in row.spans
        if not span.by_pattern
    }
    expected = {
        (doc_id, *span) for doc_id, doc_spans in enumerate(spans) for span in doc_spans
    }
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_job_keeps_all_pattern_matches_and_does_not_flag_clean_documents(
    spark, folder, texts
):
    for doc_id, row in collect_by_id(queries.personal_data(spark, folder)).items():
        base_spans = plain.find_pii_matches(texts[doc_id])
        serialized = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in PATTERN_KINDS
        )
        assert row.base_sha256 == plain.digest(",".join(serialized))
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
        assert bool(row.spans) == (bool(base_spans) or "token" in texts[doc_id].lower())


def test_redaction_replaces_overlapping_spans_once(spark):
    texts = ["é a.b@c.example, +4111111111119 or 10.0.0.1.", "", None]
    redacted_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", redact("text")
    )
    assert dict(redacted_df.collect()) == {
        0: "é <EMAIL>, <PHONE> or <IP>.",
        1: "",
        2: None,
    }


def test_handles_edge_cases_and_empty_input(odd, empty):
    expected = [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    assert to_sorted_tuples(find_personal_data(odd).collect()) == to_sorted_tuples(
        expected
    )
    assert find_personal_data(empty).collect() == []
