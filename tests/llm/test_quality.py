"""Tests for the quality rules and line-level CRF. The spam and boilerplate are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from mimicwatch.llm import queries
from mimicwatch.llm.line_crf import LineModel, compute_nll_gradient, viterbi
from mimicwatch.llm.quality import assess_quality, fit_line_model, prior_line_model
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    to_sorted_tuples,
    generate_prose,
)

MEASURES = list(plain.quality_measures(""))
MENU = "Home | News | Shop | Contact"


def score_all_labellings(model, features):
    return {
        labels: features @ model.weights @ labels
        + model.transitions[labels[:-1], labels[1:]].sum()
        for labels in product((0, 1), repeat=len(features))
    }


def actual_measures(rows):
    return to_sorted_tuples(
        (row.doc_id, *(row[name] for name in MEASURES)) for row in rows
    )


def expected_measures(rows):
    return to_sorted_tuples(
        (doc_id, *plain.quality_measures(text).values()) for doc_id, text in rows
    )


def test_viterbi_finds_highest_scoring_labelling():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 2, 9])
    for _ in range(50):
        model = LineModel(rng.normal(size=2), rng.normal(size=(2, 2)))
        features = rng.normal(size=(9, 2))
        best_labels = ()
        for sequence in (features[:2], features[2:]):
            scores = score_all_labellings(model, sequence)
            best_labels += max(scores, key=scores.get)
        assert tuple(viterbi(model, features, bounds)) == best_labels


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    labels = (0, 1, 1, 0, 0)
    model, direction = (
        LineModel(rng.normal(size=3), rng.normal(size=(2, 2))) for _ in range(2)
    )
    features = rng.normal(size=(5, 3))

    def compute_loss(model):
        scores = score_all_labellings(model, features)
        return (np.logaddexp.reduce(list(scores.values())) - scores[labels]) / len(
            labels
        )

    perturbed = LineModel(
        *(weights + 1e-7 * delta for weights, delta in zip(model, direction))
    )
    gradients = compute_nll_gradient(model, features[None], np.array([labels]))
    derivative = sum(
        (gradient * delta).sum() for gradient, delta in zip(gradients, direction)
    )
    assert (compute_loss(perturbed) - compute_loss(model)) / 1e-7 == pytest.approx(
        derivative, rel=1e-4
    )


def test_job_matches_brute_force(spark, folder, texts):
    rows = queries.quality_rules(spark, folder).collect()
    assert actual_measures(rows) == expected_measures(texts.items())
    assert not any(row.kept and row.base_failed for row in rows)


def test_predicts_quality_of_held_out_documents(spark, captured):
    data_dir = captured / "sf0.1"
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    assessed_df = assess_quality(
        docs_df, fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    rows = (
        assessed_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality]) > 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.05


def test_labels_ambiguous_lines_from_context_and_filters_by_boilerplate_ratio(spark):
    content = generate_prose(1, 120)
    texts = [
        f"{content}\nMore\n{generate_prose(2, 24)}",
        f"{MENU}\n\nMore\nWe use cookies\n{content}",
        f"{generate_prose(3, 12)}\n" + generate_prose(4, 24).replace(" ", " | "),
    ]
    results = collect_by_id(
        assess_quality(make_documents_df(spark, enumerate(texts)), prior_line_model())
    )
    assert [(results[n].boilerplate_lines, results[n].kept) for n in range(3)] == [
        ([], True),
        ([0, 2, 3], True),
        ([1, 2], False),
    ]


def test_handles_edge_cases_and_threshold_boundaries(spark, odd, empty):
    rng, repeated = random.Random(0), "a b c d e " * 2
    fragments = [
        "a",
        "b",
        "a b a b a",
        "é#",
        "\n",
        "\n",
        " ",
        "\r\n",
        " ",
        "\x0b",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)]
    texts += [
        generate_prose(1, 9),
        generate_prose(1, 10),
        repeated + generate_prose(1, 39),
        repeated + generate_prose(1, 40),
    ]
    rows = list(enumerate(texts, 100))

    labels_df = spark.createDataFrame(
        [(4, 1), (5, None), (None, 0)], "doc_id long, quality int"
    )
    model = fit_line_model(odd, labels_df)
    assert np.array_equal(model.weights, prior_line_model().weights)
    results = assess_quality(odd.union(make_documents_df(spark, rows)), model).collect()
    assert actual_measures(results) == expected_measures(EDGE_CASE_ROWS + rows)
    assert [row.kept for row in results[-4:]] == [False, True, False, True]
    assert assess_quality(empty, fit_line_model(empty, labels_df)).collect() == []
