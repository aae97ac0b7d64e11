"""Tests for language identification: gradient checks, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from mimicwatch.llm import gru, language, queries
from mimicwatch.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    to_sorted_tuples,
    generate_prose,
)

# Create a second synthetic language by transliterating the first into Greek letters.
GREEK_TRANSLATION = str.maketrans("bdfgklmnptaeiou", "βδφγκλμνπταειου")
FAST_TRAINING = TrainingConfig(steps=40)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(generate_prose(n, 30), "latin") for n in range(20)]
    rows += [(text.lower().translate(GREEK_TRANSLATION), "greek") for text, _ in rows]
    invalid_rows = [(None, "lost"), ("12 !", "lost"), ("ba ba", None)]
    return spark.createDataFrame(rows + invalid_rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, FAST_TRAINING)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.BiGRUWeights(
        *(a.astype(np.float64) for a in gru.init_network(3, 4, rng))
    )
    symbols = rng.integers(4, size=(7, 3))
    labels = np.array([0, 2, 1])
    symbols[4:, 1] = gru.PAD
    loss, gradients = gru.compute_loss_and_gradient(network, symbols, labels)
    for name, weights, gradient in zip(network._fields, network, gradients):
        delta = 1e-7 * rng.normal(size=weights.shape)
        perturbed_loss, _ = gru.compute_loss_and_gradient(
            network._replace(**{name: weights + delta}), symbols, labels
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        ), name


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_network(2, 4, np.random.default_rng(0))
    batch = np.array([[1, 2, 3, gru.PAD], [9, 2, 3, gru.PAD], [1, 2, 9, gru.PAD]]).T
    middle_probs = gru.predict_label_probabilities(network, batch)[1, 0]
    assert len(set(middle_probs.round(5))) == 3
    assert gru.predict_label_probabilities(network, batch[:3])[1, 0] == pytest.approx(
        middle_probs
    )


def test_identifies_language_of_held_out_documents(spark, folder):
    predictions = collect_by_id(queries.language_id(spark, folder))
    rows = pq.read_table(folder / "documents.parquet").to_pylist()
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.98
    )
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )


def test_model_is_independent_of_partitioning(labelled, model):
    refitted = fit_language_model(labelled.repartition(5), FAST_TRAINING)
    assert refitted.languages == model.languages == ("greek", "latin")
    assert all(map(np.array_equal, refitted.network, model.network))


def test_training_sample_is_balanced_and_bounded_despite_duplicates(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 20, 'rare', 'common') AS lang", "'text ' || least(id, 5000) AS text"
    )
    sample_df = language._sample_training_texts(
        df, TrainingConfig(rows_per_language=100)
    )
    counts = dict(sample_df.groupBy("lang").count().collect())
    assert counts["rare"] == 20 and 70 < counts["common"] < 130
    assert (
        language._sample_training_texts(df, TrainingConfig(max_rows=30)).count() == 30
    )


def test_scores_every_position_of_long_mixed_language_text(spark, model):
    latin = generate_prose(1, 5_000)
    greek = generate_prose(2, 10_000).lower().translate(GREEK_TRANSLATION)
    (row,) = identify_languages(
        make_documents_df(spark, [(1, latin + greek)]), model
    ).collect()
    assert row.lang_pred == "greek" and row.score == row.probabilities["greek"]
    assert row.shares["latin"] == pytest.approx(
        len(latin) / len((latin + greek).encode()), abs=0.01
    )


def test_handles_edge_cases_and_empty_input(odd, empty, model):
    predictions = identify_languages(odd, model).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == to_sorted_tuples(
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(
        (row.score, row.shares) == (0, {})
        for row in predictions
        if row.lang_pred == "und"
    )
    assert identify_languages(empty, model).collect() == []


def test_predicts_undetermined_without_valid_training_rows(odd, labelled):
    model = fit_language_model(labelled.filter("lang IS NULL OR lang = 'lost'"))
    assert {row.lang_pred for row in identify_languages(odd, model).collect()} == {
        "und"
    }
