"""Analysis jobs for tuning the watchlist, the alert threshold and the score weights."""

from __future__ import annotations

import json
import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from mimicwatch.analytics import classifier, tuning, weights
from mimicwatch.sources.files import Location, generate_unique_name
from mimicwatch.sources.inputs import Inputs
from mimicwatch.sources.scratch import materialize
from mimicwatch.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest analyst label for each domain and whether analysts disagreed."""
    return Inputs(spark, data_dir).labels


def prefilter_missed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts missed because the prefilter keywords differ from the scoring tokens."""
    inputs = Inputs(spark, data_dir)
    return tuning.prefilter_missed_alerts(inputs.messages, inputs.watchlist)


def prefilter_token_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hostnames each prefilter token matches and how many of them raise alerts."""
    inputs = Inputs(spark, data_dir)
    return tuning.prefilter_token_yield(inputs.messages, inputs.watchlist)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute analyst workload, precision and recall for alert thresholds from 15 to 100."""
    inputs = Inputs(spark, data_dir)
    return tuning.threshold_sweep(inputs.sightings, inputs.watchlist, inputs.labels)


def near_miss_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookalikes scoring just below the alert threshold, such as plain digit substitutions."""
    inputs = Inputs(spark, data_dir)
    return tuning.near_miss_domains(inputs.sightings, inputs.watchlist)


def allowlist_suppressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suppressions per allowlist entry, including entries that suppress nothing."""
    inputs = Inputs(spark, data_dir)
    return tuning.allowlist_suppressions(inputs.sightings, inputs.watchlist)


def watchlist_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the indicators that the revised watchlist would add, remove or rescore."""
    inputs = Inputs(spark, data_dir)
    return tuning.watchlist_change_impact(
        inputs.sightings, inputs.watchlist, inputs.revised_watchlist
    )


def lure_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that frequently co-occur with a brand but are not in the lure word list."""
    inputs = Inputs(spark, data_dir)
    return tuning.lure_word_candidates(inputs.sightings, inputs.watchlist)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted alert sample per brand and attack type for labelling."""
    return tuning.review_sample(Inputs(spark, data_dir).alerting_pairs)


def fit_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each threat score signal from the analyst labels."""
    inputs = Inputs(spark, data_dir)
    return weights.fit_score_weights(inputs.sightings, inputs.watchlist, inputs.labels)


def phishing_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_since: datetime = datetime(2025, 3, 24),
) -> DataFrame:
    """Train on the labels decided before ``test_since``, save the model and score every domain.

    The regularisation parameter is tuned on the training set only. Test-set ROC AUC for both the
    model and the rules is logged and saved to ``evaluation.json`` in the model directory.
    """
    inputs = Inputs(spark, data_dir)
    model_dir = Warehouse(spark, output_dir).folder(
        f"classifiers/{generate_unique_name()}"
    )
    features = classifier.build_domain_features(inputs.sightings, inputs.watchlist)
    dataset = materialize(
        classifier.split_by_decision_time(features, inputs.labels, test_since)
    )
    train_df = materialize(dataset.filter("subset = 'train'").hint("rebalance"))
    classifier.train(train_df, classifier.select_reg_param(train_df)).save(model_dir)
    predictions = classifier.predict(PipelineModel.load(model_dir), dataset)

    auc_scores = classifier.compute_roc_auc(
        predictions.filter("subset = 'test'"), "probability", "rule_score"
    )
    metrics = {
        "model_auc": auc_scores["probability"],
        "rules_auc": auc_scores["rule_score"],
    }
    Location(spark, f"{model_dir}/evaluation.json").create_text(json.dumps(metrics))
    logger.info("saved %s; on the test labels: %s", model_dir, metrics)
    return predictions.select("domain", "subset", "label", "probability")
