"""A classifier trained on analyst labels to rank domains better than the rule-based score."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mimicwatch.operators.keys import first_per_key
from mimicwatch.operators.labels import PHISHING
from mimicwatch.operators.scoring import has_lure_word, score_pairs
from mimicwatch.operators.watchlist import Watchlist

# Feature hashing keeps the model size fixed without dropping any feature.
HASHED_FEATURES = 1 << 16
# Candidate regularisation strengths; the first is the default when there are too few labels to tune.
REG_PARAM_GRID = (0.003, 0.03, 0.0003)
VALIDATION_FRACTION = 0.25

# Single-valued features, encoded as name=value. Each domain also has any number of word features.
_FEATURE_EXPRESSIONS = {
    "tld": "substring_index(domain, '.', -1)",
    "parent": "substring_index(domain, '.', -2)",
    "dots": "length(domain) - length(replace(domain, '.'))",
    "hyphens": "least(length(domain) - length(replace(domain, '-')), 4)",
    "digits": "domain RLIKE '[0-9]'",
    "unicode": "octet_length(domain) > length(domain) OR contains(domain, 'xn--')",
    "lure": "has_lure",
    "issuer": "issuer",
    "lifetime": "int(2 * log2(greatest(datediff(date(not_after), date(not_before)), 1)))",
    "wildcard": "is_wildcard",
    "attack": "attack_type",
    "score": "threat_score div 15",
    "distance": "if(edit_dist > 3, 3, edit_dist)",
}


def build_domain_features(sightings: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return each distinct ``domain`` with its features (``traits``) and ``rule_score``.

    Features are derived from the domain name, its first certificate and its best-matching brand.
    ``rule_score`` is the domain's highest alert score, or 0 if it has no alerts.
    """
    cert_columns = ["issuer", "not_before", "not_after", "is_wildcard"]
    sighting_order = [F.asc_nulls_last(column) for column in ("seen_at", *cert_columns)]
    first_seen = first_per_key(sightings, ["domain"], sighting_order)
    match_order = [F.desc("threat_score"), "edit_dist", "brand_name"]
    best_matches = first_per_key(
        score_pairs(sightings, watchlist), ["domain"], match_order
    )
    enriched_df = first_seen.join(best_matches, "domain", "left")
    enriched_df = enriched_df.withColumn("has_lure", has_lure_word(watchlist.rules))
    scalar_features = ", ".join(
        f"concat_ws('=', '{name}', {expr})"
        for name, expr in _FEATURE_EXPRESSIONS.items()
    )
    domain_without_brand = "replace(domain, coalesce(token, ''), '-')"
    word_features = (
        f"regexp_extract_all({domain_without_brand}, '[a-z]++(?=[^.]*+[.])', 0)"
    )
    return enriched_df.selectExpr(
        "domain",
        f"array_union(array({scalar_features}), {word_features}) AS traits",
        f"if(threat_score >= {watchlist.rules.alert_score}, threat_score, 0) AS rule_score",
    )


def split_by_decision_time(
    domains: DataFrame, labels: DataFrame, cutoff: datetime
) -> DataFrame:
    """Join labels and add ``subset``: 'train' before the cutoff, 'test' from it on, or 'unlabelled'."""
    decided_at = F.col("decided_at")
    cutoff = F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    subset = (
        F.when(decided_at < cutoff, "train")
        .when(decided_at >= cutoff, "test")
        .otherwise("unlabelled")
    )
    return domains.join(labels, "domain", "left").select(
        *domains.columns, subset.alias("subset"), "label", "decided_at"
    )


def select_reg_param(examples: DataFrame) -> float:
    """Return the regularisation strength with the best ROC AUC on a holdout of the latest examples."""
    epoch_seconds = F.expr(
        "timestampdiff(SECOND, timestamp_ntz'1970-01-01', decided_at)"
    )
    start, end = (
        bound or 0
        for bound in examples.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    )
    is_validation = epoch_seconds > end - VALIDATION_FRACTION * (end - start)

    def compute_validation_auc(reg_param: float) -> float:
        model = train(examples.filter(~is_validation), reg_param, tolerance=1e-3)
        predictions = predict(model, examples.filter(is_validation))
        return round(compute_roc_auc(predictions, "probability")["probability"] or 0, 3)

    return max(REG_PARAM_GRID, key=compute_validation_auc)


def train(
    examples: DataFrame, reg_param: float = REG_PARAM_GRID[0], tolerance: float = 1e-7
) -> PipelineModel:
    """Fit a regularised logistic regression on the ``traits`` and ``label`` of the examples."""
    training_df = examples.select(
        "traits", (F.col("label") == PHISHING).cast("double").alias("target")
    )
    # One featureless example per class keeps the fit well-defined when a class has no labels yet.
    dummy_examples = examples.sparkSession.sql(
        "SELECT array(''), explode(array(0D, 1D))"
    )
    stages = [
        HashingTF(inputCol="traits", outputCol="features", numFeatures=HASHED_FEATURES),
        LogisticRegression(
            labelCol="target", regParam=reg_param, tol=tolerance, standardization=False
        ),
    ]
    return Pipeline(stages=stages).fit(
        training_df.union(dummy_examples).hint("rebalance")
    )


def predict(model: PipelineModel, domains: DataFrame) -> DataFrame:
    """Add the model's ``probability`` that each domain is phishing."""
    phishing_probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(domains).select(*domains.columns, phishing_probability)


def compute_roc_auc(
    examples: DataFrame, *score_columns: str
) -> dict[str, float | None]:
    """Compute the exact ROC AUC of each score column, with phishing as the positive class.

    Ties count as 0.5. To avoid a global sort, scores are sorted within narrow buckets, and only the
    bucket totals are sorted across buckets.
    """
    numeric_scores = [F.col(name).cast("double") for name in score_columns]
    unpivoted_df = examples.select("label", *numeric_scores).unpivot(
        "label", list(score_columns), "name", "score"
    )
    is_phishing = F.col("label") == PHISHING
    histogram = unpivoted_df.groupBy(
        "name", "score", F.floor(F.col("score") * 1000).alias("band")
    ).agg(
        F.count_if(is_phishing).alias("phishing"),
        F.count_if(~is_phishing).alias("benign"),
    )

    def count_benign_below(order_col: str, *partition_cols: str) -> Column:
        return F.sum("benign").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("benign")

    buckets = histogram.groupBy("name", "band").agg(F.sum("benign").alias("benign"))
    buckets = buckets.select(
        "name", "band", count_benign_below("band", "name").alias("below_band")
    )
    benign_ranked_lower = (
        F.col("below_band")
        + count_benign_below("score", "name", "band")
        + F.col("benign") / 2
    )
    auc_df = (
        histogram.join(buckets, ["name", "band"])
        .withColumn("beaten", benign_ranked_lower)
        .groupBy("name")
        .agg(
            F.expr(
                "try_divide(sum(phishing * beaten), double(sum(phishing)) * sum(benign))"
            )
        )
    )
    return {**dict.fromkeys(score_columns), **dict(auc_df.collect())}
