-- The pairs that reach the alert threshold.
FROM {score_pairs} WHERE threat_score >= 60
