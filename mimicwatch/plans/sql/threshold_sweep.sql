-- Flagged domains against labels, at each threshold.
WITH cases AS (
    SELECT threshold::INT AS threshold, label, coalesce(best >= threshold, false) AS is_flagged
    FROM range(15, 101, 5) thresholds(threshold)
    LEFT JOIN (SELECT DISTINCT domain FROM {sightings}) ON true
    LEFT JOIN (SELECT domain, max(threat_score) AS best
        FROM {score_pairs} GROUP BY ALL) USING (domain)
    LEFT JOIN {domain_labels} USING (domain)
)
SELECT threshold, count(*) FILTER (is_flagged) AS flagged,
       count(*) FILTER (is_flagged AND label = 'phishing') AS true_positives,
       count(*) FILTER (is_flagged AND label = 'benign') AS false_positives,
       count(*) FILTER (NOT is_flagged AND label = 'phishing') AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM cases
GROUP BY threshold
