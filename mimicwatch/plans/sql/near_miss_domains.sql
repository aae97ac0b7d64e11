-- The domains whose best score is just under the alert threshold.
SELECT domain, brand_name, attack_type, threat_score,
       count(DISTINCT cert_sha256) AS certificates, max(seen_at) AS last_seen_at
FROM (SELECT DISTINCT ON (domain) * FROM {score_pairs} ORDER BY threat_score DESC, edit_dist,
    brand_name)
JOIN {sightings} USING (domain)
WHERE threat_score BETWEEN 45 AND 59
GROUP BY ALL
