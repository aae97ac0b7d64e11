-- Each brand's ten worst uncleared domains of each day.
SELECT brand_name, seen_date,
       row_number() OVER (
           PARTITION BY brand_name, seen_date ORDER BY threat_score DESC, certificates DESC, domain
       )::INT AS position,
       domain, threat_score, certificates, coalesce(label = 'phishing', false) AS confirmed
FROM (
    SELECT brand_name, seen_at::DATE AS seen_date, domain, threat_score,
           count(DISTINCT cert_sha256) AS certificates
    FROM {build_alerts} WHERE seen_at IS NOT NULL GROUP BY ALL
)
LEFT JOIN {domain_labels} USING (domain)
WHERE label IS DISTINCT FROM 'benign'
QUALIFY position <= 10
