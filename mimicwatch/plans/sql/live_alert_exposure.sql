-- Per day and brand, the alerting domains with a valid certificate.
WITH live AS (
    FROM {dedup_domains} JOIN {alerting_pairs} USING (domain) WHERE not_before <= not_after
), asked AS (
    SELECT live_date, brand_name
    FROM (SELECT DISTINCT received_at::DATE AS live_date FROM cert_messages), brands
)
SELECT live_date, asked.brand_name, count(DISTINCT domain) AS live_domains,
       count(DISTINCT domain) FILTER (severity = 'CRITICAL') AS critical_domains
FROM asked
LEFT JOIN live ON live.brand_name = asked.brand_name AND live_date BETWEEN not_before::DATE
    AND not_after::DATE
GROUP BY ALL
