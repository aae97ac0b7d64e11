-- Each alerting domain and the first verdict within 48 hours.
SELECT a.domain, alerted_at, verdict_id, verdict,
       (epoch_us(decided_at) - epoch_us(alerted_at)) // 1000000 AS wait_seconds
FROM (SELECT domain, min(received_at) AS alerted_at FROM {alerting_sightings} GROUP BY ALL) a
LEFT JOIN verdicts v
    ON lower(v.domain) = a.domain AND verdict IN ('phishing', 'benign')
    AND decided_at BETWEEN alerted_at AND alerted_at + INTERVAL 48 HOURS
QUALIFY row_number() OVER (PARTITION BY a.domain ORDER BY decided_at, verdict_id) = 1
