-- Each serious pair and when it first arrived.
SELECT domain, brand_name, attack_type, threat_score, severity,
       min(received_at) AS first_received_at
FROM {alerting_sightings}
WHERE severity != 'MEDIUM'
GROUP BY ALL
