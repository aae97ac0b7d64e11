-- The pairs that alert on all messages but not on the prefiltered ones.
WITH kept AS {prefilter_certificates}
SELECT domain, brand_name, attack_type, threat_score, count(*) AS lost_alerts
FROM {build_alerts}
ANTI JOIN (WITH cert_messages AS (FROM kept) FROM {alerting_pairs}) USING (domain, brand_name)
GROUP BY ALL
