-- Up to twenty queue rows per brand and attack type, drawn by hash.
SELECT domain, brand_name, attack_type, threat_score, count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 20) AS weight
FROM {triage_queue}
WINDOW stratum AS (PARTITION BY brand_name, attack_type)
QUALIFY row_number() OVER (stratum ORDER BY sha256('review:' || domain)) <= 20
