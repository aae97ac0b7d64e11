-- The alerting pairs that differ between the two watchlists.
SELECT domain, brand_name,
       CASE WHEN old.domain IS NULL THEN 'added' WHEN new.domain IS NULL THEN 'removed'
           ELSE 'changed' END AS change,
       old.threat_score AS old_score, new.threat_score AS new_score,
       old.attack_type AS old_type, new.attack_type AS new_type
FROM {alerting_pairs} old
FULL JOIN (WITH brands AS (FROM brands_revised) FROM {alerting_pairs}) new USING (domain,
    brand_name)
WHERE old_score IS DISTINCT FROM new_score OR old_type IS DISTINCT FROM new_type
