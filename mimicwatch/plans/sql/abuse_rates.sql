-- The share of alerting domains per issuer and per top-level domain.
WITH names AS (
    SELECT *, CASE WHEN domain IN (SELECT domain FROM {alerting_pairs}) THEN domain END AS alerting
    FROM {dedup_domains}
)
SELECT dimension, member, count(DISTINCT domain) AS domains,
       count(DISTINCT alerting) AS alerted_domains,
       alerted_domains / domains AS rate,
       rate / (SELECT nullif(count(DISTINCT alerting), 0) / count(DISTINCT domain) FROM names)
           AS lift
FROM (SELECT 'issuer' AS dimension, issuer AS member, * FROM names UNION ALL SELECT 'tld', tld, *
    FROM names)
GROUP BY dimension, member
