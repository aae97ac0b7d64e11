-- Alerting domains with the smallest domain that shared certificates lead to.
WITH RECURSIVE alerts AS {build_alerts}, links AS (
    SELECT DISTINCT a.domain AS here, b.domain AS there
    FROM alerts a JOIN alerts b USING (cert_sha256)
), reached(domain, here) AS (
    SELECT domain, domain FROM alerts
    UNION
    SELECT domain, there FROM reached JOIN links USING (here)
), placed AS (
    SELECT domain, min(here) AS campaign FROM reached GROUP BY ALL
)
FROM placed JOIN (
    SELECT campaign, count(DISTINCT domain) AS campaign_domains,
           count(DISTINCT cert_sha256) AS campaign_certificates,
           count(DISTINCT brand_name) AS campaign_brands
    FROM placed JOIN alerts USING (domain)
    GROUP BY ALL
) USING (campaign)
