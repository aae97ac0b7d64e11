-- What each allowlist entry hides.
WITH covers AS {allowlist_covers}, high AS (
    FROM {scored_resemblances} WHERE threat_score >= 60
), credited AS (
    SELECT domain, arg_max(legit_domain, length(legit_domain)) AS legit_domain,
           domain IN (SELECT domain FROM high) AS alerts,
           domain IN (SELECT domain FROM high ANTI JOIN covers USING (domain, brand_name))
               AS is_foreign
    FROM covers
    GROUP BY domain
)
SELECT legit_domain, count(domain) AS domains,
       count(*) FILTER (alerts) AS would_alert, count(*) FILTER (is_foreign) AS cross_brand
FROM (SELECT DISTINCT unnest(legit_domains) AS legit_domain FROM brands)
LEFT JOIN credited USING (legit_domain)
WHERE legit_domain != ''
GROUP BY ALL
