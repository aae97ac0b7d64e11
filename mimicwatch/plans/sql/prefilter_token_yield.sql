-- What each prefilter token lets through.
WITH hits AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS tokens,
           d IN (SELECT domain FROM {alerting_pairs}) AS alerts
    FROM {token_hits}
)
SELECT token, count(name) AS names_hit, count(*) FILTER (NOT keyword_hit) AS fuzzy_only,
       count(*) FILTER (tokens = 1) AS sole_hits, count(*) FILTER (alerts) AS alerted,
       alerted / nullif(names_hit, 0) AS alert_share
FROM {prefilter_tokens} LEFT JOIN hits USING (token)
GROUP BY token
