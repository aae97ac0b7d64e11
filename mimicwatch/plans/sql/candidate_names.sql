-- The names that pass the prefilter.
SELECT name, d, dn, sldn, bool_or(keyword_hit) AS keyword_hit, bool_or(fuzzy_hit) AS fuzzy_hit
FROM {token_hits}
GROUP BY ALL
