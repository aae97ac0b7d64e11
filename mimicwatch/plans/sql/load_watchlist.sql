-- Every watchlist term by kind, with the number of brands that give it.
SELECT kind, term, count(DISTINCT brand_name) AS brand_count
FROM (
    SELECT 'scoring_token' AS kind, brand_token AS term, brand_name FROM brands
    UNION ALL SELECT 'legit_domain', unnest(legit_domains), brand_name FROM brands
    UNION ALL SELECT 'prefilter_token', regexp_replace(unnest(keywords), '[-_]', '', 'g'),
    brand_name FROM brands
    UNION ALL SELECT 'lure_word', word, NULL FROM {lure_words}
)
WHERE term != ''
GROUP BY ALL
