-- The words of names that have a brand but no known lure word.
WITH names AS (
    SELECT domain, domain IN (
        SELECT domain FROM {brand_pair_features} WHERE contains_brand AND NOT has_combo_term
    ) AS is_target
    FROM (SELECT DISTINCT domain FROM {sightings})
), words AS (
    SELECT DISTINCT *, unnest(regexp_extract_all(array_to_string(string_split(domain, '.')[:-2],
        '.'), '[a-z]+')) AS word
    FROM names
    WHERE contains(domain, '.')
)
SELECT word, count(*) FILTER (is_target) AS target_domains, count(*) AS total_domains,
       (target_domains / (SELECT count(*) FROM names WHERE is_target))
           / (total_domains / (SELECT count(*) FROM names)) AS lift
FROM words ANTI JOIN brands ON contains(word, brand_token) OR contains(brand_token, word)
WHERE length(word) >= 4
GROUP BY word
HAVING target_domains >= 3
