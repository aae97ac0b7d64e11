-- Every distinct name against every prefilter token.
-- DuckDB measures distance in bytes; for ASCII tokens, any other character can be one '?'.
WITH forms AS (
    SELECT name, ltrim(lower(name), '*.') AS d,
           [regexp_replace(replace(translate(part, '0134578', 'oleastb'), 'rn', 'm'), '[-_]', '',
               'g')
            FOR part IN [d, coalesce(string_split(d, '.')[-2], d)]] AS squashed
    FROM (SELECT DISTINCT unnest(all_domains) AS name FROM cert_messages)
)
SELECT name, d, squashed[1] AS dn, squashed[2] AS sldn, token,
       contains(d, token) OR contains(dn, token) AS keyword_hit,
       length(token) >= 6
           AND levenshtein(regexp_replace(sldn, '[^[:ascii:]]', '?', 'g'), token) <= 2 AS fuzzy_hit
FROM forms, {prefilter_tokens}
WHERE keyword_hit OR fuzzy_hit
