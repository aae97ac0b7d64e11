-- The features of every distinct domain, allowlisted or not, against every brand.
-- DuckDB compares bytes; for ASCII tokens, any other character can be one '?'.
WITH names AS (
    SELECT domain, sld_norm != registered_sld AS folded,
           regexp_replace(sld_norm, '[^[:ascii:]]', '?', 'g') AS spelling,
           regexp_matches(domain, (SELECT string_agg(word, '|') FROM {lure_words}))
               AS has_combo_term
    FROM (SELECT DISTINCT domain, registered_sld, sld_norm FROM {sightings})
), compared AS (
    SELECT *, CASE WHEN spelling = '' THEN 0 ELSE jaro_similarity(spelling, brand_token) END AS jaro
    FROM names, brands
)
SELECT domain, brand_name, levenshtein(spelling, brand_token)::INT AS edit_dist,
       floor(100 * if(jaro > 0.7 + 1e-9, jaro_winkler_similarity(spelling, brand_token),
           jaro) + 1e-9)::INT AS jw_sim,
       strpos(replace(domain, '-', ''), brand_token) > 0 AS contains_brand,
       has_combo_term, folded
FROM compared
