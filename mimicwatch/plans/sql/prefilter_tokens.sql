-- The distinct keywords without separators.
SELECT DISTINCT regexp_replace(keyword, '[-_]', '', 'g') AS token
FROM (SELECT unnest(keywords) AS keyword FROM brands)
WHERE token != ''
