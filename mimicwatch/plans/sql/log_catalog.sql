-- The usable high-volume logs of each list, in document order.
WITH lists AS (
    SELECT fetched_at, CASE WHEN json_valid(body) THEN json_extract(body,
        '$.operators[*].logs[*]') END AS logs
    FROM log_lists
), listed AS (
    SELECT fetched_at, unnest(logs) AS entry, generate_subscripts(logs, 1) AS place FROM lists
)
SELECT fetched_at,
       row_number() OVER (PARTITION BY fetched_at ORDER BY place)::INT AS position,
       entry ->> 'description' AS log_name,
       rtrim(entry ->> 'url', '/') || '/' AS log_url
FROM listed
WHERE list_contains(json_keys(entry, '$.state'), 'usable')
  AND json_type(entry, '$.description') = 'VARCHAR'
  AND json_type(entry, '$.url') = 'VARCHAR'
  AND regexp_matches(lower(entry ->> 'description'), 'argon|xenon|oak|nimbus|wyvern|sphinx')
