-- The validity of each serious domain's certificates, merged into runs of seconds.
WITH spans AS (
    SELECT domain, not_before, not_after, max(not_after) OVER (
        PARTITION BY domain ORDER BY not_before ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered
    FROM {dedup_domains}
    WHERE not_before <= not_after
        AND domain IN (SELECT domain FROM {alerting_pairs} WHERE severity != 'MEDIUM')
), runs AS (
    SELECT *, count(*) FILTER (not_before > covered + INTERVAL 1 SECOND)
        OVER (PARTITION BY domain ORDER BY not_before) AS run
    FROM spans
)
SELECT domain, min(not_before) AS valid_from, max(not_after) AS valid_until,
       count(*) AS certificates
FROM runs
GROUP BY domain, run
