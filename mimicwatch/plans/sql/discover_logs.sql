-- The four largest reachable logs of the newest list that has any.
WITH catalog AS {log_catalog}, candidates AS (
    SELECT * FROM catalog
    WHERE fetched_at = (SELECT max(fetched_at) FROM catalog)
    QUALIFY row_number() OVER (PARTITION BY log_url ORDER BY position) = 1
), sizes AS (
    SELECT log_url, max(coalesce(tree_size, 0)) AS tree_size FROM log_heads WHERE reachable
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY tree_size DESC, position)::INT AS size_rank, log_url, log_name,
       tree_size
FROM candidates JOIN sizes USING (log_url)
QUALIFY size_rank <= 4
