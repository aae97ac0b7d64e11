-- Messages with their epoch seconds rounded to timestamps of the years 1 to 9999.
SELECT * EXCLUDE (not_before, not_after, times), sha256 AS cert_sha256, log_name AS ct_log,
       times[1] AS not_before, times[2] AS not_after, times[3] AS seen_at
FROM (
    SELECT *, [CASE WHEN round(t) BETWEEN -62135596800 AND 253402300799
                    THEN make_timestamp(round(t)::BIGINT * 1000000) END
               FOR t IN [not_before, not_after, seen]] AS times
    FROM cert_messages
)
