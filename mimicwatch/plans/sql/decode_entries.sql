-- The header fields and certificate of each entry, read from hex digits, two to a byte.
WITH digits AS (
    SELECT DISTINCT log_url, entry_index,
           hex(try(from_base64(regexp_replace(leaf_input, '[^A-Za-z0-9+/=]', '', 'g')))) AS leaf,
           hex(try(from_base64(regexp_replace(extra_data, '[^A-Za-z0-9+/=]', '', 'g')))) AS extra
    FROM log_entries
), fields AS (
    SELECT log_url, entry_index,
           try_cast(try_cast('0x' || leaf[5:20] AS UBIGINT) AS BIGINT) AS ts_ms,
           try_cast('0x' || leaf[21:24] AS INT) AS entry_type,
           CASE WHEN entry_type = 0 THEN leaf[25:] ELSE extra END AS payload,
           try_cast('0x' || payload[:6] AS INT) AS der_length
    FROM digits
    WHERE length(leaf) >= 24
)
SELECT log_url, entry_index, ts_ms, entry_type, der_length,
       sha256(unhex(substring(payload, 7, 2 * der_length))) AS sha256
FROM fields
WHERE ts_ms IS NOT NULL AND der_length > 0 AND length(payload) >= 6 + 2 * der_length
