-- Each role with itself and every role it inherits.
WITH RECURSIVE held(role_name, via_role) AS (
    SELECT name, name
    FROM (SELECT unnest([role_name, inherits]) AS name FROM role_edges UNION SELECT role_name
        FROM role_grants)
    UNION
    SELECT held.role_name, e.inherits FROM held JOIN role_edges e ON e.role_name = held.via_role
)
FROM held
