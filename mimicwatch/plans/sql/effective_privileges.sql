-- The privileges of every role that a role holds.
SELECT DISTINCT held.role_name, via_role, object_name, privilege
FROM {held_roles} held JOIN role_grants g ON g.role_name = via_role
