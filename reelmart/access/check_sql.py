"""DuckDB reference queries for the access reports."""


def _build_privileges_sql(rules: str) -> str:
    return f"""
WITH RECURSIVE reach (principal, holder) AS (
    SELECT principal, principal FROM {rules} WHERE principal IS NOT NULL
    UNION
    SELECT r.principal, m.parent_role
    FROM reach r JOIN {rules} m ON m.entry_type = 'member' AND m.principal = r.holder)
SELECT DISTINCT r.principal,
       if(g.privilege = 'ALL' AND o.object_kind IN ('function', 'procedure'), 'EXECUTE', g.privilege) AS privilege,
       o.object_kind, o.object_name
FROM reach r
JOIN {rules} g ON g.entry_type = 'grant' AND g.principal = r.holder AND g.privilege IS NOT NULL
JOIN {rules} o ON o.entry_type = 'object' AND o.object_kind = g.object_kind
WHERE o.object_name = coalesce(g.object_name, o.object_name)
"""


def _build_executable_routines_sql(rules: str) -> str:
    return f"""
SELECT DISTINCT principal, object_name AS routine_name FROM ({_build_privileges_sql(rules)})
WHERE privilege = 'EXECUTE' AND object_kind IN ('function', 'procedure')
"""


EFFECTIVE_PRIVILEGES = _build_privileges_sql("access_rule")

# Breadth-first search: each iteration adds only the pairs that have not been visited yet.
ROLE_CLOSURE = """
WITH RECURSIVE edge AS (
    SELECT DISTINCT principal, parent_role FROM access_rule
    WHERE entry_type = 'member' AND principal IS NOT NULL AND parent_role IS NOT NULL),
reach (principal, inherited_role, hops) USING KEY (principal, inherited_role) AS (
    SELECT principal, parent_role, 1 FROM edge
    UNION ALL
    SELECT DISTINCT r.principal, e.parent_role, r.hops + 1
    FROM reach r JOIN edge e ON e.principal = r.inherited_role
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.reach k WHERE k.principal = r.principal AND k.inherited_role = e.parent_role))
SELECT * FROM reach
"""

DENIED_REQUESTS = f"""
SELECT DISTINCT request_id, caller, request_type, called_at
FROM desk_request ANTI JOIN ({_build_executable_routines_sql("access_rule")}) ON principal = caller AND routine_name = request_type
"""

_WITHOUT_MANAGER = """(
    SELECT * FROM access_rule WHERE principal IS DISTINCT FROM 'manager' AND parent_role IS DISTINCT FROM 'manager')"""

REVOKE_IMPACT = f"""
SELECT principal, routine_name, count(DISTINCT request_id) AS calls
FROM ({_build_executable_routines_sql("access_rule")} EXCEPT {_build_executable_routines_sql(_WITHOUT_MANAGER)})
LEFT JOIN desk_request ON caller = principal AND request_type = routine_name
WHERE principal <> 'manager'
GROUP BY ALL
"""

UNUSED_PRIVILEGES = f"""
SELECT *, EXISTS (SELECT 1 FROM desk_request WHERE caller = unused.principal) AS has_called
FROM ({_build_executable_routines_sql("access_rule")} EXCEPT SELECT caller, request_type FROM desk_request) unused
WHERE NOT EXISTS (
    SELECT 1 FROM access_rule m
    WHERE m.entry_type = 'member' AND m.principal <> m.parent_role AND m.parent_role = unused.principal)
"""
