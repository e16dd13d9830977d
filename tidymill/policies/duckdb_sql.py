"""What the policy queries return, stated independently as DuckDB SQL. The tests compare the two."""

from tidymill.functions.duckdb_sql import label

DOCUMENTS = """
    (SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document
     FROM policy_files)"""

FILE_POLICIES = f"""
    (FROM (SELECT file_id, host, generate_subscripts(listed, 1)::INT AS policy_no, unnest(listed) AS policy
           FROM (SELECT file_id, document ->> '$.metaDataInfo."Host name"' AS host,
               document -> '$.policies[*]' AS listed
                 FROM {DOCUMENTS}))
     WHERE json_type(policy) = 'OBJECT')"""

POLICY_FILE_AUDIT = f"""
    SELECT file_id, CASE WHEN {label("body")} IS NULL THEN 'empty' WHEN document IS NULL THEN 'malformed'
                         WHEN n = 0 THEN 'no_policies' ELSE 'ok' END AS status,
           CASE WHEN document IS NOT NULL THEN n::INT END AS n_policies
    FROM (SELECT *, coalesce(json_array_length(document, '$.policies'), 0) AS n FROM {DOCUMENTS})"""

POLICY_CATALOG = f"""
    SELECT file_id, policy_no, host, (policy ->> 'id')::BIGINT AS policy_id,
           (policy ->> 'version')::BIGINT AS policy_version,
           policy ->> 'service' AS service, policy ->> 'name' AS policy_name, policy ->> 'description' AS description,
           (policy ->> 'isEnabled')::BOOLEAN AS is_enabled,
           coalesce(array_to_string(list_sort(json_keys(policy, '$.resources')), ','), '') AS resource_kinds,
           coalesce(json_array_length(policy, '$.policyItems'), 0)::INT AS n_items
    FROM {FILE_POLICIES}"""

_LISTS = ("policy_items", "deny_policy_items", "allow_exceptions", "deny_exceptions")
_ITEMS = " UNION ALL ".join(
    f"SELECT * EXCLUDE ({', '.join(_LISTS)}), '{name}' AS list_name, unnest({name}) AS item FROM listed"
    for name in _LISTS
)

# Common table expressions from numbered ``exports`` down to their distinct ``pairs``.
EXPORT_CTES = f"""
    exports AS (
        SELECT *, row_number() OVER history AS step, lead(exported_at) OVER history AS next_at,
               next_at IS NULL AS is_current
        FROM policy_exports WINDOW history AS (PARTITION BY site ORDER BY exported_at, export_id)),
    listed AS (
        SELECT * EXCLUDE (policy), policy.*
        FROM (SELECT * EXCLUDE (policies), generate_subscripts(policies, 1)::INT AS policy_no,
            unnest(policies) AS policy FROM exports)
        WHERE policy IS NOT NULL),
    entries AS (
        SELECT *, unnest(item.users) AS user_name
        FROM ({_ITEMS})),
    named AS (FROM entries WHERE list_name = 'policy_items' AND service IS NOT NULL AND user_name IS NOT NULL),
    pairs AS (SELECT DISTINCT site, export_id, exported_at, step, next_at, is_current, service, user_name FROM named)"""

EXPORTED_POLICIES = f"""
    WITH {EXPORT_CTES} SELECT export_id, policy_no, policy_id, policy_version, service, is_enabled FROM listed"""

EXPORT_CONTENTS = """
    SELECT export_id, [p.policy_id FOR p IN policies] AS policy_ids, [p.service FOR p IN policies] AS services
    FROM policy_exports"""

USER_MENTIONS = f"""
    WITH {EXPORT_CTES} SELECT export_id, service, user_name FROM entries WHERE list_name = 'policy_items'"""

SITE_SERVICES = f"WITH {EXPORT_CTES} SELECT DISTINCT site, service FROM listed"

POLICY_USER_SERVICES = (
    f"SELECT DISTINCT user_name AS users, service FROM ({USER_MENTIONS})"
)

POLICY_ACCESS_CHANGES = f"""
    WITH {EXPORT_CTES},
    held AS (SELECT site, step, service, user_name FROM pairs),
    held_before AS (SELECT site, step + 1 AS step, service, user_name FROM pairs)
    SELECT site, export_id, service, user_name, change
    FROM (SELECT *, 'added' AS change FROM (FROM held EXCEPT FROM held_before)
          UNION ALL SELECT *, 'removed' FROM (FROM held_before EXCEPT FROM held))
    JOIN exports USING (site, step) WHERE step > 1"""

POLICY_ACCESS_HISTORY = f"""
    WITH {EXPORT_CTES}
    SELECT site, service, user_name, first(export_id ORDER BY step) AS first_export_id, min(exported_at) AS valid_from,
           last(next_at ORDER BY step) AS valid_to, count(*) AS n_exports
    FROM (SELECT *, step - row_number() OVER (PARTITION BY site, service, user_name ORDER BY step) AS run FROM pairs)
    GROUP BY site, service, user_name, run"""

POLICY_ITEMS_TAGGED = f"""
    WITH {EXPORT_CTES} SELECT site, policy_id, service, list_name, user_name, item.delegate_admin FROM entries
    WHERE is_current"""

POLICY_USER_SUMMARY = f"""
    WITH {EXPORT_CTES}
    SELECT user_name, count(DISTINCT site) AS n_sites, count(DISTINCT service) AS n_services,
           list(DISTINCT service ORDER BY service) AS services,
           bool_or(item.delegate_admin IS TRUE) AS is_delegate_admin
    FROM named WHERE is_current GROUP BY user_name"""

POLICY_ACCESS_CONFLICTS = f"""
    WITH {EXPORT_CTES},
    rulings AS (
        SELECT site, service, user_name, access.access_type, list(list_name) AS lists,
               'policy_items' IN lists AND 'allow_exceptions' NOT IN lists AS allows,
               'deny_policy_items' IN lists AND 'deny_exceptions' NOT IN lists AS denies
        FROM (SELECT *, unnest(item.accesses) AS access FROM entries WHERE is_current AND is_enabled)
        WHERE access.is_allowed AND service || user_name || access.access_type IS NOT NULL
        GROUP BY site, service, policy_no, user_name, access.access_type)
    SELECT site, service, user_name, access_type,
           CASE WHEN NOT bool_or(denies) THEN 'allowed' WHEN NOT bool_or(allows) THEN 'denied'
               ELSE 'conflict' END AS verdict
    FROM rulings WHERE allows OR denies GROUP BY ALL"""

POLICY_WILDCARD_GRANTS = f"""
    WITH {EXPORT_CTES}
    SELECT site, service, user_name, bool_or(item.delegate_admin IS TRUE) AS is_delegate_admin
    FROM named
    WHERE is_current AND is_enabled AND list_bool_and(
        [list_has_any(r.patterns, ['*', '/*']) IS TRUE AND r.is_excludes IS NOT TRUE
            FOR r IN resources IF r IS NOT NULL])
    GROUP BY ALL"""

POLICY_PATH_OVERLAPS = f"""
    WITH {EXPORT_CTES},
    paths AS (
        SELECT site, service, policy_id, r.is_recursive, rtrim(unnest(r.patterns), '/*') AS path
        FROM (SELECT site, service, policy_id, unnest(resources) AS r FROM listed WHERE is_current AND is_enabled)
        WHERE r.kind = 'path' AND r.is_excludes IS NOT TRUE)
    SELECT DISTINCT site, service, above.policy_id AS outer_policy_id, below.policy_id AS inner_policy_id
    FROM paths AS above JOIN paths AS below USING (site, service)
    WHERE above.is_recursive AND above.policy_id <> below.policy_id
        AND starts_with(below.path || '/', above.path || '/')"""

POLICY_SIMILAR_USERS = f"""
    WITH {EXPORT_CTES},
    members AS (SELECT *, count(*) OVER (PARTITION BY user_name) AS n
                FROM (SELECT DISTINCT user_name, service FROM pairs WHERE is_current) QUALIFY n >= 3)
    SELECT a.user_name AS user_a, b.user_name AS user_b, count(*) AS n_shared,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM members AS a JOIN members AS b USING (service) WHERE a.user_name < b.user_name
    GROUP BY user_a, user_b, a.n, b.n HAVING 5 * n_shared >= 4 * (a.n + b.n - n_shared)"""

POLICY_CURRENT_UPSERT = f"""
    WITH {EXPORT_CTES}
    SELECT site, policy_id, export_id, policy_version, service, is_enabled, NOT is_current AS is_deleted
    FROM listed WHERE policy_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site, policy_id ORDER BY step DESC, policy_version DESC NULLS LAST, policy_no DESC) = 1"""
