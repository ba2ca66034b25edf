-- Each registry version, and whether its document is a JSON object of objects of strings.
-- DuckDB's json_valid accepts trailing commas and NaN, which are looked for outside of strings.
WITH checked AS (
    SELECT *,
           CASE WHEN json_valid(role_map)
                 AND regexp_matches(role_map, '^\s*\{')
                 AND NOT regexp_matches(
                     regexp_replace(role_map, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                     '(?i),\s*[}\]]|nan|inf')
                THEN role_map END AS document
    FROM registry_versions
), units AS (
    SELECT version_id, unit.key AS ou, unit.type AS unit_type, unit.value AS accounts
    FROM checked, json_each(document) AS unit
    QUALIFY row_number() OVER (PARTITION BY version_id, unit.key ORDER BY unit.id DESC) = 1
), members AS (
    SELECT version_id, ou, member.key AS account_id, member.type AS role_type,
           member.value ->> '$' AS role_arn
    FROM units, json_each(accounts) AS member
    WHERE unit_type = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY version_id, ou, member.key ORDER BY member.id DESC) = 1
)
SELECT version_id, deployment_id, applied_at,
       document IS NOT NULL
       AND version_id NOT IN (SELECT version_id FROM units WHERE unit_type <> 'OBJECT')
       AND version_id NOT IN (SELECT version_id FROM members WHERE role_type <> 'VARCHAR')
           AS well_formed,
       (SELECT list({'ou': ou, 'account_id': account_id, 'role_arn': role_arn})
        FROM members WHERE members.version_id = checked.version_id) AS entries
FROM checked
