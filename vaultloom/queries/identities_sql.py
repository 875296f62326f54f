"""Reference SQL for the identity resolution queries."""

from vaultloom.queries.common_sql import KEY, LIVE

SAME_AS_REMATCH_CURRENT = f"""
WITH aged AS (SELECT *, min(valid_from_dttm) OVER (PARTITION BY client_rk) AS seniority FROM client_sat),
live AS (FROM aged WHERE {LIVE}),
masters AS (
    SELECT mine.client_rk AS x_client_rk,
           arg_min(theirs.client_rk, (theirs.seniority, theirs.client_rk)) AS new_master_rk
    FROM live mine JOIN live theirs USING (client_name_desc, client_phone_desc) GROUP BY ALL)
SELECT x_client_rk, client_rk AS old_master_rk, new_master_rk
FROM masters LEFT JOIN client_same_as USING (x_client_rk) WHERE client_rk IS DISTINCT FROM new_master_rk"""

SAME_AS_SPLIT_PLACEHOLDERS = """
WITH holders AS (
    SELECT *, max(client_city_dt) OVER (PARTITION BY client_name_desc, client_phone_desc, client_rk) AS birthday
    FROM client_sat WHERE client_name_desc IS NOT NULL AND client_phone_desc IS NOT NULL),
versions AS (
    SELECT *, count(DISTINCT birthday) OVER (PARTITION BY client_name_desc, client_phone_desc) >= 5 AS placeholder
    FROM holders),
masters AS (
    SELECT mine.client_rk AS x_client_rk,
           arg_min(theirs.client_rk, (theirs.valid_from_dttm, theirs.client_rk)) AS new_master_rk
    FROM versions mine JOIN versions theirs USING (client_name_desc, client_phone_desc)
    WHERE NOT mine.placeholder OR mine.client_rk = theirs.client_rk
    GROUP BY mine.client_rk HAVING bool_or(mine.placeholder))
SELECT x_client_rk, client_rk AS old_master_rk, new_master_rk
FROM masters JOIN client_same_as USING (x_client_rk) WHERE client_rk != new_master_rk"""

SAME_AS_NORMALIZED = r"""
WITH normalized AS (
    SELECT client_rk, valid_from_dttm,
           trim(regexp_replace(lower(nfc_normalize(client_name_desc)), '[\pZ\t-\r\x85]+', ' ', 'g'), ' ') AS name,
           regexp_replace(client_phone_desc, '[^0-9]', '', 'g') AS phone
    FROM client_sat)
SELECT mine.client_rk AS x_client_rk, arg_min(theirs.client_rk, (theirs.valid_from_dttm, theirs.client_rk)) AS client_rk
FROM normalized mine JOIN normalized theirs USING (name, phone)
WHERE name != '' AND phone != '' GROUP BY mine.client_rk"""

SAME_AS_RESOLVE_ROOTS = """
WITH RECURSIVE walks AS (
    SELECT x_client_rk, [x_client_rk] AS path, client_rk AS next_key FROM client_same_as
    UNION ALL
    SELECT w.x_client_rk, list_append(path, next_key), coalesce(l.client_rk, next_key)
    FROM walks w LEFT JOIN client_same_as l ON l.x_client_rk = next_key WHERE NOT list_contains(path, next_key)),
ended AS (SELECT *, list_position(path, next_key) AS entry FROM walks WHERE list_contains(path, next_key))
SELECT x_client_rk, list_min(path[entry:]) AS root_rk, (entry - 1)::INT AS hops, entry < len(path) AS ends_in_cycle
FROM ended"""


def _components_sql(cte_name: str, rows: str) -> str:
    """Build recursive CTEs where ``cte_name`` maps each key in ``rows`` to its connected component's minimum key."""
    return f"""
    {cte_name}_stars AS (
        SELECT client_rk, min(client_rk) OVER (PARTITION BY name, phone) AS centre
        FROM {rows} WHERE name IS NOT NULL AND phone IS NOT NULL),
    {cte_name}_edges (one, other) AS (FROM {cte_name}_stars UNION SELECT centre, client_rk FROM {cte_name}_stars),
    {cte_name}_reach (client_rk, reached) AS (
        SELECT client_rk, client_rk FROM {rows}
        UNION
        SELECT other, reached FROM {cte_name}_reach JOIN {cte_name}_edges ON one = client_rk WHERE reached < other),
    {cte_name} AS (SELECT client_rk, min(reached) AS component FROM {cte_name}_reach GROUP BY client_rk)"""


_STORED_CTE = "stored AS (SELECT client_rk, client_name_desc AS name, client_phone_desc AS phone FROM client_sat)"

IDENTITY_COMPONENTS = f"""
WITH RECURSIVE {_STORED_CTE}, {_components_sql("grouped", "stored")},
masters AS (
    SELECT component, arg_min(client_rk, (valid_from_dttm, client_rk)) AS master_rk,
           count(DISTINCT client_rk) AS component_size
    FROM grouped JOIN client_sat USING (client_rk) GROUP BY component)
SELECT client_rk, master_rk, component_size FROM grouped JOIN masters USING (component)"""

IDENTITY_MERGE_PREVIEW = f"""
WITH RECURSIVE {_STORED_CTE},
loaded AS (
    FROM stored UNION ALL SELECT {KEY}, name, phone FROM client_ods
    WHERE id IS NOT NULL AND execution_date = (SELECT max(execution_date) FROM client_ods)),
{_components_sql("before", "stored")}, {_components_sql("after", "loaded")},
sized AS (
    SELECT before.component AS old_component_rk, after.component AS new_component_rk,
           count(*) OVER (PARTITION BY before.component) AS old_size,
           count(*) OVER (PARTITION BY after.component) AS new_size,
           count(DISTINCT before.component) OVER (PARTITION BY after.component) AS merged_components
    FROM after LEFT JOIN before USING (client_rk))
SELECT DISTINCT * FROM sized WHERE old_component_rk IS NOT NULL AND merged_components > 1"""

# DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to single bytes.
FUZZY_MATCH_CANDIDATES = f"""
WITH names AS (
    SELECT regexp_replace(client_phone_desc, '[^0-9]', '', 'g') AS phone_digits, lower(client_name_desc) AS name,
           count(DISTINCT client_rk) AS keys
    FROM client_sat WHERE {LIVE} AND phone_digits != '' GROUP BY ALL),
pairs AS (
    SELECT phone_digits, l.name AS left_name, r.name AS right_name, l.keys AS left_keys, r.keys AS right_keys,
           array_to_string(list_distinct(string_split(l.name || r.name, '')), '') AS alphabet
    FROM names l JOIN names r USING (phone_digits)
    WHERE l.name < r.name AND abs(length(l.name) - length(r.name)) <= 2),
single_bytes AS (SELECT string_agg(chr(code::INT), '') AS bytes FROM range(1, 128) AS codes (code))
SELECT phone_digits, left_name, right_name,
       levenshtein(translate(left_name, alphabet, (FROM single_bytes)),
                   translate(right_name, alphabet, (FROM single_bytes)))::INT AS edit_distance,
       left_keys, right_keys
FROM pairs WHERE edit_distance <= 2"""
