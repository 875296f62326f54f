"""Reference SQL for the audit queries."""

from vaultloom.queries.common_sql import (
    ATTRIBUTES,
    KEY,
    LIVE,
    REGISTERED_SOURCE,
    SAT_ATTRIBUTES,
    hash_sql,
    member_versions_sql,
)

SOURCE_VAULT_RECONCILE = f"""
WITH at_source AS (
    SELECT oid, {KEY} AS client_rk, list_sort(list(DISTINCT ({ATTRIBUTES}))) AS delivered
    FROM ({REGISTERED_SOURCE}) WHERE id IS NOT NULL GROUP BY ALL),
in_vault AS (
    SELECT source_system_dk AS oid, client_rk, list_sort(list(DISTINCT ({SAT_ATTRIBUTES}))) AS stored
    FROM client_sat WHERE {LIVE} GROUP BY ALL)
SELECT oid, source_table, count(*) FILTER (delivered = stored) AS equal_keys,
       count(*) FILTER (delivered != stored) AS different_keys,
       count(delivered) FILTER (stored IS NULL) AS source_only_keys,
       count(stored) FILTER (delivered IS NULL) AS vault_only_keys
FROM source_tables LEFT JOIN (FROM at_source FULL JOIN in_vault USING (oid, client_rk)) USING (oid) GROUP BY ALL"""

_HUB_KEYS = "SELECT hub_key FROM client_hub"
_MEMBERS = "SELECT x_client_rk FROM client_same_as"
_MASTERS = "SELECT client_rk FROM client_same_as"

VAULT_ORPHAN_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{problem}' AS problem, client_key FROM (({keys_sql}) EXCEPT {related_keys_sql}) AS found (client_key)"
    for problem, keys_sql, related_keys_sql in (
        ("hub_without_sat", _HUB_KEYS, "SELECT client_rk FROM client_sat"),
        ("sat_without_hub", "SELECT client_rk FROM client_sat", _HUB_KEYS),
        ("eff_sat_without_hub", "SELECT client_rk FROM client_eff_sat", _HUB_KEYS),
        ("hub_without_link", _HUB_KEYS, _MEMBERS),
        ("link_without_hub", f"{_MEMBERS} UNION {_MASTERS}", _HUB_KEYS),
        ("master_without_pit", _MASTERS, "SELECT client_rk FROM client_pit"),
        ("pit_without_master", "SELECT client_rk FROM client_pit", _MASTERS),
        (
            "dim_without_pit",
            "SELECT client_rk FROM client_dim",
            "SELECT client_rk FROM client_pit",
        ),
    )
)

SAT_FLAG_AUDIT = "\nUNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, client_rk,
           CASE WHEN count(*) FILTER (actual_flg = 1) = 0 THEN 'none'
                WHEN count(*) FILTER (actual_flg = 1) > 1 THEN 'several'
                WHEN min(valid_from_dttm) FILTER (actual_flg = 1) < max(valid_from_dttm) THEN 'stale' END AS problem,
           count(*) AS row_count, count(*) FILTER (actual_flg = 1) AS actual_rows,
           max(valid_from_dttm) AS latest_valid_from_dttm
    FROM {table} GROUP BY client_rk HAVING problem IS NOT NULL"""
    for table in ("client_sat", "client_eff_sat")
)

SAT_EFF_SAT_RECONCILE = """
SELECT client_rk, valid_from_dttm, hashdiff_key, actual_flg, delete_flg,
       count(*) FILTER (in_sat) AS sat_rows, count(*) FILTER (NOT in_sat) AS eff_sat_rows
FROM (SELECT *, true AS in_sat FROM client_sat UNION ALL BY NAME SELECT *, false AS in_sat FROM client_eff_sat)
GROUP BY ALL HAVING sat_rows != eff_sat_rows"""

SAT_HASH_AUDIT = f"""
SELECT client_rk, valid_from_dttm, hashdiff_key, {hash_sql(SAT_ATTRIBUTES)} AS expected_hashdiff
FROM client_sat WHERE hashdiff_key IS DISTINCT FROM expected_hashdiff"""

INTERVAL_AUDIT = """
WITH merged AS (
    SELECT table_name, client_rk, valid_from_dttm, max(valid_to_dttm) AS ends, count(*) AS row_count
    FROM (SELECT *, 'client_pit' AS table_name FROM client_pit
          UNION ALL BY NAME SELECT *, 'client_dim' AS table_name FROM client_dim) GROUP BY ALL),
followed AS (
    SELECT *, lead(valid_from_dttm) OVER (PARTITION BY table_name, client_rk ORDER BY valid_from_dttm) AS next_start
    FROM merged),
judged AS (
    SELECT table_name, client_rk, valid_from_dttm,
           unnest([if(ends < valid_from_dttm, 'inverted', NULL), if(ends >= next_start, 'overlap', NULL),
                   if(next_start > ends + INTERVAL 1 MINUTE, 'gap', NULL),
                   if(row_count > 1, 'repeated', NULL)]) AS problem,
           next_start AS next_valid_from_dttm
    FROM followed)
FROM judged WHERE problem IS NOT NULL"""

DIM_PIT_RECONCILE = f"""
WITH pit AS (FROM client_pit WHERE year(valid_from_dttm) > 1960),
missing AS (SELECT client_rk, valid_from_dttm FROM pit EXCEPT SELECT client_rk, valid_from_dttm FROM client_dim),
live AS (SELECT client_rk, valid_from_dttm FROM ({member_versions_sql()}) WHERE {LIVE})
SELECT client_rk, valid_from_dttm, 'extra' AS problem FROM client_dim ANTI JOIN pit USING (client_rk, valid_from_dttm)
UNION
SELECT client_rk, valid_from_dttm, 'end_differs' FROM client_dim d JOIN pit USING (client_rk, valid_from_dttm)
WHERE d.valid_to_dttm != pit.valid_to_dttm
UNION SELECT *, 'pending' FROM (FROM missing INTERSECT FROM live)
UNION SELECT *, 'lost' FROM (FROM missing EXCEPT FROM live)"""

SAME_AS_LINK_AUDIT = """
WITH actual AS (FROM client_sat WHERE actual_flg = 1),
judged AS (
    SELECT l.x_client_rk, l.client_rk,
           NOT EXISTS (SELECT 1 FROM actual a JOIN actual b USING (client_name_desc, client_phone_desc)
                       WHERE a.client_rk = l.x_client_rk AND b.client_rk = l.client_rk) AS is_stale,
           coalesce(onward.client_rk != l.client_rk, false) AS is_chained,
           coalesce(onward.client_rk = l.x_client_rk, false) AS is_mutual,
           coalesce((SELECT bool_and(delete_flg = 1) FROM actual WHERE actual.client_rk = l.client_rk), false)
               AS master_deleted
    FROM client_same_as l LEFT JOIN client_same_as onward ON onward.x_client_rk = l.client_rk
    WHERE l.x_client_rk != l.client_rk)
FROM judged WHERE is_stale OR is_chained OR is_mutual OR master_deleted"""


def _count_run_rows_sql(table: str, condition: str = "true") -> str:
    run_filter = "dataflow_id = r.run_id AND dataflow_dttm = r.execution_date"
    return f"(SELECT count(*) FROM {table} WHERE {run_filter} AND {condition})"


LOAD_RUN_REPORT = f"""
SELECT run_id, execution_date,
       (SELECT count(*) FROM client_ods o WHERE o.execution_date = r.execution_date) AS ods_rows,
       {_count_run_rows_sql("client_hub")} AS hub_rows,
       {_count_run_rows_sql("client_sat")} AS sat_rows,
       {_count_run_rows_sql("client_sat", "delete_flg = 1")} AS sat_deletions,
       {_count_run_rows_sql("client_eff_sat")} AS eff_sat_rows,
       {_count_run_rows_sql("client_same_as")} AS same_as_rows,
       {_count_run_rows_sql("client_pit")} AS pit_rows,
       {_count_run_rows_sql("client_dim")} AS dim_rows
FROM load_runs r WHERE source_n = 'vault'"""

VAULT_HEALTH_REPORT = f"""
SELECT audit, problem, count(*) AS findings FROM (
    SELECT 'orphans' AS audit, problem FROM ({VAULT_ORPHAN_AUDIT})
    UNION ALL SELECT replace(table_name, 'client_', '') || '_flags', problem FROM ({SAT_FLAG_AUDIT})
    UNION ALL SELECT 'hashdiffs', 'edited' FROM ({SAT_HASH_AUDIT})
    UNION ALL SELECT 'satellites', if(sat_rows > eff_sat_rows, 'more_in_sat', 'more_in_eff_sat')
              FROM ({SAT_EFF_SAT_RECONCILE})
    UNION ALL SELECT 'links', flag FROM ({SAME_AS_LINK_AUDIT})
              UNPIVOT (is_set FOR flag IN (is_stale, is_chained, is_mutual, master_deleted)) WHERE is_set
    UNION ALL SELECT replace(table_name, 'client_', '') || '_intervals', problem FROM ({INTERVAL_AUDIT})
    UNION ALL SELECT 'dim_against_pit', problem FROM ({DIM_PIT_RECONCILE}))
GROUP BY audit, problem"""
