"""Reference SQL for the maintenance queries."""

from vaultloom.queries.common_sql import (
    ATTRIBUTES,
    VALID_TO_AS_STRING,
    HASHDIFF,
    KEY,
    LAST_RUN,
    LIVE,
    OPEN_END,
    RUN_ID,
    RUN_TIME,
    SAT_ATTRIBUTES,
    SNAPSHOT_TIMES,
    order_desc_sql,
    hash_sql,
    member_versions_sql,
    snapshot_sql,
)

_LATEST_VALID_FROM = "(SELECT max(valid_from_dttm) FROM client_sat)"

SAT_LOAD_NULL_SAFE = f"""
WITH run AS ({LAST_RUN}), live AS (FROM client_sat WHERE {LIVE}),
kept AS (
    FROM ({snapshot_sql()})
    QUALIFY row_number() OVER (PARTITION BY client_rk ORDER BY {order_desc_sql(ATTRIBUTES)}) = 1)
SELECT client_rk,
       CASE WHEN client_rk IN (SELECT client_rk FROM live) THEN 'changed'
            WHEN client_rk IN (SELECT client_rk FROM client_sat) THEN 'returned' ELSE 'new' END AS change_kind,
       EXISTS (SELECT 1 FROM live WHERE live.client_rk = kept.client_rk
               AND live.hashdiff_key IS NOT DISTINCT FROM kept.hashdiff_key) AS hash_missed,
       {ATTRIBUTES}
FROM kept
WHERE NOT EXISTS (SELECT 1 FROM live WHERE live.client_rk = kept.client_rk
                  AND ({SAT_ATTRIBUTES}) IS NOT DISTINCT FROM ({ATTRIBUTES}))
UNION ALL BY NAME
SELECT DISTINCT client_rk, 'deleted' AS change_kind, false AS hash_missed FROM live ANTI JOIN kept USING (client_rk)"""

SAT_LOAD_GUARDED = f"""
WITH run AS (
    SELECT min(execution_date) AS run_time FROM client_ods
    WHERE execution_date > coalesce({_LATEST_VALID_FROM}, TIMESTAMP '-infinity')),
snapshot AS ({snapshot_sql()}), live AS (FROM client_sat WHERE {LIVE}),
live_keys AS (
    SELECT DISTINCT source_system_dk, client_rk, client_rk NOT IN (SELECT client_rk FROM snapshot) AS absent FROM live)
SELECT DISTINCT oid AS source_system_dk, s.client_rk, 'insert' AS outcome FROM snapshot s
ANTI JOIN live ON live.client_rk = s.client_rk AND live.hashdiff_key IS NOT DISTINCT FROM s.hashdiff_key
UNION ALL
SELECT source_system_dk, client_rk,
       if(2 * count(*) FILTER (absent) OVER source > count(*) OVER source, 'withheld', 'delete')
FROM live_keys WINDOW source AS (PARTITION BY source_system_dk)
QUALIFY absent AND {RUN_TIME} IS NOT NULL"""

SAT_LATE_SNAPSHOT = f"""
WITH late AS (
    SELECT execution_date, min(valid_from_dttm) AS next_run_dttm
    FROM (SELECT DISTINCT execution_date FROM client_ods)
    JOIN (SELECT DISTINCT valid_from_dttm FROM client_sat) ON valid_from_dttm > execution_date GROUP BY ALL),
delivered AS (
    SELECT {KEY} AS client_rk, execution_date, max({HASHDIFF}) AS hashdiff_key
    FROM client_ods SEMI JOIN late USING (execution_date) WHERE id IS NOT NULL GROUP BY ALL),
prior AS (
    SELECT client_rk, execution_date, hashdiff_key FROM client_sat JOIN late ON valid_from_dttm <= execution_date
    QUALIFY valid_from_dttm = max(valid_from_dttm) OVER (PARTITION BY client_rk, execution_date) AND delete_flg = 0),
missing AS (
    SELECT *, 0 AS delete_flg FROM (FROM delivered EXCEPT FROM prior)
    UNION ALL
    SELECT client_rk, execution_date, max(hashdiff_key), 1
    FROM prior ANTI JOIN delivered USING (client_rk, execution_date) GROUP BY client_rk, execution_date)
SELECT client_rk, execution_date AS valid_from_dttm, hashdiff_key, delete_flg, next_run_dttm,
       NOT EXISTS (SELECT 1 FROM client_sat s WHERE s.client_rk = missing.client_rk
                   AND s.valid_from_dttm = next_run_dttm) AS needs_restore
FROM missing JOIN late USING (execution_date)"""

SAT_REBUILD_FROM_HISTORY = f"""
WITH times AS ({SNAPSHOT_TIMES}),
kept AS (
    SELECT oid, {KEY} AS client_rk, number, {HASHDIFF} AS hashdiff_key, {ATTRIBUTES}
    FROM client_ods JOIN times USING (execution_date) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY oid, id, number ORDER BY {order_desc_sql(ATTRIBUTES)}) = 1),
versions AS (
    SELECT now.* FROM kept now ANTI JOIN kept before
    ON before.client_rk = now.client_rk AND before.number + 1 = now.number
       AND before.hashdiff_key IS NOT DISTINCT FROM now.hashdiff_key),
absences AS (SELECT client_rk, number + 1 AS number FROM kept EXCEPT SELECT client_rk, number FROM kept),
all_versions AS (
    SELECT *, 0 AS delete_flg FROM versions
    UNION ALL
    SELECT v.* REPLACE (a.number AS number), 1
    FROM absences a ASOF JOIN versions v ON a.client_rk = v.client_rk AND a.number > v.number)
SELECT oid AS source_system_dk, client_rk, execution_date AS valid_from_dttm, hashdiff_key,
       (number = max(number) OVER (PARTITION BY client_rk))::INT AS actual_flg, delete_flg,
       name AS client_name_desc, phone AS client_phone_desc, city AS client_city_desc,
       birthday AS client_city_dt, age AS client_age_cnt
FROM all_versions JOIN times USING (number)"""

SAT_REPAIR = f"""
WITH kept AS (
    FROM client_sat QUALIFY row_number() OVER (
        PARTITION BY client_rk, valid_from_dttm ORDER BY delete_flg, {order_desc_sql(SAT_ATTRIBUTES)}) = 1),
remaining AS (
    FROM kept QUALIFY (delete_flg, {SAT_ATTRIBUTES}) IS DISTINCT FROM
        lag((delete_flg, {SAT_ATTRIBUTES})) OVER (PARTITION BY client_rk ORDER BY valid_from_dttm))
SELECT client_rk, valid_from_dttm, {hash_sql(SAT_ATTRIBUTES)} AS hashdiff_key,
       (valid_from_dttm = max(valid_from_dttm) OVER (PARTITION BY client_rk))::INT AS actual_flg,
       delete_flg, {SAT_ATTRIBUTES}
FROM remaining"""

DIM_REBUILD = f"""
WITH chosen AS (
    FROM ({member_versions_sql()}) WHERE delete_flg = 0
    QUALIFY row_number() OVER (
        PARTITION BY client_rk, valid_from_dttm ORDER BY x_client_rk, {order_desc_sql(SAT_ATTRIBUTES)}) = 1),
ended AS (
    SELECT *, coalesce(lead(valid_from_dttm) OVER (PARTITION BY client_rk ORDER BY valid_from_dttm)
                       - INTERVAL 1 MINUTE, {OPEN_END}) AS valid_to_dttm
    FROM chosen)
SELECT client_rk, valid_from_dttm, {VALID_TO_AS_STRING}, client_name_desc, client_phone_desc, client_city_desc,
       client_city_dt AS client_birthday_dt, client_age_cnt
FROM ended"""

PIT_CLOSE_DELETED = f"""
WITH run AS ({LAST_RUN}),
gone AS (
    SELECT client_rk, max(valid_from_dttm) AS deleted_at FROM ({member_versions_sql()})
    WHERE actual_flg = 1 GROUP BY client_rk HAVING bool_and(delete_flg = 1))
SELECT {RUN_ID} AS dataflow_id, {RUN_TIME} AS dataflow_dttm, client_rk, valid_from_dttm,
       strftime({RUN_TIME}, '%Y-%m-%d %H:%M:%S') AS valid_to_dttm, client_sat_vf_dttm, deleted_at
FROM client_pit p JOIN gone USING (client_rk) WHERE p.valid_to_dttm = {OPEN_END}"""

RAW_VAULT_ROLLBACK = """
WITH losers AS (SELECT client_rk FROM client_sat WHERE valid_from_dttm > TIMESTAMP '2024-09-25')
SELECT * REPLACE (if(client_rk IN (FROM losers)
                     AND valid_from_dttm = max(valid_from_dttm) OVER (PARTITION BY client_rk),
                     1, actual_flg) AS actual_flg)
FROM client_sat WHERE valid_from_dttm <= TIMESTAMP '2024-09-25'"""

VAULT_PURGE_DELETED = f"""
WITH newest AS (FROM client_sat QUALIFY valid_from_dttm = max(valid_from_dttm) OVER (PARTITION BY client_rk)),
purged AS (
    SELECT client_rk FROM newest ANTI JOIN client_ods ON {KEY} = client_rk AND execution_date > valid_from_dttm
    WHERE valid_from_dttm < TIMESTAMP '2024-09-24' GROUP BY client_rk HAVING bool_and(delete_flg = 1)),
purged_masters AS (FROM purged EXCEPT SELECT client_rk FROM client_same_as WHERE x_client_rk NOT IN (FROM purged))
""" + "\nUNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, count(*) FILTER (removed) AS rows_removed,
           count(*) FILTER (removed IS NOT TRUE) AS rows_kept
    FROM (SELECT {key} IN (FROM {keys}) AS removed FROM {table})"""
    for table, key, keys in (
        ("client_ods", KEY, "purged"),
        ("client_hub", "hub_key", "purged"),
        ("client_sat", "client_rk", "purged"),
        ("client_eff_sat", "client_rk", "purged"),
        ("client_same_as", "x_client_rk", "purged"),
        ("client_pit", "client_rk", "purged_masters"),
        ("client_dim", "client_rk", "purged_masters"),
    )
)

VAULT_SOURCE_REKEY = f"""
WITH known AS (SELECT oid, id FROM client_ods UNION SELECT source_system_dk, client_rk FROM client_hub),
moves AS (
    SELECT {KEY} AS old_key, md5(id || '#4200000001') AS new_key
    FROM known JOIN source_tables USING (oid) WHERE source_table = 'front_desk' AND id IS NOT NULL),
all_rows (table_name, row_key, source, master) AS (
    SELECT 'client_hub', hub_key, source_system_dk, NULL FROM client_hub
    UNION ALL SELECT 'client_sat', client_rk, source_system_dk, NULL FROM client_sat
    UNION ALL SELECT 'client_eff_sat', client_rk, source_system_dk, NULL FROM client_eff_sat
    UNION ALL SELECT 'client_same_as', x_client_rk, NULL, client_rk FROM client_same_as
    UNION ALL SELECT 'client_pit', client_rk, NULL, NULL FROM client_pit
    UNION ALL SELECT 'client_dim', client_rk, NULL, NULL FROM client_dim)
SELECT table_name, coalesce(own.new_key, row_key) AS client_key,
       if(own.new_key IS NULL OR source IS NULL, source, 4200000001) AS source_system_dk,
       coalesce(masters.new_key, master) AS master_rk, count(*) AS row_count
FROM all_rows LEFT JOIN moves own ON own.old_key = row_key LEFT JOIN moves masters ON masters.old_key = master
GROUP BY ALL"""
