"""Reference SQL for the warehouse pipeline runs."""

from vaultloom.queries.common_sql import (
    ATTRIBUTES,
    VALID_TO_AS_STRING,
    INTERVAL_COLUMNS,
    LAST_RUN,
    LIVE,
    OPEN_END,
    REGISTERED_SOURCE,
    RUN_ID,
    RUN_TIME,
    dimension_load_sql,
    order_desc_sql,
    hub_load_sql,
    member_versions_sql,
    pit_load_sql,
    same_as_load_sql,
    satellite_load_sql,
    snapshot_sql,
    full_run_sql,
)

NEXT_RUN = "SELECT 'scheduled__2024-10-01T00:00:00+00:00' AS run_id, TIMESTAMP '2024-10-01' AS run_time"
STAGING_WITH_NEXT_SNAPSHOT = f"(FROM client_ods UNION ALL SELECT TIMESTAMP '2024-10-01', * FROM ({REGISTERED_SOURCE}))"

VAULT_BATCH_LOAD = f"{full_run_sql(NEXT_RUN, STAGING_WITH_NEXT_SNAPSHOT)} SELECT {INTERVAL_COLUMNS} FROM dim"

VAULT_BATCH_SAFEGUARDED = f"""
WITH run AS ({NEXT_RUN}),
snapshot AS (
    FROM ({snapshot_sql(STAGING_WITH_NEXT_SNAPSHOT)})
    QUALIFY row_number() OVER (PARTITION BY client_rk ORDER BY {order_desc_sql(ATTRIBUTES)}) = 1),
protected AS (
    SELECT client_rk FROM (SELECT DISTINCT source_system_dk, client_rk FROM client_sat WHERE {LIVE})
    LEFT JOIN snapshot USING (client_rk)
    QUALIFY avg((id IS NULL)::INT) OVER (PARTITION BY source_system_dk) > 0.5),
hub AS ({hub_load_sql()}), sat AS ({satellite_load_sql(may_delete="client_rk NOT IN (FROM protected)")}),
same_as AS ({same_as_load_sql(hub="hub", satellite="sat")}),
gone AS (
    SELECT client_rk FROM ({member_versions_sql("same_as", "sat")})
    WHERE actual_flg = 1 GROUP BY client_rk HAVING bool_and(delete_flg = 1)),
pit AS (
    SELECT client_rk, valid_from_dttm,
           if(valid_to_dttm = {OPEN_END} AND client_rk IN (FROM gone), {RUN_TIME}, valid_to_dttm) AS valid_to_dttm
    FROM ({pit_load_sql(link="same_as", satellite="sat")}))
SELECT {INTERVAL_COLUMNS} FROM ({dimension_load_sql(pit="pit", link="same_as", satellite="sat")})"""

VAULT_INITIAL_LOAD = f"""
WITH run AS ({LAST_RUN}), snapshot AS ({snapshot_sql()}),
masters AS (
    SELECT mine.client_rk, min(theirs.client_rk) AS master
    FROM snapshot mine JOIN snapshot theirs USING (name, phone) GROUP BY mine.client_rk),
single AS (SELECT * FROM snapshot QUALIFY count(*) OVER (PARTITION BY client_rk) = 1)
SELECT {RUN_ID} AS dataflow_id, {RUN_TIME} AS dataflow_dttm, master AS client_rk,
       {RUN_TIME} AS valid_from_dttm, '5999-01-01 00:00:00' AS valid_to_dttm, name AS client_name_desc,
       phone AS client_phone_desc, city AS client_city_desc, birthday AS client_birthday_dt,
       age AS client_age_cnt
FROM single JOIN masters USING (client_rk)
QUALIFY row_number() OVER (PARTITION BY master ORDER BY single.client_rk) = 1"""

# Appended to ``full_run_sql`` to count the rows in its six tables.
ROW_COUNTS_SQL = f"""
all_rows AS (
    SELECT 'client_hub' AS table_name, dataflow_id, hub_key AS row_key, true AS is_current FROM hub
    UNION ALL SELECT 'client_sat', dataflow_id, client_rk, actual_flg = 1 FROM sat
    UNION ALL SELECT 'client_eff_sat', dataflow_id, client_rk, actual_flg = 1 FROM eff_sat
    UNION ALL SELECT 'client_same_as', dataflow_id, client_rk, true FROM same_as
    UNION ALL SELECT 'client_pit', dataflow_id, client_rk, valid_to_dttm = {OPEN_END} FROM pit
    UNION ALL SELECT 'client_dim', dataflow_id, client_rk, valid_to_dttm = {OPEN_END} FROM dim)
SELECT table_name, count(row_key) AS row_count, count(*) FILTER (dataflow_id = {RUN_ID}) AS run_rows,
       count(DISTINCT row_key) AS key_count, count(*) FILTER (is_current) AS current_rows
FROM unnest(['client_hub', 'client_sat', 'client_eff_sat', 'client_same_as', 'client_pit', 'client_dim'])
     AS tables (table_name)
LEFT JOIN all_rows USING (table_name) GROUP BY table_name"""

VAULT_BATCH_RESTART = f"{full_run_sql()}, {ROW_COUNTS_SQL}"

RAW_VAULT_LOAD = f"""
{full_run_sql()}
SELECT 'client_hub' AS table_name, hub_key AS client_key, source_system_dk, NULL::VARCHAR AS hashdiff_key,
       NULL::INT AS actual_flg, NULL::INT AS delete_flg
FROM hub WHERE row_change = 'insert'
UNION ALL
SELECT 'client_sat', client_rk, source_system_dk, hashdiff_key, actual_flg, delete_flg
FROM sat WHERE row_change IN ('insert', 'delete')
UNION ALL
SELECT 'client_eff_sat', client_rk, source_system_dk, hashdiff_key, actual_flg, delete_flg
FROM eff_sat WHERE row_change IN ('insert', 'delete')"""

BUSINESS_VAULT_CATCH_UP = f"""
WITH run AS ({LAST_RUN}), same_as AS ({same_as_load_sql()}), pit AS ({pit_load_sql(link="same_as")})
SELECT * EXCLUDE (row_change) REPLACE ({VALID_TO_AS_STRING}), row_change AS change_kind
FROM ({dimension_load_sql(pit="pit", link="same_as")}) WHERE row_change IS NOT NULL"""

SET_RUN_META = """
SELECT last(run_id ORDER BY started_at, execution_date) AS run_id,
       last(execution_date ORDER BY started_at, execution_date) AS execution_date
FROM load_runs WHERE source_n = 'vault'"""

RUN_META_UPSERT = """
SELECT run_id, execution_date, source_n FROM load_runs
QUALIFY row_number() OVER (PARTITION BY source_n ORDER BY started_at DESC, execution_date DESC) = 1"""
