"""Reference SQL for the final results of the streaming jobs."""

from vaultloom.queries.common_sql import ATTRIBUTES, order_desc_sql
from vaultloom.queries.csv_files_sql import STAGED_CSV_RECORDS
from vaultloom.queries.marts_sql import EVENTS_DIM_AS_OF

STREAM_CSV_INGEST = STAGED_CSV_RECORDS

STREAM_CURRENT_STATE = f"""
FROM client_ods WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY oid, id ORDER BY execution_date DESC, {order_desc_sql(ATTRIBUTES)}) = 1"""

STREAM_CLIENT_CHANGES = f"""
WITH sightings AS (
    FROM client_ods WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY oid, id, execution_date ORDER BY {order_desc_sql(ATTRIBUTES)}) = 1)
SELECT *, if(row_number() OVER history = 1, 'first', 'changed') AS change_kind
FROM sightings WINDOW history AS (PARTITION BY oid, id ORDER BY execution_date)
QUALIFY ({ATTRIBUTES}) IS DISTINCT FROM lag(({ATTRIBUTES})) OVER history"""

STREAM_ABSENT_CLIENTS = """
SELECT oid, id, max(execution_date) AS last_seen FROM client_ods WHERE id IS NOT NULL GROUP BY ALL
HAVING last_seen + INTERVAL 6 MINUTE < (SELECT max(execution_date) FROM client_ods)"""

STREAM_MATCH_INDEX = """
SELECT client_name_desc, client_phone_desc, first(client_rk ORDER BY valid_from_dttm, client_rk) AS master_rk,
       min(valid_from_dttm) AS first_valid_from_dttm, count(*) AS version_count
FROM client_sat WHERE client_name_desc IS NOT NULL AND client_phone_desc IS NOT NULL GROUP BY ALL"""

STREAM_LANDING_MONITOR = """
SELECT time_bucket(INTERVAL 3 MINUTE, execution_date) AS window_start, oid, count(*) AS row_count,
       count(*) FILTER (id IS NULL) AS null_id_rows,
       count(*) FILTER (name IS NULL OR phone IS NULL) AS unmatchable_rows,
       count(*) FILTER (name IS NULL OR phone IS NULL OR city IS NULL OR birthday IS NULL OR age IS NULL)
           AS null_hashdiff_rows
FROM client_ods GROUP BY ALL"""

STREAM_EVENTS_BY_CITY = f"""
SELECT ts::DATE AS event_date, client_city_desc, count(*) AS event_count
FROM ({EVENTS_DIM_AS_OF}) WHERE ts IS NOT NULL GROUP BY ALL"""
