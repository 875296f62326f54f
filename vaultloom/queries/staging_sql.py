"""Reference SQL for the staging queries."""

from vaultloom.queries.common_sql import (
    ATTRIBUTES,
    HASHDIFF,
    KEY,
    LAST_RUN,
    REGISTERED_SOURCE,
    SNAPSHOT_TIMES,
    order_desc_sql,
)

ODS_SNAPSHOT_APPEND = f"FROM client_ods UNION ALL SELECT TIMESTAMP '2024-10-01', * FROM ({REGISTERED_SOURCE})"

ODS_SNAPSHOT_CUT = (
    f"FROM client_ods WHERE execution_date = (SELECT run_time FROM ({LAST_RUN}))"
)

SNAPSHOT_HASH_KEYS = f"SELECT execution_date, oid, id, {KEY} AS client_rk, {HASHDIFF} AS hashdiff_key FROM client_ods"

SNAPSHOT_VALIDATE = """
SELECT *, CASE WHEN id IS NULL THEN 'null_id'
               WHEN count(*) OVER (PARTITION BY execution_date, oid, id) > 1 THEN 'repeated_key'
               WHEN name IS NULL OR phone IS NULL THEN 'unmatchable'
               WHEN city IS NULL OR birthday IS NULL OR age IS NULL THEN 'null_hashdiff'
               WHEN contains(name, '#') OR contains(phone, '#') OR contains(city, '#') THEN 'separator'
          END AS reason
FROM client_ods QUALIFY reason IS NOT NULL"""

SNAPSHOT_DEDUPE = f"""
SELECT *, count(*) OVER record AS row_count, count(DISTINCT ({ATTRIBUTES})) OVER record AS variant_count
FROM client_ods WHERE id IS NOT NULL
WINDOW record AS (PARTITION BY execution_date, oid, id)
QUALIFY row_number() OVER (record ORDER BY {order_desc_sql(ATTRIBUTES)}) = 1"""

SNAPSHOT_DIFF = f"""
WITH times AS ({SNAPSHOT_TIMES}),
contents AS (
    SELECT number, oid, id, list_sort(list(DISTINCT ({ATTRIBUTES}))) AS content
    FROM client_ods JOIN times USING (execution_date) WHERE id IS NOT NULL GROUP BY ALL),
before AS (SELECT number + 1 AS number, oid, id, content AS earlier FROM contents)
SELECT execution_date, oid, count(*) FILTER (earlier IS NULL) AS new_clients,
       count(*) FILTER (content IS NULL) AS gone_clients,
       count(*) FILTER (content != earlier) AS changed_clients,
       count(*) FILTER (content = earlier) AS unchanged_clients
FROM contents FULL JOIN before USING (number, oid, id) JOIN times USING (number)
WHERE number > 1 GROUP BY ALL"""

SNAPSHOT_PROFILE = "\nUNION ALL".join(f"""
    SELECT execution_date, oid, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           max(frequency) AS top_count,
           {f"max(length({column}))" if column in ("name", "phone", "city") else "NULL"}::INT AS max_length
    FROM (SELECT *, count({column}) OVER (PARTITION BY execution_date, oid, {column}) AS frequency FROM client_ods)
    GROUP BY execution_date, oid""" for column in ("id", *ATTRIBUTES.split(", ")))

ODS_HISTORY_COMPACT = f"""
WITH counted AS (SELECT *, count(*) AS copies FROM client_ods GROUP BY ALL),
islands AS (
    SELECT *, number - row_number() OVER (PARTITION BY oid, id, {ATTRIBUTES}, copies ORDER BY number) AS island
    FROM counted JOIN ({SNAPSHOT_TIMES}) USING (execution_date))
SELECT oid, id, {ATTRIBUTES}, min(execution_date) AS first_execution_date,
       max(execution_date) AS last_execution_date, copies
FROM islands GROUP BY oid, id, {ATTRIBUTES}, copies, island"""

HUB_LAST_SEEN = """
WITH loaded AS (
    SELECT source_system_dk AS oid, client_rk AS id, min(dataflow_dttm) AS loaded_at FROM client_hub GROUP BY ALL),
seen AS (
    SELECT oid, id, min(execution_date) AS first_seen, max(execution_date) AS last_seen,
           count(DISTINCT execution_date) AS snapshots
    FROM client_ods WHERE id IS NOT NULL GROUP BY ALL)
SELECT oid, id, loaded_at, first_seen, last_seen, coalesce(snapshots, 0) AS snapshot_count,
       coalesce(last_seen = (SELECT max(execution_date) FROM client_ods), false) AS in_latest
FROM loaded FULL JOIN seen USING (oid, id)"""

ODS_HISTORY_RESTORE = "SELECT * FROM client_ods"
