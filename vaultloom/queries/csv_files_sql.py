"""Reference SQL for the CSV queries."""

from vaultloom.queries.common_sql import (
    ATTRIBUTES,
    HASHDIFF,
    KEY,
    LIVE,
    REGISTERED_SOURCE,
)

_SEVEN_FIELDS_PATTERN = ",".join(['([^",]*|"(?:[^"]|"")*")'] * 7)
_FIELDS = ", ".join(
    f"regexp_extract(line_text, '^{_SEVEN_FIELDS_PATTERN}$', {position})"
    for position in range(1, 8)
)
_UNQUOTED = """if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)"""


def _invalid_field_sql(position: int, sql_type: str, pattern: str = "-?[0-9]+") -> str:
    value = f"fields[{position}]"
    out_of_range = f"{value} IS NOT NULL AND try_cast({value} AS {sql_type}) IS NULL"
    return f"NOT regexp_full_match({value}, '{pattern}') OR {out_of_range}"


_VALIDATED_LINES = f"""
    WITH split AS (
        SELECT *, [nullif(nullif({_UNQUOTED}, ''), 'NA')
                   FOR field IN [{_FIELDS}]] AS fields
        FROM client_csv_lines WHERE line_text NOT IN ('', 'oid,id,name,phone,city,birthday,age'))
    SELECT *, CASE WHEN NOT regexp_full_match(line_text, '{_SEVEN_FIELDS_PATTERN}') THEN 'fields'
                   WHEN {_invalid_field_sql(1, "BIGINT")} THEN 'oid'
                   WHEN {_invalid_field_sql(2, "BIGINT")} THEN 'id'
                   WHEN {_invalid_field_sql(6, "DATE", "[0-9]{4}-[0-9]{2}-[0-9]{2}")} OR fields[6] LIKE '0000%' THEN 'birthday'
                   WHEN {_invalid_field_sql(7, "INT")} THEN 'age' END AS reason
    FROM split"""

_VALID_RECORDS = f"""
    SELECT execution_date, file_name, line_no, try_cast(fields[1] AS BIGINT) AS oid,
           try_cast(fields[2] AS BIGINT) AS id, fields[3] AS name, fields[4] AS phone, fields[5] AS city,
           try_cast(fields[6] AS DATE) AS birthday, try_cast(fields[7] AS INT) AS age
    FROM ({_VALIDATED_LINES}) WHERE reason IS NULL"""

STAGED_CSV_RECORDS = f"""
SELECT execution_date AS dttm, oid, id, name,
       if(regexp_full_match(phone, '[+][0-9]+'), phone[2:], phone) AS phone, city, birthday, age, file_name
FROM ({_VALID_RECORDS})"""

CSV_BATCH_INGEST = f"SELECT * EXCLUDE (file_name) FROM ({STAGED_CSV_RECORDS})"

CSV_INGEST_RESTART = f"""
SELECT dttm, oid, count(*) AS row_count, count(DISTINCT id) AS id_count FROM ({STAGED_CSV_RECORDS}) GROUP BY ALL"""

CSV_BAD_LINES = f"SELECT file_name, line_no, reason, line_text FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"

CSV_STAMP_EXPORT = f"""
SELECT TIMESTAMP '2024-10-01 00:05:00' AS dttm,
       * REPLACE (nullif(name, '') AS name, nullif(phone, '') AS phone, nullif(city, '') AS city)
FROM ({REGISTERED_SOURCE})"""

CSV_DELTA_SAT_LOAD = f"""
WITH last_lines AS (
    SELECT {KEY} AS client_rk, oid AS source_system_dk, execution_date AS valid_from_dttm,
           {HASHDIFF} AS hashdiff_key, {ATTRIBUTES}
    FROM ({_VALID_RECORDS}) WHERE oid IS NOT NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY oid, id ORDER BY execution_date DESC, file_name DESC, line_no DESC) = 1)
SELECT *, client_rk NOT IN (SELECT hub_key FROM client_hub) AS new_hub_key FROM last_lines l
WHERE NOT EXISTS (SELECT 1 FROM client_sat s WHERE s.client_rk = l.client_rk AND {LIVE}
                  AND s.hashdiff_key IS NOT DISTINCT FROM l.hashdiff_key)"""
