"""Reference SQL for the data mart queries."""

from vaultloom.queries.common_sql import (
    ATTRIBUTES,
    DIM_ATTRIBUTES,
    VALID_TO_AS_STRING,
    LAST_RUN,
    LIVE,
    SAT_ATTRIBUTES,
    dimension_load_sql,
    order_desc_sql,
    hash_sql,
    member_versions_sql,
    pit_load_sql,
    same_as_load_sql,
)

_AS_OF_TIMESTAMP = "TIMESTAMP '2024-06-01'"

DIM_AS_OF = f"""
WITH latest AS (
    FROM client_dim WHERE valid_from_dttm <= {_AS_OF_TIMESTAMP}
    QUALIFY valid_from_dttm = max(valid_from_dttm) OVER (PARTITION BY client_rk)),
chosen AS (
    FROM latest WHERE {_AS_OF_TIMESTAMP} < valid_to_dttm + INTERVAL 1 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY client_rk ORDER BY {order_desc_sql(DIM_ATTRIBUTES)}, valid_to_dttm DESC) = 1)
SELECT client_rk, valid_from_dttm, {VALID_TO_AS_STRING}, {DIM_ATTRIBUTES} FROM chosen"""

DIM_CONDENSED = f"""
WITH intervals AS (
    SELECT *, ({DIM_ATTRIBUTES}) AS state FROM client_dim
    QUALIFY row_number() OVER (
        PARTITION BY client_rk, valid_from_dttm ORDER BY {order_desc_sql(DIM_ATTRIBUTES)}, valid_to_dttm DESC) = 1),
compared AS (
    SELECT *, lag(state) OVER history IS DISTINCT FROM state
              OR lag(valid_to_dttm) OVER history + INTERVAL 1 MINUTE IS DISTINCT FROM valid_from_dttm AS starts
    FROM intervals WINDOW history AS (PARTITION BY client_rk ORDER BY valid_from_dttm)),
merged AS (
    SELECT client_rk, min(valid_from_dttm) AS valid_from_dttm, arg_max(valid_to_dttm, valid_from_dttm) AS valid_to_dttm,
           {DIM_ATTRIBUTES}, count(*) AS interval_count
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY client_rk ORDER BY valid_from_dttm) AS number FROM compared)
    GROUP BY client_rk, number, {DIM_ATTRIBUTES})
SELECT * REPLACE ({VALID_TO_AS_STRING}) FROM merged"""

SAT_AS_OF = f"""
WITH latest AS (
    FROM client_sat WHERE valid_from_dttm <= {_AS_OF_TIMESTAMP}
    QUALIFY valid_from_dttm = max(valid_from_dttm) OVER (PARTITION BY client_rk))
SELECT DISTINCT s.client_rk, s.source_system_dk AS oid, h.client_rk AS id, client_name_desc AS name,
       client_phone_desc AS phone, client_city_desc AS city, client_city_dt AS birthday, client_age_cnt AS age,
       valid_from_dttm
FROM latest s LEFT JOIN client_hub h ON h.hub_key = s.client_rk WHERE delete_flg = 0"""

PIT_SAT_LOOKUP = f"""
SELECT p.client_rk, p.valid_from_dttm, {VALID_TO_AS_STRING}, x_client_rk, delete_flg, {SAT_ATTRIBUTES}
FROM client_pit p
LEFT JOIN ({member_versions_sql()}) v ON v.client_rk = p.client_rk AND v.valid_from_dttm = p.client_sat_vf_dttm"""


def _build_enriched_events_sql(events: str, link: str, dimension: str) -> str:
    return f"""
    WITH linked AS (
        SELECT event_id, user_id, ts, client_rk AS master_rk
        FROM (SELECT *, (SELECT oid FROM source_tables WHERE source_table = 'front_desk') AS oid FROM {events})
        LEFT JOIN {link} ON x_client_rk = {hash_sql("user_id, oid")}),
    chosen AS (
        SELECT master_rk, ts, valid_from_dttm, valid_to_dttm, client_city_desc
        FROM (SELECT DISTINCT master_rk, ts FROM linked)
        JOIN {dimension} ON client_rk = master_rk AND valid_from_dttm <= ts
        QUALIFY row_number() OVER (PARTITION BY master_rk, ts ORDER BY
            {order_desc_sql("valid_from_dttm, client_city_desc, valid_to_dttm")}) = 1)
    SELECT linked.*, valid_from_dttm, client_city_desc
    FROM linked LEFT JOIN (FROM chosen WHERE ts < valid_to_dttm + INTERVAL 1 MINUTE) USING (master_rk, ts)"""


EVENTS_DIM_AS_OF = _build_enriched_events_sql("events", "client_same_as", "client_dim")

EVENTS_RESTATED = f"""
WITH run AS ({LAST_RUN}), same_as AS ({same_as_load_sql()}), pit AS ({pit_load_sql(link="same_as")}),
dim AS ({dimension_load_sql(pit="pit", link="same_as")}),
earlier (event_id, user_id, ts, old_master_rk, old_valid_from_dttm, old_client_city_desc) AS ({EVENTS_DIM_AS_OF}),
later AS ({_build_enriched_events_sql("(SELECT DISTINCT NULL AS event_id, user_id, ts FROM events)", "same_as", "dim")})
SELECT earlier.*, master_rk, valid_from_dttm, client_city_desc
FROM earlier JOIN later ON earlier.user_id = later.user_id AND earlier.ts IS NOT DISTINCT FROM later.ts
WHERE (old_master_rk, old_valid_from_dttm, old_client_city_desc)
      IS DISTINCT FROM (master_rk, valid_from_dttm, client_city_desc)"""

_SURVIVORSHIP_COLUMNS = ", ".join(
    f"first({sat_col} ORDER BY valid_from_dttm DESC, x_client_rk, {sat_col} DESC) FILTER ({sat_col} IS NOT NULL) AS {dim_col}"
    for sat_col, dim_col in zip(
        SAT_ATTRIBUTES.split(", "), DIM_ATTRIBUTES.split(", "), strict=True
    )
)

CLIENT_GOLDEN_RECORD = f"""
SELECT client_rk, {_SURVIVORSHIP_COLUMNS},
       count(DISTINCT x_client_rk) AS member_count, count(DISTINCT source_system_dk) AS source_count
FROM ({member_versions_sql()}) WHERE {LIVE} GROUP BY client_rk"""

CLIENT_KEY_CROSSWALK = """
WITH records AS (
    SELECT DISTINCT hub_key, source_table, client_rk AS id
    FROM client_hub LEFT JOIN source_tables ON oid = source_system_dk),
links AS (SELECT *, count(*) OVER (PARTITION BY client_rk) AS group_size FROM client_same_as)
SELECT member.*, client_rk AS master_rk, master.source_table AS master_source_table, master.id AS master_id, group_size
FROM records member LEFT JOIN links ON x_client_rk = member.hub_key
LEFT JOIN records master ON master.hub_key = client_rk"""

CLIENT_CHANGE_FEED = f"""
WITH kept AS (
    FROM client_sat WHERE delete_flg = 0
    QUALIFY row_number() OVER (PARTITION BY client_rk, valid_from_dttm ORDER BY {order_desc_sql(SAT_ATTRIBUTES)}) = 1)
""" + "\nUNION ALL".join(
    f"""
    (SELECT client_rk, valid_from_dttm, '{attribute}' AS attribute_name,
            lag({sat_col}::VARCHAR) OVER history AS old_value, {sat_col}::VARCHAR AS new_value
     FROM kept WINDOW history AS (PARTITION BY client_rk ORDER BY valid_from_dttm)
     QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value)"""
    for attribute, sat_col in zip(
        ATTRIBUTES.split(", "), SAT_ATTRIBUTES.split(", "), strict=True
    )
)

CLIENT_ACTIVE_PERIODS = """
WITH instants AS (
    SELECT client_rk, valid_from_dttm, bool_or(delete_flg = 0) AS present FROM client_eff_sat GROUP BY ALL),
periods AS (
    SELECT client_rk, valid_from_dttm, (
        SELECT min(later.valid_from_dttm) FROM instants later
        WHERE later.client_rk = i.client_rk AND later.valid_from_dttm > i.valid_from_dttm AND NOT later.present
    ) AS active_until
    FROM instants i WHERE present)
SELECT client_rk, (row_number() OVER (PARTITION BY client_rk ORDER BY min(valid_from_dttm)))::INT AS period_no,
       min(valid_from_dttm) AS active_from, active_until, count(*) AS version_count
FROM periods GROUP BY client_rk, active_until"""

CLIENT_DAILY_FLOW = """
WITH instants AS (
    SELECT source_system_dk, client_rk, valid_from_dttm, bool_or(delete_flg = 0) AS present
    FROM client_eff_sat GROUP BY ALL),
moves AS (
    SELECT source_system_dk, valid_from_dttm::DATE AS flow_date, present,
           valid_from_dttm = min(valid_from_dttm) FILTER (present)
               OVER (PARTITION BY source_system_dk, client_rk) AS is_first
    FROM instants
    QUALIFY present != lag(present, 1, false) OVER (PARTITION BY source_system_dk, client_rk ORDER BY valid_from_dttm)),
days AS (
    SELECT source_system_dk, unnest((
        SELECT generate_series(min(valid_from_dttm)::DATE, max(valid_from_dttm)::DATE, INTERVAL 1 DAY) FROM instants
    ))::DATE AS flow_date
    FROM (SELECT DISTINCT source_system_dk FROM instants)),
counted AS (
    SELECT source_system_dk, flow_date, count(*) FILTER (is_first) AS new_clients,
           count(*) FILTER (present AND NOT is_first) AS returned_clients,
           count(*) FILTER (NOT present) AS deleted_clients
    FROM days LEFT JOIN moves USING (source_system_dk, flow_date) GROUP BY ALL)
SELECT *, (sum(new_clients + returned_clients - deleted_clients)
           OVER (PARTITION BY source_system_dk ORDER BY flow_date))::BIGINT AS active_clients
FROM counted"""

DIM_MONTHLY_BY_CITY = f"""
WITH chosen AS (
    FROM generate_series(TIMESTAMP '2023-11-01', TIMESTAMP '2024-10-01', INTERVAL 1 MONTH) AS months (instant)
    JOIN client_dim ON valid_from_dttm <= instant AND instant < valid_to_dttm + INTERVAL 1 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY instant, client_rk ORDER BY valid_from_dttm DESC, {order_desc_sql(DIM_ATTRIBUTES)}) = 1)
SELECT instant::DATE AS month_start, grouping(client_city_desc) = 1 AS is_total, client_city_desc,
       count(*) AS client_count, avg(client_age_cnt) AS mean_age
FROM chosen GROUP BY instant, ROLLUP (client_city_desc)"""

SOURCE_OVERLAP = f"""
WITH presence AS (
    SELECT *, count(*) OVER (PARTITION BY source_system_dk) AS masters
    FROM (SELECT DISTINCT client_rk, source_system_dk FROM ({member_versions_sql()}) WHERE {LIVE}))
SELECT l.source_system_dk AS left_source, r.source_system_dk AS right_source, count(*) AS shared_masters,
       l.masters AS left_masters, r.masters AS right_masters,
       count(*) / (l.masters + r.masters - count(*)) AS overlap_share
FROM presence l JOIN presence r ON l.client_rk = r.client_rk AND l.source_system_dk < r.source_system_dk
GROUP BY left_source, right_source, left_masters, right_masters"""
