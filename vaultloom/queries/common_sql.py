"""DuckDB SQL fragments shared by the reference queries, including the six vault table loads."""

OPEN_END = "TIMESTAMP '5999-01-01 00:00:00'"
GHOST_START = "TIMESTAMP '1960-01-01 00:00:00'"
LIVE = "actual_flg = 1 AND delete_flg = 0"

ATTRIBUTES = "name, phone, city, birthday, age"
SAT_ATTRIBUTES = "client_name_desc, client_phone_desc, client_city_desc, client_city_dt, client_age_cnt"
DIM_ATTRIBUTES = "client_name_desc, client_phone_desc, client_city_desc, client_birthday_dt, client_age_cnt"

VALID_TO_AS_STRING = "strftime(valid_to_dttm, '%Y-%m-%d %H:%M:%S') AS valid_to_dttm"


def hash_sql(columns: str) -> str:
    """Build an MD5 expression over the columns concatenated with '#'; it is null if any column is null."""
    return "md5({})".format(
        " || '#' || ".join(f"{column}::VARCHAR" for column in columns.split(", "))
    )


def order_desc_sql(columns: str) -> str:
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns.split(", "))


KEY = hash_sql("id, oid")
HASHDIFF = hash_sql(ATTRIBUTES)

LAST_RUN = """
    SELECT run_id, execution_date AS run_time FROM load_runs
    WHERE source_n = 'vault' ORDER BY execution_date DESC LIMIT 1"""

REGISTERED_SOURCE = f"SELECT oid, id, {ATTRIBUTES} FROM client_source JOIN source_tables USING (source_table)"

SNAPSHOT_TIMES = """
    SELECT execution_date, row_number() OVER (ORDER BY execution_date) AS number
    FROM (SELECT DISTINCT execution_date FROM client_ods)"""

# The load queries below expect a single-row relation "run" and, where needed, a relation "snapshot".
RUN_ID = "(SELECT run_id FROM run)"
RUN_TIME = "(SELECT run_time FROM run)"
UPDATED_AUDIT_COLUMNS = f"""
    if(row_change IS NULL, dataflow_id, {RUN_ID}) AS dataflow_id,
    if(row_change IS NULL, dataflow_dttm, {RUN_TIME}) AS dataflow_dttm"""


def snapshot_sql(staging_table: str = "client_ods") -> str:
    return f"""
    SELECT *, {KEY} AS client_rk, {HASHDIFF} AS hashdiff_key FROM {staging_table}
    WHERE execution_date = {RUN_TIME} AND id IS NOT NULL"""


def hub_load_sql(hub: str = "client_hub") -> str:
    return f"""
    SELECT *, NULL::VARCHAR AS row_change FROM {hub}
    UNION ALL
    SELECT {RUN_ID}, {RUN_TIME}, oid, id, s.client_rk, 'insert'
    FROM snapshot s ANTI JOIN {hub} h ON h.source_system_dk = s.oid AND h.client_rk = s.id"""


def satellite_load_sql(
    satellite: str = "client_sat",
    with_attributes: bool = True,
    may_delete: str = "true",
) -> str:
    column_pairs = zip(ATTRIBUTES.split(", "), SAT_ATTRIBUTES.split(", "), strict=True)
    attributes = (
        "".join(f", {source} AS {target}" for source, target in column_pairs)
        if with_attributes
        else ""
    )
    return f"""
    WITH live AS (SELECT * FROM {satellite} WHERE {LIVE}),
    unknown_content AS (
        SELECT s.client_rk FROM snapshot s ANTI JOIN live
        ON live.client_rk = s.client_rk AND live.hashdiff_key IS NOT DISTINCT FROM s.hashdiff_key),
    grown AS (
        SELECT *, NULL::VARCHAR AS row_change FROM {satellite}
        UNION ALL BY NAME
        SELECT {RUN_ID} AS dataflow_id, {RUN_TIME} AS dataflow_dttm, {RUN_TIME} AS valid_from_dttm,
               oid AS source_system_dk, client_rk, hashdiff_key, 1 AS actual_flg, 0 AS delete_flg,
               'insert' AS row_change {attributes}
        FROM snapshot SEMI JOIN unknown_content USING (client_rk)
        UNION ALL BY NAME
        SELECT * REPLACE ({RUN_ID} AS dataflow_id, {RUN_TIME} AS dataflow_dttm,
                          {RUN_TIME} AS valid_from_dttm, 1 AS delete_flg), 'delete' AS row_change
        FROM {satellite} SEMI JOIN live USING (client_rk) ANTI JOIN snapshot USING (client_rk)
        WHERE actual_flg = 1 AND {may_delete}),
    judged AS (
        SELECT *, actual_flg = 1 AND count(*) OVER peers > 1
                  AND valid_from_dttm = min(valid_from_dttm) OVER peers AS closing
        FROM grown WINDOW peers AS (PARTITION BY client_rk, actual_flg))
    SELECT * EXCLUDE (closing) REPLACE (
        if(closing, 0, actual_flg) AS actual_flg,
        coalesce(row_change, if(closing, 'close', NULL)) AS row_change)
    FROM judged"""


def changed_identities_sql(satellite: str = "client_sat") -> str:
    return f"""
    WITH numbered AS (
        SELECT *, dense_rank() OVER (PARTITION BY client_rk ORDER BY valid_from_dttm) AS step FROM {satellite})
    SELECT DISTINCT client_rk FROM numbered newer
    WHERE actual_flg = 1 AND EXISTS (
        SELECT 1 FROM numbered older
        WHERE older.client_rk = newer.client_rk AND older.step + 1 = newer.step
          AND (older.client_name_desc != newer.client_name_desc
               OR older.client_phone_desc != newer.client_phone_desc))"""


def same_as_load_sql(
    link: str = "client_same_as", hub: str = "client_hub", satellite: str = "client_sat"
) -> str:
    return f"""
    WITH matches AS (
        SELECT mine.client_rk AS x_client_rk, mine.actual_flg, theirs.client_rk AS holder,
               (theirs.valid_from_dttm, theirs.client_rk) AS seniority
        FROM {satellite} mine JOIN {satellite} theirs USING (client_name_desc, client_phone_desc)),
    grown AS (
        SELECT *, false AS is_new FROM {link}
        UNION ALL
        SELECT {RUN_ID}, {RUN_TIME}, arg_min(holder, seniority), x_client_rk, true
        FROM matches SEMI JOIN {hub} ON hub_key = x_client_rk ANTI JOIN {link} USING (x_client_rk)
        GROUP BY x_client_rk),
    relinked AS (
        SELECT changed.client_rk AS x_client_rk,
               coalesce(arg_min(holder, seniority), changed.client_rk) AS master
        FROM ({changed_identities_sql(satellite)}) changed
        LEFT JOIN matches ON matches.x_client_rk = changed.client_rk AND actual_flg = 1
                         AND holder != changed.client_rk
        GROUP BY changed.client_rk)
    SELECT dataflow_id, dataflow_dttm, coalesce(master, client_rk) AS client_rk, x_client_rk,
           CASE WHEN is_new THEN 'insert' WHEN master != client_rk THEN 'relink' END AS row_change
    FROM grown LEFT JOIN relinked USING (x_client_rk)"""


def member_versions_sql(
    link: str = "client_same_as", satellite: str = "client_sat"
) -> str:
    """Build a query for satellite rows with the master key as client_rk and the member key as x_client_rk."""
    return f"""
    SELECT l.client_rk, l.x_client_rk, s.* EXCLUDE (client_rk)
    FROM {link} l JOIN {satellite} s ON s.client_rk = l.x_client_rk"""


def pit_load_sql(
    pit: str = "client_pit", link: str = "client_same_as", satellite: str = "client_sat"
) -> str:
    return f"""
    WITH activity AS (
        SELECT client_rk, max(valid_from_dttm) AS newest, bool_and(delete_flg = 1) AS only_deletions,
               max(valid_from_dttm) FILTER ({LIVE}) AS newest_live
        FROM ({member_versions_sql(link, satellite)}) GROUP BY client_rk),
    opened AS (
        SELECT *, NULL::VARCHAR AS row_change FROM {pit}
        UNION ALL
        SELECT NULL, NULL, client_rk, newest_live, {OPEN_END}, newest_live, 'insert'
        FROM activity JOIN {pit} USING (client_rk) GROUP BY client_rk, newest_live
        HAVING bool_and(newest_live > valid_from_dttm AND newest_live > client_sat_vf_dttm)),
    followed AS (
        SELECT *, (SELECT min(later.valid_from_dttm) FROM opened later
                   WHERE later.client_rk = o.client_rk AND later.valid_to_dttm = o.valid_to_dttm
                     AND later.valid_from_dttm > o.valid_from_dttm) AS next_start,
               valid_to_dttm = {OPEN_END} AND (
                   NOT EXISTS (SELECT 1 FROM {link} l WHERE l.client_rk = o.client_rk)
                   OR EXISTS (SELECT 1 FROM activity a WHERE a.client_rk = o.client_rk
                              AND only_deletions AND newest = o.valid_from_dttm)) AS is_over
        FROM opened o),
    newcomers AS (SELECT * FROM activity ANTI JOIN {pit} USING (client_rk)),
    changed AS (
        SELECT * EXCLUDE (next_start, is_over) REPLACE (
            coalesce(next_start - INTERVAL 1 MINUTE, if(is_over, {RUN_TIME}, valid_to_dttm)) AS valid_to_dttm,
            CASE WHEN next_start IS NOT NULL THEN 'supersede' WHEN is_over THEN 'end'
                 ELSE row_change END AS row_change)
        FROM followed
        UNION ALL
        SELECT NULL, NULL, client_rk, {GHOST_START}, newest - INTERVAL 1 MINUTE, {GHOST_START}, 'seed'
        FROM newcomers
        UNION ALL
        SELECT NULL, NULL, client_rk, newest, {OPEN_END}, newest, 'seed' FROM newcomers)
    SELECT * REPLACE ({UPDATED_AUDIT_COLUMNS}) FROM changed"""


def dimension_load_sql(
    dimension: str = "client_dim",
    pit: str = "client_pit",
    link: str = "client_same_as",
    satellite: str = "client_sat",
) -> str:
    return f"""
    WITH found AS (
        SELECT client_rk, valid_from_dttm, valid_to_dttm, {SAT_ATTRIBUTES}
        FROM {pit} ANTI JOIN {dimension} USING (client_rk, valid_from_dttm)
        JOIN ({member_versions_sql(link, satellite)}) USING (client_rk, valid_from_dttm)
        WHERE valid_from_dttm >= DATE '1961-01-01' AND {LIVE}
        QUALIFY rank() OVER (PARTITION BY client_rk, valid_from_dttm ORDER BY x_client_rk) = 1),
    changed AS (
        SELECT d.* REPLACE (coalesce(p.valid_to_dttm, d.valid_to_dttm) AS valid_to_dttm),
               if(p.valid_to_dttm != d.valid_to_dttm, 'update', NULL) AS row_change
        FROM {dimension} d LEFT JOIN {pit} p USING (client_rk, valid_from_dttm)
        UNION ALL
        SELECT DISTINCT NULL, NULL, *, 'insert' FROM found)
    SELECT * REPLACE ({UPDATED_AUDIT_COLUMNS}) FROM changed"""


def last_run_result_sql(
    load_sql: str, columns: str = "* EXCLUDE (row_change)", where: str = "true"
) -> str:
    """Build a query that evaluates ``load_sql`` for the last logged vault run."""
    return f"""
    WITH run AS ({LAST_RUN}), snapshot AS ({snapshot_sql()})
    SELECT {columns} FROM ({load_sql}) WHERE {where}"""


def full_run_sql(
    run: str = LAST_RUN, staging_table: str = "client_ods", stored: str = "client_{}"
) -> str:
    """Build a WITH clause whose hub, sat, eff_sat, same_as, pit and dim CTEs hold the tables after a run."""
    return f"""
    WITH run AS ({run}), snapshot AS ({snapshot_sql(staging_table)}),
    hub AS ({hub_load_sql(stored.format("hub"))}),
    sat AS ({satellite_load_sql(stored.format("sat"))}),
    eff_sat AS ({satellite_load_sql(stored.format("eff_sat"), with_attributes=False)}),
    same_as AS ({same_as_load_sql(stored.format("same_as"), "hub", "sat")}),
    pit AS ({pit_load_sql(stored.format("pit"), "same_as", "sat")}),
    dim AS ({dimension_load_sql(stored.format("dim"), "pit", "same_as", "sat")})"""


INTERVAL_COLUMNS = f"* EXCLUDE (row_change) REPLACE ({VALID_TO_AS_STRING})"
