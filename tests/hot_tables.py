"""Generate skewed table copies in which a single key, identity, master or file accounts for a third of the rows.

The added rows are synthetic. One client record is redelivered many times, cycling through an exact duplicate,
a different name, and a different name with a unique timestamp. In addition, many walk-in clients
share the same placeholder name and phone number.
"""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import connect

# Write multiple row groups per table so that many tasks read it in parallel, as with a large table.
ROW_GROUPS = 16

PRELUDE = """
CREATE MACRO desk() AS (SELECT oid FROM source_tables WHERE source_table = 'front_desk');
CREATE MACRO key_of(id) AS md5(id || '#' || desk());
CREATE MACRO loaded_at(n) AS (SELECT list_sort(list(DISTINCT valid_from_dttm)) FROM client_sat)[n % 9 + 1];
CREATE MACRO landed_at(n) AS (SELECT list_sort(list(DISTINCT execution_date)) FROM client_ods)[n % 7 + 1];
CREATE MACRO own_instant(n) AS TIMESTAMP '2024-01-02 00:00:00.000001' + to_seconds(n);
CREATE MACRO numbers(name) AS TABLE SELECT row_number() OVER () AS n FROM query_table(name);
CREATE MACRO hot_clients(name) AS TABLE
    SELECT n, 7 AS id, 'Echo ' || md5(n::VARCHAR)[:n % 3 * 16] AS "name", '+7' AS phone, 'Oslo' AS city,
           DATE '1990-01-02' AS birthday, 34 AS age FROM numbers(name)
    UNION ALL
    SELECT n, 9_000_000_000 + n, 'Walk-in', '+0', 'Town ' || n % 50, DATE '1990-01-02', 34 FROM numbers(name);
CREATE VIEW hot_versions AS
    SELECT 'hot' AS dataflow_id, loaded_at(n) AS dataflow_dttm, desk() AS source_system_dk, key_of(id) AS client_rk,
           if(id = 7, own_instant(if(n % 3 = 1, n, 0)), loaded_at(n)) AS valid_from_dttm,
           md5(concat_ws('#', name, phone, city, birthday, age)) AS hashdiff_key,
           1 AS actual_flg, (id = 7 AND n % 7 = 0)::INT AS delete_flg, name, phone, city, birthday, age
    FROM hot_clients('client_sat');
"""

ADDED_ROWS = {
    "client_source": "SELECT * EXCLUDE (n), 'front_desk' FROM hot_clients('client_source')",
    "client_ods": "SELECT landed_at(n), desk(), * EXCLUDE (n) FROM hot_clients('client_ods')",
    "client_csv_lines": """SELECT 'hot.csv', row_number() OVER (), (SELECT max(execution_date) FROM client_csv_lines),
        concat_ws(',', desk(), id, name, phone, city, birthday, age) FROM hot_clients('client_csv_lines')""",
    "client_hub": "SELECT 'hot', loaded_at(0), desk(), id, key_of(id) FROM hot_clients('client_hub')",
    "client_sat": "FROM hot_versions",
    "client_eff_sat": """SELECT dataflow_id, dataflow_dttm, hashdiff_key, client_rk, delete_flg, actual_flg,
        source_system_dk, valid_from_dttm FROM hot_versions""",
    "client_same_as": "SELECT 'hot', loaded_at(0), key_of(7), key_of(9_000_000_000 + n) FROM numbers('client_same_as')",
    "client_pit": """SELECT 'hot', loaded_at(n), key_of(7), own_instant(n), TIMESTAMP '5999-01-01', own_instant(n)
        FROM numbers('client_pit')""",
    "client_dim": """SELECT 'hot', loaded_at(n), key_of(7), if(n % 2 = 1, own_instant(n), loaded_at(n)),
        TIMESTAMP '5999-01-01', 'Echo ' || n, '+7', 'Town ' || n % 50, DATE '1990-01-02', 34
        FROM numbers('client_dim')""",
    "match_reviews": "SELECT -n, key_of(7), key_of(9_000_000_000 + n), loaded_at(n), 0 FROM numbers('match_reviews')",
    "events": "SELECT * REPLACE (7 AS user_id, if(event_id % 2 = 1, ts, own_instant(9)) AS ts) FROM events",
    "orders": """SELECT * REPLACE (-1 - o_orderkey AS o_orderkey, 7 AS o_custkey,
        o_orderdate + to_seconds(o_orderkey) AS o_orderdate) FROM orders""",
    "lineitem": "SELECT * REPLACE (7 AS l_orderkey, 1 AS l_linenumber) FROM lineitem",
}
UNCHANGED = ("source_tables", "load_runs")

# Hub rows that share a key must be identical, so exclude the hot client's original row.
ROW_FILTERS = {"client_hub": "hub_key != key_of(7)"}


def write_hot_tables(folder: str, output_dir: Path) -> str:
    conn = connect(folder)
    conn.execute(PRELUDE)
    for name in (*ADDED_ROWS, *UNCHANGED):
        rows = conn.sql(f"FROM {name} WHERE {ROW_FILTERS.get(name, 'true')}")
        if name in ADDED_ROWS:
            rows = rows.union(conn.sql(ADDED_ROWS[name]))
        shuffled = rows.order("random()").to_arrow_table()
        pq.write_table(
            shuffled,
            output_dir / f"{name}.parquet",
            row_group_size=len(shuffled) // ROW_GROUPS + 1,
        )
    return str(output_dir)
