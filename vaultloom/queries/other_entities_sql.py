"""Reference SQL for the non-client entity queries."""

from vaultloom.queries.common_sql import VALID_TO_AS_STRING, OPEN_END

HUB_COMPOSITE_KEY = """
SELECT l_orderkey, l_linenumber, 1::BIGINT AS source_system_dk,
       md5(l_orderkey || '#' || l_linenumber || '#1') AS hub_key, min(l_shipdate) AS dataflow_dttm
FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL GROUP BY l_orderkey, l_linenumber"""

ORDER_LINK_LOAD = """
WITH related AS (
    SELECT md5(l_orderkey || '#1') AS order_rk, md5(o_custkey || '#1') AS customer_rk,
           md5(l_partkey || '#1') AS part_rk, md5(l_suppkey || '#1') AS supplier_rk,
           bool_or(l_shipdate < TIMESTAMP '1999-01-01') AS early
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey GROUP BY ALL)
SELECT if(early, 'first', 'second') AS dataflow_id,
       if(early, TIMESTAMP '1999-01-01', TIMESTAMP '2024-10-01') AS dataflow_dttm,
       md5(order_rk || '#' || customer_rk || '#' || part_rk || '#' || supplier_rk) AS link_key, * EXCLUDE (early)
FROM related WHERE link_key IS NOT NULL"""

DIM_FROM_CHANGE_LOG = f"""
WITH states AS (
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o_custkey, o_orderdate ORDER BY o_orderkey DESC) = 1),
versions AS (
    FROM states QUALIFY (o_orderstatus, o_orderpriority) IS DISTINCT FROM
        lag((o_orderstatus, o_orderpriority)) OVER (PARTITION BY o_custkey ORDER BY o_orderdate)),
ended AS (
    SELECT *, coalesce(lead(o_orderdate) OVER (PARTITION BY o_custkey ORDER BY o_orderdate) - INTERVAL 1 MINUTE,
                       {OPEN_END}) AS valid_to_dttm
    FROM versions)
SELECT o_custkey, o_orderdate AS valid_from_dttm, {VALID_TO_AS_STRING}, o_orderstatus, o_orderpriority FROM ended"""
