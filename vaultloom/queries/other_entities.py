"""Queries that apply the generic hub, link and dimension builders to non-client entities."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultloom.functions.instants import timestamp_literal
from vaultloom.model import Run, Table
from vaultloom.operators.change_log import build_dimension_from_log
from vaultloom.operators.hub import build_hub
from vaultloom.plans.publishing import publish
from vaultloom.plans.relationships import RelationshipLoader
from vaultloom.queries.common import format_valid_to
from vaultloom.sources.table_folder import (
    read_table,
    read_tables,
    create_scratch_warehouse,
)

ORDER_LINES = Table(
    "lineitem",
    "l_orderkey bigint, l_linenumber int, l_shipdate timestamp_ntz, l_partkey bigint, l_suppkey bigint",
)
ORDERS = Table(
    "orders",
    "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz, o_orderstatus string, o_orderpriority string",
)
ORDER_PARTIES = {
    "order": "l_orderkey",
    "customer": "o_custkey",
    "part": "l_partkey",
    "supplier": "l_suppkey",
}
FIRST_RUN = Run("first", datetime(1999, 1, 1))
SECOND_RUN = Run("second", datetime(2024, 10, 1))


def hub_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order line hub on the composite business key of order key and line number."""
    lines_df = read_table(spark, folder, ORDER_LINES)
    hub_df = build_hub(
        lines_df,
        business_key=["l_orderkey", "l_linenumber"],
        source_key=1,
        seen_at="l_shipdate",
    )
    return publish(create_scratch_warehouse(spark, folder), "order_line_hub", hub_df)


def order_link_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order-customer-part-supplier link in two runs: lines shipped before the first run, then all lines."""
    lines_df, orders_df = read_tables(spark, folder, ORDER_LINES, ORDERS)
    joined_df = lines_df.join(
        orders_df, lines_df.l_orderkey == orders_df.o_orderkey, "left"
    )
    loader = RelationshipLoader(
        create_scratch_warehouse(spark, folder), "order", ORDER_PARTIES, source_key=1
    )
    loader.run(
        joined_df.filter(
            lines_df.l_shipdate < timestamp_literal(FIRST_RUN.execution_date)
        ),
        FIRST_RUN,
    )
    loader.run(joined_df, SECOND_RUN)
    return loader.warehouse.read(loader.link)


def dim_from_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 dimension of each customer's latest order status and priority, using orders as the change log."""
    dimension_df = build_dimension_from_log(
        read_table(spark, folder, ORDERS),
        key=["o_custkey"],
        at="o_orderdate",
        attributes=["o_orderstatus", "o_orderpriority"],
        sequence="o_orderkey",
    )
    return format_valid_to(
        publish(
            create_scratch_warehouse(spark, folder), "customer_order_dim", dimension_df
        )
    )
