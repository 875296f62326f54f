"""Test query correctness and skew handling when individual hot keys hold a third of the rows."""

import pytest

from tests.hot_tables import write_hot_tables
from tests.support import (
    assert_same,
    connect,
    get_executed_plan,
    settings,
    get_reference_sql,
)
from vaultloom import CLIENT
from vaultloom.operators import same_as, windows
from vaultloom.operators.hub import build_new_hub_rows
from vaultloom.queries.catalog import QUERIES
from vaultloom.sources.table_folder import read_table, read_tables

# Make Spark plan these small tables like large ones: many tasks, no broadcast joins, AQE skew join splitting.
LARGE_DATA_CONF = {
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}

SKEW_AWARE_QUERIES = [
    "vault_batch_load",
    "sat_load_guarded",
    "same_as_load",
    "pit_load",
    "snapshot_dedupe",
    "snapshot_diff",
    "ods_history_compact",
    "hub_last_seen",
    "sat_rebuild_from_history",
    "sat_repair",
    "dim_rebuild",
    "dim_condensed",
    "dim_from_change_log",
    "interval_audit",
    "events_dim_as_of",
    "client_change_feed",
    "client_active_periods",
    "client_daily_flow",
    "stream_client_changes",
    "fuzzy_match_candidates",
]


@pytest.fixture(scope="module")
def hot(small, tmp_path_factory):
    return write_hot_tables(small, tmp_path_factory.mktemp("hot"))


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(windows, "HEAVY_ROWS", 20)
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_query_matches_reference_sql(spark, hot, name):
    assert_same(
        QUERIES[name](spark, hot),
        connect(hot).sql(get_reference_sql(name)).to_arrow_table(),
    )


@pytest.mark.parametrize(
    "name", ["sat_as_of", "pit_sat_lookup", "same_as_link_audit", "events_dim_as_of"]
)
def test_hot_key_queries_use_skew_joins_and_avoid_cross_joins(spark, hot, name):
    plan = get_executed_plan(QUERIES[name](spark, hot))
    assert "skew=true" in plan
    assert "Cartesian" not in plan
    assert "NestedLoop" not in plan


def test_two_earliest_holders_applies_window_group_limit_before_shuffle(spark, hot):
    plan = get_executed_plan(
        same_as.find_two_earliest_holders(read_table(spark, hot, CLIENT.satellite))
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_hub_load_pushes_down_filter_and_prunes_attribute_columns(spark, hot):
    plan = get_executed_plan(
        build_new_hub_rows(*read_tables(spark, hot, CLIENT.hub, CLIENT.staging), "run")
    )
    assert "PushedFilters: [IsNotNull(id)]" in plan
    assert not any(attribute in plan for attribute in ("phone", "city", "birthday"))
