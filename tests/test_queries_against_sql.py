"""Every query that can be expressed in SQL matches its reference SQL exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.messy_tables import generate_messy_rows, write_tables
from tests.support import assert_same, connect, get_reference_sql
from vaultloom.model import LOAD_RUNS, SOURCE_TABLES
from vaultloom.queries.catalog import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

EMPTY_INPUT_QUERIES = [
    "vault_batch_load",
    "vault_backfill",
    "csv_batch_ingest",
    "sat_load_guarded",
    "sat_late_snapshot",
    "snapshot_diff",
    "client_daily_flow",
    "identity_merge_preview",
    "same_as_resolve_roots",
    "approx_hot_match_keys",
    "approx_similar_identities",
    "match_model_unlabeled",
    "deletion_risk_model",
    "stream_client_changes",
    "stream_absent_clients",
]


@pytest.fixture(scope="module")
def started(spark, request, small, messy):
    """Yield futures for the selected tests' queries, run concurrently because one query leaves most cores idle."""
    folders = {"small": small, "messy": messy}
    pool = ThreadPoolExecutor(4)

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "started" in item.fixturenames
    ]
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "messy"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(started, request, name, tables):
    expected = (
        connect(request.getfixturevalue(tables))
        .sql(get_reference_sql(name))
        .to_arrow_table()
    )
    assert_same(started[name, tables].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_for_at_least_one_dataset(small, messy, name):
    assert any(
        len(connect(folder).sql(get_reference_sql(name)).to_arrow_table())
        for folder in (messy, small)
    )


@pytest.fixture(scope="module")
def no_clients(tmp_path_factory):
    tables = {
        table: rows if table in (LOAD_RUNS, SOURCE_TABLES) else []
        for table, rows in generate_messy_rows(1).items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_empty_input_returns_empty_result(spark, no_clients, name):
    assert QUERIES[name](spark, no_clients).count() == 0
