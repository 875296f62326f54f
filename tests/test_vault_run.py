"""Tests for stopping, resuming and backfilling vault loads."""

from collections import Counter

import pytest

from tests.support import (
    OID,
    assert_same,
    at,
    backfill_in_sql,
    client,
    connect,
    land,
    row_multiset,
    run_at,
    overwrite_table,
    read_vault_rows,
)
from vaultloom import CLIENT, VaultLoader, Warehouse
from vaultloom.model import CURRENT_RUN, LOAD_RUNS, SOURCE_TABLES
from vaultloom.plans import business_vault, steps
from vaultloom.plans.vault_run import STEPS, StaleRunError
from vaultloom.queries.common import NEXT_RUN
from vaultloom.queries.common_sql import VALID_TO_AS_STRING
from vaultloom.queries.runs import vault_backfill
from vaultloom.sources.table_folder import create_scratch_warehouse


def fail(*arguments):
    raise OSError("disk full")


def make_warehouse_with_inputs(spark, folder):
    return create_scratch_warehouse(
        spark,
        folder,
        CLIENT.source,
        SOURCE_TABLES,
        LOAD_RUNS,
        CLIENT.staging,
        *CLIENT.vault,
    )


def test_run_resumed_after_each_step_matches_uninterrupted_run(spark, messy):
    uninterrupted = make_warehouse_with_inputs(spark, messy)
    interrupted = make_warehouse_with_inputs(spark, messy)
    VaultLoader(uninterrupted).run(NEXT_RUN)
    for step in STEPS:
        VaultLoader(Warehouse(spark, interrupted.location)).run(
            NEXT_RUN, stop_after=step
        )
    assert read_vault_rows(interrupted) == read_vault_rows(uninterrupted)
    assert_same(interrupted.read(CLIENT.staging), uninterrupted.read(CLIENT.staging))

    version = interrupted.view().manifest.version
    VaultLoader(interrupted).run(NEXT_RUN)
    assert interrupted.view().manifest.version == version


def test_run_records_metadata_and_rejects_rows_from_unregistered_sources(spark, messy):
    warehouse = make_warehouse_with_inputs(spark, messy)
    VaultLoader(warehouse).run(NEXT_RUN, stop_after="cut")
    unregistered = connect(messy).sql(
        "FROM client_source ANTI JOIN source_tables USING (source_table)"
    )
    assert row_multiset(warehouse.read(CURRENT_RUN)) == Counter(
        [(NEXT_RUN.run_id, NEXT_RUN.execution_date)]
    )
    assert_same(
        warehouse.read(steps.rejected_rows_table()).drop("execution_date"),
        unregistered.to_arrow_table(),
    )
    assert (
        warehouse.read(CLIENT.snapshot).count() + len(unregistered)
        == warehouse.read(CLIENT.source).count()
    )


def test_failed_step_blocks_downstream_steps(warehouse, monkeypatch):
    loader = VaultLoader(warehouse)
    loader.create_tables()
    land(warehouse, 0, [client(1)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(steps, "write_hub", fail)
        loader.run(run_at(0), landed=True)
    assert [rows.total() for rows in read_vault_rows(warehouse).values()] == [
        0,
        1,
        1,
        0,
        0,
        0,
    ]
    assert not any(marker.endswith("raw_vault") for marker in warehouse.view().marks)

    assert loader.backfill() == [run_at(0)]
    assert [rows.total() for rows in read_vault_rows(warehouse).values()] == [
        1,
        1,
        1,
        1,
        2,
        1,
    ]


def test_stale_run_is_rejected_after_newer_run_starts(warehouse):
    loader = VaultLoader(warehouse)
    loader.create_tables()
    for minute in (0, 3):
        land(warehouse, minute, [client(1)])
    loader.run(run_at(3), landed=True, stop_after="cut")
    with pytest.raises(StaleRunError):
        loader.run(run_at(0), landed=True)
    assert loader.pending_runs() == [run_at(3)]


def test_satellite_load_does_not_read_or_rewrite_closed_rows(warehouse):
    overwrite_table(
        warehouse,
        CLIENT.satellite,
        [("old", at(-9), OID, "k", at(-9), "h", 0, 0, *client(1)[1:])],
    )
    (closed_part,) = warehouse.view().parts(CLIENT.satellite)
    land(warehouse, 0, [client(1)])
    with warehouse.transaction() as tx:
        assert tx.read(CLIENT.satellite, steps.ACTUAL_ROWS).inputFiles() == []
        steps.write_satellite(
            tx, CLIENT.satellite, steps.read_staged_snapshot(tx, at(0)), run_at(0)
        )
    assert closed_part in warehouse.view().parts(CLIENT.satellite)
    assert warehouse.read(CLIENT.satellite).count() == 2


def test_resumed_backfill_matches_sequential_runs(spark, messy, monkeypatch):
    loader = VaultLoader(make_warehouse_with_inputs(spark, messy))
    first_run, *remaining_runs = loader.pending_runs()
    assert loader.backfill(before=remaining_runs[0].execution_date) == [first_run]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(business_vault, "write_pit", fail)
        loader.backfill()
    assert loader.backfill() == remaining_runs
    assert loader.backfill() == []

    reference_db = backfill_in_sql(messy)
    for table in CLIENT.vault:
        expected = reference_db.table(table.name.replace("client", "loaded"))
        assert_same(loader.warehouse.read(table), expected.to_arrow_table())


def test_backfill_query_matches_sequential_runs(spark, small):
    expected = backfill_in_sql(small).sql(
        f"SELECT * REPLACE ({VALID_TO_AS_STRING}) FROM loaded_dim"
    )
    assert_same(vault_backfill(spark, small), expected.to_arrow_table())
