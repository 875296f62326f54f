"""Repeated, superseded, rolled-back and withdrawn runs leave the same state as a single clean run."""

from collections import Counter
from dataclasses import replace

import pytest

from tests.support import (
    OID,
    at,
    client,
    key,
    land,
    load,
    row_multiset,
    run_at,
    overwrite_table,
    read_vault_rows,
)
from vaultloom import CLIENT, CsvLoader, Safeguards, VaultLoader, Warehouse
from vaultloom.model import CURRENT_RUN, FLOW_RUNS, SOURCE_TABLES
from vaultloom.plans import housekeeping, journal, repairs, steps
from vaultloom.plans.business_vault import identity_holders
from vaultloom.plans.csv_run import csv_staging_table, quarantine_table
from vaultloom.plans.ledger import CannotUndoError
from vaultloom.plans.rekey import rekey_source, unmapped_keys_table
from vaultloom.plans.vault_run import StaleRunError
from vaultloom.quality.health import AUDITS
from vaultloom.session import create_literal_df

INITIAL_BATCH = [client(1), client(2, "Bob")]
BAD_BATCH = [client(1, "Bob"), client(4, "Zed")]
CORRECTED_BATCH = [client(1, city="Rome"), client(2, "Bob"), client(3, "Eve")]


def fail(*arguments, **options):
    raise OSError("disk full")


def read_vault_and_staging_rows(warehouse: Warehouse) -> dict[str, Counter]:
    return read_vault_rows(warehouse) | {
        CLIENT.staging.name: row_multiset(warehouse.read(CLIENT.staging))
    }


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    """Return the manifest after the initial load, and the vault and staging rows after a correct second load."""
    loader = VaultLoader(Warehouse(spark, str(tmp_path_factory.mktemp("clean"))))
    load(loader, 0, INITIAL_BATCH)
    initial_manifest = loader.warehouse.view().manifest
    load(loader, 3, CORRECTED_BATCH)
    return initial_manifest, read_vault_and_staging_rows(loader.warehouse)


@pytest.fixture
def loader(clean, warehouse):
    """Return a loader whose warehouse already contains the initial load."""
    with warehouse.transaction() as tx:
        tx.manifest.parts.update(clean[0].parts)
        tx.marks.update(clean[0].marks)
    return VaultLoader(warehouse)


def test_rerun_after_raw_vault_rollback_replaces_staged_snapshot(loader, clean):
    load(loader, 3, CORRECTED_BATCH)
    repairs.roll_back_raw_vault(loader.warehouse, at(0))
    load(loader, 3, CORRECTED_BATCH)
    assert read_vault_and_staging_rows(loader.warehouse) == clean[1]
    assert loader.warehouse.read(steps.superseded_rows_table()).count() == len(
        CORRECTED_BATCH
    )


@pytest.mark.parametrize(
    "undo",
    [lambda w: repairs.withdraw_run(w, "run-3"), lambda w: repairs.roll_back(w, at(0))],
)
def test_undoing_bad_batch_restores_previous_state(loader, clean, undo):
    rows_before = read_vault_rows(loader.warehouse)
    load(loader, 3, BAD_BATCH)
    undo(loader.warehouse)
    assert read_vault_rows(loader.warehouse) == rows_before
    load(loader, 3, CORRECTED_BATCH)
    assert read_vault_and_staging_rows(loader.warehouse) == clean[1]


def test_withdraw_run_refuses_to_undo_later_writes(loader):
    loader.run(run_at(3))
    with pytest.raises(CannotUndoError, match="not the last run"):
        repairs.withdraw_run(loader.warehouse, "run-0")
    repairs.repair_satellite(loader.warehouse)
    with pytest.raises(CannotUndoError, match="client_sat"):
        repairs.withdraw_run(loader.warehouse, "run-3")


def test_run_superseded_between_steps_is_rejected_as_stale(loader, monkeypatch):
    land(loader.warehouse, 3, CORRECTED_BATCH)
    land(loader.warehouse, 6, BAD_BATCH)
    original_perform = journal.Journal.perform

    def start_newer_run_after_cut(self, step, *arguments):
        original_perform(self, step, *arguments)
        if step == "cut":
            monkeypatch.undo()
            loader.run(run_at(6), landed=True, stop_after="cut")

    rows_before = read_vault_rows(loader.warehouse)
    monkeypatch.setattr(journal.Journal, "perform", start_newer_run_after_cut)
    with pytest.raises(StaleRunError):
        loader.run(run_at(3), landed=True)
    assert read_vault_rows(loader.warehouse) == rows_before

    repairs.roll_back_raw_vault(loader.warehouse, at(3))
    loader.run(run_at(3), landed=True, stop_after="raw_vault")
    assert set(row_multiset(loader.warehouse.read(CLIENT.hub), "client_rk")) == {
        (1,),
        (2,),
        (3,),
    }


def test_rerunning_finished_run_is_noop_regardless_of_age(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "RECENT_RUNS", 1)
    (folder := tmp_path / "delivery").mkdir()
    (folder / "empty.csv").write_text("oid,id,name,phone,city,birthday,age\n")
    csv_loader = CsvLoader(warehouse)
    vault_loader = VaultLoader(warehouse)
    for minute in (0, 5, 10):
        csv_loader.run(str(folder), run_at(minute))
        journal.Journal(warehouse, vault_loader.flow, run_at(minute)).finish()
    view = warehouse.view()
    assert list(journal.get_started_runs(view, csv_loader.flow)) == [at(10)]
    csv_loader.run(str(folder), run_at(0))
    vault_loader.run(run_at(0))
    assert warehouse.view().manifest == view.manifest

    with warehouse.transaction() as tx:
        journal.clear_runs(tx, vault_loader.flow, after=at(0))
    assert journal.get_finished_run_times(
        tx, vault_loader.flow, [at(0), at(5), at(10)]
    ) == {at(0)}
    with pytest.raises(StaleRunError):
        vault_loader.run(run_at(-3))


def test_source_tables_are_staged_only_after_run_is_recorded(
    spark, warehouse, monkeypatch
):
    overwrite_table(warehouse, SOURCE_TABLES, [(OID, "desk"), (7, "app")])
    schema = CLIENT.source.schema.removesuffix(", source_table string")
    sources = {
        name: create_literal_df(spark, rows, schema)
        for name, rows in (("desk", INITIAL_BATCH), ("app", [client(None)]))
    }
    for minute in (0, 6):
        VaultLoader(warehouse).run(run_at(minute), sources=sources, stop_after="land")
        assert row_multiset(warehouse.read(CURRENT_RUN)) == Counter(
            [(f"run-{minute}", at(minute))]
        )
    monkeypatch.setattr(steps, "record_current_run", fail)
    with pytest.raises(OSError):
        VaultLoader(warehouse).run(run_at(9), sources=sources)
    expected = Counter(
        (at(minute), *record)
        for minute in (0, 6)
        for record in ((OID, 1), (OID, 2), (7, None))
    )
    assert (
        row_multiset(warehouse.read(CLIENT.staging), "execution_date", "oid", "id")
        == expected
    )


def test_csv_files_are_staged_only_after_run_is_recorded_and_quarantine_keeps_line_numbers(
    warehouse, tmp_path, monkeypatch
):
    (folder := tmp_path / "delivery").mkdir()
    (folder / "a.csv").write_text(
        f"{OID},1,Ann,+1,Oslo,1990-01-02,34\n\nnot a record\n"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CsvLoader, "_record", fail)
        CsvLoader(warehouse).run(str(folder), run_at(0))
    assert not any(map(warehouse.view().has, (csv_staging_table(), FLOW_RUNS)))
    CsvLoader(warehouse).run(str(folder), run_at(0))
    assert row_multiset(
        warehouse.read(quarantine_table()), "file_name", "line_no"
    ) == Counter([("a.csv", 3)])


def test_warehouse_persists_null_token(warehouse):
    clients = [client(1, city=None)]
    load(VaultLoader(warehouse, safeguards=Safeguards(null_token="^")), 0, clients)
    loaded_rows = row_multiset(warehouse.read(CLIENT.satellite))
    assert AUDITS["hashdiffs"](warehouse.view(), CLIENT).isEmpty()
    repairs.repair_satellite(warehouse)
    VaultLoader(warehouse).run(run_at(3), stop_after="raw_vault")
    assert row_multiset(warehouse.read(CLIENT.satellite)) == loaded_rows
    with pytest.raises(ValueError, match="hashes nulls"):
        repairs.repair_satellite(warehouse, replace(CLIENT, null_token="~"))


def test_purge_removes_deleted_clients_from_working_tables(loader):
    load(loader, 3, INITIAL_BATCH[:1])
    housekeeping.purge_deleted(loader.warehouse, at(5))
    assert ("Bob",) not in row_multiset(
        loader.warehouse.read(identity_holders()), "client_name_desc"
    )
    load(loader, 6, [client(1), client(5)])
    assert set(row_multiset(loader.warehouse.read(CLIENT.same_as), "client_rk")) == {
        (key(1),)
    }


def test_rekey_source_preserves_history(loader):
    with loader.warehouse.transaction() as tx:
        unmapped_rows = [
            (
                "old",
                at(-9),
                OID,
                "no known id",
                at(-9),
                "h",
                0,
                0,
                *client(9, "Kim")[1:],
            )
        ]
        tx.append(
            CLIENT.satellite,
            create_literal_df(tx.spark, unmapped_rows, CLIENT.satellite.schema),
        )
    rekey_source(loader.warehouse, "desk", 77)
    rekeyed_rows = read_vault_rows(loader.warehouse)
    assert set(row_multiset(loader.warehouse.read(CLIENT.dimension), "client_rk")) == {
        (key(1, 77),),
        (key(2, 77),),
    }
    assert set(row_multiset(loader.warehouse.read(CLIENT.staging), "oid")) == {(77,)}
    assert row_multiset(loader.warehouse.read(unmapped_keys_table())) == Counter(
        [(OID, "no known id")]
    )
    loader.run(run_at(3))
    assert read_vault_rows(loader.warehouse) == rekeyed_rows
