"""Test that archiving, compaction and purging cause no unintended data loss. The client records are synthetic."""

from collections import Counter

from tests.support import (
    OID,
    assert_same,
    at,
    client,
    make_df,
    key,
    land,
    row_multiset,
    run_at,
    read_vault_rows,
)
from vaultloom import CLIENT, Table, VaultLoader
from vaultloom.operators import history
from vaultloom.plans import housekeeping, repairs
from vaultloom.queries.upkeep import RETENTION_CUTOFF
from vaultloom.sources.table_folder import read_table, create_scratch_warehouse


def test_incremental_archiving_preserves_full_history(spark, messy):
    warehouse = create_scratch_warehouse(spark, messy, CLIENT.staging)
    snapshot_times = warehouse.view().partitions(CLIENT.staging)
    for cutoff_index in (2, 5):
        housekeeping.archive_snapshots(warehouse, before=snapshot_times[cutoff_index])
        assert (
            warehouse.view().partitions(CLIENT.staging) == snapshot_times[cutoff_index:]
        )
    history_df, history_times = housekeeping.read_full_history(warehouse.view())
    assert history_times == snapshot_times
    assert_same(history_df, read_table(spark, messy, CLIENT.staging))


def test_expand_history_restores_duplicates_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(history, "COPIES_PER_CHUNK", 4)
    copies_by_minute = {0: 9, 3: 9, 6: 4, 9: 8}
    rows = [
        (at(minute), OID, *client(1))
        for minute, count in copies_by_minute.items()
        for _ in range(count)
    ]
    snapshot_times = [at(minute) for minute in copies_by_minute]
    compacted_df = history.compact_history(
        make_df(spark, CLIENT.staging, rows), snapshot_times
    )
    assert row_multiset(compacted_df, "copies") == Counter([(9,), (4,), (8,)])
    assert row_multiset(
        history.expand_history(compacted_df, snapshot_times)
    ) == Counter(rows)


def test_archive_skips_pending_snapshots_and_purge_removes_archived_rows(warehouse):
    loader = VaultLoader(warehouse)
    loader.create_tables()
    for minute, clients in {
        0: [client(1), client(2, "Bob")],
        3: [client(1)],
        6: [client(1)],
    }.items():
        land(warehouse, minute, clients)
    loader.backfill(before=at(6))
    housekeeping.archive_snapshots(warehouse)
    assert warehouse.view().partitions(CLIENT.staging) == [at(6)]

    housekeeping.purge_deleted(warehouse, at(5))
    assert row_multiset(warehouse.read(housekeeping.purged_keys_table())) == Counter(
        [(key(2), at(3))]
    )
    assert not any(
        key(2) in row for rows in read_vault_rows(warehouse).values() for row in rows
    )
    repairs.rebuild_satellite(warehouse, run_at(9))
    assert row_multiset(
        warehouse.read(CLIENT.satellite), "client_rk", "valid_from_dttm"
    ) == Counter([(key(1), at(0))])


def test_purged_keys_are_removed_from_raw_vault(stored):
    housekeeping.purge_deleted(stored, RETENTION_CUTOFF)
    purged_keys = set(
        row_multiset(stored.read(housekeeping.purged_keys_table()), "client_rk")
    )
    assert purged_keys
    for table, column in (
        (CLIENT.hub, "hub_key"),
        (CLIENT.satellite, "client_rk"),
        (CLIENT.same_as, "x_client_rk"),
    ):
        assert not purged_keys & set(row_multiset(stored.read(table), column))


def test_compacts_small_files_per_partition_except_latest_write(spark, warehouse):
    table = Table("numbers", "odd int, n int", partition_by="odd")
    for n in range(4):
        with warehouse.transaction() as tx:
            tx.append(table, make_df(spark, table, [(0, n), (1, n)]))
    before = warehouse.view()
    housekeeping.compact_small_files(warehouse, [table], small_bytes=1)
    assert warehouse.view().parts(table) == before.parts(table)

    housekeeping.compact_small_files(warehouse, [table, CLIENT.hub])
    after = warehouse.view()
    assert len(after.parts(table)) == 4
    assert after.last_written(table) == before.last_written(table)
    assert_same(after.read(table, [1]), before.read(table, [1]))
    assert_same(after.read(table), before.read(table))
