"""Incremental loads and streams scale with the size of the change and match a full recompute."""

import pytest

from tests.support import (
    OID,
    at,
    client,
    make_df,
    key,
    load,
    row_multiset,
    run_at,
    settings,
    read_vault_rows,
    work_done,
)
from vaultloom import CLIENT, Safeguards, VaultLoader
from vaultloom.model import OPEN_END
from vaultloom.plans import business_vault, ledger
from vaultloom.sources.table_folder import create_scratch_warehouse
from vaultloom.streaming import records
from vaultloom.streaming.job import stream_table

LARGE_ROW_COUNT = 3000


def test_incremental_load_shuffles_only_affected_clients_and_is_noop_without_changes(
    spark, warehouse
):
    loader = VaultLoader(warehouse)
    load(loader, 0, [client(i, f"N{i}") for i in range(LARGE_ROW_COUNT)])
    load(
        loader,
        3,
        updated_clients := [
            client(i, f"N{i}", city="Rome") for i in range(LARGE_ROW_COUNT)
        ],
    )
    load(loader, 6, [client(0, "N1"), *updated_clients[1:]], stop_after="raw_vault")
    with work_done(spark) as metrics:
        loader.run(run_at(6))
    assert metrics["shuffled"] < 100
    assert row_multiset(
        warehouse.view().changes(CLIENT.same_as), "x_client_rk", "client_rk"
    ).keys() == {(key(0), key(1))}
    with work_done(spark) as metrics:
        loader.catch_up(run_at(7))
    assert not any(metrics.values())


def test_incremental_load_shuffles_only_affected_clients_without_broadcast(
    spark, warehouse
):
    loader = VaultLoader(warehouse)
    clients = [client(i, f"N{i}") for i in range(LARGE_ROW_COUNT)]
    load(loader, 0, clients)
    load(loader, 3, [client(0, "N1"), *clients[1:]], stop_after="raw_vault")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        loader.run(run_at(3))
    assert metrics["shuffled"] < LARGE_ROW_COUNT / 10
    assert row_multiset(
        warehouse.view().changes(CLIENT.same_as), "x_client_rk", "client_rk"
    ).keys() == {(key(0), key(1))}
    end_times = row_multiset(
        warehouse.view().changes(CLIENT.dimension), "client_rk", "valid_to_dttm"
    )
    assert end_times == {(key(0), at(3)): 1, (key(1), at(2)): 1, (key(1), OPEN_END): 1}
    assert [warehouse.read(table).count() for table in CLIENT.vault[3:]] == [
        LARGE_ROW_COUNT,
        2 * LARGE_ROW_COUNT + 1,
        LARGE_ROW_COUNT + 1,
    ]


def test_previously_updated_member_is_relinked_when_new_key_shares_its_identity(
    warehouse,
):
    loader = VaultLoader(warehouse)
    for batch_index, clients in enumerate(
        [[client(1)], [client(1, "Bob")], [client(1, "Bob"), client(2, "Bob")]]
    ):
        load(loader, 3 * batch_index, clients)
    links = row_multiset(warehouse.read(CLIENT.same_as), "x_client_rk", "client_rk")
    assert links.keys() == {(key(1), key(2)), (key(2), key(1))}


@pytest.mark.parametrize("end_deleted", [False, True])
def test_repeated_catch_ups_on_corrupt_vault_match_full_recompute(
    spark, messy, end_deleted
):
    incremental_warehouse, full_warehouse = (
        create_scratch_warehouse(spark, messy, *CLIENT.vault) for _ in range(2)
    )
    for minute in (0, 3):
        for warehouse in (incremental_warehouse, full_warehouse):
            VaultLoader(
                warehouse, safeguards=Safeguards(end_deleted=end_deleted)
            ).catch_up(run_at(minute))
        with full_warehouse.transaction() as tx:
            for layer in CLIENT.vault:
                ledger.invalidate_layer(tx, layer)
        assert minute or incremental_warehouse.view().parts(
            business_vault.pending_masters_table()
        )
    assert read_vault_rows(incremental_warehouse) == read_vault_rows(full_warehouse)


@pytest.mark.parametrize(
    "job", [records.hub_keys, records.change_events, records.absent_records]
)
def test_small_batch_does_not_shuffle_or_rewrite_full_table(
    spark, warehouse, tmp_path, job
):
    landing_path = str(tmp_path / "landing")
    for minute, ids in (
        (0, range(10 * LARGE_ROW_COUNT)),
        (3, range(-5, 5)),
        (1, range(-5, 5)),
    ):
        rows = [(at(minute), OID, *client(i * 7919, city=f"C{minute}")) for i in ids]
        make_df(spark, CLIENT.staging, rows).coalesce(1).write.mode("append").parquet(
            landing_path
        )
        with work_done(spark) as metrics:
            job(warehouse, stream_table(spark, landing_path, CLIENT.staging)).drain()
        assert (max(metrics["shuffled"], metrics["written"]) < 200) == (minute > 0)
