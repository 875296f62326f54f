"""Tests for the tables written by raw vault load variants, repair jobs and publishing jobs."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from tests.support import (
    assert_same,
    at,
    client,
    connect,
    land,
    row_multiset,
    run_at,
    read_vault_rows,
)
from vaultloom import CLIENT, VaultLoader
from vaultloom.functions.instants import timestamp_literal
from vaultloom.marts.as_of import source_as_of
from vaultloom.model import GHOST_START
from vaultloom.operators.relational import union_by_name
from vaultloom.operators.staging import dedupe_records
from vaultloom.plans import publishing, raw_vault_variants, repairs
from vaultloom.quality import audits
from vaultloom.queries.common import NEXT_RUN, get_last_vault_run
from vaultloom.queries.upkeep import ROLLBACK_CUT
from vaultloom.sources.csv_files import lines_table
from vaultloom.sources.table_folder import read_table

CONTENT_COLUMNS = ["client_rk", *CLIENT.satellite_attributes]


def live(warehouse):
    return warehouse.read(CLIENT.satellite).filter("actual_flg = 1 AND delete_flg = 0")


def read_current_rows(warehouse, keys):
    return (
        warehouse.read(CLIENT.satellite)
        .filter("actual_flg = 1")
        .join(keys, "client_rk", "left_semi")
    )


def test_validation_accepts_or_quarantines_every_row(stored):
    publishing.validate_staging(stored)
    combined_df = union_by_name(
        stored.read(publishing.accepted_rows_table()),
        stored.read(publishing.staging_quarantine_table()),
    )
    assert_same(combined_df.drop("reason"), stored.read(CLIENT.staging))


def test_exact_load_writes_one_current_row_per_change_and_is_idempotent(
    spark, messy, stored
):
    run = get_last_vault_run(spark, messy)
    changes_df = raw_vault_variants.load_exact_changes(stored, run)
    actual = row_multiset(
        read_current_rows(stored, changes_df),
        "client_rk",
        "dataflow_id",
        "valid_from_dttm",
        "delete_flg",
    )
    change_kinds = row_multiset(changes_df, "client_rk", "change_kind")
    assert actual == Counter(
        (key, run.run_id, run.execution_date, int(kind == "deleted"))
        for key, kind in change_kinds
    )
    assert raw_vault_variants.load_exact_changes(stored, run).isEmpty()


def test_csv_delta_adds_keys_and_versions_once(spark, messy, stored):
    lines_df = read_table(spark, messy, lines_table(CLIENT))
    initial_hub_count = stored.read(CLIENT.hub).count()
    changes_df = raw_vault_variants.load_csv_delta(stored, lines_df, NEXT_RUN)
    expected = row_multiset(changes_df, "client_rk", *CLIENT.source_attributes)
    assert (
        row_multiset(read_current_rows(stored, changes_df), *CONTENT_COLUMNS)
        == expected
    )
    assert (
        stored.read(CLIENT.hub).count()
        == initial_hub_count + changes_df.filter("new_hub_key").count()
    )
    assert raw_vault_variants.load_csv_delta(stored, lines_df, NEXT_RUN).isEmpty()


def test_late_snapshots_preserve_active_row_attributes(stored):
    active_rows_before = row_multiset(live(stored), *CONTENT_COLUMNS)
    inserted_df = raw_vault_variants.load_late_snapshots(stored, NEXT_RUN)
    version_cols = ["client_rk", "valid_from_dttm", "hashdiff_key", "delete_flg"]
    assert row_multiset(inserted_df, *version_cols) <= row_multiset(
        stored.read(CLIENT.satellite), *version_cols
    )
    assert row_multiset(live(stored), *CONTENT_COLUMNS) == active_rows_before


def test_late_snapshot_is_applied_without_affecting_other_snapshots(warehouse):
    loader = VaultLoader(warehouse)
    loader.create_tables()
    snapshots = {
        0: [client(1), client(2), client(3), client(4)],
        6: [client(1), client(2), client(3, city="Rome"), client(5)],
        3: [
            client(1, city="Bern"),
            client(3, city="Riga"),
            client(4),
            client(5),
            client(6),
        ],
    }
    for minute, clients in snapshots.items():
        land(warehouse, minute, clients)
        loader.backfill()
    raw_vault_variants.load_late_snapshots(warehouse, run_at(9))

    satellite_df = warehouse.read(CLIENT.satellite)
    for minute, clients in snapshots.items():
        as_of_df = source_as_of(satellite_df, warehouse.read(CLIENT.hub), at(minute))
        assert row_multiset(as_of_df, *CLIENT.source_attributes) == Counter(
            row[1:] for row in clients
        )
    assert audits.wrong_flags(satellite_df).isEmpty()
    assert raw_vault_variants.load_late_snapshots(warehouse, run_at(9)).isEmpty()


def test_rebuilt_satellite_has_valid_flags_and_matches_latest_snapshot_count(stored):
    repairs.rebuild_satellite(stored, NEXT_RUN)
    latest_snapshot_df = stored.read(
        CLIENT.staging, stored.view().partitions(CLIENT.staging)[-1:]
    )
    assert audits.wrong_flags(stored.read(CLIENT.satellite)).isEmpty()
    assert live(stored).count() == dedupe_records(latest_snapshot_df).count()


def test_repair_passes_audits_and_is_idempotent(stored):
    repairs.repair_satellite(stored)
    repaired_df = stored.read(CLIENT.satellite)
    assert audits.wrong_flags(repaired_df).isEmpty()
    assert audits.find_hashdiff_mismatches(repaired_df).isEmpty()
    repairs.repair_satellite(stored)
    assert_same(stored.read(CLIENT.satellite), repaired_df)


def test_rebuilt_pit_matches_dimension_plus_one_ghost_record_per_master(stored):
    repairs.rebuild_dimension(stored, NEXT_RUN)
    interval_cols = ["client_rk", "valid_from_dttm", "valid_to_dttm"]
    dimension_rows = row_multiset(stored.read(CLIENT.dimension), *interval_cols)
    earliest_start_by_key = {
        key: start for key, start, _ in sorted(dimension_rows, reverse=True)
    }
    ghost_rows = Counter(
        (key, GHOST_START, start - timedelta(minutes=1))
        for key, start in earliest_start_by_key.items()
    )
    assert (
        row_multiset(stored.read(CLIENT.pit), *interval_cols)
        == dimension_rows + ghost_rows
    )


def test_end_deleted_masters_closes_dimension_intervals(stored):
    initial_count = stored.read(CLIENT.dimension).count()
    closed_df = repairs.end_deleted_masters(stored, NEXT_RUN)
    affected_df = stored.read(CLIENT.dimension).join(
        closed_df, ["client_rk", "valid_from_dttm"], "left_semi"
    )
    assert set(row_multiset(affected_df, "valid_to_dttm")) == {
        (NEXT_RUN.execution_date,)
    }
    assert stored.read(CLIENT.dimension).count() == initial_count


def test_rollback_is_idempotent_and_covers_all_raw_vault_tables(stored):
    repairs.roll_back_raw_vault(stored, ROLLBACK_CUT)
    rows_after_rollback = read_vault_rows(stored)
    for table, time_col in (
        (CLIENT.hub, "dataflow_dttm"),
        (CLIENT.effectivity, "valid_from_dttm"),
    ):
        assert (
            stored.read(table)
            .filter(F.col(time_col) > timestamp_literal(ROLLBACK_CUT))
            .isEmpty()
        )
    repairs.roll_back_raw_vault(stored, ROLLBACK_CUT)
    assert read_vault_rows(stored) == rows_after_rollback


def test_rolled_back_run_can_be_reloaded(warehouse):
    loader = VaultLoader(warehouse)
    loader.create_tables()
    land(warehouse, 0, [client(1), client(2, "Bob")])
    land(warehouse, 3, [client(1, city="Rome"), client(3, "Eve")])
    loader.backfill()
    rows_before_rollback = read_vault_rows(warehouse)
    repairs.roll_back_raw_vault(warehouse, at(0))
    assert live(warehouse).count() == warehouse.read(CLIENT.satellite).count() == 2
    assert loader.backfill() == [run_at(3)]
    assert read_vault_rows(warehouse) == rows_before_rollback


def test_crosswalk_read_prunes_partitions_by_source(messy, stored):
    publishing.publish_crosswalk(stored)
    app_crosswalk_df = stored.read(publishing.crosswalk_table(), ["app"])
    assert all("part=app" in path for path in app_crosswalk_df.inputFiles())
    assert app_crosswalk_df.count() == len(
        connect(messy).sql(
            "SELECT DISTINCT hub_key FROM client_hub WHERE source_system_dk = 7"
        )
    )


def test_rematching_upserts_new_masters_into_same_as_link(stored):
    original_links = dict(
        row_multiset(stored.read(CLIENT.same_as), "x_client_rk", "client_rk").keys()
    )
    updated_links = dict(
        row_multiset(
            repairs.merge_current_masters(stored, NEXT_RUN),
            "x_client_rk",
            "new_master_rk",
        ).keys()
    )
    assert row_multiset(
        stored.read(CLIENT.same_as), "x_client_rk", "client_rk"
    ) == Counter((original_links | updated_links).items())
