"""Tests for the load rules on small scenarios with hand-computed results. All client data is synthetic."""

from collections import Counter
from datetime import date

import pytest

from tests.support import (
    at,
    client,
    make_df,
    key,
    load,
    row_multiset,
    run_at,
    overwrite_table,
    read_vault_rows,
)
from vaultloom import CLIENT, Attribute, Entity, Safeguards, VaultLoader, Warehouse
from vaultloom.model import GHOST_START, OPEN_END
from vaultloom.operators.staging import with_hashes
from vaultloom.plans.business_vault import write_dimension, write_pit
from vaultloom.plans.steps import incomplete_sources_table

NAME, PHONE, CITY = CLIENT.satellite_attributes[:3]


def versions(warehouse, *extra_cols):
    return row_multiset(
        warehouse.read(CLIENT.satellite),
        "client_rk",
        "valid_from_dttm",
        "actual_flg",
        "delete_flg",
        *extra_cols,
    )


def links(warehouse):
    return dict(
        row_multiset(warehouse.read(CLIENT.same_as), "x_client_rk", "client_rk").keys()
    )


def intervals(warehouse, table, *extra_cols):
    return row_multiset(
        warehouse.read(table),
        "client_rk",
        "valid_from_dttm",
        "valid_to_dttm",
        *extra_cols,
    )


@pytest.fixture(scope="module")
def five_runs(spark, tmp_path_factory):
    """Load duplicates, a city change, a delete and reinsert, a merge, a no-op run, and a master's phone change."""
    loader = VaultLoader(Warehouse(spark, str(tmp_path_factory.mktemp("story"))))
    client_1 = client(1, "Ann", "+1", "Oslo")
    client_3 = client(3, "Ann", "+1", "Bern")
    client_4 = client(4, "Eve", "+4", "Rome")
    client_5 = client(5, "Eve", "+4", "Riga")
    merged_client_2 = client(2, "Ann", "+1", "Kiel")
    snapshots = {
        0: [client_1, client(2, "Bob", "+2", "Kiel"), client_3, client_4],
        3: [client_1, client(2, "Bob", "+2", "Oslo"), client_3, client_5],
        6: [client_1, merged_client_2, client_3, client_4, client_5],
        9: [client_1, merged_client_2, client_3, client_4, client_5],
        12: [
            client(1, "Ann", "+9", "Oslo"),
            merged_client_2,
            client_3,
            client_4,
            client_5,
        ],
    }
    states = {}
    for minute, clients in snapshots.items():
        load(loader, minute, clients)
        states[minute] = read_vault_rows(loader.warehouse)
    return loader.warehouse, states


def test_hub_inserts_each_key_once(five_runs):
    _, states = five_runs
    assert [state["client_hub"].total() for state in states.values()] == [4, 5, 5, 5, 5]


def test_satellite_records_updates_deletes_and_reinserts(five_runs):
    assert versions(five_runs[0], CITY) == Counter(
        [
            (key(1), at(0), 0, 0, "Oslo"),
            (key(1), at(12), 1, 0, "Oslo"),
            (key(2), at(0), 0, 0, "Kiel"),
            (key(2), at(3), 0, 0, "Oslo"),
            (key(2), at(6), 1, 0, "Kiel"),
            (key(3), at(0), 1, 0, "Bern"),
            (key(4), at(0), 0, 0, "Rome"),
            (key(4), at(3), 0, 1, "Rome"),
            (key(4), at(6), 1, 0, "Rome"),
            (key(5), at(3), 1, 0, "Riga"),
        ]
    )


def test_effectivity_satellite_matches_satellite_without_attributes(five_runs):
    warehouse, _ = five_runs
    without_attributes = row_multiset(
        warehouse.read(CLIENT.satellite), *CLIENT.effectivity.columns
    )
    assert row_multiset(warehouse.read(CLIENT.effectivity)) == without_attributes


def test_unchanged_snapshot_is_noop(five_runs):
    _, states = five_runs
    assert states[9] == states[6]


def test_members_stay_linked_when_master_phone_changes(five_runs):
    assert links(five_runs[0]) == {
        key(1): key(1),
        key(2): key(1),
        key(3): key(1),
        key(4): key(4),
        key(5): key(4),
    }


def test_dimension_interval_uses_attributes_of_member_that_opened_it(five_runs):
    warehouse, _ = five_runs
    assert intervals(warehouse, CLIENT.dimension, NAME, PHONE, CITY) == Counter(
        [
            (key(1), at(0), at(5), "Ann", "+1", "Oslo"),
            (key(1), at(6), at(11), "Ann", "+1", "Kiel"),
            (key(1), at(12), OPEN_END, "Ann", "+9", "Oslo"),
            (key(2), at(0), at(2), "Bob", "+2", "Kiel"),
            (key(2), at(3), at(6), "Bob", "+2", "Oslo"),
            (key(4), at(0), at(2), "Eve", "+4", "Rome"),
            (key(4), at(3), at(5), "Eve", "+4", "Riga"),
            (key(4), at(6), OPEN_END, "Eve", "+4", "Rome"),
        ]
    )
    ghost_records = Counter(
        (key(client_id), GHOST_START, at(-1)) for client_id in (1, 2, 4)
    )
    assert (
        intervals(warehouse, CLIENT.pit)
        == intervals(warehouse, CLIENT.dimension) + ghost_records
    )


def test_hashes_match_stored_format(spark):
    edge_case_client = client(1, "Zoé", "+1", "a#b", date(812, 3, 4), -1)
    rows = [
        (at(0), 3515641477, *edge_case_client),
        (at(0), 1, *client(None, city=None)),
    ]
    hashed_df = with_hashes(make_df(spark, CLIENT.staging, rows))
    assert row_multiset(hashed_df, "client_rk", "hashdiff_key") == Counter(
        [
            ("7870b9633ba4a61572686cf07f13043b", "48f63a4c61543fff399427454657b8d3"),
            (None, None),
        ]
    )


@pytest.fixture(scope="module", params=[False, True], ids=["standard", "safeguarded"])
def pitfalls(request, spark, tmp_path_factory):
    """Load two runs with a master swap, a duplicate ID, a null-masked change, a deletion and an unmatchable client."""
    safeguards = (
        Safeguards(dedupe=True, null_token="^", end_deleted=True)
        if request.param
        else Safeguards()
    )
    loader = VaultLoader(
        Warehouse(spark, str(tmp_path_factory.mktemp("pitfalls"))),
        safeguards=safeguards,
    )
    common_rows = [
        client(8, "Twin", "+8", "Oslo"),
        client(8, "Twin", "+8", "Rome"),
        client(11, None),
        client(None),
    ]
    load(
        loader,
        0,
        [
            *common_rows,
            client(6, "A"),
            client(7, "B"),
            client(9, "Nil", age=None),
            client(10, "Gone"),
        ],
    )
    load(
        loader,
        0.5,
        [
            *common_rows,
            client(6, "C"),
            client(7, "C"),
            client(9, "Nil", city="Rome", age=None),
        ],
    )
    return loader.warehouse, request.param


def get_client_rows(rows, client_id):
    return sorted(row[1:] for row in rows.elements() if row[0] == key(client_id))


def test_clients_updated_to_same_identity_become_each_others_master(pitfalls):
    master_by_key = links(pitfalls[0])
    assert (master_by_key[key(6)], master_by_key[key(7)]) == (key(7), key(6))


def test_runs_under_a_minute_apart_invert_validity_interval(pitfalls):
    assert (at(0), at(-0.5)) in get_client_rows(
        intervals(pitfalls[0], CLIENT.dimension), 6
    )


def test_client_with_null_name_is_never_linked(pitfalls):
    warehouse, _ = pitfalls
    assert get_client_rows(versions(warehouse), 11) == [(at(0), 1, 0)]
    assert key(11) not in links(warehouse)


def test_duplicate_id_has_current_version_only_if_deduplicated(pitfalls):
    warehouse, safeguarded = pitfalls
    expected = [(at(0), 1, 0)] if safeguarded else [(at(0), 0, 0)] * 2
    assert get_client_rows(versions(warehouse), 8)[:2] == expected
    assert (
        len(get_client_rows(intervals(warehouse, CLIENT.dimension), 8)) == safeguarded
    )


def test_change_in_row_with_null_is_detected_only_with_null_token(pitfalls):
    warehouse, safeguarded = pitfalls
    assert len(get_client_rows(versions(warehouse), 9)) == (2 if safeguarded else 1)


def test_deletion_end_dates_dimension_row_only_with_end_deleted(pitfalls):
    warehouse, safeguarded = pitfalls
    assert get_client_rows(versions(warehouse), 10) == [(at(0), 0, 0), (at(0.5), 1, 1)]
    assert get_client_rows(intervals(warehouse, CLIENT.dimension), 10) == [
        (at(0), at(0.5) if safeguarded else OPEN_END)
    ]


def test_master_with_only_deleted_versions_is_end_dated(warehouse):
    load_metadata = ("old", at(0))
    overwrite_table(
        warehouse, CLIENT.pit, [(*load_metadata, "k", at(0), OPEN_END, at(0))]
    )
    overwrite_table(warehouse, CLIENT.same_as, [(*load_metadata, "k", "k")])
    overwrite_table(
        warehouse,
        CLIENT.satellite,
        [(*load_metadata, 1, "k", at(0), None, 1, 1, *client(1)[1:])],
    )
    with warehouse.transaction() as tx:
        write_pit(tx, run_at(9))
    end_dated_row = ("run-9", at(9), "k", at(0), at(9), at(0))
    assert row_multiset(tx.read(CLIENT.pit)) == Counter([end_dated_row])
    assert row_multiset(tx.changes(CLIENT.pit)) == Counter([(*end_dated_row, "end")])


def test_dimension_skips_new_ghost_records_but_end_dates_existing_ones(warehouse):
    load_metadata = ("old", at(0))
    attributes = client(1)[1:]
    VaultLoader(warehouse).create_tables()
    overwrite_table(
        warehouse,
        CLIENT.pit,
        [(*load_metadata, master, GHOST_START, at(-1), GHOST_START) for master in "ab"],
    )
    overwrite_table(
        warehouse,
        CLIENT.dimension,
        [(*load_metadata, "a", GHOST_START, OPEN_END, *attributes)],
    )
    with warehouse.transaction() as tx:
        write_dimension(tx, run_at(9))
    assert row_multiset(tx.read(CLIENT.dimension)) == Counter(
        [("run-9", at(9), "a", GHOST_START, at(-1), *attributes)]
    )


def test_source_guard_skips_deletions_only_when_most_keys_are_missing(warehouse):
    loader = VaultLoader(warehouse, safeguards=Safeguards(guard_sources=True))
    clients = [client(client_id, f"Name {client_id}") for client_id in range(4)]
    load(loader, 0, clients)
    load(loader, 3, clients[:1])
    assert versions(warehouse).total() == 4
    load(loader, 6, clients[:2])
    for table in (CLIENT.satellite, CLIENT.effectivity):
        deletions_df = warehouse.read(table).filter("delete_flg = 1")
        assert row_multiset(deletions_df, "client_rk", "valid_from_dttm") == Counter(
            [(key(2), at(6)), (key(3), at(6))]
        )
        report_df = warehouse.read(incomplete_sources_table(table))
        assert row_multiset(
            report_df, "execution_date", "live_keys", "absent_keys"
        ) == Counter([(at(3), 4, 3)])


def test_placeholder_identity_does_not_link_clients(warehouse):
    loader = VaultLoader(
        warehouse, safeguards=Safeguards(placeholders=[("Walk-in", "+0")])
    )
    load(
        loader,
        0,
        [client(1, "Walk-in", "+0"), client(2, "Walk-in", "+0"), client(3), client(4)],
    )
    master_key = min(key(3), key(4))
    assert links(warehouse) == {
        key(1): key(1),
        key(2): key(2),
        key(3): master_key,
        key(4): master_key,
    }
    assert row_multiset(warehouse.read(CLIENT.dimension), NAME) == Counter(
        {("Walk-in",): 2, ("Ann",): 1}
    )


def test_custom_entity_follows_same_load_rules(warehouse):
    attributes = (
        Attribute("vat", "string", "vat_no", "vat_no"),
        Attribute("rating", "int", "rating_no", "stars"),
    )
    vendor = Entity("vendor", attributes, identity=("vat",), id_type="string")
    loader = VaultLoader(warehouse, vendor)
    load(loader, 0, [("a", "V1", 3)])
    load(loader, 3, [("a", "V1", 3), ("b", "V1", 5)])
    dimension_df = warehouse.read(vendor.dimension)
    assert row_multiset(
        dimension_df, "vendor_rk", "valid_from_dttm", "valid_to_dttm", "stars"
    ) == Counter([(key("a"), at(0), at(2), 3), (key("a"), at(3), OPEN_END, 5)])
