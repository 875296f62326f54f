"""Tests for reports and repairs on small datasets with hand-computed results. All client data is synthetic."""

from collections import Counter
from datetime import date

import pytest

from tests.messy_tables import write_tables
from tests.support import OID, at, make_df, key, row_multiset, run_at
from vaultloom import CLIENT
from vaultloom.matching import relink
from vaultloom.model import LOAD_RUNS, OPEN_END, SOURCE_TABLES
from vaultloom.plans.relationships import RelationshipLoader
from vaultloom.queries.catalog import QUERIES
from vaultloom.queries.common import EVENTS
from vaultloom.queries.identities import BIRTHDAY, PLACEHOLDER_BIRTHDAYS
from vaultloom.session import create_literal_df

ANN, TWIN, BOB = key(1), key(2), key(3)


def version(
    hub_key,
    minute=0,
    name="Ann",
    phone="+1",
    city="Oslo",
    born=1990,
    actual=1,
    deleted=0,
) -> tuple:
    return (
        "r",
        at(minute),
        OID,
        hub_key,
        at(minute),
        "h",
        actual,
        deleted,
        name,
        phone,
        city,
        date(born, 1, 1),
        30,
    )


def interval(master_key, start_minute, end_minute, name="Ann") -> tuple:
    valid_to = OPEN_END if end_minute is None else at(end_minute)
    return (
        "r",
        at(start_minute),
        master_key,
        at(start_minute),
        valid_to,
        name,
        "+1",
        "Oslo",
        date(1990, 1, 1),
        30,
    )


@pytest.fixture(scope="module")
def story(tmp_path_factory):
    """Write sample vault tables for two clients and return their directory.

    Ann gets a duplicate record at minute 10 and moves to Rome at minute 20; the dimension is missing the move.
    Bob is deleted at minute 10 and reinserted at minute 30; both rows are flagged current and the dimension has a gap.
    """
    versions = [
        version(ANN, actual=0),
        version(ANN, 20, city="Rome"),
        version(TWIN, 10, born=1991),
    ]
    versions += [
        version(BOB, 0, "Bob", actual=0),
        version(BOB, 10, "Bob", deleted=1),
        version(BOB, 30, "Bob"),
    ]
    intervals = [interval(ANN, 0, 9), interval(ANN, 10, None)]
    intervals += [interval(BOB, 0, 9, "Bob"), interval(BOB, 30, None, "Bob")]
    tables = {
        SOURCE_TABLES: [(OID, "front_desk")],
        LOAD_RUNS: [("last", at(60), "vault", at(60))],
        CLIENT.hub: [("r", at(0), OID, id_, key(id_)) for id_ in (1, 2, 3)],
        CLIENT.satellite: versions,
        CLIENT.effectivity: [
            (*row[:2], "h", row[3], row[7], row[6], OID, row[4]) for row in versions
        ],
        CLIENT.same_as: [
            ("r", at(0), master, member)
            for master, member in ((ANN, ANN), (ANN, TWIN), (BOB, BOB))
        ],
        CLIENT.pit: [(*row[:5], row[3]) for row in intervals],
        CLIENT.dimension: intervals,
        EVENTS: [(1, 1, at(5)), (2, 2, at(25)), (3, 3, at(40))],
    }
    return write_tables(tmp_path_factory.mktemp("story"), tables)


EXPECTED_RESULTS = {
    "events_restated": (
        "event_id old_client_city_desc client_city_desc valid_from_dttm",
        [(2, "Oslo", "Rome", at(20))],
    ),
    "events_dim_as_of": (
        "event_id master_rk valid_from_dttm",
        [(1, ANN, at(0)), (2, ANN, at(10)), (3, BOB, at(30))],
    ),
    "dim_condensed": (
        "client_rk valid_from_dttm",
        [(ANN, at(0)), (BOB, at(0)), (BOB, at(30))],
    ),
    "client_golden_record": (
        "client_rk client_city_desc member_count",
        [(ANN, "Rome", 2), (BOB, "Oslo", 1)],
    ),
    "client_change_feed": (
        "client_rk attribute_name old_value new_value",
        [(ANN, "city", "Oslo", "Rome")],
    ),
    "client_active_periods": (
        "client_rk active_from active_until version_count",
        [
            (ANN, at(0), None, 2),
            (TWIN, at(10), None, 1),
            (BOB, at(0), at(10), 1),
            (BOB, at(30), None, 1),
        ],
    ),
    "sat_flag_audit": ("client_rk problem actual_rows", [(BOB, "several", 2)] * 2),
    "interval_audit": (
        "table_name client_rk problem",
        [("client_pit", BOB, "gap"), ("client_dim", BOB, "gap")],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_returns_expected_rows(spark, story, name):
    columns, expected = EXPECTED_RESULTS[name]
    assert row_multiset(QUERIES[name](spark, story), *columns.split()) == Counter(
        expected
    )


def links(spark, **masters: str):
    return make_df(
        spark,
        CLIENT.same_as,
        [("r", at(0), master, member) for member, master in masters.items()],
    )


def test_splits_rare_placeholder_but_not_duplicates_or_frequent_clients(spark):
    placeholder_rows = [
        version(f"s{n}", n, "Walk-in", "0", born=1950 + n) for n in range(6)
    ]
    duplicate_rows = [version("t0", name="Tia"), version("t1", 1, "Tia")]
    frequent_client_rows = [version(f"r{n}", name="Rex") for n in range(200)]
    unique_rows = [version(f"o{n}", name=f"N{n}") for n in range(392)]
    same_as_df = links(spark, t0="t0", t1="t0", **{f"s{n}": "s0" for n in range(6)})

    def get_reassignments(rows):
        satellite_df = make_df(spark, CLIENT.satellite, rows)
        placeholders = relink.find_placeholders(
            satellite_df, BIRTHDAY, PLACEHOLDER_BIRTHDAYS
        )
        return row_multiset(
            relink.split_placeholders(satellite_df, same_as_df, placeholders)
        )

    assert get_reassignments(
        placeholder_rows + duplicate_rows + frequent_client_rows + unique_rows
    ) == Counter((f"s{n}", "s0", f"s{n}") for n in range(1, 6))
    assert not get_reassignments(duplicate_rows + unique_rows[:8])


def test_relationship_loader_deduplicates_keys_and_quarantines_null_keys(
    spark, warehouse
):
    loader = RelationshipLoader(
        warehouse, "visit", {"guest": "who", "room": "place"}, source_key=9
    )
    batches = {0: [(1, 5), (1, 5), (2, None)], 3: [(1, 5), (1, 6)]}
    for minute in (0, 3, 0):
        loader.run(
            create_literal_df(spark, batches[minute], "who long, place long"),
            run_at(minute),
        )
    guest_keys, room_keys = (
        row_multiset(warehouse.read(hub), hub.columns[3], "hub_key")
        for hub in loader.hubs
    )
    assert (guest_keys.total(), room_keys.total()) == (1, 2)
    guest_keys = dict(guest_keys.keys())
    room_keys = dict(room_keys.keys())
    expected = Counter(
        [("run-0", guest_keys[1], room_keys[5]), ("run-3", guest_keys[1], room_keys[6])]
    )
    assert (
        row_multiset(warehouse.read(loader.link), "dataflow_id", "guest_rk", "room_rk")
        == expected
    )
    assert row_multiset(warehouse.read(loader.set_aside)) == Counter(
        [("run-0", at(0), 2, None)]
    )
