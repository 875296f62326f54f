"""Small synthetic tables covering data quality issues and edge cases.

Values are sampled from short lists, so ties, duplicates, nulls, cycles, incorrect flags and
boundary timestamps are common. The malformed CSV lines are intentional.
"""

import random
from datetime import date, datetime, timedelta
from hashlib import md5
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from vaultloom import CLIENT, Table
from vaultloom.learning.comparisons import REVIEWS
from vaultloom.model import GHOST_START, LOAD_RUNS, OPEN_END, SOURCE_TABLES
from vaultloom.queries.common import EVENTS
from vaultloom.queries.other_entities import ORDER_LINES, ORDERS
from vaultloom.sources.csv_files import lines_table

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

SOURCES = {3100915900: "front_desk", 7: "app", 8: "cards", 9: "empty"}
NAMES = [
    None,
    "",
    " ",
    "NA",
    "Ann",
    "ann",
    "Anna",
    "Ann  Lee",
    "ann lee ",
    "Zoé",
    "Zoé",
    "Яна",
    "Яня",
]
NAMES += [
    "a#b",
    "a",
    'Q "q", r',
    "x\\",
    "two\nlines",
    "cr\r\nlf",
    "🏠🏠",
    "🏠",
    "￮",
    "Bob",
    "Rob",
    "Eve",
]
PHONES = [None, "", "+1", "1", "+1 (2)", "12", "b#+1", "+3", "+4", "n/a"]
CITIES = [None, "", "Oslo", "oslo", "Rome", "#", "Ös"]
BIRTHDAYS = [
    None,
    date(1990, 1, 2),
    date(1990, 2, 1),
    date(812, 12, 31),
    date(2091, 5, 5),
]
AGES = [None, -5, 0, 34, 2**31 - 1]

PAST_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2023-10-31 23:59:00",
        "2023-11-01 00:00:00",
        "2024-03-10 02:30:00",
        "2024-03-10 02:30:20.5",
        "2024-05-31 23:59:00",
        "2024-06-01 00:00:00",
        "2024-06-01 00:00:00.000001",
        "2024-09-23 23:59:59",
        "2024-09-24 00:00:00",
        "2024-09-25 00:00:00",
        "2024-09-26 06:00:00",
    )
]
LATE_TIMESTAMPS = [datetime(2024, 4, 1), datetime(2024, 4, 2), PAST_TIMESTAMPS[7]]
PENDING_TIMESTAMPS = [
    datetime(2024, 9, 30, 6, 3),
    datetime(2024, 9, 30, 6, 3, 41, 500000),
    datetime(2024, 9, 30, 6, 9),
]
UNLOGGED_TIMESTAMP = datetime(2024, 9, 30, 6, 6)
CSV_RUN_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 5),
    datetime(2024, 9, 30, 6, 17, 52, 840000),
]

NUMBERS = [
    "",
    "NA",
    '"NA"',
    '""',
    "-0",
    "007",
    '"5"',
    "+5",
    " 5",
    "5 ",
    "1.0",
    "1e3",
    "٣",
    "2147483648",
    "9" * 19,
]
DATES = [
    "",
    "NA",
    "2024-02-29",
    '"1500-03-01"',
    "2023-02-29",
    "0000-01-01",
    "1990-1-2",
    "1990-01-02 ",
    "02.01.1990",
]
TEXTS = [
    "",
    "NA",
    "na",
    '"a,b"',
    '"a ""b"""',
    '""""',
    " x ",
    "+12",
    '"+12"',
    "+",
    "+1a",
    "x\\",
    "Я🏠",
    "a\rb",
]
TEXTS += ['a"b', '"a"b', '"open', "a,b"]


def _hash(*parts) -> str | None:
    return (
        None if None in parts else md5("#".join(map(str, parts)).encode()).hexdigest()
    )


def generate_messy_rows(seed: int) -> dict[Table, list[tuple]]:
    rng = random.Random(seed)
    choice, rand = rng.choice, rng.random
    business_keys = [
        (oid, id_) for oid in list(SOURCES)[:3] for id_ in (*range(1, 30), 2**40)
    ]
    keys = [_hash(id_, oid) for oid, id_ in business_keys]
    source_by_key = dict(zip(keys, (oid for oid, _ in business_keys), strict=True))

    def random_attributes() -> tuple:
        return tuple(
            choice(values) for values in (NAMES, PHONES, CITIES, BIRTHDAYS, AGES)
        )

    variants = {}
    for key in keys:
        base = random_attributes()
        alternate = random_attributes()
        variants[key] = [base, base, base, alternate, (*base[:2], *alternate[2:])]

    def random_audit_fields() -> tuple:
        time = choice(PAST_TIMESTAMPS)
        return f"run {time if rand() < 0.9 else choice(PAST_TIMESTAMPS)}", time

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 8)

    def random_snapshot() -> list[tuple]:
        sample_rates = {oid: choice([0.9, 0.9, 0.9, 0.3]) for oid in SOURCES}
        sampled_keys = [
            (oid, id_)
            for oid, id_ in business_keys
            for _ in range(choice([1] * 7 + [2]))
            if rand() < sample_rates[oid]
        ]
        rows = [
            (oid, id_, *choice(variants[_hash(id_, oid)]))
            for oid, id_ in sampled_keys
            if id_ % 9
        ]
        return rows + [
            (choice(list(SOURCES)[:3]), None, *random_attributes()) for _ in range(3)
        ]

    # These keys never appear in a snapshot. Most are soft-deleted, so a retention rule can purge some.
    absent_keys = {_hash(id_, oid) for oid, id_ in business_keys if id_ % 9 == 0}
    satellite = []
    for key in rng.sample(keys, 80):
        starts = sorted(rng.choices(PAST_TIMESTAMPS, k=choice([1, 1, 2, 3, 6])))
        for start in starts:
            values = choice(variants[key])
            is_current = int(start == starts[-1]) if rand() < 0.85 else choice([0, 1])
            oid = source_by_key[key] if rand() < 0.95 else 99
            hashdiff = _hash(*(values if rand() < 0.9 else random_attributes()))
            is_deleted = int(rand() < (0.8 if key in absent_keys else 0.25))
            satellite.append(
                (
                    *random_audit_fields(),
                    oid,
                    key,
                    start,
                    hashdiff,
                    is_current,
                    is_deleted,
                    *values,
                )
            )

    members = rng.sample(keys, 70)
    masters = [
        member if rand() < 0.4 else choice(keys[:8] if rand() < 0.3 else keys)
        for member in members
    ]
    for cycle in (slice(0, 2), slice(2, 7)):
        masters[cycle] = members[cycle][1:] + members[cycle][:1]

    def random_valid_to() -> datetime:
        return choice(
            [
                OPEN_END,
                OPEN_END,
                choice(PAST_TIMESTAMPS),
                choice(PAST_TIMESTAMPS) - timedelta(minutes=1),
            ]
        )

    timestamps = [GHOST_START, *PAST_TIMESTAMPS]
    starts = {
        (key, start)
        for key in rng.sample(keys, 65)
        for start in rng.sample(timestamps, choice([1, 3, 5]))
    }
    pit = [
        (
            *random_audit_fields(),
            key,
            start,
            random_valid_to(),
            start if rand() < 0.9 else choice(PAST_TIMESTAMPS),
        )
        for key, start in sorted(starts)
    ]
    dimension = [
        (*row[:4], choice([row[4], row[4], random_valid_to()]), *random_attributes())
        for row in rng.choices(pit, k=150)
    ]
    dimension += [
        (
            *random_audit_fields(),
            choice(keys),
            choice(PAST_TIMESTAMPS),
            random_valid_to(),
            *random_attributes(),
        )
        for _ in range(20)
    ]

    def random_csv_line() -> str:
        oid, id_ = choice(business_keys)
        valid_values = (oid, id_, "Ann", "+1", "Oslo", "1990-01-02", 34)
        edge_cases = (NUMBERS, NUMBERS, TEXTS, TEXTS, TEXTS, DATES, NUMBERS)
        fields = [
            choice(cases) if rand() < 0.2 else str(value)
            for value, cases in zip(valid_values, edge_cases, strict=True)
        ]
        return choice(
            [",".join(fields)] * 12
            + ["", ",".join(fields[:5]), "oid,id,name,phone,city,birthday,age"]
        )

    files = {
        f"{name} {number}+%.csv": time
        for number, time in enumerate(CSV_RUN_TIMESTAMPS)
        for name in ("a", "_b:")
    }
    vault_run_times = [*PAST_TIMESTAMPS, *LATE_TIMESTAMPS[:2], *PENDING_TIMESTAMPS]

    def random_event_time() -> datetime:
        return choice(PAST_TIMESTAMPS) + timedelta(
            seconds=choice([-1, 0, 0, 30, 59, 60, 86400])
        )

    def maybe_null(value):
        return value if rand() < 0.9 else None

    def random_order(n: int) -> tuple:
        customer = maybe_null(choice([1, 1, 1, 2, 3, n]))
        time = maybe_null(PAST_TIMESTAMPS[2] + timedelta(minutes=rng.randrange(300)))
        return n, customer, time, choice(["O", "O", "O", None]), choice(["1", "1", ""])

    def to_effectivity_row(satellite_row: tuple) -> tuple:
        return tuple(
            satellite_row[CLIENT.satellite.columns.index(name)]
            for name in CLIENT.effectivity.columns
        )

    return {
        SOURCE_TABLES: list(SOURCES.items()),
        LOAD_RUNS: [
            (f"run {time}", time, "vault", choice(PAST_TIMESTAMPS))
            for time in vault_run_times
        ]
        + [
            (
                f"run {CSV_RUN_TIMESTAMPS[0]}",
                CSV_RUN_TIMESTAMPS[0],
                "csv",
                PAST_TIMESTAMPS[0],
            ),
            ("other", UNLOGGED_TIMESTAMP, "Vault", PAST_TIMESTAMPS[0]),
        ],
        CLIENT.source: [
            (*row[1:], SOURCES[row[0]] if rand() < 0.95 else "App")
            for row in with_duplicates(random_snapshot())
        ],
        CLIENT.staging: with_duplicates(
            [
                (time, *row)
                for time in (*LATE_TIMESTAMPS, *PENDING_TIMESTAMPS, UNLOGGED_TIMESTAMP)
                for row in random_snapshot()
            ]
        ),
        CLIENT.hub: with_duplicates(
            [
                (*random_audit_fields(), oid, id_, _hash(id_, oid))
                for oid, id_ in rng.sample(business_keys, 78)
            ]
        ),
        CLIENT.satellite: with_duplicates(satellite),
        CLIENT.effectivity: with_duplicates(
            [to_effectivity_row(row) for row in satellite if rand() < 0.9]
        ),
        CLIENT.same_as: [
            (*random_audit_fields(), master, member)
            for master, member in zip(masters, members, strict=True)
        ],
        CLIENT.pit: pit,
        CLIENT.dimension: list(dict.fromkeys(dimension)),
        lines_table(CLIENT): [
            (name, n, time, random_csv_line())
            for name, time in files.items()
            for n in range(1, 120)
        ],
        REVIEWS: [
            (
                n,
                choice(keys),
                choice([*keys, "unknown"]),
                choice(PAST_TIMESTAMPS),
                choice([0, 1, None]),
            )
            for n in range(90)
        ],
        EVENTS: with_duplicates(
            [
                (n, maybe_null(rng.randrange(33)), maybe_null(random_event_time()))
                for n in range(600)
            ]
        ),
        ORDERS: [random_order(n) for n in range(400)],
        ORDER_LINES: [
            (
                rng.randrange(20),
                maybe_null(rng.randrange(4)),
                choice([None, *PAST_TIMESTAMPS[:2]]),
                n % 2,
                n % 5 or None,
            )
            for n in range(150)
        ],
    }


def write_tables(folder: Path, tables: dict[Table, list[tuple]]) -> str:
    for table, rows in tables.items():
        schema = pa.schema(
            [(name, ARROW_TYPES[type_]) for name, type_ in table.types.items()]
        )
        records = [dict(zip(table.columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table.name}.parquet"
        )
    return str(folder)


def write_messy_tables(folder: Path, seed: int) -> str:
    return write_tables(folder, generate_messy_rows(seed))
