"""Test reading and writing CSV files on disk. The client records and malformed lines are synthetic."""

import random
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    OID,
    at,
    client,
    make_df,
    row_multiset,
    run_at,
    settings,
    overwrite_table,
)
from vaultloom import CLIENT, CsvLoader
from vaultloom.model import FLOW_RUNS, SOURCE_TABLES
from vaultloom.operators.csv_records import parse_lines
from vaultloom.plans import csv_run
from vaultloom.sources.csv_files import lines_table, read_numbered_lines

HEADER = "oid,id,name,phone,city,birthday,age"
VALID_LINE = f"{OID},1,Ann,+79990001122,Oslo,1990-01-02,34"


def delivery(folder: Path, **files: str) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def read_output_lines(warehouse, table) -> list[str]:
    (part,) = warehouse.view().parts(table)
    paths = Path(part.path.removeprefix("file:")).glob("*.csv")
    return [line for path in paths for line in path.read_text().splitlines()]


REJECT_REASONS = {
    '1,2,"Lee, ""Jo""",NA,"",2024-02-29,-0': None,
    ",,,,,,": None,
    f'1,2,"{"x" * 50_000}{chr(34) * 20_000}",p,c,,': None,
    "1,2,a,p,c,2024-02-29": "fields",
    "1,2,a,p,c,2024-02-29,3,": "fields",
    '1,2,a"b,p,c,,': "fields",
    '1,2,"a" ,p,c,,': "fields",
    '1,2,"torn,p,c,,': "fields",
    "+1,x,a,p,c,x,x": "oid",
    "1,9223372036854775808,a,p,c,,": "id",
    "1, 2,a,p,c,,": "id",
    "1,2,a,p,c,2023-02-29,x": "birthday",
    "1,2,a,p,c,2024-2-9,": "birthday",
    "1,2,a,p,c,,2147483648": "age",
    "1,2,a,p,c,,3.0": "age",
}


def test_parse_lines_reports_first_matching_reject_reason(spark):
    texts = [*REJECT_REASONS, "", HEADER]
    lines_df = make_df(
        spark,
        lines_table(CLIENT),
        [("f", line_no, at(0), text) for line_no, text in enumerate(texts)],
    )
    parsed_df = parse_lines(lines_df)
    assert row_multiset(parsed_df, "line_text", "reason") == Counter(
        REJECT_REASONS.items()
    )
    assert row_multiset(
        parsed_df.filter("line_no = 0"), "id", *CLIENT.source_attributes
    ) == Counter([(2, 'Lee, "Jo"', None, None, date(2024, 2, 29), 0)])


@pytest.mark.parametrize(
    ("keep_plus_signs", "phone"), [(False, "79990001122"), (True, "+79990001122")]
)
def test_loader_timestamps_stages_and_quarantines_rows_and_logs_run(
    warehouse, tmp_path, keep_plus_signs, phone
):
    folder = delivery(
        tmp_path / "in", **{"a b": f"{HEADER}\r\n{VALID_LINE}\r\ntorn\r\n", "empty": ""}
    )
    CsvLoader(warehouse, keep_plus_signs=keep_plus_signs).run(folder, run_at(0.5))
    assert read_output_lines(warehouse, csv_run.timestamped_csv_table()) == [
        f"dttm,{HEADER}",
        f"2024-10-16 12:00:30.000000+00:00,{OID},1,Ann,{phone},Oslo,1990-01-02,34",
    ]
    assert row_multiset(warehouse.read(csv_run.csv_staging_table())) == Counter(
        [(at(0.5), OID, *client(1, phone=phone))]
    )
    quarantined_df = warehouse.read(csv_run.quarantine_table())
    assert row_multiset(quarantined_df, "file_name", "reason", "line_text") == Counter(
        [("a b.csv", "fields", "torn")]
    )
    assert row_multiset(warehouse.read(FLOW_RUNS)) == Counter(
        [("run-0.5", at(0.5), "csv")]
    )


def test_run_resumed_after_another_run_stages_its_files_exactly_once(
    warehouse, tmp_path
):
    loader = CsvLoader(warehouse)
    first_dir = delivery(tmp_path / "1", a=f"{VALID_LINE}\n{VALID_LINE}\n")
    second_dir = delivery(tmp_path / "2", a=VALID_LINE)
    for step in csv_run.STEPS:
        loader.run(first_dir, run_at(0), stop_after=step)
        loader.run(second_dir, run_at(5))
    assert row_multiset(warehouse.read(csv_run.csv_staging_table()), "dttm") == Counter(
        {(at(0),): 2, (at(5),): 1}
    )
    assert row_multiset(warehouse.read(FLOW_RUNS), "run_id") == Counter([("run-5",)])


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        name: "".join(f"{name}.csv {line_no}\n" for line_no in range(1, 400))
        for name in "ab"
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_df = read_numbered_lines(
            spark, delivery(tmp_path / "in", **files), at(0)
        )
        lines = row_multiset(numbered_df, "file_name", "line_no", "line_text")
    assert lines.total() == 2 * 399
    assert all(text == f"{name} {line_no}" for name, line_no, text in lines)


def test_export_round_trips_special_characters(warehouse):
    rng = random.Random(0)
    fragments = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "NA",
        "null",
        "+",
        "é",
        "🏠",
        " ",
        "﻿",
        "\0",
        "a",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(1, 6)))

    rows = [
        client(id_, random_text(), random_text(), random_text()) for id_ in range(3000)
    ] + [client(None, None, None, None, None, None)]
    overwrite_table(warehouse, SOURCE_TABLES, [(OID, "desk")])
    overwrite_table(warehouse, CLIENT.source, [(*row, "desk") for row in rows])
    for minute in (0, 5):
        csv_run.export_source(warehouse, at(minute))
    assert row_multiset(warehouse.read(csv_run.csv_export_table())) == Counter(
        (at(5), OID, *row) for row in rows
    )
