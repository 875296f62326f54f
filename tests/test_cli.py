"""Test the CLI commands as a scheduler would invoke them. The client record in the CSV is synthetic."""

import pytest

from tests.support import OID, at, client, connect, make_df, read_vault_rows
from vaultloom import CLIENT, Attribute, Entity, cli
from vaultloom.plans.csv_run import csv_staging_table
from vaultloom.plans.publishing import crosswalk_table
from vaultloom.queries.catalog import QUERIES

VENDOR = Entity(
    "vendor", (Attribute("vat", "string", "vat_no", "vat_no"),), identity=("vat",)
)


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def build_attach_args(folder: str, *table_names: str) -> list[str]:
    return [
        arg
        for name in table_names
        for arg in ("--attach", name, f"{folder}/{name}.parquet")
    ]


def test_list_prints_every_query(command, capsys):
    command("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_writes_result_to_parquet(spark, command, small, tmp_path):
    command(
        "query",
        "snapshot_hash_keys",
        "--folder",
        small,
        "--output",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        connect(small).view("client_ods")
    )


def test_initializes_and_loads_warehouse_end_to_end(
    command, warehouse, small, tmp_path, capsys
):
    warehouse_args = ("--warehouse", warehouse.location)
    command(
        "init",
        *warehouse_args,
        *build_attach_args(small, "client_source", "source_tables"),
    )
    command(
        "run",
        *warehouse_args,
        "--run-id",
        "first",
        "--run-time",
        "2024-10-01T03:00:00+03:00",
        "--dedupe",
    )
    latest_valid_from = (
        warehouse.read(CLIENT.dimension)
        .selectExpr("string(max(valid_from_dttm))")
        .first()[0]
    )
    assert latest_valid_from == "2024-10-01 00:00:00"
    command("status", *warehouse_args)
    assert (
        f"The run at {latest_valid_from} is finished.\nclient_dim "
        in capsys.readouterr().out
    )

    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "clients.csv").write_text(f"{OID},1,Ann,+1,Oslo,1990-01-02,34\n")
    second_run_args = ("--run-id", "second", "--run-time", "2024-10-01T00:05")
    command("ingest-csv", *warehouse_args, "--folder", input_dir, *second_run_args)
    command("upsert-csv", *warehouse_args, "--folder", input_dir, *second_run_args)
    command("catch-up", *warehouse_args, *second_run_args)
    assert warehouse.read(csv_staging_table()).count() == 1
    assert (
        warehouse.read(CLIENT.dimension)
        .filter("dataflow_id = 'second' AND client_name_desc = 'Ann'")
        .count()
        == 1
    )

    command("obsolete", *warehouse_args)
    assert f"{warehouse.location}/client_dim/" in capsys.readouterr().out


def test_attaches_repairs_and_maintains_corrupted_vault(
    spark, command, warehouse, messy, tmp_path
):
    warehouse_args = ("--warehouse", warehouse.location)
    command(
        "init",
        *warehouse_args,
        *build_attach_args(
            messy, "source_tables", "client_ods", *(t.name for t in CLIENT.vault)
        ),
    )
    fail_on_args = ("--fail-on", "sat_flags", "hashdiffs", "dim_against_pit")
    with pytest.raises(SystemExit, match="dim_against_pit, hashdiffs, sat_flags"):
        command("audit", *warehouse_args, *fail_on_args)
    repair_run_args = ("--run-id", "mend", "--run-time", "2024-10-01")
    command("unlink", *warehouse_args, *repair_run_args, "--placeholder", "NA", "n/a")
    command("repair", *warehouse_args, *repair_run_args)
    command("audit", *warehouse_args, *fail_on_args)

    repaired_rows = read_vault_rows(warehouse)
    for job in ("validate", "publish", "compact"):
        command(job, *warehouse_args)
    command("archive", *warehouse_args, "--time", "2024-06-01")
    command(
        "dimension",
        *warehouse_args,
        "--time",
        "2024-10-01",
        "--output",
        tmp_path / "clients",
    )
    assert read_vault_rows(warehouse) == repaired_rows
    assert warehouse.read(crosswalk_table()).count() == len(repaired_rows["client_hub"])
    assert spark.read.parquet(str(tmp_path / "clients")).count() == len(
        {row[2] for row in repaired_rows["client_dim"]}
    )


def test_follow_streams_landing_folder_in_micro_batches(
    spark, command, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    for ids in ([1, 2], [2, 3]):
        rows = [(at(0), OID, *client(id_)) for id_ in ids]
        make_df(spark, CLIENT.staging, rows).coalesce(1).write.mode("append").parquet(
            str(landing_dir)
        )
    options = ("--folder", landing_dir, "--keep", "hub-keys", "--files-per-batch", 1)
    command("follow", "--warehouse", warehouse.location, *options)
    assert sorted(row.client_rk for row in warehouse.read(CLIENT.hub).collect()) == [
        1,
        2,
        3,
    ]


def test_commands_support_custom_entities(command, warehouse):
    warehouse_args = (
        "--warehouse",
        warehouse.location,
        "--entity",
        f"{__name__}:VENDOR",
    )
    with pytest.raises(SystemExit, match="vendor_source"):
        command("init", *warehouse_args, "--attach", "client_source", "anywhere")
    command("init", *warehouse_args)
    assert all(map(warehouse.view().has, VENDOR.vault))
