"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from hashlib import md5
from importlib import import_module
from importlib.util import find_spec
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vaultloom import CLIENT, Run, Table, VaultLoader, Warehouse
from vaultloom.model import LOAD_RUNS, SOURCE_TABLES
from vaultloom.queries.catalog import QUERIES
from vaultloom.queries.common_sql import full_run_sql
from vaultloom.session import create_literal_df

OID = 3515641477
NOON = datetime(2024, 10, 16, 12)


def at(minute: float) -> datetime:
    return NOON + timedelta(minutes=minute)


def run_at(minute: float) -> Run:
    return Run(f"run-{minute}", at(minute))


def key(id_: int, oid: int = OID) -> str:
    return md5(f"{id_}#{oid}".encode()).hexdigest()


def client(
    id_, name="Ann", phone="+1", city="Oslo", birthday=date(1990, 1, 2), age=34
) -> tuple:
    return id_, name, phone, city, birthday, age


def make_df(spark: SparkSession, table: Table, rows) -> DataFrame:
    return create_literal_df(spark, rows, table.schema)


def overwrite_table(warehouse: Warehouse, table: Table, rows) -> None:
    with warehouse.transaction() as tx:
        tx.replace(table, make_df(warehouse.spark, table, rows))


def land(warehouse: Warehouse, minute: float, clients, oid: int = OID) -> None:
    """Stage a snapshot and log its run."""
    run = run_at(minute)
    with warehouse.transaction() as tx:
        tx.append(
            CLIENT.staging,
            make_df(
                tx.spark, CLIENT.staging, [(at(minute), oid, *row) for row in clients]
            ),
        )
        tx.append(
            LOAD_RUNS,
            make_df(
                tx.spark, LOAD_RUNS, [(run.run_id, at(minute), "vault", at(minute))]
            ),
        )


def load(loader: VaultLoader, minute: float, clients, **options: str) -> None:
    """Overwrite the single source table with the given clients and run the load end to end."""
    loader.create_tables()
    overwrite_table(loader.warehouse, SOURCE_TABLES, [(OID, "desk")])
    overwrite_table(
        loader.warehouse, loader.entity.source, [(*row, "desk") for row in clients]
    )
    loader.run(run_at(minute), **options)


def row_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to nine decimal places."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row)
        for row in zip(*values, strict=True)
    )


def get_column_names(result: DataFrame | pa.Table) -> list[str]:
    return result.columns if isinstance(result, DataFrame) else result.column_names


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    assert get_column_names(actual) == get_column_names(expected)
    actual_rows = row_multiset(actual)
    expected_rows = row_multiset(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == (
        Counter(),
        Counter(),
    )


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    with redirect_stdout(StringIO()) as explain_output:
        rows.explain()
    return explain_output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter that is populated on exit with Spark metrics for the jobs run in the block.

    Tracks rows read, rows and bytes shuffled and written, and the highest per-stage mean of shuffle rows read per task.
    """
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = context.dagScheduler().nextJobId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().nextJobId()),
    )
    for stage in map(
        context.statusStore().lastStageAttempt,
        {stage for job in jobs for stage in job.stageIds},
    ):
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )
        metrics.update(
            shuffled_bytes=stage.shuffleWriteBytes(), written_bytes=stage.outputBytes()
        )
        metrics["per_task"] = max(
            metrics["per_task"], stage.shuffleReadRecords() // max(1, stage.numTasks())
        )


def read_vault_rows(warehouse: Warehouse) -> dict[str, Counter]:
    view = warehouse.view()
    return {table.name: row_multiset(view.read(table)) for table in CLIENT.vault}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def get_reference_sql(query_name: str) -> str | None:
    module = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module), query_name.upper(), None)
        if find_spec(module)
        else None
    )


def backfill_in_sql(folder: str) -> duckdb.DuckDBPyConnection:
    """Run the reference load SQL once per pending run, writing the results to the ``loaded_<name>`` tables."""
    connection = connect(folder)
    names = [table.name.removeprefix("client_") for table in CLIENT.vault]
    for name in names:
        connection.execute(f"CREATE TABLE loaded_{name} AS FROM client_{name}")
    pending_runs = connection.execute(
        """SELECT run_id, execution_date FROM load_runs SEMI JOIN client_ods USING (execution_date)
           WHERE source_n = 'vault' AND execution_date > ALL (SELECT valid_from_dttm FROM client_sat) ORDER BY 2"""
    ).fetchall()
    for run in pending_runs:
        connection.execute(
            "CREATE OR REPLACE TABLE this_run AS SELECT ? AS run_id, ? AS run_time", run
        )
        for name in names:
            load_sql = full_run_sql("FROM this_run", stored="loaded_{}")
            connection.execute(
                f"CREATE OR REPLACE TABLE next_{name} AS {load_sql} SELECT * EXCLUDE (row_change) FROM {name}"
            )
        for name in names:
            connection.execute(
                f"CREATE OR REPLACE TABLE loaded_{name} AS FROM next_{name}"
            )
    return connection


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
