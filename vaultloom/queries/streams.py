"""Queries that run the streaming jobs by replaying a full stored table.

Rows are replayed in two batches. Each job stops after the first and resumes from its checkpoint for
the second, which includes late-arriving rows if the job supports them.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_literal
from vaultloom.model import (
    CLIENT,
    HUB_KEY,
    LOAD_RUNS,
    RUN_ID,
    RUN_TIME,
    SOURCE,
    SOURCE_TABLES,
    Table,
)
from vaultloom.plans.vault_run import VaultLoader
from vaultloom.queries.common import CITY, EVENT_SOURCE, EVENTS, format_valid_to
from vaultloom.session import new_scratch_path
from vaultloom.sources.csv_files import lines_table, stream_lines
from vaultloom.sources.replay import (
    LINE_END,
    replay_csv_files_in_batches,
    replay_rows_in_batches,
)
from vaultloom.sources.table_folder import (
    read_table,
    create_scratch_warehouse,
    create_folder_view,
)
from vaultloom.sources.warehouse import Warehouse
from vaultloom.streaming import loads, metrics, records
from vaultloom.streaming.job import StreamJob, stream_table

JobFactory = Callable[[Warehouse, DataFrame], StreamJob]


def _hash_split(*columns: str) -> Column:
    return F.xxhash64(*columns) >= 0


def _replay_stream(
    warehouse: Warehouse,
    folder: str,
    table: Table,
    job: JobFactory,
    batch_key: Column | None = None,
) -> Warehouse:
    spark = warehouse.spark
    landing_dir = new_scratch_path(spark, "landing")
    batch_key = _hash_split(*table.columns) if batch_key is None else batch_key
    for _ in replay_rows_in_batches(
        read_table(spark, folder, table), batch_key, landing_dir
    ):
        job(warehouse, stream_table(spark, landing_dir, table)).drain()
    return warehouse


def stream_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full warehouse load from streamed snapshots and return the point-in-time table.

    Snapshots arrive in order, and the job restarts partway through one of them. The row count of the
    last snapshot is announced up front so the stream can detect when it is complete.
    """
    source_view = create_folder_view(spark, folder, CLIENT.staging)
    snapshot_times = source_view.partitions(CLIENT.staging) or [datetime.min]
    execution_date = F.col("execution_date")
    split_time = timestamp_literal(snapshot_times[len(snapshot_times) // 2])
    is_second_batch = (execution_date > split_time) | (
        (execution_date == split_time) & _hash_split("oid", "id")
    )
    loader = VaultLoader(
        create_scratch_warehouse(spark, folder, LOAD_RUNS, *CLIENT.vault)
    )
    landing_dir = new_scratch_path(spark, "landing")
    loads.announce_snapshot(
        spark,
        landing_dir,
        snapshot_times[-1],
        source_view.read(CLIENT.staging, snapshot_times[-1:]).count(),
    )
    for _ in replay_rows_in_batches(
        source_view.read(CLIENT.staging), is_second_batch, landing_dir
    ):
        loads.build_vault_load_job(
            loader, stream_table(spark, landing_dir, loads.landing_table())
        ).drain()
    return format_valid_to(loader.warehouse.read(CLIENT.pit))


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all CSV files, stage their valid lines and return the staging table."""
    warehouse = create_scratch_warehouse(spark, folder)
    landing_dir = new_scratch_path(spark, "landing")
    lines_df = read_table(spark, folder, lines_table(CLIENT))
    for _ in replay_csv_files_in_batches(
        lines_df, _hash_split("file_name"), landing_dir
    ):
        loads.build_csv_ingest_job(
            warehouse, stream_lines(spark, landing_dir, LINE_END)
        ).drain()
    return warehouse.read(loads.streamed_csv_staging())


def stream_hub_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the business keys inserted into the hub from the stream of staged rows."""
    warehouse = _replay_stream(
        create_scratch_warehouse(spark, folder, CLIENT.hub),
        folder,
        CLIENT.staging,
        records.hub_keys,
    )
    inserted_df = warehouse.read(CLIENT.hub).filter(
        F.col(RUN_ID) == records.HUB_STREAM_RUN_ID
    )
    return inserted_df.select(SOURCE, CLIENT.key, HUB_KEY, RUN_TIME)


def stream_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest attributes for each client."""
    warehouse = _replay_stream(
        create_scratch_warehouse(spark, folder),
        folder,
        CLIENT.staging,
        records.current_state,
    )
    return records.current_state_table().read(warehouse.view())


def stream_client_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a change event for each client's first appearance and for each attribute change."""
    warehouse = _replay_stream(
        create_scratch_warehouse(spark, folder),
        folder,
        CLIENT.staging,
        records.change_events,
    )
    return warehouse.read(records.change_events_table())


def stream_absent_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clients that have not been seen for more than two run intervals."""
    warehouse = _replay_stream(
        create_scratch_warehouse(spark, folder),
        folder,
        CLIENT.staging,
        records.absent_records,
    )
    return records.read_absent(warehouse.view())


def stream_match_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the master key for each name and phone pair, maintained from streamed satellite versions."""
    warehouse = _replay_stream(
        create_scratch_warehouse(spark, folder),
        folder,
        CLIENT.satellite,
        metrics.match_index,
    )
    return metrics.match_index_table().read(warehouse.view())


def stream_landing_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume and data quality metrics for incoming rows per source and three-minute window."""
    warehouse = _replay_stream(
        create_scratch_warehouse(spark, folder),
        folder,
        CLIENT.staging,
        metrics.landing_monitor,
    )
    return warehouse.read(metrics.landing_metrics_table())


def stream_events_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily event counts by the unified client's city as of the event time."""
    warehouse = create_scratch_warehouse(
        spark, folder, SOURCE_TABLES, CLIENT.same_as, CLIENT.dimension
    )
    _replay_stream(
        warehouse,
        folder,
        EVENTS,
        lambda _, events_df: metrics.build_daily_events_job(
            warehouse, events_df, EVENT_SOURCE, CITY
        ),
    )
    return warehouse.read(metrics.daily_events_table(CITY))
