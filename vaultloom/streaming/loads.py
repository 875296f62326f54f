"""Streaming CSV ingestion and vault loads, triggered by data arrival instead of a schedule."""

from datetime import datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_literal
from vaultloom.functions.rows import first_matching_label
from vaultloom.model import CLIENT, LOAD_RUNS, VAULT_FLOW, Entity, Table
from vaultloom.operators.run_log import filter_runs_by_flow
from vaultloom.plans.csv_run import (
    csv_staging_table,
    quarantine_bad_lines,
    quarantine_table,
    to_staging_rows,
)
from vaultloom.plans.vault_run import VaultLoader
from vaultloom.session import run_in_parallel, create_literal_df
from vaultloom.sources.csv_files import add_line_numbers
from vaultloom.sources.warehouse import Transaction, Warehouse
from vaultloom.streaming.job import StreamJob

ANNOUNCEMENT_SCHEMA = "execution_date timestamp_ntz, announced_rows bigint"


def streamed_csv_staging(entity: Entity = CLIENT) -> Table:
    return entity.table(
        "ods_csv_stream",
        f"{csv_staging_table(entity).schema}, file_name string",
        partition_by="dttm",
    )


def rejected_rows_table(entity: Entity = CLIENT) -> Table:
    """Return the table of rejected input rows, which no run will load."""
    return entity.table("ods_set_aside", f"{entity.staging.schema}, reason string")


def landing_table(entity: Entity = CLIENT) -> Table:
    """Return the vault stream's input table: staging rows plus row counts from ``announce_snapshot``."""
    return entity.table("landing", f"{entity.staging.schema}, announced_rows bigint")


def announcements_table(entity: Entity = CLIENT) -> Table:
    return entity.table(
        "ods_announced", ANNOUNCEMENT_SCHEMA, partition_by="execution_date"
    )


def announce_snapshot(
    spark: SparkSession, landing_path: str, snapshot_time: datetime, rows: int
) -> None:
    """Write a control record with a snapshot's expected row count, before or after its data arrives."""
    create_literal_df(
        spark, [(snapshot_time, rows)], ANNOUNCEMENT_SCHEMA
    ).write.parquet(f"{landing_path}/announcement-{uuid4().hex}")


def build_csv_ingest_job(
    warehouse: Warehouse,
    lines_df: DataFrame,
    entity: Entity = CLIENT,
    keep_plus_signs: bool = False,
) -> StreamJob:
    """Build a job that stages valid lines from incoming CSV files and quarantines invalid ones."""
    staging = streamed_csv_staging(entity)

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        write_staging = partial(
            tx.append, staging, to_staging_rows(batch_df, entity, keep_plus_signs)
        )
        run_in_parallel(
            tx.spark,
            write_staging,
            partial(quarantine_bad_lines, tx, add_line_numbers(batch_df), entity),
        )

    return StreamJob(
        staging.name,
        warehouse,
        lines_df,
        (staging, quarantine_table(entity)),
        process_batch,
    )


def build_vault_load_job(loader: VaultLoader, landed: DataFrame) -> StreamJob:
    """Build a job that stages snapshots arriving in chronological order and loads each once complete.

    Missing records are treated as deletes, so a partial snapshot must never be loaded. A snapshot is
    complete once a later one starts arriving, or once it reaches the row count its producer announced.
    ``landed`` has the schema of ``landing_table``. Rows are rejected if their execution date is at or
    before the last loaded snapshot, or does not match a logged run.
    """
    entity = loader.entity
    warehouse = loader.warehouse
    rejects = rejected_rows_table(entity)
    announcements = announcements_table(entity)

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        is_late = F.col("execution_date") <= timestamp_literal(loader.loaded_until(tx))
        reject_reason = first_matching_label(
            {"too_old": is_late, "no_run": F.col("run_id").isNull()}
        )
        runs_df = filter_runs_by_flow(tx.read(LOAD_RUNS), VAULT_FLOW)
        classified_df = (
            batch_df.filter("announced_rows IS NULL")
            .join(runs_df, "execution_date", "left")
            .withColumn("reason", reject_reason)
        )
        run_in_parallel(
            tx.spark,
            partial(tx.append, entity.staging, classified_df.filter("reason IS NULL")),
            partial(tx.append, rejects, classified_df.filter("reason IS NOT NULL")),
            partial(
                tx.append, announcements, batch_df.filter("announced_rows IS NOT NULL")
            ),
        )
        latest_snapshot = max(tx.partitions(entity.staging), default=datetime.min)
        tx.drop(
            announcements,
            [ts for ts in tx.partitions(announcements) if ts < latest_snapshot],
        )

    def load_complete_snapshots() -> None:
        view = warehouse.view()
        latest_snapshot = max(view.partitions(entity.staging), default=datetime.min)
        expected_count = (
            view.read(announcements, [latest_snapshot])
            .agg(F.max("announced_rows"))
            .first()[0]
        )
        is_complete = (
            expected_count is not None
            and view.read(entity.staging, [latest_snapshot]).count() >= expected_count
        )
        loader.backfill(
            before=(
                latest_snapshot + timedelta.resolution
                if is_complete
                else latest_snapshot
            )
        )

    tables = (entity.staging, rejects, announcements, *entity.vault)
    return StreamJob(
        f"{entity.name}_vault",
        warehouse,
        landed,
        tables,
        process_batch,
        afterwards=load_complete_snapshots,
    )
