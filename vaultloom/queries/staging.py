"""Staging queries: snapshot ingestion, materialization, validation and compaction."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultloom.model import CLIENT, HASHDIFF, SOURCE_TABLES
from vaultloom.operators import history, staging
from vaultloom.plans import housekeeping, publishing, steps
from vaultloom.quality.snapshots import profile_columns
from vaultloom.queries.common import NEXT_RUN, get_last_vault_run
from vaultloom.sources.table_folder import (
    read_table,
    create_scratch_warehouse,
    create_folder_view,
)


def ods_snapshot_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging history after appending a new snapshot of the registered source tables."""
    warehouse = create_scratch_warehouse(
        spark, folder, CLIENT.source, SOURCE_TABLES, CLIENT.staging
    )
    with warehouse.transaction() as tx:
        steps.land_snapshot(tx, NEXT_RUN.execution_date)
    return warehouse.read(CLIENT.staging)


def ods_snapshot_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the last run's snapshot from the staging history into the snapshot table and return it."""
    warehouse = create_scratch_warehouse(spark, folder, CLIENT.staging)
    with warehouse.transaction() as tx:
        steps.materialize_snapshot(tx, get_last_vault_run(spark, folder).execution_date)
    return warehouse.read(CLIENT.snapshot).select(*CLIENT.staging.columns)


def snapshot_hash_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hash key and hashdiff for every staged row."""
    hashed_df = staging.with_hashes(read_table(spark, folder, CLIENT.staging))
    return hashed_df.select("execution_date", "oid", "id", CLIENT.key, HASHDIFF)


def snapshot_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the staged rows that the loads would drop, duplicate or misinterpret."""
    warehouse = create_scratch_warehouse(spark, folder, CLIENT.staging)
    publishing.validate_staging(warehouse)
    return warehouse.read(publishing.staging_quarantine_table())


def snapshot_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate to one row per client and snapshot, with counts of the original rows and distinct variants."""
    return staging.dedupe_with_counts(read_table(spark, folder, CLIENT.staging))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, deleted, changed and unchanged clients per source between consecutive snapshots."""
    view = create_folder_view(spark, folder, CLIENT.staging)
    return history.count_changes(
        view.read(CLIENT.staging), view.partitions(CLIENT.staging)
    )


def snapshot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, distinct values, placeholders and oversized strings per snapshot, source and column."""
    return profile_columns(read_table(spark, folder, CLIENT.staging))


def ods_history_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the staging history into intervals of unchanged rows, from which every snapshot can be restored."""
    warehouse = create_scratch_warehouse(spark, folder, CLIENT.staging)
    housekeeping.archive_snapshots(warehouse)
    return warehouse.read(housekeeping.archived_rows_table())


def ods_history_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the snapshots that precede the last run, then read back the full staging history."""
    warehouse = create_scratch_warehouse(spark, folder, CLIENT.staging)
    housekeeping.archive_snapshots(
        warehouse, before=get_last_vault_run(spark, folder).execution_date
    )
    history_df, _ = housekeeping.read_full_history(warehouse.view())
    return history_df


def hub_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each business key was loaded into the hub and when it was last seen in its source."""
    view = create_folder_view(spark, folder, CLIENT.staging, CLIENT.hub)
    latest_snapshot_date = max(view.partitions(CLIENT.staging), default=datetime.min)
    return history.last_seen(
        view.read(CLIENT.hub), view.read(CLIENT.staging), latest_snapshot_date
    )
