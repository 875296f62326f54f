"""Maintenance queries: guarded loads, repairs, rebuilds and retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultloom.model import (
    ACTUAL,
    CLIENT,
    DELETED,
    HASHDIFF,
    RUN_ID,
    RUN_TIME,
    SOURCE,
    SOURCE_TABLES,
    VALID_FROM,
    Run,
)
from vaultloom.plans import housekeeping, raw_vault_variants, repairs, steps
from vaultloom.plans.rekey import rekey_source
from vaultloom.plans.vault_run import VaultLoader
from vaultloom.quality.run_reports import count_rows_per_key
from vaultloom.queries.common import NEXT_RUN, format_valid_to, get_last_vault_run
from vaultloom.session import create_literal_df
from vaultloom.sources.table_folder import create_scratch_warehouse

ROLLBACK_CUT = datetime(2024, 9, 25)
RETENTION_CUTOFF = datetime(2024, 9, 24)
RECREATED_SOURCE = "front_desk"
RECREATED_SOURCE_KEY = 4_200_000_001


def sat_load_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes loaded by null-safe attribute comparison, flagging those a hashdiff would miss."""
    warehouse = create_scratch_warehouse(
        spark, folder, CLIENT.staging, CLIENT.satellite
    )
    changes_df = raw_vault_variants.load_exact_changes(
        warehouse, get_last_vault_run(spark, folder)
    )
    return changes_df.select(
        CLIENT.key, "change_kind", "hash_missed", *CLIENT.source_attributes
    )


def sat_load_guarded(spark: SparkSession, folder: str) -> DataFrame:
    """Load the next pending snapshot, withholding deletes for incomplete sources, and return each key's outcome."""
    warehouse = create_scratch_warehouse(
        spark, folder, CLIENT.staging, CLIENT.satellite
    )
    pending_snapshots = VaultLoader(warehouse).unloaded_snapshots()
    if not pending_snapshots:
        return create_literal_df(
            spark, [], f"{SOURCE} bigint, {CLIENT.key} string, outcome string"
        )
    run = Run(f"guarded__{pending_snapshots[0].isoformat()}", pending_snapshots[0])
    with warehouse.transaction() as tx:
        return steps.write_satellite_guarded(
            tx,
            CLIENT.satellite,
            steps.read_staged_snapshot(tx, run.execution_date),
            run,
        )


def sat_late_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the satellite versions backfilled from late-arriving snapshots."""
    warehouse = create_scratch_warehouse(
        spark, folder, CLIENT.staging, CLIENT.satellite
    )
    backfilled_df = raw_vault_variants.load_late_snapshots(warehouse, NEXT_RUN)
    return backfilled_df.select(
        CLIENT.key, VALID_FROM, HASHDIFF, DELETED, "next_run_dttm", "needs_restore"
    )


def sat_rebuild_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the satellite rebuilt from staging history alone, including deletes and reappearing keys."""
    warehouse = create_scratch_warehouse(spark, folder, CLIENT.staging)
    repairs.rebuild_satellite(warehouse, NEXT_RUN)
    return warehouse.read(CLIENT.satellite).drop(RUN_ID, RUN_TIME)


def sat_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the satellite with one row per key and timestamp, no redundant versions and one current row per key."""
    warehouse = create_scratch_warehouse(spark, folder, CLIENT.satellite)
    repairs.repair_satellite(warehouse)
    repaired_df = warehouse.read(CLIENT.satellite)
    return repaired_df.select(
        CLIENT.key, VALID_FROM, HASHDIFF, ACTUAL, DELETED, *CLIENT.satellite_attributes
    )


def dim_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension rebuilt from the satellite and same-as link, including versions incremental runs missed."""
    warehouse = create_scratch_warehouse(
        spark, folder, CLIENT.satellite, CLIENT.same_as
    )
    repairs.rebuild_dimension(warehouse, NEXT_RUN)
    return format_valid_to(warehouse.read(CLIENT.dimension).drop(RUN_ID, RUN_TIME))


def pit_close_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the point-in-time intervals closed because all members of their master were deleted at the source."""
    warehouse = create_scratch_warehouse(spark, folder, *CLIENT.vault)
    return format_valid_to(
        repairs.end_deleted_masters(warehouse, get_last_vault_run(spark, folder))
    )


def raw_vault_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Roll the raw vault back to an earlier timestamp and return the satellite."""
    warehouse = create_scratch_warehouse(
        spark, folder, CLIENT.hub, CLIENT.satellite, CLIENT.effectivity
    )
    repairs.roll_back(warehouse, ROLLBACK_CUT)
    return warehouse.read(CLIENT.satellite)


def vault_source_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate a recreated source table to its new source key and return row counts per table and key."""
    warehouse = create_scratch_warehouse(
        spark, folder, SOURCE_TABLES, CLIENT.staging, *CLIENT.vault
    )
    rekey_source(warehouse, RECREATED_SOURCE, RECREATED_SOURCE_KEY)
    return count_rows_per_key(warehouse.view())


def vault_purge_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Purge clients deleted before the retention cutoff and return removed and retained row counts per table."""
    return housekeeping.purge_deleted(
        create_scratch_warehouse(spark, folder, CLIENT.staging, *CLIENT.vault),
        RETENTION_CUTOFF,
    )
