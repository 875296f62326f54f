"""Audits and reconciliations of the stored vault."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.model import CLIENT, LOAD_RUNS, SOURCE_TABLES, Table
from vaultloom.operators.relational import union_by_name
from vaultloom.quality import audits, health, reconcile
from vaultloom.quality.run_reports import count_rows_per_run
from vaultloom.sources.table_folder import read_table, read_tables, create_folder_view


def _audit_tables(
    spark: SparkSession,
    folder: str,
    audit: Callable[[DataFrame], DataFrame],
    *tables: Table
) -> DataFrame:
    findings = [
        audit(read_table(spark, folder, t)).select(
            F.lit(t.name).alias("table_name"), "*"
        )
        for t in tables
    ]
    return union_by_name(*findings)


def source_vault_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the vault's live rows against the source tables, per source."""
    return reconcile.reconcile_source_with_vault(
        *read_tables(spark, folder, CLIENT.source, SOURCE_TABLES, CLIENT.satellite)
    )


def vault_orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned keys that exist in one vault layer but are missing from a related layer."""
    return audits.orphaned_keys(create_folder_view(spark, folder, *CLIENT.vault))


def sat_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys in either satellite whose current-row flag is missing, duplicated or not on the latest version."""
    return _audit_tables(
        spark, folder, audits.wrong_flags, CLIENT.satellite, CLIENT.effectivity
    )


def sat_eff_sat_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Find versions that differ between the two independently loaded satellites."""
    return reconcile.reconcile_satellite_with_effectivity(
        *read_tables(spark, folder, CLIENT.satellite, CLIENT.effectivity)
    )


def sat_hash_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find satellite rows whose stored hashdiff no longer matches their attributes."""
    return audits.find_hashdiff_mismatches(read_table(spark, folder, CLIENT.satellite))


def interval_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps and inverted, overlapping or duplicate intervals in the point-in-time table and dimension."""
    return _audit_tables(
        spark, folder, audits.wrong_intervals, CLIENT.pit, CLIENT.dimension
    )


def dim_pit_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Report interval mismatches between the dimension and point-in-time table, and whether a load fixes them."""
    tables = read_tables(
        spark, folder, CLIENT.dimension, CLIENT.pit, CLIENT.same_as, CLIENT.satellite
    )
    return reconcile.reconcile_dimension_with_pit(*tables)


def same_as_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find same-as links that are stale, chained or mutual, or that point to a deleted master."""
    return audits.find_suspect_links(
        *read_tables(spark, folder, CLIENT.same_as, CLIENT.satellite)
    )


def load_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report row counts per vault run and table; an interrupted run shows zeros for tables it did not reach."""
    return count_rows_per_run(
        create_folder_view(spark, folder, LOAD_RUNS, CLIENT.staging, *CLIENT.vault)
    )


def vault_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the findings of all vault audits by type, for monitoring across runs."""
    return health.count_problems(create_folder_view(spark, folder, *CLIENT.vault))
