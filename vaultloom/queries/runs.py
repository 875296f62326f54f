"""Warehouse pipeline runs: scheduled, initial, partial, resumed and catch-up loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.model import (
    ACTUAL,
    CHANGE_TYPE,
    CLIENT,
    CURRENT_RUN,
    DELETED,
    FLOW_RUNS,
    HASHDIFF,
    HUB_KEY,
    LOAD_RUNS,
    SOURCE,
    SOURCE_TABLES,
    VAULT_FLOW,
    Run,
)
from vaultloom.operators.relational import union_by_name
from vaultloom.operators.run_log import first_started, last_started, filter_runs_by_flow
from vaultloom.plans.steps import record_current_run, record_flow_runs
from vaultloom.plans.vault_run import Safeguards, VaultLoader
from vaultloom.quality.run_reports import compute_table_stats
from vaultloom.queries.common import NEXT_RUN, format_valid_to, get_last_vault_run
from vaultloom.sources.table_folder import create_scratch_warehouse
from vaultloom.sources.warehouse import Warehouse


def vault_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension after a scheduled run loads the source tables through every layer."""
    warehouse = create_scratch_warehouse(
        spark, folder, CLIENT.source, SOURCE_TABLES, CLIENT.staging, *CLIENT.vault
    )
    VaultLoader(warehouse).run(NEXT_RUN)
    return format_valid_to(warehouse.read(CLIENT.dimension))


def vault_batch_safeguarded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension after a scheduled run that deduplicates clients, suppresses deletes from
    incomplete source snapshots, and closes the intervals of deleted clients."""
    warehouse = create_scratch_warehouse(
        spark, folder, CLIENT.source, SOURCE_TABLES, CLIENT.staging, *CLIENT.vault
    )
    VaultLoader(
        warehouse,
        safeguards=Safeguards(dedupe=True, guard_sources=True, end_deleted=True),
    ).run(NEXT_RUN)
    return format_valid_to(warehouse.read(CLIENT.dimension))


def vault_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension after loading the last run's snapshot into an empty warehouse."""
    loader = VaultLoader(create_scratch_warehouse(spark, folder, CLIENT.staging))
    loader.create_tables()
    loader.run(get_last_vault_run(spark, folder), landed=True)
    return format_valid_to(loader.warehouse.read(CLIENT.dimension))


def vault_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension after backfilling every snapshot that was staged but never loaded."""
    warehouse = create_scratch_warehouse(
        spark, folder, LOAD_RUNS, CLIENT.staging, *CLIENT.vault
    )
    VaultLoader(warehouse).backfill()
    return format_valid_to(warehouse.read(CLIENT.dimension))


def vault_batch_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the last run after the satellite step, resume it, resubmit it, and return table row counts."""
    run = get_last_vault_run(spark, folder)
    warehouse = create_scratch_warehouse(spark, folder, CLIENT.staging, *CLIENT.vault)
    VaultLoader(warehouse).run(run, landed=True, stop_after="satellite")
    for _ in ("resumed", "submitted again"):
        VaultLoader(Warehouse(spark, warehouse.location)).run(run, landed=True)
    return compute_table_stats(warehouse.view(), run.run_id)


def raw_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows the last run inserts into the hub and both satellites, for downstream layers to consume."""
    warehouse = create_scratch_warehouse(spark, folder, CLIENT.staging, *CLIENT.vault)
    VaultLoader(warehouse).run(
        get_last_vault_run(spark, folder), landed=True, stop_after="raw_vault"
    )
    view = warehouse.view()
    inserted_dfs = [
        view.changes(CLIENT.hub).select(
            F.lit(CLIENT.hub.name).alias("table_name"), HUB_KEY, SOURCE
        )
    ]
    for table in (CLIENT.satellite, CLIENT.effectivity):
        new_rows_df = (
            view.changes(table)
            .filter(F.col(CHANGE_TYPE) != "close")
            .withColumnRenamed(CLIENT.key, HUB_KEY)
        )
        inserted_dfs.append(
            new_rows_df.select(
                F.lit(table.name).alias("table_name"),
                HUB_KEY,
                SOURCE,
                HASHDIFF,
                ACTUAL,
                DELETED,
            )
        )
    return union_by_name(*inserted_dfs).withColumnRenamed(HUB_KEY, "client_key")


def business_vault_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension rows inserted or closed when downstream layers catch up with the existing raw vault."""
    warehouse = create_scratch_warehouse(spark, folder, *CLIENT.vault)
    VaultLoader(warehouse).catch_up(get_last_vault_run(spark, folder))
    return format_valid_to(
        warehouse.view().changes(CLIENT.dimension)
    ).withColumnRenamed(CHANGE_TYPE, "change_kind")


def set_run_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Return the single-row current-run table after overwriting it with the earliest, then the latest vault run."""
    warehouse = create_scratch_warehouse(spark, folder, LOAD_RUNS)
    run_rows = [
        filter_runs_by_flow(select_runs(warehouse.read(LOAD_RUNS)), VAULT_FLOW).first()
        for select_runs in (first_started, last_started)
    ]
    for row in (None, *filter(None, run_rows)):
        with warehouse.transaction() as tx:
            record_current_run(tx, row and Run(*row))
    return warehouse.read(CURRENT_RUN)


def run_meta_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run metadata after upserting each flow's earliest run (insert), then its latest run (update)."""
    warehouse = create_scratch_warehouse(spark, folder, LOAD_RUNS)
    for select_runs in (first_started, last_started):
        with warehouse.transaction() as tx:
            record_flow_runs(tx, select_runs(tx.read(LOAD_RUNS)))
    return warehouse.read(FLOW_RUNS)
