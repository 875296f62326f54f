"""CSV ingestion, validation and export queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.model import (
    CLIENT,
    HASHDIFF,
    LOAD_RUNS,
    SOURCE,
    SOURCE_TABLES,
    VALID_FROM,
)
from vaultloom.plans import csv_run
from vaultloom.plans.csv_run import CsvLoader
from vaultloom.plans.raw_vault_variants import load_csv_delta
from vaultloom.queries.common import NEXT_RUN
from vaultloom.session import new_scratch_path
from vaultloom.sources.csv_files import lines_table
from vaultloom.sources.replay import LINE_END, replay_csv_files
from vaultloom.sources.table_folder import read_table, create_scratch_warehouse
from vaultloom.sources.warehouse import Warehouse

EXPORT_TIME = datetime(2024, 10, 1, 0, 5)


def _prepare_landing_files(spark: SparkSession, folder: str) -> str:
    landing_dir = new_scratch_path(spark, "landing")
    replay_csv_files(read_table(spark, folder, lines_table(CLIENT)), landing_dir)
    return landing_dir


def csv_batch_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append each run's valid CSV lines with the run timestamp and return the staging table."""
    warehouse = create_scratch_warehouse(spark, folder, LOAD_RUNS)
    CsvLoader(warehouse, line_end=LINE_END).run_all(
        _prepare_landing_files(spark, folder)
    )
    return warehouse.read(csv_run.csv_staging_table())


def csv_ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt the last run after its append, resubmit all runs twice, and return the staged row
    counts per run and source."""
    landing_dir = _prepare_landing_files(spark, folder)
    warehouse = create_scratch_warehouse(spark, folder, LOAD_RUNS)
    loader = CsvLoader(warehouse, line_end=LINE_END)
    deliveries = loader.deliveries(landing_dir)
    for delivery in deliveries:
        loader.run(
            *delivery, stop_after="stage" if delivery == deliveries[-1] else "finish"
        )
    for _ in ("resumed", "submitted again"):
        CsvLoader(Warehouse(spark, warehouse.location), line_end=LINE_END).run_all(
            landing_dir
        )
    staged_df = warehouse.read(csv_run.csv_staging_table())
    return staged_df.groupBy("dttm", "oid").agg(
        F.count("*").alias("row_count"), F.count_distinct("id").alias("id_count")
    )


def csv_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined lines with their file name, line number and rejection reason."""
    warehouse = create_scratch_warehouse(spark, folder, lines_table(CLIENT))
    with warehouse.transaction() as tx:
        csv_run.quarantine_bad_lines(tx, tx.read(lines_table(CLIENT)))
    return warehouse.read(csv_run.quarantine_table()).drop("execution_date")


def csv_stamp_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the source tables to CSV with an export timestamp and read the result back."""
    warehouse = create_scratch_warehouse(spark, folder, CLIENT.source, SOURCE_TABLES)
    csv_run.export_source(warehouse, EXPORT_TIME)
    return warehouse.read(csv_run.csv_export_table())


def csv_delta_sat_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the CSV deliveries into the hub and satellite and return the new versions."""
    warehouse = create_scratch_warehouse(spark, folder, CLIENT.hub, CLIENT.satellite)
    changes = load_csv_delta(
        warehouse, read_table(spark, folder, lines_table(CLIENT)), NEXT_RUN
    )
    return changes.withColumnsRenamed(
        {"oid": SOURCE, "execution_date": VALID_FROM}
    ).select(
        CLIENT.key,
        SOURCE,
        VALID_FROM,
        HASHDIFF,
        *CLIENT.source_attributes,
        "new_hub_key"
    )
