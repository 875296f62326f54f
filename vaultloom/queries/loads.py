"""Single-table vault loads for the last logged run, and their changed rows by change type."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.model import CHANGE_TYPE, CLIENT, Run, Table
from vaultloom.operators.same_as import find_changed_identities
from vaultloom.plans import steps
from vaultloom.plans.business_vault import write_dimension, write_pit, write_same_as
from vaultloom.queries.common import format_valid_to, get_last_vault_run
from vaultloom.sources.table_folder import read_table, create_scratch_warehouse
from vaultloom.sources.warehouse import Transaction, View


def _run_satellite_load(spark: SparkSession, folder: str, table: Table) -> View:
    run = get_last_vault_run(spark, folder)
    warehouse = create_scratch_warehouse(spark, folder, CLIENT.staging, table)
    with warehouse.transaction() as tx:
        steps.write_satellite(
            tx, table, steps.read_staged_snapshot(tx, run.execution_date), run
        )
    return warehouse.view()


def _run_vault_load_step(
    spark: SparkSession, folder: str, step: Callable[[Transaction, Run], None]
) -> View:
    warehouse = create_scratch_warehouse(spark, folder, *CLIENT.vault)
    with warehouse.transaction() as tx:
        step(tx, get_last_vault_run(spark, folder))
    return warehouse.view()


def _get_changes_by_type(view: View, table: Table, change: str) -> DataFrame:
    return view.changes(table).filter(F.col(CHANGE_TYPE) == change).drop(CHANGE_TYPE)


def _get_satellite_changes(
    spark: SparkSession, folder: str, table: Table, change: str
) -> DataFrame:
    return _get_changes_by_type(
        _run_satellite_load(spark, folder, table), table, change
    )


def _get_pit_changes(spark: SparkSession, folder: str, change: str) -> DataFrame:
    return format_valid_to(
        _get_changes_by_type(
            _run_vault_load_step(spark, folder, write_pit), CLIENT.pit, change
        )
    )


def _get_dimension_changes(spark: SparkSession, folder: str, change: str) -> DataFrame:
    view = _run_vault_load_step(spark, folder, write_dimension)
    return format_valid_to(_get_changes_by_type(view, CLIENT.dimension, change))


def hub_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hub after appending new business keys."""
    run = get_last_vault_run(spark, folder)
    warehouse = create_scratch_warehouse(spark, folder, CLIENT.staging, CLIENT.hub)
    with warehouse.transaction() as tx:
        steps.write_hub(tx, steps.read_staged_snapshot(tx, run.execution_date), run)
    return warehouse.read(CLIENT.hub)


def sat_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attribute satellite after inserting new versions and tombstones and closing superseded versions."""
    return _run_satellite_load(spark, folder, CLIENT.satellite).read(CLIENT.satellite)


def sat_insert_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the satellite versions inserted for new and changed clients."""
    return _get_satellite_changes(spark, folder, CLIENT.satellite, "insert")


def sat_insert_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the satellite tombstones inserted for clients missing from the snapshot."""
    return _get_satellite_changes(spark, folder, CLIENT.satellite, "delete")


def sat_close_superseded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing satellite versions that the load marks as no longer current."""
    return _get_satellite_changes(spark, folder, CLIENT.satellite, "close")


def eff_sat_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effectivity satellite after recording new, changed and deleted clients."""
    return _run_satellite_load(spark, folder, CLIENT.effectivity).read(
        CLIENT.effectivity
    )


def eff_sat_insert_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effectivity satellite rows inserted for new and changed clients."""
    return _get_satellite_changes(spark, folder, CLIENT.effectivity, "insert")


def eff_sat_insert_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effectivity satellite tombstones inserted for clients missing from the snapshot."""
    return _get_satellite_changes(spark, folder, CLIENT.effectivity, "delete")


def eff_sat_close_superseded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing effectivity satellite rows that the load marks as no longer current."""
    return _get_satellite_changes(spark, folder, CLIENT.effectivity, "close")


def same_as_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the same-as link after linking new clients and relinking those whose name or phone changed."""
    return _run_vault_load_step(spark, folder, write_same_as).read(CLIENT.same_as)


def same_as_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the same-as links inserted for previously unlinked hub keys."""
    return _get_changes_by_type(
        _run_vault_load_step(spark, folder, write_same_as), CLIENT.same_as, "insert"
    )


def same_as_detect_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clients whose current name or phone differs from their previous version."""
    return find_changed_identities(read_table(spark, folder, CLIENT.satellite))


def same_as_reassign(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing same-as links that the load reassigns to a different master."""
    return _get_changes_by_type(
        _run_vault_load_step(spark, folder, write_same_as), CLIENT.same_as, "relink"
    )


def pit_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the point-in-time (PIT) table after opening, closing and seeding intervals."""
    return format_valid_to(
        _run_vault_load_step(spark, folder, write_pit).read(CLIENT.pit)
    )


def pit_insert_new_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PIT intervals opened for masters with a newer active version."""
    return _get_pit_changes(spark, folder, "insert")


def pit_close_superseded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PIT intervals closed because a later interval supersedes them."""
    return _get_pit_changes(spark, folder, "supersede")


def pit_close_ended(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PIT intervals closed because their master no longer exists."""
    return _get_pit_changes(spark, folder, "end")


def pit_seed_new(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ghost records and initial PIT intervals inserted for new masters."""
    return _get_pit_changes(spark, folder, "seed")


def dim_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension after inserting new intervals and syncing end timestamps from the PIT table."""
    return format_valid_to(
        _run_vault_load_step(spark, folder, write_dimension).read(CLIENT.dimension)
    )


def dim_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows inserted by the dimension load."""
    return _get_dimension_changes(spark, folder, "insert")


def dim_sync_valid_to(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing dimension rows whose end timestamp is updated to match their PIT row."""
    return _get_dimension_changes(spark, folder, "update")
