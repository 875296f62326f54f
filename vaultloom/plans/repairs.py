"""Jobs that repair, rebuild or roll back vault tables. Each commits its tables atomically."""

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_literal
from vaultloom.matching import relink
from vaultloom.model import CLIENT, RUN_TIME, VALID_FROM, Entity, Run
from vaultloom.operators import history, pit, repair
from vaultloom.plans import ledger, steps
from vaultloom.plans.business_vault import change_intervals, apply_link_updates
from vaultloom.plans.housekeeping import read_full_history
from vaultloom.plans.journal import clear_runs, get_last_finished_run, get_started_runs
from vaultloom.plans.vault_run import journal_flow_name
from vaultloom.session import materialize
from vaultloom.sources.warehouse import Transaction, View, Warehouse


def rebuild_satellite(warehouse: Warehouse, run: Run, entity: Entity = CLIENT) -> None:
    """Rebuild the satellite using only the staged and archived snapshots."""
    with warehouse.transaction() as tx:
        entity = ledger.ensure_null_token(tx, entity)
        tx.replace(
            entity.satellite,
            history.rebuild_satellite(*read_full_history(tx, entity), run, entity),
        )


def repair_satellite(warehouse: Warehouse, entity: Entity = CLIENT) -> None:
    """Deduplicate the satellite by key and timestamp, recompute hashdiffs and flag one current row per key."""
    with warehouse.transaction() as tx:
        entity = ledger.ensure_null_token(tx, entity)
        tx.replace(
            entity.satellite, repair.repair_satellite(tx.read(entity.satellite), entity)
        )


def rebuild_dimension(warehouse: Warehouse, run: Run, entity: Entity = CLIENT) -> None:
    """Rebuild the point-in-time table and dimension from the satellite and same-as link."""
    with warehouse.transaction() as tx:
        satellite = tx.read(entity.satellite)
        intervals = materialize(
            repair.compute_all_intervals(tx.read(entity.same_as), satellite, entity),
            "intervals",
        )
        tx.replace_all(
            {
                entity.pit: repair.rebuild_pit(intervals, run, entity),
                entity.dimension: repair.rebuild_dimension(
                    intervals, satellite, run, entity
                ),
            }
        )


def end_deleted_masters(
    warehouse: Warehouse, run: Run, entity: Entity = CLIENT
) -> DataFrame:
    """Close the open point-in-time and dimension intervals of masters whose members are all deleted.

    Returns the closed point-in-time rows with each master's latest deletion timestamp.
    """
    with warehouse.transaction() as tx:
        open_rows = tx.read(entity.pit, steps.OPEN_ROWS)
        current_rows = tx.read(entity.satellite, steps.ACTUAL_ROWS)
        updates = pit.compute_deleted_master_updates(
            open_rows, tx.read(entity.same_as), current_rows, run, entity
        )
        updates = materialize(updates, "changes")
        change_intervals(tx, entity.pit, updates, run, entity, closed_too=False)
        change_intervals(tx, entity.dimension, updates, run, entity, closed_too=True)
    return updates.select(*entity.pit.columns, "deleted_at")


def merge_current_masters(
    warehouse: Warehouse, run: Run, entity: Entity = CLIENT
) -> DataFrame:
    """Relink members using only current, non-deleted identities; return those whose master changed."""
    with warehouse.transaction() as tx:
        link_updates = relink.rematch_current(
            tx.read(entity.satellite), tx.read(entity.same_as), entity
        )
        return _relink_members(tx, link_updates, run, entity)


def split_placeholders(
    warehouse: Warehouse, run: Run, placeholders: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Undo links created by matches on the given placeholder identities; return the reassigned members."""
    with warehouse.transaction() as tx:
        link_updates = relink.split_placeholders(
            tx.read(entity.satellite), tx.read(entity.same_as), placeholders, entity
        )
        return _relink_members(tx, link_updates, run, entity)


def _relink_members(
    tx: Transaction, link_updates: DataFrame, run: Run, entity: Entity
) -> DataFrame:
    link_updates = materialize(link_updates, "new-masters")
    apply_link_updates(tx, link_updates, run, entity)
    return link_updates


def roll_back_raw_vault(
    warehouse: Warehouse, cutoff: datetime, entity: Entity = CLIENT
) -> None:
    """Roll back all raw vault loads after ``cutoff`` so that their runs can be resubmitted.

    Their snapshots stay staged for a backfill. Landing a run again overwrites its snapshot and moves the old
    one to the superseded rows table. Downstream layers are unchanged; use ``rebuild_dimension`` to resync them.
    """
    with warehouse.transaction() as tx:
        satellites = {
            table: repair.roll_back_satellite(tx.read(table), cutoff, entity)
            for table in (entity.satellite, entity.effectivity)
        }
        tx.replace_all(
            {
                **satellites,
                entity.hub: repair.roll_back_hub(tx.read(entity.hub), cutoff),
            }
        )
        clear_runs(tx, journal_flow_name(entity), after=cutoff)
        steps.allow_snapshot_overwrite(tx, entity)


def withdraw_run(warehouse: Warehouse, run_id: str, entity: Entity = CLIENT) -> None:
    """Revert the last run in staging and all six vault tables, as if it had never been submitted.

    No vault rows are read or written: the tables are pointed back to their previous directories. Runs can
    be reverted one at a time, latest first, as long as no other job has modified the tables since.
    """
    with warehouse.transaction() as tx:
        run = get_last_finished_run(tx, journal_flow_name(entity))
        if not run or run.run_id != run_id:
            raise ledger.CannotUndoError(
                f"{run_id} is not the last run, or has not finished."
            )
        _undo_run(warehouse, tx, run, entity)
        steps.remove_landed_snapshot(tx, run.execution_date, entity)


def roll_back(warehouse: Warehouse, cutoff: datetime, entity: Entity = CLIENT) -> bool:
    """Roll back runs after ``cutoff`` in all layers where possible, and otherwise in the raw vault only.

    Returns True if every layer was restored. Snapshots are handled as in ``roll_back_raw_vault``.
    """
    flow = journal_flow_name(entity)
    with suppress(ledger.CannotUndoError):
        while (
            run := get_last_finished_run(warehouse.view(), flow)
        ) and run.execution_date > cutoff:
            with warehouse.transaction() as tx:
                _undo_run(warehouse, tx, run, entity)
                steps.allow_snapshot_overwrite(tx, entity)
    if not _has_loads_after(warehouse.view(), cutoff, entity):
        return True
    roll_back_raw_vault(warehouse, cutoff, entity)
    return False


def _has_loads_after(view: View, cutoff: datetime, entity: Entity) -> bool:
    time_columns = {
        entity.satellite: VALID_FROM,
        entity.effectivity: VALID_FROM,
        entity.hub: RUN_TIME,
    }
    return any(
        run_time > cutoff
        for run_time in get_started_runs(view, journal_flow_name(entity))
    ) or not all(
        view.read(table).filter(F.col(column) > timestamp_literal(cutoff)).isEmpty()
        for table, column in time_columns.items()
    )


def _undo_run(warehouse: Warehouse, tx: Transaction, run: Run, entity: Entity) -> None:
    for table in entity.vault:
        ledger.undo_load(warehouse, tx, table, run.execution_date)
    steps.invalidate_snapshot(tx, entity)
    clear_runs(
        tx, journal_flow_name(entity), after=run.execution_date - timedelta.resolution
    )
