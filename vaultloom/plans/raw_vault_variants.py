"""Raw vault load strategies other than the standard full-snapshot load."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from vaultloom.model import CLIENT, Entity, Run
from vaultloom.operators import hub, late_snapshot, upserts
from vaultloom.operators.csv_records import parse_valid_records
from vaultloom.operators.satellite import to_satellite_rows, supersede
from vaultloom.plans.csv_run import quarantine_bad_lines
from vaultloom.plans.journal import get_finished_run_times
from vaultloom.plans.ledger import ensure_null_token
from vaultloom.plans.steps import ACTUAL_ROWS
from vaultloom.plans.vault_run import journal_flow_name
from vaultloom.session import run_in_parallel, materialize
from vaultloom.sources.warehouse import Warehouse


def load_exact_changes(
    warehouse: Warehouse, run: Run, entity: Entity = CLIENT
) -> DataFrame:
    """Load the run's snapshot by comparing attributes instead of hashdiffs; return the changes."""
    with warehouse.transaction() as tx:
        entity = ensure_null_token(tx, entity)
        snapshot = tx.read(entity.staging, [run.execution_date])
        changes = materialize(
            upserts.detect_exact_changes(tx.read(entity.satellite), snapshot, entity),
            "changes",
        )
        versions = upserts.build_satellite_rows(changes, run, entity)
        tx.replace(
            entity.satellite,
            supersede(tx.read(entity.satellite, ACTUAL_ROWS), versions, entity),
            ACTUAL_ROWS,
        )
    return changes


def load_csv_delta(
    warehouse: Warehouse, lines: DataFrame, run: Run, entity: Entity = CLIENT
) -> DataFrame:
    """Upsert numbered CSV lines into the hub and satellite, and return the changed records.

    Values are not normalized, so hashing and matching give the same results as for a table source.
    """
    with warehouse.transaction() as tx:
        entity = ensure_null_token(tx, entity)
        existing_hub = tx.read(entity.hub)
        current_rows = tx.read(entity.satellite, ACTUAL_ROWS)
        changes = upserts.detect_delta_changes(
            parse_valid_records(lines, entity), existing_hub, current_rows, entity
        )
        changes = materialize(changes, "changes")
        versions = to_satellite_rows(changes, run, entity)
        run_in_parallel(
            tx.spark,
            partial(quarantine_bad_lines, tx, lines, entity),
            partial(
                tx.append,
                entity.hub,
                hub.to_hub_rows(changes.filter("new_hub_key"), run.run_id, entity),
            ),
            partial(
                tx.replace,
                entity.satellite,
                supersede(current_rows, versions, entity),
                ACTUAL_ROWS,
            ),
        )
    return changes


def load_late_snapshots(
    warehouse: Warehouse,
    run: Run,
    snapshot_times: Sequence[datetime] | None = None,
    entity: Entity = CLIENT,
) -> DataFrame:
    """Merge late-arriving snapshots, older than the satellite's latest version, into its history.

    Returns the versions that were missing. ``snapshot_times`` defaults to every staged snapshot
    that has no finished run in this warehouse.
    """
    with warehouse.transaction() as tx:
        entity = ensure_null_token(tx, entity)
        satellite = tx.read(entity.satellite)
        staged_times = tx.partitions(entity.staging)
        if unstaged_times := set(snapshot_times or ()).difference(staged_times):
            raise LookupError(f"No snapshot is staged for {min(unstaged_times)}.")
        if snapshot_times is None:
            snapshot_times = sorted(
                set(staged_times)
                - get_finished_run_times(tx, journal_flow_name(entity), staged_times)
            )
        next_run_times = late_snapshot.find_next_run_times(satellite, snapshot_times)
        late_rows = tx.read(entity.staging, next_run_times)
        missing = materialize(
            late_snapshot.find_missing_versions(
                satellite, late_rows, next_run_times, entity
            ),
            "changes",
        )
        versions = materialize(
            late_snapshot.with_version_attributes(
                missing, satellite, late_rows, entity
            ),
            "changes",
        )
        tx.replace(
            entity.satellite,
            late_snapshot.merge_late_versions(satellite, versions, run, entity),
            ACTUAL_ROWS,
        )
    return versions
