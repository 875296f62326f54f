"""Pipeline steps up to the raw vault. Each reads and writes within the caller's transaction.

A load first computes and materializes a change set from keys, timestamps and hashes only, so that
Spark knows its size. A small change set is broadcast, which avoids shuffling the wide attribute rows.
A large one uses a shuffle join with skewed keys split, after prefiltering to the rows that it may
affect.
"""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_literal
from vaultloom.model import (
    CLIENT,
    CURRENT_RUN,
    FLOW_RUNS,
    SOURCE,
    SOURCE_TABLES,
    Entity,
    Run,
    Table,
)
from vaultloom.operators import guard, hub, run_log, satellite, staging
from vaultloom.operators.relational import split_by_bloom_filter, union_by_name
from vaultloom.plans import ledger
from vaultloom.session import (
    collect_bounded,
    run_in_parallel,
    create_literal_df,
    materialize,
)
from vaultloom.sources.warehouse import Transaction, View

# The partitions that a load overwrites. Rows that it closes are appended to the history partition.
ACTUAL_ROWS: Collection[int] = (1,)
OPEN_ROWS: Collection[bool] = (True,)


def rejected_rows_table(entity: Entity = CLIENT) -> Table:
    """Return the quarantine table for rows whose source table is not registered in the catalog."""
    return entity.table(
        "source_rejected", f"execution_date timestamp_ntz, {entity.source.schema}"
    )


def incomplete_sources_table(satellite_table: Table) -> Table:
    """Return the table that lists, per run, the sources whose deletions a guarded satellite load suppressed."""
    schema = f"execution_date timestamp_ntz, {SOURCE} bigint, live_keys bigint, absent_keys bigint"
    return Table(
        f"{satellite_table.name}_incomplete_sources",
        schema,
        partition_by="execution_date",
    )


def superseded_rows_table(entity: Entity = CLIENT) -> Table:
    """Return the table of snapshots that were overwritten when a rolled-back run was landed again."""
    return entity.table(
        "ods_superseded", entity.staging.schema, partition_by="execution_date"
    )


def record_current_run(tx: Transaction, run: Run | None) -> None:
    """Overwrite the single-row current run table. None writes nulls, meaning that there is no run yet."""
    row = (run.run_id, run.execution_date) if run else (None, None)
    tx.replace(CURRENT_RUN, create_literal_df(tx.spark, [row], CURRENT_RUN.schema))


def record_flow_runs(tx: Transaction, runs: DataFrame) -> None:
    """Upsert runs, one per flow, into the table that tracks each flow's last run."""
    tx.create(FLOW_RUNS)
    tx.replace(FLOW_RUNS, run_log.merge_flow_runs(tx.read(FLOW_RUNS), runs))


def allow_snapshot_overwrite(tx: Transaction, entity: Entity = CLIENT) -> None:
    """Mark the currently staged snapshots so that landing one again overwrites it instead of appending."""
    if tx.has(entity.staging) and (staged_times := tx.partitions(entity.staging)):
        tx.marks[f"land_again/{entity.name}"] = staged_times[-1].isoformat()


def remove_landed_snapshot(
    tx: Transaction, at: datetime, entity: Entity = CLIENT
) -> None:
    """Delete the staged and rejected rows for the given execution date."""
    tx.drop(entity.staging, [at])
    if tx.has(rejected_table := rejected_rows_table(entity)):
        tx.replace(
            rejected_table,
            tx.read(rejected_table).filter(
                F.col("execution_date") != timestamp_literal(at)
            ),
        )


def land_snapshot(
    tx: Transaction,
    at: datetime,
    entity: Entity = CLIENT,
    sources: Mapping[str, DataFrame] | None = None,
) -> None:
    """Append the source tables to the staging history as one snapshot.

    ``sources`` maps catalog table names to DataFrames of ids and attributes. If omitted, the entity's
    attached source table is read, which already has a ``source_table`` column.
    """
    if at.isoformat() <= tx.marks.get(f"land_again/{entity.name}", ""):
        tx.append(superseded_rows_table(entity), tx.read(entity.staging, [at]))
        remove_landed_snapshot(tx, at, entity)
    columns = ["id", *entity.source_attributes]
    tagged_sources = [
        df.select(*columns, F.lit(name).alias("source_table"))
        for name, df in (sources or {}).items()
    ]
    source = (
        union_by_name(*tagged_sources) if tagged_sources else tx.read(entity.source)
    )
    catalog = tx.read(SOURCE_TABLES)
    accepted_rows = staging.with_run_timestamp(
        staging.select_registered_rows(source, catalog, entity), at
    )
    rejected_rows = staging.with_run_timestamp(
        staging.select_unregistered_rows(source, catalog), at
    )
    run_in_parallel(
        tx.spark,
        partial(tx.append, entity.staging, accepted_rows),
        partial(tx.append, rejected_rows_table(entity), rejected_rows),
    )


def read_staged_snapshot(
    view: View, at: datetime, entity: Entity = CLIENT
) -> DataFrame:
    """Read the staging partition for the given execution date and add hash columns."""
    return staging.with_hashes(
        view.read(entity.staging, [at]), ledger.with_stored_null_token(view, entity)
    )


def materialize_snapshot(
    tx: Transaction, at: datetime, entity: Entity = CLIENT, dedupe: bool = False
) -> None:
    """Overwrite the snapshot table with the staging partition for ``at``, adding hash columns."""
    tx.replace(
        entity.snapshot,
        _read_hashed_rows(tx, at, ledger.ensure_null_token(tx, entity), dedupe),
    )
    tx.marks[f"cut/{entity.name}"] = at.isoformat()


def invalidate_snapshot(tx: Transaction, entity: Entity = CLIENT) -> None:
    tx.truncate(entity.snapshot)
    tx.marks.pop(f"cut/{entity.name}", None)


def read_snapshot(
    view: View, at: datetime, entity: Entity = CLIENT, dedupe: bool = False
) -> DataFrame:
    """Read the snapshot table if it was materialized for ``at``; otherwise compute the same rows from staging."""
    if view.marks.get(f"cut/{entity.name}") == at.isoformat():
        return view.read(entity.snapshot)
    return _read_hashed_rows(
        view, at, ledger.with_stored_null_token(view, entity), dedupe
    )


def _read_hashed_rows(
    view: View, at: datetime, entity: Entity, dedupe: bool
) -> DataFrame:
    df = view.read(entity.staging, [at])
    return staging.with_hashes(
        staging.dedupe_records(df, entity) if dedupe else df, entity
    )


def write_hub(
    tx: Transaction, snapshot: DataFrame, run: Run, entity: Entity = CLIENT
) -> None:
    with ledger.loading(tx, entity.hub, run):
        tx.append_any(
            entity.hub,
            hub.build_new_hub_rows(tx.read(entity.hub), snapshot, run.run_id, entity),
        )


def write_satellite(
    tx: Transaction,
    table: Table,
    snapshot: DataFrame,
    run: Run,
    entity: Entity = CLIENT,
) -> None:
    """Load the satellite or effectivity satellite without reading or rewriting its history partition."""
    diff = satellite.diff_snapshot(tx.read(table, ACTUAL_ROWS), snapshot, entity)
    _merge_satellite(tx, table, snapshot, diff, run, entity)


def write_satellite_guarded(
    tx: Transaction,
    table: Table,
    snapshot: DataFrame,
    run: Run,
    entity: Entity = CLIENT,
) -> DataFrame:
    """Load either satellite, logging incomplete sources to a report table and suppressing their deletions.

    Returns the outcome for each key that differs from the snapshot.
    """
    current_rows = tx.read(table, ACTUAL_ROWS)
    report_table = incomplete_sources_table(table)
    at = run.execution_date
    diff = materialize(
        satellite.diff_snapshot(current_rows, snapshot, entity), "comparison"
    )
    missing_keys = materialize(guard.absent_keys(current_rows, diff, entity), "absent")
    tx.replace(
        report_table,
        staging.with_run_timestamp(
            guard.find_incomplete_sources(current_rows, missing_keys, entity), at
        ),
        [at],
    )
    incomplete_sources = [
        row[SOURCE]
        for row in collect_bounded(tx.read(report_table, [at]), "incomplete sources")
    ]
    outcomes = guard.classify_changes(diff, missing_keys, incomplete_sources, entity)
    _merge_satellite(
        tx,
        table,
        snapshot,
        guard.withhold_deletions(diff, outcomes, entity),
        run,
        entity,
    )
    return outcomes


def _merge_satellite(
    tx: Transaction,
    table: Table,
    snapshot: DataFrame,
    diff: DataFrame,
    run: Run,
    entity: Entity,
) -> None:
    changes = materialize(satellite.with_superseded_time(diff, run, entity), "changes")
    with ledger.loading(tx, table, run):
        if not changes.isEmpty():
            candidate_rows, *unchanged = split_by_bloom_filter(
                tx.read(table, ACTUAL_ROWS), changes, [entity.key]
            )
            incoming_rows = split_by_bloom_filter(snapshot, changes, [entity.key])[0]
            tx.replace(
                table,
                union_by_name(
                    satellite.merge(
                        candidate_rows, incoming_rows, changes, run, entity
                    ),
                    *unchanged,
                ),
                ACTUAL_ROWS,
            )
