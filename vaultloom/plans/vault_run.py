"""Orchestrate a warehouse run from the source tables through staging, raw and business vault to the dimension."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.model import (
    CLIENT,
    LOAD_RUNS,
    VALID_FROM,
    VAULT_FLOW,
    Entity,
    Run,
    Table,
)
from vaultloom.operators.run_log import get_runs_at
from vaultloom.plans import business_vault, steps
from vaultloom.plans.journal import (
    Journal,
    Step,
    get_finished_run_times,
    get_started_runs,
)
from vaultloom.session import run_in_parallel, temporary_scratch
from vaultloom.sources.warehouse import Transaction, View, Warehouse

# Steps within a stage run in parallel. A stage starts once all previous stages have succeeded.
STAGES = (
    ("record",),
    ("land",),
    ("cut",),
    ("hub", "satellite", "effectivity"),
    ("raw_vault",),
    ("same_as",),
    ("pit",),
    ("dimension",),
)
STEPS = tuple(step for stage in STAGES for step in stage)

# Steps up to and including this one do not depend on the previous run's remaining steps.
LAST_PIPELINED_STEP = "same_as"


class StaleRunError(RuntimeError):
    """Raised when a later run has started, so this run would overwrite newer data with older data."""


@dataclass(frozen=True)
class Safeguards:
    """Optional overrides of the standard load rules, all disabled by default.

    dedupe
        Deduplicate to one row per record, so that a duplicated key keeps a current version.
    null_token
        Hash this string in place of nulls, so that changes to records with null attributes are detected.
        It is persisted in the warehouse and used by all later loads, audits and repairs.
    guard_sources
        Suppress deletions for sources that lost most of their keys in a single snapshot.
    end_deleted
        Close the open intervals of masters whose members are all deleted.
    placeholders
        Identities, such as a name and phone pair, that mean "unknown" and are excluded from matching.
    """

    dedupe: bool = False
    null_token: str | None = None
    guard_sources: bool = False
    end_deleted: bool = False
    placeholders: Collection[Sequence[str]] = ()


@dataclass(frozen=True)
class VaultLoader:
    """Loads one entity's vault tables in a warehouse.

    Each step commits its table atomically with its completion marker. Resubmitting an interrupted
    run resumes it, and resubmitting a finished run is a no-op.
    """

    warehouse: Warehouse
    entity: Entity = CLIENT
    safeguards: Safeguards = Safeguards()

    @property
    def flow(self) -> str:
        return journal_flow_name(self.entity)

    def create_tables(self) -> None:
        """Create the staging history and vault tables if they don't exist."""
        with self.warehouse.transaction() as tx:
            tx.create(self.entity.staging, *self.entity.vault)

    def run(
        self,
        run: Run,
        *,
        sources: Mapping[str, DataFrame] | None = None,
        landed: bool = False,
        stop_after: str = STEPS[-1],
    ) -> None:
        """Execute the run's steps through ``stop_after``. Raise ``StaleRunError`` if a later run has started.

        ``sources`` maps table names to DataFrames to land instead of the attached source table. Set
        ``landed`` if the run's snapshot is already in the staging history; no source is then read.
        """
        view = self.warehouse.view()
        if get_finished_run_times(view, self.flow, [run.execution_date]):
            return
        self._refuse_if_stale(view, run)
        self._perform(run, landed, stop_after, sources=sources)
        if stop_after == STEPS[-1]:
            Journal(self.warehouse, self.flow, run).finish()

    def loaded_until(self, view: View) -> datetime:
        """Return the high-water mark: the latest timestamp of any satellite version or started run."""
        max_valid_from = (
            view.read(self.entity.satellite).agg(F.max(VALID_FROM)).first()[0]
        )
        return max([max_valid_from or datetime.min, *get_started_runs(view, self.flow)])

    def unloaded_snapshots(self) -> list[datetime]:
        """Return the staged snapshot timestamps after the high-water mark, plus the latest run's if unfinished."""
        view = self.warehouse.view()
        started_runs = get_started_runs(view, self.flow)
        unfinished_time = (
            max(started_runs)
            if started_runs and not started_runs[max(started_runs)]
            else None
        )
        high_water_mark, staged_times = run_in_parallel(
            view.spark,
            partial(self.loaded_until, view),
            partial(view.partitions, self.entity.staging),
        )
        return [
            time
            for time in staged_times
            if time > high_water_mark or time == unfinished_time
        ]

    def pending_runs(self) -> list[Run]:
        """Return the logged runs whose snapshot is staged but not yet loaded, oldest first."""
        return get_runs_at(
            self.warehouse.read(LOAD_RUNS), VAULT_FLOW, self.unloaded_snapshots()
        )

    def backfill(self, before: datetime = datetime.max) -> list[Run]:
        """Load the pending runs earlier than ``before`` in chronological order, and return them.

        Runs are pipelined: while one writes its point-in-time table and dimension, the next computes its
        upstream tables. These are committed after the earlier run finishes, so the overlap only affects runtime.
        """
        runs = [run for run in self.pending_runs() if run.execution_date < before]
        for run, next_run in pairwise(runs):
            self.run(run, landed=True, stop_after=LAST_PIPELINED_STEP)
            with self.warehouse.transaction() as next_tx:
                run_in_parallel(
                    self.warehouse.spark,
                    partial(self.run, run, landed=True),
                    partial(
                        self._perform,
                        next_run,
                        landed=True,
                        stop_after=LAST_PIPELINED_STEP,
                        within=next_tx,
                    ),
                )
        if runs:
            self.run(runs[-1], landed=True)
        return runs

    def catch_up(self, run: Run) -> None:
        """Sync the same-as link, point-in-time table and dimension with the raw vault without reading a snapshot."""
        with temporary_scratch(
            self.warehouse.spark
        ), self.warehouse.transaction() as tx:
            self._write_same_as(tx, run)
            self._write_pit(tx, run)
            business_vault.write_dimension(tx, run, self.entity)

    def _refuse_if_stale(self, view: View, run: Run) -> None:
        latest_run_time = max(get_started_runs(view, self.flow), default=datetime.min)
        if run.execution_date < latest_run_time:
            raise StaleRunError(
                f"{run.run_id} is older than the run at {latest_run_time}."
            )

    def _perform(
        self,
        run: Run,
        landed: bool,
        stop_after: str,
        within: Transaction | None = None,
        sources: Mapping[str, DataFrame] | None = None,
    ) -> None:
        journal = Journal(self.warehouse, self.flow, run)
        actions = self._actions(run, sources)
        selected_steps = set(STEPS[: STEPS.index(stop_after) + 1]) - (
            {"land"} if landed else set()
        )

        def run_with_stale_check(step: str, tx: Transaction) -> None:
            self._refuse_if_stale(tx, run)
            actions[step](tx)

        def run_step(step: str) -> None:
            journal.perform(step, partial(run_with_stale_check, step), within)

        for stage in STAGES:
            run_in_parallel(
                self.warehouse.spark,
                *[partial(run_step, step) for step in stage if step in selected_steps],
            )

    def _actions(
        self, run: Run, sources: Mapping[str, DataFrame] | None
    ) -> dict[str, Step]:
        entity = self.entity
        return {
            "record": lambda tx: steps.record_current_run(tx, run),
            "land": lambda tx: steps.land_snapshot(
                tx, run.execution_date, entity, sources
            ),
            "cut": lambda tx: self._cut(tx, run),
            "hub": lambda tx: steps.write_hub(tx, self._snapshot(tx, run), run, entity),
            "satellite": lambda tx: self._write_satellite(tx, entity.satellite, run),
            "effectivity": lambda tx: self._write_satellite(
                tx, entity.effectivity, run
            ),
            # No-op: its completion marker tells downstream layers that all three raw vault tables are written.
            "raw_vault": lambda tx: None,
            "same_as": lambda tx: self._write_same_as(tx, run),
            "pit": lambda tx: self._write_pit(tx, run),
            "dimension": lambda tx: business_vault.write_dimension(tx, run, entity),
        }

    def _cut(self, tx: Transaction, run: Run) -> None:
        null_token = self.safeguards.null_token
        entity = (
            self.entity
            if null_token is None
            else replace(self.entity, null_token=null_token)
        )
        steps.materialize_snapshot(
            tx, run.execution_date, entity, self.safeguards.dedupe
        )

    def _snapshot(self, view: View, run: Run) -> DataFrame:
        return steps.read_snapshot(
            view, run.execution_date, self.entity, self.safeguards.dedupe
        )

    def _write_satellite(self, tx: Transaction, table: Table, run: Run) -> None:
        write = (
            steps.write_satellite_guarded
            if self.safeguards.guard_sources
            else steps.write_satellite
        )
        write(tx, table, self._snapshot(tx, run), run, self.entity)

    def _write_same_as(self, tx: Transaction, run: Run) -> None:
        business_vault.write_same_as(tx, run, self.entity, self.safeguards.placeholders)

    def _write_pit(self, tx: Transaction, run: Run) -> None:
        business_vault.write_pit(tx, run, self.entity, self.safeguards.end_deleted)


def journal_flow_name(entity: Entity) -> str:
    """Return the flow name that identifies an entity's warehouse runs in the journal."""
    return f"{entity.name}_{VAULT_FLOW}"
