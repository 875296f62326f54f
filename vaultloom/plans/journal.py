"""Exactly-once step execution: a step's completion marker is committed in the same manifest as its data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_literal
from vaultloom.model import CURRENT_RUN, Run, Table
from vaultloom.operators.relational import among
from vaultloom.session import create_literal_df, temporary_scratch
from vaultloom.sources.warehouse import Transaction, View, Warehouse

log = logging.getLogger(__name__)

Step = Callable[[Transaction], object]

# Number of finished runs per flow to keep in the manifest. Older runs are archived to a table indefinitely.
RECENT_RUNS = 100


def finished_runs_table(flow: str) -> Table:
    return Table(f"{flow}_finished_runs", CURRENT_RUN.schema)


class Journal:
    """Tracks the progress of a single flow run, identified by its execution date."""

    def __init__(self, warehouse: Warehouse, flow: str, run: Run) -> None:
        self._warehouse = warehouse
        self._flow = flow
        self._run = run
        self._mark = _mark(flow, run.execution_date)

    def perform(
        self, step: str, action: Step, within: Transaction | None = None
    ) -> None:
        """Run a step, by default in its own transaction, unless a previous attempt succeeded."""
        marker = f"{self._mark}/{step}"
        with nullcontext(within) if within else self._warehouse.transaction() as tx:
            if marker not in tx.marks and self._mark not in tx.marks:
                with temporary_scratch(tx.spark):
                    action(tx)
                tx.marks[marker] = self._run.run_id
                log.info("%s written", marker)

    def finish(self) -> None:
        """Replace the step markers with a single completion marker for the run."""
        with self._warehouse.transaction() as tx:
            tx.marks[self._mark] = self._run.run_id
            for marker in [
                marker for marker in tx.marks if marker.startswith(f"{self._mark}/")
            ]:
                del tx.marks[marker]
            finished_times = sorted(
                time
                for time, is_finished in get_started_runs(tx, self._flow).items()
                if is_finished
            )
            if len(finished_times) >= 2 * RECENT_RUNS:
                runs_to_archive = [
                    (tx.marks.pop(_mark(self._flow, time)), time)
                    for time in finished_times[:-RECENT_RUNS]
                ]
                tx.append(
                    finished_runs_table(self._flow),
                    create_literal_df(tx.spark, runs_to_archive, CURRENT_RUN.schema),
                )
        log.info("%s finished", self._mark)


def _mark(flow: str, time: datetime) -> str:
    return f"{flow}/{time.isoformat()}"


def _get_run_marks(view: View, flow: str) -> dict[str, datetime]:
    markers = [marker for marker in list(view.marks) if marker.startswith(f"{flow}/")]
    return {marker: datetime.fromisoformat(marker.split("/")[1]) for marker in markers}


def get_started_runs(view: View, flow: str) -> dict[datetime, bool]:
    """Map the execution date of each recent run with recorded progress to whether the run has finished."""
    times = set(_get_run_marks(view, flow).values())
    return {time: _mark(flow, time) in view.marks for time in times}


def get_last_finished_run(view: View, flow: str) -> Run | None:
    """Return the flow's latest run if it has finished, otherwise None."""
    latest_time = max(get_started_runs(view, flow), default=datetime.min)
    return (
        Run(view.marks[marker], latest_time)
        if (marker := _mark(flow, latest_time)) in view.marks
        else None
    )


def get_finished_run_times(
    view: View, flow: str, times: Collection[datetime]
) -> set[datetime]:
    """Return the execution dates in ``times`` for which the flow has a finished run, including archived runs."""
    started_runs = get_started_runs(view, flow)
    finished_times = {time for time in times if started_runs.get(time)}
    latest_time = max(started_runs, default=datetime.min)
    lookup_times = {
        time for time in times if time < latest_time and time not in started_runs
    }
    if lookup_times and view.has(finished_runs_table(flow)):
        lookup_df = create_literal_df(
            view.spark, zip(lookup_times), "execution_date timestamp_ntz"
        )
        archived_runs = among(
            view.read(finished_runs_table(flow)), lookup_df, lookup_df.columns
        )
        finished_times |= {row.execution_date for row in archived_runs.collect()}
    return finished_times


def clear_runs(tx: Transaction, flow: str, after: datetime) -> None:
    """Clear the flow's runs later than ``after`` so that they can be resubmitted."""
    for marker, time in _get_run_marks(tx, flow).items():
        if time > after:
            del tx.marks[marker]
    if tx.has(table := finished_runs_table(flow)):
        tx.replace(
            table,
            tx.read(table).filter(F.col("execution_date") <= timestamp_literal(after)),
        )
        # The latest run must stay in the manifest so that older runs can be detected as stale.
        if latest_run := tx.read(table).orderBy(F.desc("execution_date")).first():
            tx.marks[_mark(flow, latest_run.execution_date)] = latest_run.run_id
