"""CSV ingestion: incoming records are timestamped, written out and appended to staging."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from vaultloom.model import (
    CLIENT,
    CSV_FLOW,
    FLOW_RUNS,
    LOAD_RUNS,
    SOURCE_TABLES,
    Entity,
    Run,
    Table,
)
from vaultloom.operators.csv_records import (
    find_invalid_lines,
    parse_valid_records,
    strip_plus_signs,
)
from vaultloom.operators.run_log import get_runs_at
from vaultloom.operators.staging import select_registered_rows, with_run_timestamp
from vaultloom.plans.journal import Journal, get_finished_run_times
from vaultloom.plans.steps import record_flow_runs
from vaultloom.session import run_in_parallel, create_literal_df
from vaultloom.sources.csv_files import (
    read_lines,
    read_numbered_lines,
    list_run_folders,
)
from vaultloom.sources.warehouse import Transaction, Warehouse

STEPS = ("record", "stage", "finish")


def csv_staging_table(entity: Entity = CLIENT) -> Table:
    return entity.table(
        "ods_csv", f"dttm timestamp_ntz, {entity.record_schema}", partition_by="dttm"
    )


def timestamped_csv_table(entity: Entity = CLIENT) -> Table:
    """Return the CSV table that holds the latest run's valid records."""
    return entity.table("stamped", csv_staging_table(entity).schema, file_format="csv")


def csv_export_table(entity: Entity = CLIENT) -> Table:
    return entity.table("export", csv_staging_table(entity).schema, file_format="csv")


def quarantine_table(entity: Entity = CLIENT) -> Table:
    """Return the table of invalid lines, with their file name, line number and rejection reason."""
    schema = "execution_date timestamp_ntz, file_name string, line_no bigint, reason string, line_text string"
    return entity.table("csv_quarantine", schema, partition_by="execution_date")


def quarantine_bad_lines(
    tx: Transaction, lines: DataFrame, entity: Entity = CLIENT
) -> None:
    tx.append(quarantine_table(entity), find_invalid_lines(lines, entity))


def to_staging_rows(
    lines: DataFrame, entity: Entity = CLIENT, keep_plus_signs: bool = False
) -> DataFrame:
    """Parse valid lines into staging rows, with the run's execution date as ``dttm``."""
    records = parse_valid_records(lines, entity).withColumnRenamed(
        "execution_date", "dttm"
    )
    return records if keep_plus_signs else strip_plus_signs(records, entity)


def export_source(
    warehouse: Warehouse, execution_date: datetime, entity: Entity = CLIENT
) -> None:
    """Export the registered source tables as timestamped CSV files, overwriting the previous export."""
    with warehouse.transaction() as tx:
        rows = select_registered_rows(
            tx.read(entity.source), tx.read(SOURCE_TABLES), entity
        )
        tx.replace(
            csv_export_table(entity), with_run_timestamp(rows, execution_date, "dttm")
        )


@dataclass(frozen=True)
class CsvLoader:
    """Loads one entity's CSV batches into staging exactly once per run, even if a run is resubmitted.

    By default, a phone number such as '+7999' is staged as '7999' to match existing staging data.
    """

    warehouse: Warehouse
    entity: Entity = CLIENT
    keep_plus_signs: bool = False
    line_end: str | None = None

    @property
    def flow(self) -> str:
        return f"{self.entity.name}_{CSV_FLOW}"

    def run(self, folder: str, run: Run, *, stop_after: str = STEPS[-1]) -> None:
        """Stage the files in ``folder`` under the run's execution date, running the steps through ``stop_after``."""
        if get_finished_run_times(
            self.warehouse.view(), self.flow, [run.execution_date]
        ):
            return
        journal = Journal(self.warehouse, self.flow, run)
        actions = {
            "record": partial(self._record, run=run),
            "stage": partial(self._stage, folder=folder, run=run),
        }
        for step in STEPS[: STEPS.index(stop_after) + 1]:
            if step in actions:
                journal.perform(step, actions[step])
        if stop_after == STEPS[-1]:
            journal.finish()

    def deliveries(self, landing_dir: str) -> list[tuple[str, Run]]:
        """Return a (folder, run) pair for each run folder in the landing directory, oldest first.

        A folder with no entry in the run log gets a run ID derived from its timestamp.
        """
        folders = list_run_folders(self.warehouse.spark, landing_dir)
        logged_runs = {
            run.execution_date: run
            for run in get_runs_at(self.warehouse.read(LOAD_RUNS), CSV_FLOW, folders)
        }
        return [
            (folder, logged_runs.get(time, Run(f"unlogged__{time.isoformat()}", time)))
            for time, folder in folders.items()
        ]

    def run_all(self, landing_dir: str) -> None:
        """Stage every batch in the landing directory that has not been staged yet."""
        with self.warehouse.transaction() as tx:
            tx.create(csv_staging_table(self.entity))
        batches = self.deliveries(landing_dir)
        finished_times = get_finished_run_times(
            self.warehouse.view(), self.flow, [run.execution_date for _, run in batches]
        )
        for folder, run in batches:
            if run.execution_date not in finished_times:
                self.run(folder, run)

    def _record(self, tx: Transaction, run: Run) -> None:
        record_flow_runs(
            tx,
            create_literal_df(
                tx.spark, [(run.run_id, run.execution_date, CSV_FLOW)], FLOW_RUNS.schema
            ),
        )

    def _stage(self, tx: Transaction, folder: str, run: Run) -> None:
        lines = read_lines(tx.spark, folder, run.execution_date, self.line_end)
        timestamped_table = timestamped_csv_table(self.entity)

        def stage_valid_records() -> None:
            tx.replace(
                timestamped_table,
                to_staging_rows(lines, self.entity, self.keep_plus_signs),
            )
            tx.append(csv_staging_table(self.entity), tx.read(timestamped_table))

        def write_quarantine() -> None:
            numbered_lines = read_numbered_lines(
                tx.spark, folder, run.execution_date, self.line_end
            )
            quarantine_bad_lines(tx, numbered_lines, self.entity)

        run_in_parallel(tx.spark, stage_valid_records, write_quarantine)
