"""Query the scheduler's run log and track the latest run of each flow."""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_literal
from vaultloom.model import Run
from vaultloom.operators.relational import upsert
from vaultloom.session import collect_bounded


def filter_runs_by_flow(load_runs: DataFrame, flow: str) -> DataFrame:
    return load_runs.filter(F.col("source_n") == flow).select(
        "run_id", "execution_date"
    )


def get_latest_run(load_runs: DataFrame, flow: str) -> Run:
    """Return the flow's run with the latest execution date."""
    row = filter_runs_by_flow(load_runs, flow).orderBy(F.desc("execution_date")).first()
    if row is None:
        raise LookupError(f"The run log has no run of the flow {flow!r}.")
    return Run(*row)


def get_runs_at(
    load_runs: DataFrame, flow: str, execution_dates: Collection[datetime]
) -> list[Run]:
    """Return the flow's runs at the given execution dates, oldest first. Dates without a run are skipped."""
    if not execution_dates:
        return []
    requested_dates = set(execution_dates)
    runs_in_range = filter_runs_by_flow(load_runs, flow).filter(
        F.col("execution_date").between(
            timestamp_literal(min(execution_dates)),
            timestamp_literal(max(execution_dates)),
        )
    )
    runs = {
        Run(*row)
        for row in collect_bounded(runs_in_range, "runs")
        if row.execution_date in requested_dates
    }
    return sorted(runs, key=lambda run: run.execution_date)


def _pick_run_by_start_time(
    load_runs: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    run_per_flow = load_runs.groupBy("source_n").agg(
        agg_func(F.struct("started_at", "execution_date", "run_id")).alias("run")
    )
    return run_per_flow.select("run.run_id", "run.execution_date", "source_n")


def first_started(load_runs: DataFrame) -> DataFrame:
    return _pick_run_by_start_time(load_runs, F.min)


def last_started(load_runs: DataFrame) -> DataFrame:
    """Return each flow's most recently started run, even if another run has a later execution date."""
    return _pick_run_by_start_time(load_runs, F.max)


def merge_flow_runs(flow_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """Upsert ``runs``, which must have one row per flow, into ``flow_runs``."""
    return upsert(flow_runs, runs, ["source_n"])
