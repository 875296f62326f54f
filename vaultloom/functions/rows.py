"""Predicates and audit columns for vault rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_literal
from vaultloom.model import ACTUAL, DELETED, RUN_ID, RUN_TIME, Run


def is_current() -> Column:
    """Check whether the row is the current version of its key, which may be a tombstone."""
    return F.expr(f"{ACTUAL} = 1")


def is_present() -> Column:
    """Check whether the row describes a record that existed in the source."""
    return F.expr(f"{DELETED} = 0")


def is_deletion() -> Column:
    return F.expr(f"{DELETED} = 1")


def is_live() -> Column:
    """Check whether the row is current and not deleted."""
    return F.expr(f"{ACTUAL} = 1 AND {DELETED} = 0")


def all_not_null(columns: Iterable[str]) -> Column:
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def audit_columns(run: Run) -> dict[str, Column]:
    """Return the audit columns that identify the run that wrote a row."""
    return {RUN_ID: F.lit(run.run_id), RUN_TIME: timestamp_literal(run.execution_date)}


def update_where(condition: Column, values: dict[str, Column]) -> dict[str, Column]:
    """Build a ``withColumns`` mapping equivalent to UPDATE ... SET values WHERE condition."""
    return {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in values.items()
    }


def first_matching_label(conditions: dict[str, Column]) -> Column:
    """Return the label of the first matching condition, or null if none matches."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
