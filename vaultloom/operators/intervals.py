"""End-dating helpers shared by the point-in-time table and the dimension.

Both loads express changes to existing rows as end-date updates, keyed by master and start time. Each
holds the new end time, the change type, and ``was_closed``, which flags a row that was already closed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.instants import end_before, timestamp_literal
from vaultloom.functions.rows import update_where, audit_columns
from vaultloom.model import (
    CHANGE_TYPE,
    CLIENT,
    IS_OPEN,
    OPEN_END,
    VALID_FROM,
    VALID_TO,
    Entity,
    Run,
)
from vaultloom.operators.relational import lookup_join


def is_open() -> Column:
    return F.expr(IS_OPEN)


def end_or_open(next_start: str) -> Column:
    """Return the timestamp just before the next interval starts, or ``OPEN_END`` if there is none."""
    return F.coalesce(end_before(F.col(next_start)), timestamp_literal(OPEN_END))


def apply_end_date_updates(
    intervals: DataFrame, updates: DataFrame, run: Run, entity: Entity = CLIENT
) -> DataFrame:
    """Apply the end dates in ``updates`` and refresh the audit columns of the rows that change."""
    new_ends = updates.selectExpr(
        entity.key, VALID_FROM, f"{VALID_TO} AS new_end", CHANGE_TYPE
    )
    end_changed = F.expr(f"new_end != {VALID_TO}")
    values = {
        **update_where(end_changed, {**audit_columns(run), VALID_TO: F.col("new_end")}),
        CHANGE_TYPE: F.when(end_changed, F.col(CHANGE_TYPE)),
    }
    return (
        lookup_join(intervals, new_ends, [entity.key, VALID_FROM])
        .withColumns(values)
        .drop("new_end")
    )
