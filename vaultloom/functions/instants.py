"""Timestamp and validity interval helpers, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultloom.model import GHOST_START

# Gap between the end of a superseded interval and the start of the next one.
TIME_GRAIN = "INTERVAL 1 MINUTE"


def literal(value: datetime) -> str:
    """Format a datetime as a SQL TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def timestamp_literal(value: datetime) -> Column:
    return F.expr(literal(value))


def end_before(next_start: Column) -> Column:
    """Return the end of an interval whose successor starts at ``next_start``."""
    return next_start - F.expr(TIME_GRAIN)


def exclusive_end(end: Column) -> Column:
    """Convert an interval's stored end to an exclusive upper bound."""
    return end + F.expr(TIME_GRAIN)


def after_ghost_year(start_column: str) -> Column:
    return F.col(start_column) >= timestamp_literal(
        GHOST_START.replace(year=GHOST_START.year + 1)
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(24, 6)").cast("double")


def format_timestamp(timestamp: str) -> Column:
    """Format as 'YYYY-MM-DD HH:MM:SS' for clients such as pandas, where the open-ended high date is out of range."""
    return F.expr(f"substring(cast({timestamp} as string), 1, 19)")
