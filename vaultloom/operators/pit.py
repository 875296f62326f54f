"""Point-in-time (PIT) operators. The table stores each master's intervals between changes to its members."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.instants import TIME_GRAIN, timestamp_literal, literal
from vaultloom.functions.rows import is_current, is_deletion, is_live, audit_columns
from vaultloom.model import (
    CHANGE_TYPE,
    CLIENT,
    GHOST_START,
    IS_OPEN,
    OPEN_END,
    VALID_FROM,
    VALID_TO,
    Entity,
    Run,
)
from vaultloom.operators.intervals import is_open, apply_end_date_updates
from vaultloom.operators.relational import among, lookup_join, union_by_name
from vaultloom.operators.windows import Timeline, lead, apply_with_skew_handling
from vaultloom.session import materialize


def summarize_master_activity(
    link: DataFrame, satellite: DataFrame, pit: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Return one row per master or ``pit`` key, summarizing its member versions and its PIT high-water mark."""
    member_activity = satellite.groupBy(F.col(entity.key).alias(entity.member)).agg(
        F.max(VALID_FROM).alias("newest"),
        F.max(F.when(is_live(), F.col(VALID_FROM))).alias("newest_live"),
        F.bool_and(is_deletion()).alias("only_deletions"),
    )
    pit_times = pit.selectExpr(
        entity.key, f"greatest({VALID_FROM}, {entity.pointer}) AS reached"
    )
    return (
        union_by_name(link.join(member_activity, entity.member, "left"), pit_times)
        .groupBy(entity.key)
        .agg(
            *[
                F.expr(f"max({column}) AS {column}")
                for column in ("newest", "newest_live", "reached")
            ],
            F.expr("bool_and(only_deletions) AS only_deletions"),
            F.expr(f"count({entity.member}) > 0 AS is_master"),
        )
    )


def compute_pit_changes(
    pit: DataFrame,
    link: DataFrame,
    satellite: DataFrame,
    run: Run,
    entity: Entity = CLIENT,
) -> DataFrame:
    """Compute the inserts and end-date updates that a run makes to the PIT table.

    1. ``insert``: an existing master with a newer live version gets an open interval from that version.
    2. ``supersede``: a row with the same end date as a later row is closed just before that row starts.
    3. ``end``: an open row is closed at the run time if its key is no longer a master, or if it starts
       at the master's latest version and the master's entire history consists of deletions.
    4. ``seed``: a new master gets a ghost interval and an open interval from its latest version.

    Each master-level event is appended as an extra open row after the master's existing rows. A row's
    change then depends only on that row and the next one with the same master and end date.
    """
    existing = pit.select(entity.key, VALID_FROM, VALID_TO)
    rows = union_by_name(
        existing,
        _build_master_events(
            summarize_master_activity(link, satellite, pit, entity), entity
        ),
    )

    def with_next_row(rows: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.read(rows, next=lead(F.struct(VALID_FROM, "event", "newest")))

    return apply_with_skew_handling(
        rows, [entity.key, VALID_TO], VALID_FROM, with_next_row, bulk=existing
    ).selectExpr(
        entity.key,
        f"inline({_interval_changes_sql(run)})",
        f"if(event IS NULL, NOT {IS_OPEN}, NULL) AS was_closed",
        "event = 'new' AND only_deletions AS seeded_deleted",
    )


def _build_master_events(activity: DataFrame, entity: Entity) -> DataFrame:
    """Build an open event row for each master that is new, has a newer version, is unlinked or is deleted."""
    event_sql = """CASE WHEN reached IS NULL THEN if(newest IS NULL, NULL, 'new') WHEN newest_live > reached THEN 'newer'
                    WHEN NOT is_master THEN 'unlinked' WHEN only_deletions THEN 'deleted' END"""
    start_sql = (
        f"if(event = 'newer', newest_live, {literal(datetime.max)}) AS {VALID_FROM}"
    )
    events = activity.withColumn("event", F.expr(event_sql)).filter("event IS NOT NULL")
    end_sql = f"{literal(OPEN_END)} AS {VALID_TO}"
    return events.selectExpr(
        entity.key, start_sql, end_sql, "event", "newest", "only_deletions"
    )


def _interval_changes_sql(run: Run) -> str:
    """Build SQL for an event's new intervals or an existing row's updated interval; null if unchanged."""

    def interval_sql(start: str, end: str, change_type: str) -> str:
        return f"struct({start} AS {VALID_FROM}, {end} AS {VALID_TO}, '{change_type}' AS {CHANGE_TYPE})"

    ghost = interval_sql(literal(GHOST_START), f"newest - {TIME_GRAIN}", "seed")
    initial = interval_sql("newest", VALID_TO, "seed")
    inserted = interval_sql(VALID_FROM, VALID_TO, "insert")
    superseded = interval_sql(
        VALID_FROM, f"next.{VALID_FROM} - {TIME_GRAIN}", "supersede"
    )
    closed = interval_sql(VALID_FROM, literal(run.execution_date), "end")
    return f"""CASE WHEN event = 'new' THEN array({ghost}, {initial})
                    WHEN event = 'newer' THEN array({inserted})
                    WHEN next.event = 'unlinked' THEN array({closed})
                    WHEN next.event = 'deleted' THEN if({VALID_FROM} = next.newest, array({closed}), NULL)
                    WHEN next IS NOT NULL THEN array({superseded}) END"""


def moves(changes: DataFrame) -> DataFrame:
    """Select the end-date updates to existing rows from the output of ``compute_pit_changes``."""
    return changes.filter("was_closed IS NOT NULL")


def new_rows(changes: DataFrame, run: Run, entity: Entity = CLIENT) -> DataFrame:
    """Build the new PIT rows from ``compute_pit_changes``, each pointing to the versions at its start time."""
    return changes.filter("was_closed IS NULL").withColumns(
        {**audit_columns(run), entity.pointer: F.col(VALID_FROM)}
    )


def _apply_changes(
    changes: DataFrame, pit: DataFrame, run: Run, entity: Entity
) -> DataFrame:
    return union_by_name(
        apply_end_date_updates(pit, moves(changes), run, entity),
        new_rows(changes, run, entity),
    )


def find_pending_masters(
    changes: DataFrame, pit: DataFrame, run: Run, entity: Entity = CLIENT
) -> DataFrame:
    """Find masters to reprocess next run: those ``changes`` leave with duplicate end dates or seed as deleted."""
    rows = _apply_changes(changes, among(pit, changes, [entity.key]), run, entity)
    per_end_date = rows.groupBy(entity.key, VALID_TO).agg(
        F.expr("count(*) > 1 OR bool_or(seeded_deleted) AS revisit")
    )
    return per_end_date.filter("revisit").select(entity.key)


def with_deleted_masters_closed(
    changes: DataFrame,
    pit: DataFrame,
    link: DataFrame,
    satellite: DataFrame,
    run: Run,
    entity: Entity = CLIENT,
) -> DataFrame:
    """Combine ``changes`` and the subsequent ``compute_deleted_master_updates`` into one change set."""
    interval_key = [entity.key, VALID_FROM]
    updates = compute_deleted_master_updates(
        _apply_changes(changes, pit, run, entity), link, satellite, run, entity
    )
    updates = materialize(
        updates.select(*interval_key, VALID_TO, CHANGE_TYPE, "was_closed"), "endings"
    )
    merged = lookup_join(
        changes,
        updates.selectExpr(*interval_key, f"{VALID_TO} AS ending"),
        interval_key,
    )
    merged = merged.withColumn(VALID_TO, F.coalesce("ending", VALID_TO)).drop("ending")
    return union_by_name(merged, updates.join(changes, interval_key, "left_anti"))


def compute_deleted_master_updates(
    pit: DataFrame,
    link: DataFrame,
    satellite: DataFrame,
    run: Run,
    entity: Entity = CLIENT,
) -> DataFrame:
    """Compute updates that close the open intervals of masters whose members' current rows are all deletions.

    ``deleted_at`` is the time of the latest of those deletions.
    """
    open_rows = pit.filter(is_open())
    activity = summarize_master_activity(
        link, satellite.filter(is_current()), open_rows, entity
    )
    deleted_masters = activity.filter(
        "only_deletions AND reached IS NOT NULL"
    ).selectExpr(entity.key, "newest AS deleted_at")
    rows_to_close = lookup_join(open_rows, deleted_masters, [entity.key], "inner")
    values = {
        **audit_columns(run),
        VALID_TO: timestamp_literal(run.execution_date),
        CHANGE_TYPE: F.lit("end"),
        "was_closed": F.lit(False),
    }
    return rows_to_close.withColumns(values)
