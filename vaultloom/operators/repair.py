"""Repair, roll back and rebuild vault tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import vault_hash
from vaultloom.functions.instants import end_before, timestamp_literal
from vaultloom.functions.rows import is_present, update_where, audit_columns
from vaultloom.model import (
    ACTUAL,
    CLIENT,
    DELETED,
    GHOST_START,
    HASHDIFF,
    RUN_ID,
    RUN_TIME,
    SOURCE,
    VALID_FROM,
    VALID_TO,
    Entity,
    Run,
)
from vaultloom.operators.dimension import with_member_attributes, select_first_members
from vaultloom.operators.intervals import end_or_open
from vaultloom.operators.relational import max_row_per_group, lookup_join, union_by_name
from vaultloom.operators.windows import Timeline, lead, apply_with_skew_handling, lag
from vaultloom.session import materialize


def repair_satellite(satellite: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    """Deduplicate by key and timestamp, drop consecutive duplicate versions, recompute hashdiffs and
    mark one row per key as current. A version takes precedence over a deletion at the same timestamp.
    """
    attributes = entity.satellite_attributes
    order_by = [
        (-F.col(DELETED)).alias("presence"),
        *attributes,
        DELETED,
        SOURCE,
        RUN_TIME,
        RUN_ID,
    ]
    state = F.struct(DELETED, *attributes)

    def dedupe_versions(rows: DataFrame, timeline: Timeline) -> DataFrame:
        versions = timeline.read(
            max_row_per_group(rows, [entity.key, VALID_FROM], order_by),
            before=lag(state),
        )
        return timeline.read(
            versions.filter(~state.eqNullSafe(F.col("before"))),
            next_start=lead(VALID_FROM),
        )

    hashdiff = vault_hash(*attributes, null_token=entity.null_token)
    repaired_values = {ACTUAL: F.expr("int(next_start IS NULL)"), HASHDIFF: hashdiff}
    return (
        apply_with_skew_handling(satellite, [entity.key], VALID_FROM, dedupe_versions)
        .withColumns(repaired_values)
        .select(*satellite.columns)
    )


def roll_back_satellite(
    satellite: DataFrame, cutoff: datetime, entity: Entity = CLIENT
) -> DataFrame:
    """Remove rows after ``cutoff`` from an attribute or effectivity satellite, and mark the latest
    remaining rows of each affected key as current."""
    is_retained = F.col(VALID_FROM) <= timestamp_literal(cutoff)
    keys = satellite.groupBy(entity.key).agg(
        F.max(F.when(is_retained, F.col(VALID_FROM))).alias(VALID_FROM),
        F.bool_or(~is_retained).alias("reopen"),
    )
    reopened = materialize(
        keys.filter(f"reopen AND {VALID_FROM} IS NOT NULL"), "changes"
    )
    rows = lookup_join(
        satellite.filter(is_retained), reopened, [entity.key, VALID_FROM]
    )
    return rows.withColumns(update_where(F.col("reopen"), {ACTUAL: F.lit(1)})).select(
        *satellite.columns
    )


def roll_back_hub(hub: DataFrame, cutoff: datetime) -> DataFrame:
    return hub.filter(F.col(RUN_TIME) <= timestamp_literal(cutoff))


def compute_all_intervals(
    link: DataFrame, satellite: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Compute each master's full interval history from the current links, with the member that starts each interval.

    Unlike the incremental load, this includes versions that were superseded between two loads.
    """

    def with_adjacent_starts(rows: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.read(
            rows, last_start=lag(VALID_FROM), next_start=lead(VALID_FROM)
        )

    starts = materialize(
        select_first_members(satellite.filter(is_present()), link, entity), "starts"
    )
    return apply_with_skew_handling(
        starts, [entity.key], VALID_FROM, with_adjacent_starts
    ).select(
        *starts.columns,
        end_or_open("next_start").alias(VALID_TO),
        F.col("last_start").isNull().alias("is_first"),
    )


def rebuild_pit(intervals: DataFrame, run: Run, entity: Entity = CLIENT) -> DataFrame:
    ghost_intervals = intervals.filter("is_first").withColumns(
        {
            VALID_FROM: timestamp_literal(GHOST_START),
            VALID_TO: end_before(F.col(VALID_FROM)),
        }
    )
    rows = union_by_name(intervals, ghost_intervals).withColumns(
        {**audit_columns(run), entity.pointer: F.col(VALID_FROM)}
    )
    return rows.select(*entity.pit.columns)


def rebuild_dimension(
    intervals: DataFrame, satellite: DataFrame, run: Run, entity: Entity = CLIENT
) -> DataFrame:
    enriched = with_member_attributes(intervals, satellite.filter(is_present()), entity)
    rows = max_row_per_group(
        enriched, [entity.key, VALID_FROM, VALID_TO], entity.dimension_attributes
    )
    return rows.withColumns(audit_columns(run)).select(*entity.dimension.columns)
