"""Backfill satellite history from snapshots that arrive after newer runs have been loaded."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.functions.instants import literal
from vaultloom.functions.rows import (
    is_current,
    is_deletion,
    is_present,
    update_where,
    audit_columns,
)
from vaultloom.model import (
    ACTUAL,
    CLIENT,
    DELETED,
    HASHDIFF,
    SOURCE,
    VALID_FROM,
    Entity,
    Run,
)
from vaultloom.operators.relational import max_row_per_group, lookup_join, union_by_name
from vaultloom.operators.staging import drop_null_ids, with_hashes
from vaultloom.operators.windows import Timeline, lead, apply_with_skew_handling


def _timestamp_array_sql(timestamps: Iterable[datetime]) -> str:
    return f"cast(array({', '.join(map(literal, timestamps))}) AS array<timestamp_ntz>)"


def find_next_run_times(
    satellite: DataFrame, snapshot_times: Sequence[datetime]
) -> dict[datetime, datetime]:
    """Map each snapshot time to the next timestamp in the satellite, omitting times that have none.

    Spark finds the earliest timestamp between consecutive snapshots, so at most one row per snapshot is collected.
    """
    snapshot_times = sorted(snapshot_times, reverse=True)
    preceding_snapshot = F.expr(
        f"array_max(filter({_timestamp_array_sql(snapshot_times)}, time -> time < {VALID_FROM}))"
    )
    earliest_by_snapshot = dict(
        satellite.select(VALID_FROM)
        .distinct()
        .groupBy(preceding_snapshot)
        .agg(F.min(VALID_FROM))
        .collect()
    )
    next_run_times = accumulate(
        (earliest_by_snapshot.get(time) for time in snapshot_times),
        lambda acc, run_time: run_time or acc,
    )
    return {
        time: next_run_time
        for time, next_run_time in zip(snapshot_times, next_run_times)
        if next_run_time
    }


def _select_adjacent_versions(
    satellite: DataFrame, next_run_map_sql: str, entity: Entity
) -> DataFrame:
    """For each snapshot, select each key's rows as of that snapshot and the rows written by the next run."""
    key = entity.key
    snapshot_times_sql = f"map_keys({next_run_map_sql})"

    def with_adjacent_snapshots(rows: DataFrame, timeline: Timeline) -> DataFrame:
        version_times = timeline.read(rows.distinct(), next_at=lead(VALID_FROM))
        is_adjacent = f"time >= {VALID_FROM} AND (time >= next_at) IS NOT TRUE OR {next_run_map_sql}[time] = {VALID_FROM}"
        return version_times.selectExpr(
            key,
            VALID_FROM,
            f"filter({snapshot_times_sql}, time -> {is_adjacent}) AS snapshots",
        )

    rows = satellite.filter(
        f"{VALID_FROM} <= array_max(map_values({next_run_map_sql}))"
    )
    version_times = apply_with_skew_handling(
        rows.select(key, VALID_FROM), [key], VALID_FROM, with_adjacent_snapshots
    )
    return lookup_join(
        rows, version_times.filter("size(snapshots) > 0"), [key, VALID_FROM], "inner"
    ).selectExpr(
        key,
        HASHDIFF,
        DELETED,
        f"{VALID_FROM} AS stored_at",
        "explode(snapshots) AS snapshot",
    )


def find_missing_versions(
    satellite: DataFrame,
    late_rows: DataFrame,
    next_run_times: Mapping[datetime, datetime],
    entity: Entity = CLIENT,
) -> DataFrame:
    """Find the versions and deletions implied by late snapshots that are missing from the satellite.

    Each snapshot is compared independently with the key's rows at ``prior_at``, its latest timestamp at
    or before the snapshot. ``needs_restore`` flags keys with no row at ``next_run_dttm``: unless their
    prior state is restored there, the backfilled version would incorrectly stay valid past that run.
    """
    key = entity.key
    version_key = [entity.key, VALID_FROM]
    map_entries_sql = ", ".join(
        literal(time) for pair in next_run_times.items() for time in pair
    )
    next_run_map_sql = (
        f"cast(map({map_entries_sql}) AS map<timestamp_ntz, timestamp_ntz>)"
    )
    existing = _select_adjacent_versions(
        satellite, next_run_map_sql, entity
    ).withColumnRenamed("snapshot", VALID_FROM)
    incoming = _to_satellite_rows(late_rows, entity).selectExpr(
        *version_key, HASHDIFF, "true AS delivered"
    )
    per_hashdiff = (
        union_by_name(existing, incoming)
        .groupBy(*version_key, HASHDIFF)
        .agg(
            F.expr("count(delivered) > 0 AS delivered"),
            F.expr(
                f"max(stored_at) FILTER (WHERE stored_at <= {VALID_FROM}) AS prior_at"
            ),
            F.expr(
                f"max(stored_at) FILTER (WHERE stored_at <= {VALID_FROM} AND {DELETED} = 0) AS present_at"
            ),
            F.expr(f"count_if(stored_at > {VALID_FROM}) AS rows_at_next_run"),
        )
    )
    states = per_hashdiff.groupBy(*version_key).agg(
        F.expr("max(prior_at) AS prior_at"),
        F.expr(
            f"max(struct({HASHDIFF}, present_at)) FILTER (WHERE delivered) AS shown"
        ),
        F.expr(f"max(struct(present_at, {HASHDIFF})) AS held"),
        F.expr("sum(rows_at_next_run) = 0 AS needs_restore"),
    )
    is_missing = "if(shown IS NULL, held.present_at = prior_at, (shown.present_at = prior_at) IS NOT TRUE)"
    return states.filter(is_missing).selectExpr(
        *version_key,
        f"if(shown IS NULL, held.{HASHDIFF}, shown.{HASHDIFF}) AS {HASHDIFF}",
        f"int(shown IS NULL) AS {DELETED}",
        f"{next_run_map_sql}[{VALID_FROM}] AS next_run_dttm",
        "needs_restore",
        "prior_at",
    )


def _to_satellite_rows(late_rows: DataFrame, entity: Entity) -> DataFrame:
    column_mapping = {
        "oid": SOURCE,
        "execution_date": VALID_FROM,
        **entity.source_to_satellite,
    }
    return with_hashes(drop_null_ids(late_rows), entity).withColumnsRenamed(
        column_mapping
    )


def with_version_attributes(
    missing: DataFrame,
    satellite: DataFrame,
    late_rows: DataFrame,
    entity: Entity = CLIENT,
) -> DataFrame:
    """Add attributes to missing versions from the late rows, and to deletions from the prior satellite rows."""
    key = entity.key
    value_columns = [*entity.satellite_attributes, SOURCE]
    incoming = _to_satellite_rows(late_rows, entity).select(
        key, VALID_FROM, HASHDIFF, *value_columns
    )
    existing = satellite.filter(is_present()).selectExpr(
        key, f"{VALID_FROM} AS prior_at", HASHDIFF, *value_columns
    )
    candidates = union_by_name(
        lookup_join(
            incoming, missing.filter(is_present()), [key, VALID_FROM, HASHDIFF], "inner"
        ),
        lookup_join(
            existing,
            missing.filter(is_deletion()),
            [key, "prior_at", HASHDIFF],
            "inner",
        ),
    )
    return max_row_per_group(candidates, missing.columns, value_columns)


def merge_late_versions(
    satellite: DataFrame, missing: DataFrame, run: Run, entity: Entity = CLIENT
) -> DataFrame:
    """Return the satellite's current rows plus all backfilled rows, leaving live values unchanged.

    Where a restore is needed, the prior rows are copied to the next run time and their current flag
    is transferred to the copy. A key with no prior rows gets a tombstone at that time instead.
    """
    key, columns = entity.key, satellite.columns
    restores = (
        missing.filter("needs_restore")
        .groupBy(key, "prior_at", "next_run_dttm")
        .agg(
            F.max(
                F.struct(VALID_FROM, HASHDIFF, SOURCE, *entity.satellite_attributes)
            ).alias("late")
        )
    )
    is_last_restore = (
        F.lead("next_run_dttm")
        .over(Window.partitionBy(key, "prior_at").orderBy("next_run_dttm"))
        .isNull()
    )
    restores = restores.withColumn("final", is_last_restore)
    next_run_values = {**audit_columns(run), VALID_FROM: F.col("next_run_dttm")}

    restore_keys = restores.selectExpr(
        key, f"prior_at AS {VALID_FROM}", "next_run_dttm", "final"
    )
    restored = lookup_join(
        satellite, restore_keys, [key, VALID_FROM], "inner"
    ).withColumns(
        {**next_run_values, ACTUAL: (is_current() & F.col("final")).cast("int")}
    )
    existing = lookup_join(
        satellite.filter(is_current()), restore_keys.filter("final"), [key, VALID_FROM]
    ).withColumns(update_where(F.col("final"), {ACTUAL: F.lit(0)}))

    existing_keys = (
        satellite.join(missing, key, "left_semi")
        .selectExpr(key, "true AS known")
        .distinct()
    )
    without_prior_version = restores.filter("prior_at IS NULL").select(
        key, "late.*", "next_run_dttm", "final"
    )
    tombstones = without_prior_version.join(existing_keys, key, "left").withColumns(
        {
            **next_run_values,
            DELETED: F.lit(1),
            ACTUAL: F.expr("int(final AND known IS NULL)"),
        }
    )
    late_versions = missing.withColumns({**audit_columns(run), ACTUAL: F.lit(0)})
    return union_by_name(
        *[
            rows.select(*columns)
            for rows in (existing, late_versions, restored, tombstones)
        ]
    )
