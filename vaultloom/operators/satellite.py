"""Satellite operators. A satellite stores one row per version of a record.

The attribute satellite and the effectivity satellite follow the same rules and differ only in their
columns, so these functions handle both. A load only reads current rows.

A load has two phases. ``diff_snapshot`` and ``with_superseded_time`` reduce the satellite and snapshot
to one narrow row per affected key. ``merge`` then applies those changes with ``insert_changed``,
``insert_deleted`` and ``close_superseded``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import fingerprint
from vaultloom.functions.instants import timestamp_literal
from vaultloom.functions.rows import is_current, update_where, audit_columns
from vaultloom.model import (
    ACTUAL,
    CHANGE_TYPE,
    CLIENT,
    DELETED,
    HASHDIFF,
    SOURCE,
    VALID_FROM,
    Entity,
    Run,
)
from vaultloom.operators.relational import lookup_join, union_by_name
from vaultloom.operators.staging import drop_null_ids
from vaultloom.operators.windows import Timeline, apply_with_skew_handling


def to_satellite_rows(
    snapshot: DataFrame, run: Run, entity: Entity = CLIENT
) -> DataFrame:
    """Map hashed staging rows to live satellite rows, each valid from its snapshot time."""
    column_mapping = {
        "oid": SOURCE,
        "execution_date": VALID_FROM,
        **entity.source_to_satellite,
    }
    constants = {
        **audit_columns(run),
        ACTUAL: F.lit(1),
        DELETED: F.lit(0),
        CHANGE_TYPE: F.lit("insert"),
    }
    return (
        drop_null_ids(snapshot)
        .withColumnsRenamed(column_mapping)
        .withColumns(constants)
    )


def tombstone_values(run: Run) -> dict[str, Column]:
    """Return the column values that turn a copy of a version into a tombstone."""
    return {
        **audit_columns(run),
        VALID_FROM: timestamp_literal(run.execution_date),
        DELETED: F.lit(1),
        CHANGE_TYPE: F.lit("delete"),
    }


def diff_snapshot(
    satellite: DataFrame, snapshot: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Return one row per key that differs from the full snapshot or has multiple current rows.

    ``changed``: an incoming hashdiff matches no live row. Null hashdiffs compare equal, so a change
    that leaves an attribute null is not detected. ``vanished``: live, but missing from the snapshot.
    """
    key = entity.key
    existing = satellite.filter(is_current()).select(key, HASHDIFF, VALID_FROM, DELETED)
    incoming = drop_null_ids(snapshot).select(key, HASHDIFF, "oid")

    def detect_changes(rows: DataFrame, _: Timeline) -> DataFrame:
        per_hashdiff = rows.groupBy(key, HASHDIFF).agg(
            F.expr("count(oid) AS delivered"),
            F.expr(f"count_if({DELETED} = 0) AS live"),
            F.expr(f"count({VALID_FROM}) AS actual"),
            F.expr(f"min({VALID_FROM}) AS oldest"),
            F.expr("max(oid) AS oid"),
        )
        per_key = per_hashdiff.groupBy(key).agg(
            F.expr("bool_or(delivered > 0 AND live = 0) AS changed"),
            F.expr("sum(delivered) = 0 AND sum(live) > 0 AS vanished"),
            F.expr("sum(delivered) AS delivered_rows"),
            F.expr("sum(actual) AS actual_rows"),
            F.expr("min(oldest) AS oldest_actual"),
            F.expr("max(oid) AS delivered_by"),
        )
        return per_key.filter("changed OR vanished OR actual_rows > 1")

    combined = union_by_name(existing, incoming).withColumn(
        HASHDIFF, fingerprint(HASHDIFF)
    )
    return apply_with_skew_handling(combined, [key], VALID_FROM, detect_changes)


def with_superseded_time(
    diff: DataFrame, run: Run, entity: Entity = CLIENT
) -> DataFrame:
    """Return each key's change flags and ``close_at``, the start time of the rows to close, if any."""
    insert_count = F.expr(
        "CASE WHEN changed THEN delivered_rows WHEN vanished THEN actual_rows ELSE 0 END"
    )
    earliest_start = F.least(
        "oldest_actual", F.when(insert_count > 0, timestamp_literal(run.execution_date))
    )
    close_at = F.when(F.col("actual_rows") + insert_count > 1, earliest_start).alias(
        "close_at"
    )
    return diff.select(entity.key, "changed", "vanished", close_at)


def insert_changed(
    snapshot: DataFrame, changes: DataFrame, run: Run, entity: Entity = CLIENT
) -> DataFrame:
    """Return all snapshot rows of new and changed keys as live versions, joined to ``changes``."""
    return lookup_join(
        to_satellite_rows(snapshot, run, entity),
        changes.filter("changed"),
        [entity.key],
        "inner",
    )


def insert_deleted(
    current_rows: DataFrame, changes: DataFrame, run: Run, entity: Entity = CLIENT
) -> DataFrame:
    """Join the current rows to ``changes`` and add a tombstone for each row whose key is missing from the snapshot."""
    joined = lookup_join(current_rows, changes, [entity.key]).withColumn(
        CHANGE_TYPE, F.lit(None).cast("string")
    )
    exploded = joined.withColumn(
        "copy", F.expr("explode(if(vanished, array(false, true), array(false)))")
    )
    return exploded.withColumns(update_where(F.col("copy"), tombstone_values(run)))


def close_superseded(rows: DataFrame) -> DataFrame:
    """For keys with multiple current rows, clear the current flag on all rows at the earliest timestamp.

    As a result, a key that is duplicated in its first snapshot is left with no current row.
    """
    close_values = {
        ACTUAL: F.lit(0),
        CHANGE_TYPE: F.expr(f"coalesce({CHANGE_TYPE}, 'close')"),
    }
    return rows.withColumns(
        update_where(F.expr(f"{VALID_FROM} = close_at"), close_values)
    )


def merge(
    current_rows: DataFrame,
    snapshot: DataFrame,
    changes: DataFrame,
    run: Run,
    entity: Entity = CLIENT,
) -> DataFrame:
    """Apply ``changes``, the output of ``with_superseded_time``, to the satellite's current rows."""
    rows = union_by_name(
        insert_changed(snapshot, changes, run, entity),
        insert_deleted(current_rows, changes, run, entity),
    )
    return close_superseded(rows).select(*current_rows.columns, CHANGE_TYPE)


def supersede(
    satellite: DataFrame, versions: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Insert ``versions``, one per key, and close the existing current rows of those keys."""
    replaced_keys = versions.select(entity.key, F.lit(True).alias("replaced"))
    close_values = {ACTUAL: F.lit(0), CHANGE_TYPE: F.lit("close")}
    existing = lookup_join(
        satellite.withColumn(CHANGE_TYPE, F.lit(None).cast("string")),
        replaced_keys,
        [entity.key],
    )
    updated = existing.withColumns(
        update_where(F.col("replaced") & is_current(), close_values)
    )
    columns = [*satellite.columns, CHANGE_TYPE]
    return union_by_name(updated.select(*columns), versions.select(*columns))
