"""Satellite upserts that write exactly one new version per changed key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.rows import is_live
from vaultloom.model import (
    ACTUAL,
    CLIENT,
    HASHDIFF,
    HUB_KEY,
    SOURCE,
    VALID_FROM,
    Entity,
    Run,
)
from vaultloom.operators.relational import max_row_per_group, lookup_join, union_by_name
from vaultloom.operators.satellite import to_satellite_rows, tombstone_values
from vaultloom.operators.staging import drop_null_ids, dedupe_records, with_hashes


def detect_exact_changes(
    satellite: DataFrame, snapshot: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Return the keys that need a new version, comparing attribute values instead of hashdiffs.

    ``change_kind`` is new, returned, changed or deleted. ``hash_missed`` flags changes that the
    hashdiff misses because of a null or a separator. Deleted keys include their ``last_version``.
    """
    key = entity.key
    records = with_hashes(dedupe_records(snapshot, entity), entity)
    incoming = records.select(
        key,
        F.struct(
            *[F.col(a.name).alias(a.in_satellite) for a in entity.attributes]
        ).alias("values"),
        F.col(HASHDIFF).alias("delivered_hashdiff"),
    )
    stored_values = F.struct(*entity.satellite_attributes)
    live_version = F.when(
        is_live(), F.struct(VALID_FROM, stored_values.alias("values"), HASHDIFF, SOURCE)
    )
    stored_state = (
        lookup_join(satellite.select(key, live_version.alias("live")), incoming, [key])
        .groupBy(key)
        .agg(
            F.expr("count_if(live.values = values) > 0 AS is_current"),
            F.expr(
                f"count_if(live IS NOT NULL AND live.{HASHDIFF} <=> delivered_hashdiff) > 0 AS same_hash"
            ),
            F.expr("max(if(values IS NULL, live, NULL)) AS last_version"),
            F.expr("count(live) > 0 AS is_live"),
        )
    )
    change_kind_sql = """CASE WHEN last_version IS NOT NULL THEN 'deleted'
                   WHEN id IS NULL OR is_current THEN NULL
                   WHEN is_live THEN 'changed'
                   WHEN is_live IS NULL THEN 'new'
                   ELSE 'returned' END"""
    classified = records.join(stored_state, key, "full").withColumn(
        "change_kind", F.expr(change_kind_sql)
    )
    return classified.filter("change_kind IS NOT NULL").select(
        *records.columns,
        "change_kind",
        F.expr("change_kind = 'changed' AND same_hash AS hash_missed"),
        "last_version",
    )


def build_satellite_rows(
    changes: DataFrame, run: Run, entity: Entity = CLIENT
) -> DataFrame:
    """Build satellite rows, including tombstones, from the output of ``detect_exact_changes``."""
    deleted = changes.filter("last_version IS NOT NULL").select(
        entity.key,
        f"last_version.{SOURCE}",
        f"last_version.{HASHDIFF}",
        "last_version.values.*",
    )
    tombstones = deleted.withColumns({**tombstone_values(run), ACTUAL: F.lit(1)})
    return union_by_name(to_satellite_rows(changes, run, entity), tombstones)


def detect_delta_changes(
    deltas: DataFrame, hub: DataFrame, satellite: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Return the latest delta row for each record, unless a live satellite row has the same key and hashdiff.

    A record missing from a delta is not treated as deleted. ``new_hub_key`` flags records not yet in the hub.
    """
    order_cols = ["execution_date", "file_name", "line_no", *entity.source_attributes]
    valid_rows = drop_null_ids(deltas).filter("oid IS NOT NULL")
    latest_rows = with_hashes(
        max_row_per_group(valid_rows, ["oid", "id"], order_cols), entity
    ).drop("file_name", "line_no")
    live_hashes = satellite.filter(is_live()).select(entity.key, HASHDIFF).distinct()
    hub_keys = hub.select(
        F.col(HUB_KEY).alias(entity.key), F.lit(False).alias("new_hub_key")
    ).distinct()
    changed = lookup_join(latest_rows, live_hashes, [entity.key, HASHDIFF], "left_anti")
    return changed.join(hub_keys, entity.key, "left").fillna(True, ["new_hub_key"])
