"""Point-in-time (as-of) queries over the vault."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.instants import exclusive_end, timestamp_literal
from vaultloom.functions.rows import is_present
from vaultloom.model import (
    CLIENT,
    DELETED,
    HUB_KEY,
    SOURCE,
    VALID_FROM,
    VALID_TO,
    Entity,
)
from vaultloom.operators.relational import max_row_per_group, lookup_join, union_by_name
from vaultloom.operators.same_as import with_master


def dimension_as_of(
    dimension: DataFrame, as_of: datetime, entity: Entity = CLIENT
) -> DataFrame:
    """Return each master's latest row starting at or before ``as_of``, if it is still valid at that time."""
    is_valid = (timestamp_literal(as_of) < exclusive_end(F.col(VALID_TO))).alias(
        "covers"
    )
    history = dimension.filter(F.col(VALID_FROM) <= timestamp_literal(as_of))
    latest = max_row_per_group(
        history,
        [entity.key],
        [VALID_FROM, is_valid, *entity.dimension_attributes, VALID_TO],
    )
    return latest.filter("covers").select(
        entity.key, VALID_FROM, VALID_TO, *entity.dimension_attributes
    )


def source_as_of(
    satellite: DataFrame, hub: DataFrame, as_of: datetime, entity: Entity = CLIENT
) -> DataFrame:
    """Reconstruct the distinct source table rows at ``as_of``. The id is null if it is missing from the hub."""
    key = entity.key
    history = satellite.filter(F.col(VALID_FROM) <= timestamp_literal(as_of))
    business_ids = hub.selectExpr(f"{HUB_KEY} AS {key}", f"{key} AS id").distinct()
    latest = (
        history.groupBy(key)
        .agg(F.max(VALID_FROM).alias(VALID_FROM))
        .join(business_ids, key, "left")
    )
    active_rows = lookup_join(
        history.filter(is_present()), latest, [key, VALID_FROM], "inner"
    )
    renamed = active_rows.withColumnsRenamed(
        {SOURCE: "oid", **entity.satellite_to_source}
    )
    return renamed.select(
        key, "oid", "id", *entity.source_attributes, VALID_FROM
    ).distinct()


def join_pit_versions(
    pit: DataFrame, link: DataFrame, satellite: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Left join each point-in-time row to all member versions that its pointer references.

    A large master has far more versions than intervals, and Spark can only split skewed partitions on
    the preserved side of an outer join. Matched and unmatched intervals are therefore computed separately.
    """
    join_keys = [entity.key, entity.pointer]
    intervals = pit.select(entity.key, VALID_FROM, VALID_TO, entity.pointer)
    version_cols = [DELETED, *entity.satellite_attributes]
    versions = with_master(
        satellite.select(
            entity.key, F.col(VALID_FROM).alias(entity.pointer), *version_cols
        ),
        link,
        entity,
    )
    matched = lookup_join(versions, intervals, join_keys, "inner")
    unmatched = intervals.join(
        versions.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return union_by_name(matched, unmatched).select(
        entity.key, VALID_FROM, VALID_TO, entity.member, *version_cols
    )
