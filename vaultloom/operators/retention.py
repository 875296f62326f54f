"""Find and purge records that have expired under a retention policy."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import record_key
from vaultloom.functions.instants import timestamp_literal
from vaultloom.functions.rows import is_deletion
from vaultloom.model import CLIENT, VALID_FROM, Entity
from vaultloom.operators.relational import max_row_per_group
from vaultloom.operators.staging import drop_null_ids


def find_expired_keys(
    satellite: DataFrame, staged: DataFrame, cutoff: datetime, entity: Entity = CLIENT
) -> DataFrame:
    """Return the keys deleted before ``cutoff`` and absent from all later snapshots, with their deletion time."""
    latest_versions = max_row_per_group(
        satellite, [entity.key], [VALID_FROM, (~is_deletion()).alias("present")]
    )
    deleted = latest_versions.filter(
        ~F.col("present") & (F.col(VALID_FROM) < timestamp_literal(cutoff))
    )
    last_seen = (
        drop_null_ids(staged)
        .groupBy("oid", "id")
        .agg(F.max("execution_date").alias("last_seen"))
    )
    return (
        deleted.join(
            last_seen.select(record_key().alias(entity.key), "last_seen"),
            entity.key,
            "left",
        )
        .filter(f"last_seen IS NULL OR last_seen <= {VALID_FROM}")
        .select(entity.key, F.col(VALID_FROM).alias("deleted_at"))
    )


def exclude_keys(
    rows: DataFrame, key: Column, keys: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Drop the rows whose ``key`` is in ``keys``. Rows with a null key are kept."""
    return rows.join(
        keys.select(F.col(entity.key).alias("_removed")),
        key == F.col("_removed"),
        "left_anti",
    )


def find_unreferenced_masters(
    keys: DataFrame, link: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Return the keys that no member in the link references as its master."""
    return keys.join(link.select(entity.key).distinct(), entity.key, "left_anti")
