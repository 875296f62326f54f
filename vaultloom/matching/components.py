"""Connected components of records linked transitively by shared identity values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import record_key
from vaultloom.functions.rows import all_not_null
from vaultloom.model import CLIENT, VALID_FROM, Entity
from vaultloom.operators.graph import components_by_shared_values
from vaultloom.operators.relational import lookup_join, union_by_name
from vaultloom.operators.staging import drop_null_ids
from vaultloom.session import materialize


def with_group_masters(members: DataFrame, key: str) -> DataFrame:
    """Return each key with the master (the oldest key by ``since``) and size of its ``component``."""
    groups = members.groupBy("component").agg(
        F.min(F.struct(F.col("since").isNull(), "since", key))[key].alias("master_rk"),
        F.count("*").alias("component_size"),
    )
    return lookup_join(members, groups, ["component"], "inner").select(
        key, "master_rk", "component_size"
    )


def compute_identity_components(
    satellite: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Return each key with its component's oldest key and size, matching on all record versions."""
    key = entity.key
    first_seen = satellite.groupBy(key).agg(F.min(VALID_FROM).alias("since"))
    members = components_by_shared_values(
        satellite, key, entity.satellite_identity
    ).join(first_seen, key)
    return with_group_masters(materialize(members, "members"), key)


def preview_component_merges(
    satellite: DataFrame, snapshot: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Return the components that would merge if the snapshot were loaded, each identified by its minimum key.

    The new components are computed incrementally by collapsing each existing component into a single node.
    """
    key = entity.key
    identity_cols = entity.satellite_identity
    old_components = materialize(
        components_by_shared_values(satellite, key, identity_cols), "components"
    )

    existing = (
        satellite.filter(all_not_null(identity_cols))
        .groupBy(*identity_cols)
        .agg(F.min(key).alias(key))
    )
    incoming = (
        drop_null_ids(snapshot)
        .withColumnsRenamed(entity.source_to_satellite)
        .withColumn(key, record_key())
    )
    identities = lookup_join(
        union_by_name(existing, incoming.select(key, *identity_cols)),
        old_components,
        [key],
    )
    nodes = materialize(
        identities.select(
            F.coalesce("component", key).alias("old_component_rk"), *identity_cols
        ),
        "nodes",
    )
    new_components = components_by_shared_values(
        nodes, "old_component_rk", identity_cols
    ).toDF("old_component_rk", "new_component_rk")

    old_sizes = old_components.groupBy(
        F.col("component").alias("old_component_rk")
    ).agg(F.count("*").alias("old_size"))
    with_sizes = materialize(
        new_components.join(old_sizes, "old_component_rk", "left"), "components"
    )
    merged = (
        with_sizes.groupBy("new_component_rk")
        .agg(
            F.expr("sum(coalesce(old_size, 1)) AS new_size"),
            F.count("old_size").alias("merged_components"),
        )
        .filter("merged_components > 1")
    )
    return lookup_join(
        with_sizes.filter("old_size IS NOT NULL"), merged, ["new_component_rk"], "inner"
    ).select(
        "old_component_rk",
        "new_component_rk",
        "old_size",
        "new_size",
        "merged_components",
    )
