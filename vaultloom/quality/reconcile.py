"""Reconciliation checks between pairs of tables that should be consistent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import fingerprint, record_key
from vaultloom.functions.instants import after_ghost_year
from vaultloom.functions.rows import is_live
from vaultloom.model import (
    ACTUAL,
    CLIENT,
    DELETED,
    HASHDIFF,
    SOURCE,
    VALID_FROM,
    Entity,
)
from vaultloom.operators.dimension import diff_against_pit
from vaultloom.operators.relational import union_by_name
from vaultloom.operators.staging import drop_null_ids, select_registered_rows


def reconcile_source_with_vault(
    source: DataFrame, catalog: DataFrame, satellite: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Compare distinct source rows with current, non-deleted satellite versions, and count per
    registered source the keys that match, differ, or exist on only one side."""
    source_rows = drop_null_ids(select_registered_rows(source, catalog, entity)).select(
        "oid",
        record_key().alias(entity.key),
        fingerprint(*entity.source_attributes).alias("content"),
        F.lit("source_only").alias("side"),
    )
    vault_rows = satellite.filter(is_live()).select(
        F.col(SOURCE).alias("oid"),
        entity.key,
        fingerprint(*entity.satellite_attributes).alias("content"),
        F.lit("vault_only").alias("side"),
    )
    presence_flags = (
        union_by_name(source_rows, vault_rows)
        .groupBy("oid", entity.key, "content")
        .agg(
            F.expr("bool_or(side = 'source_only') AS at_source"),
            F.expr("bool_or(side = 'vault_only') AS in_vault"),
        )
    )
    state_sql = """CASE WHEN NOT bool_or(in_vault) THEN 'source_only' WHEN NOT bool_or(at_source) THEN 'vault_only'
                    WHEN bool_and(at_source AND in_vault) THEN 'equal' ELSE 'different' END AS state"""
    states = ("equal", "different", "source_only", "vault_only")
    counts = (
        presence_flags.groupBy("oid", entity.key)
        .agg(F.expr(state_sql))
        .groupBy("oid")
        .agg(
            *[
                F.count_if(F.col("state") == state).alias(f"{state}_keys")
                for state in states
            ]
        )
    )
    return catalog.join(counts, "oid", "left").fillna(0)


def reconcile_satellite_with_effectivity(
    satellite: DataFrame, effectivity: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Find versions whose row counts differ between the satellite and the effectivity satellite."""
    version_columns = [entity.key, VALID_FROM, HASHDIFF, ACTUAL, DELETED]
    combined = union_by_name(
        satellite.selectExpr(*version_columns, "1 AS sat"),
        effectivity.selectExpr(*version_columns, "1 AS eff_sat"),
    )
    counts = combined.groupBy(*version_columns).agg(
        F.count("sat").alias("sat_rows"), F.count("eff_sat").alias("eff_sat_rows")
    )
    return counts.filter("sat_rows != eff_sat_rows")


def reconcile_dimension_with_pit(
    dimension: DataFrame,
    pit: DataFrame,
    link: DataFrame,
    satellite: DataFrame,
    entity: Entity = CLIENT,
) -> DataFrame:
    """Find intervals that ``diff_against_pit`` labels with a ``problem``. Ghost records in the dimension count as extra."""
    mismatches = diff_against_pit(
        dimension, pit.filter(after_ghost_year(VALID_FROM)), link, satellite, entity
    )
    return mismatches.select(entity.key, VALID_FROM, "problem")
