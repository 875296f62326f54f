"""Data quality audits for the stored vault tables. Each returns only the violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import vault_hash
from vaultloom.functions.instants import exclusive_end
from vaultloom.functions.rows import (
    all_not_null,
    first_matching_label,
    is_current,
    is_deletion,
)
from vaultloom.model import CLIENT, HASHDIFF, HUB_KEY, VALID_FROM, VALID_TO, Entity
from vaultloom.operators.relational import lookup_join, explode_labels, union_by_name
from vaultloom.operators.windows import Timeline, lead, apply_with_skew_handling
from vaultloom.sources.warehouse import View

# Maps each problem to a SQL predicate over the roles (table and column) in which a key occurs.
ORPHAN_RULES = {
    "hub_without_sat": "hub AND NOT sat",
    "sat_without_hub": "sat AND NOT hub",
    "eff_sat_without_hub": "eff_sat AND NOT hub",
    "hub_without_link": "hub AND NOT member",
    "link_without_hub": "(member OR master) AND NOT hub",
    "master_without_pit": "master AND NOT pit",
    "pit_without_master": "pit AND NOT master",
    "dim_without_pit": "dim AND NOT pit",
}


def orphaned_keys(view: View, entity: Entity = CLIENT) -> DataFrame:
    """Find keys that exist in one layer but are missing from a related one. All eight checks share one shuffle."""
    roles = {
        "hub": (entity.hub, HUB_KEY),
        "sat": (entity.satellite, entity.key),
        "eff_sat": (entity.effectivity, entity.key),
        "member": (entity.same_as, entity.member),
        "master": (entity.same_as, entity.key),
        "pit": (entity.pit, entity.key),
        "dim": (entity.dimension, entity.key),
    }
    key = f"{entity.name}_key"
    occurrences = [
        view.read(table).selectExpr(f"{column} AS {key}", f"{1 << bit} AS role")
        for bit, (table, column) in enumerate(roles.values())
    ]
    role_masks = (
        union_by_name(*occurrences).groupBy(key).agg(F.bit_or("role").alias("roles"))
    )
    role_flags = role_masks.selectExpr(
        key, *[f"getbit(roles, {bit}) = 1 AS {role}" for bit, role in enumerate(roles)]
    )
    checks = {problem: F.expr(rule) for problem, rule in ORPHAN_RULES.items()}
    return explode_labels(role_flags, "problem", checks).select("problem", key)


def wrong_flags(satellite: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    """Find keys in either satellite with no current row, multiple current rows, or one that isn't the latest."""
    key_stats = satellite.groupBy(entity.key).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_current()).alias("actual_rows"),
        F.max(VALID_FROM).alias("latest_valid_from_dttm"),
        F.max(F.when(is_current(), F.col(VALID_FROM))).alias("latest_actual"),
    )
    problem = first_matching_label(
        {
            "none": F.expr("actual_rows = 0"),
            "several": F.expr("actual_rows > 1"),
            "stale": F.expr("latest_actual < latest_valid_from_dttm"),
        }
    )
    labeled_keys = key_stats.select(
        entity.key,
        problem.alias("problem"),
        "row_count",
        "actual_rows",
        "latest_valid_from_dttm",
    )
    return labeled_keys.filter("problem IS NOT NULL")


def find_hashdiff_mismatches(
    satellite: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Find rows whose stored hashdiff does not match the hash of their attributes."""
    expected = vault_hash(
        *entity.satellite_attributes, null_token=entity.null_token
    ).alias("expected_hashdiff")
    return satellite.select(entity.key, VALID_FROM, HASHDIFF, expected).filter(
        f"NOT {HASHDIFF} <=> expected_hashdiff"
    )


def wrong_intervals(intervals: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    """Find point-in-time or dimension intervals that are inverted or duplicated, or that
    overlap or leave a gap before the next interval."""

    def with_next_start(df: DataFrame, timeline: Timeline) -> DataFrame:
        merged = df.groupBy(entity.key, VALID_FROM).agg(
            F.max(VALID_TO).alias(VALID_TO), F.count("*").alias("rows")
        )
        return timeline.read(merged, next_valid_from_dttm=lead(VALID_FROM))

    intervals_with_next = apply_with_skew_handling(
        intervals, [entity.key], VALID_FROM, with_next_start
    )
    end = F.col(VALID_TO)
    next_start = F.col("next_valid_from_dttm")
    checks = {
        "inverted": end < F.col(VALID_FROM),
        "overlap": end >= next_start,
        "gap": next_start > exclusive_end(end),
        "repeated": F.col("rows") > 1,
    }
    return explode_labels(intervals_with_next, "problem", checks).select(
        entity.key, VALID_FROM, "problem", next_start
    )


def find_suspect_links(
    link: DataFrame, satellite: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Find links that are stale, chained, mutual or reference a deleted master, ignoring self-links.

    A link is stale if the current rows of its member and master no longer share an identity.
    """
    key = entity.key
    member = entity.member
    identity_columns = entity.satellite_identity
    links = link.filter(F.col(member) != F.col(key)).select(member, key)
    current_rows = satellite.filter(is_current())

    identities = (
        current_rows.filter(all_not_null(identity_columns))
        .select(key, *identity_columns)
        .distinct()
    )
    member_identities = lookup_join(
        identities.withColumnRenamed(key, member), links, [member], "inner"
    )
    shared_identities = lookup_join(
        member_identities, identities, [key, *identity_columns], "left_semi"
    )
    matched_members = shared_identities.select(
        member, F.lit(True).alias("is_fresh")
    ).distinct()

    masters = union_by_name(
        current_rows.select(key, is_deletion().alias("deleted")),
        links.selectExpr(f"{member} AS {key}", f"{key} AS onward"),
    )
    masters = masters.groupBy(key).agg(
        F.bool_and("deleted").alias("deleted"), F.max("onward").alias("onward")
    )
    link_flags = lookup_join(
        links.join(matched_members, member, "left"), masters, [key]
    ).selectExpr(
        member,
        key,
        "is_fresh IS NULL AS is_stale",
        "onward IS NOT NULL AS is_chained",
        f"onward <=> {member} AS is_mutual",
        "deleted <=> true AS master_deleted",
    )
    return link_flags.filter("is_stale OR is_chained OR master_deleted")
