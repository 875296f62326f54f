"""Recompute same-as links using matching rules that differ from the incremental load's."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.rows import all_not_null, is_live, update_where
from vaultloom.functions.text import (
    normalize_nfc,
    extract_digits,
    normalize_whitespace,
    null_if_empty,
)
from vaultloom.model import CLIENT, VALID_FROM, Entity
from vaultloom.operators.graph import find_roots
from vaultloom.operators.relational import lookup_join
from vaultloom.operators.same_as import find_earliest_match, compute_link_updates
from vaultloom.session import materialize


def rematch_current(
    satellite: DataFrame, link: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Return the members whose master changes when matching only live rows, with the oldest key as master."""
    key = entity.key
    identity = entity.satellite_identity
    first_seen = satellite.groupBy(key).agg(F.min(VALID_FROM).alias("since"))
    live = satellite.filter(is_live() & all_not_null(identity)).select(key, *identity)
    live_identities = materialize(
        lookup_join(live, first_seen, [key], "inner"), "holdings"
    )
    return compute_link_updates(
        find_earliest_match(live_identities, key, identity, "since"), link, entity
    )


def find_placeholders(
    satellite: DataFrame, attribute: str, min_variants: int, entity: Entity = CLIENT
) -> DataFrame:
    """Return identities with at least ``min_variants`` distinct values of a stable ``attribute``, such as birthday.

    A real client has few distinct values regardless of record count, while unrelated clients sharing a
    placeholder have many. Each key contributes one value, so a frequently edited record is not a false positive.
    """
    identity = entity.satellite_identity
    values_per_key = (
        satellite.filter(all_not_null(identity))
        .groupBy(*identity, entity.key)
        .agg(F.max(attribute).alias(attribute))
    )
    variant_counts = values_per_key.groupBy(*identity).agg(
        F.count_distinct(attribute).alias("variants")
    )
    return variant_counts.filter(F.col("variants") >= min_variants).select(*identity)


def split_placeholders(
    satellite: DataFrame,
    link: DataFrame,
    placeholders: DataFrame,
    entity: Entity = CLIENT,
) -> DataFrame:
    """Return members that ever had a placeholder identity and whose master changes once those no longer match."""
    key = entity.key
    identity = entity.satellite_identity
    placeholder_lookup = materialize(
        placeholders.toDF(*identity).distinct().withColumn("listed", F.lit(True)),
        "placeholders",
    )
    versions = lookup_join(
        satellite.filter(all_not_null(identity)), placeholder_lookup, identity
    )
    masked = versions.withColumns(
        update_where(F.col("listed"), dict.fromkeys(identity, F.col(key)))
    )
    affected_keys = versions.filter("listed").select(key).distinct()
    updates = compute_link_updates(
        find_earliest_match(masked, key, identity, VALID_FROM).join(affected_keys, key),
        link,
        entity,
    )
    return updates.filter("old_master_rk IS NOT NULL")


def build_normalized_links(satellite: DataFrame) -> DataFrame:
    """Match each client to its master, ignoring case, spacing, Unicode normalization form and phone formatting."""
    name, phone = CLIENT.satellite_identity
    normalized = satellite.select(
        CLIENT.key,
        VALID_FROM,
        null_if_empty(normalize_whitespace(F.lower(normalize_nfc(F.col(name))))).alias(
            name
        ),
        null_if_empty(extract_digits(phone)).alias(phone),
    )
    valid_rows = materialize(normalized, "normalized").filter(
        all_not_null([name, phone])
    )
    return find_earliest_match(valid_rows, CLIENT.key, [name, phone], VALID_FROM).toDF(
        CLIENT.member, CLIENT.key
    )


def resolve_roots(link: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    """Resolve each member to the root master of its link chain. A cycle resolves to its smallest key.

    Most members are leaf nodes, so they are excluded from the iterations and inherit their master's result.
    """
    links = link.select(
        F.col(entity.member).alias("node"), F.col(entity.key).alias("target")
    )
    pointers = links.filter("node != target")
    internal_nodes = pointers.join(
        pointers.select(F.col("target").alias("node")).distinct(), "node"
    )
    roots = find_roots(internal_nodes).select(
        "node", F.struct("root", "hops", "ends_in_cycle").alias("walk")
    )
    joined = lookup_join(
        links.join(roots, "node", "left"), roots.toDF("target", "onward"), ["target"]
    )
    return joined.selectExpr(
        f"node AS {entity.member}",
        "coalesce(onward.root, target) AS root_rk",
        "int(coalesce(walk.hops, onward.hops + 1, if(node = target, 0, 1))) AS hops",
        "coalesce(onward.ends_in_cycle, false) AS ends_in_cycle",
    )
