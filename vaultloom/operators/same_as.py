"""Entity resolution for the same-as link, which maps each member record to its master record.

Two satellite rows match if all their identity attributes are equal and non-null. Rows are never
joined pairwise. Each identity is first reduced to its earliest holders (the keys that had it first), so
a placeholder shared by millions of records costs no more than the same number of distinct identities.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.functions.rows import (
    all_not_null,
    is_current,
    update_where,
    audit_columns,
)
from vaultloom.model import (
    ACTUAL,
    CHANGE_TYPE,
    CLIENT,
    HUB_KEY,
    VALID_FROM,
    Entity,
    Run,
)
from vaultloom.operators.relational import lookup_join, union_by_name
from vaultloom.operators.windows import Timeline, apply_with_skew_handling, lag


def with_master(
    rows: DataFrame, link: DataFrame, entity: Entity = CLIENT, how: str = "inner"
) -> DataFrame:
    """Re-key rows by master, moving the original record key to the member column."""
    members = rows.withColumnRenamed(entity.key, entity.member)
    return lookup_join(
        members, link.select(entity.member, entity.key), [entity.member], how
    )


def is_placeholder(
    placeholders: Collection[Sequence[str]], entity: Entity = CLIENT
) -> Column:
    """Check whether a satellite row's identity is in ``placeholders``, each a sequence of attribute strings."""
    return F.array(*entity.satellite_identity).isin(
        [F.lit(list(values)) for values in placeholders]
    )


def mask_placeholders(
    satellite: DataFrame,
    placeholders: Collection[Sequence[str]],
    entity: Entity = CLIENT,
) -> DataFrame:
    """Replace placeholder identities with the record's own key so that they match no other record."""
    if not placeholders:
        return satellite
    replacements = dict.fromkeys(entity.satellite_identity, F.col(entity.key))
    return satellite.withColumns(
        update_where(is_placeholder(placeholders, entity), replacements)
    )


def find_changed_identities(satellite: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    """Find keys with a current row whose identity differs from a row at the key's previous timestamp.

    A null on either side does not count as a change. A key stays in the result until its next version.
    """
    key = entity.key
    identity_columns = entity.satellite_identity
    # Two sets contain a differing pair of values unless the min of each equals the max of the other.
    comparisons = [
        (name, agg, opposite_agg)
        for name in identity_columns
        for agg, opposite_agg in (("min", "max"), ("max", "min"))
    ]
    all_bounds = {f"{agg}_{name}": f"{agg}({name})" for name, agg, _ in comparisons}
    current_bounds = {
        f"actual_{name}": f"{bound} FILTER (WHERE {ACTUAL} = 1)"
        for name, bound in all_bounds.items()
    }
    identity_changed = " OR ".join(
        f"actual_{agg}_{name} != before.{opposite_agg}_{name}"
        for name, agg, opposite_agg in comparisons
    )

    def find_changed_keys(rows: DataFrame, timeline: Timeline) -> DataFrame:
        bounds = [
            F.expr(f"{bound} AS {name}")
            for name, bound in (all_bounds | current_bounds).items()
        ]
        per_timestamp = timeline.read(
            rows.groupBy(key, VALID_FROM).agg(*bounds),
            before=lag(F.struct(*all_bounds)),
        )
        return per_timestamp.filter(identity_changed).select(key).distinct()

    identity_hashes = [
        f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}"
        for name in identity_columns
    ]
    return apply_with_skew_handling(
        satellite.selectExpr(key, VALID_FROM, ACTUAL, *identity_hashes),
        [key],
        VALID_FROM,
        find_changed_keys,
    )


def find_two_earliest_holders(
    satellite: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Return the two earliest keys per identity, so that a candidate remains after excluding a self-match."""
    identity_columns = entity.satellite_identity
    holders = (
        satellite.filter(all_not_null(identity_columns))
        .groupBy(*identity_columns, F.col(entity.key).alias("holder"))
        .agg(F.min(VALID_FROM).alias("since"))
    )
    # Spark applies the top-2 limit to each partition before the shuffle for this window.
    rank = F.row_number().over(
        Window.partitionBy(*identity_columns).orderBy("since", "holder")
    )
    return holders.withColumn("place", rank).filter("place <= 2").drop("place")


def find_new_earliest_holders(
    holders: DataFrame, versions: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Return the new entries among each identity's two earliest ``holders`` after adding ``versions``."""
    existing = holders.withColumnsRenamed({"holder": entity.key, "since": VALID_FROM})
    return find_two_earliest_holders(union_by_name(existing, versions), entity).join(
        holders, holders.columns, "left_anti"
    )


def find_members_to_link(
    hub: DataFrame, satellite: DataFrame, link: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Find the hub keys that are not yet ``linked`` and the members whose identity has ``changed``."""
    key = entity.key
    key_flags = union_by_name(
        hub.selectExpr(f"{HUB_KEY} AS {key}", "true AS in_hub"),
        link.selectExpr(f"{entity.member} AS {key}", "true AS linked"),
        find_changed_identities(satellite, entity).withColumn("changed", F.lit(True)),
    )
    keys = key_flags.groupBy(key).agg(
        *[F.expr(f"count({flag}) > 0 AS {flag}") for flag in key_flags.columns[1:]]
    )
    return keys.filter("if(linked, changed, in_hub)").drop("in_hub")


def get_member_versions(
    members: DataFrame, satellite: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Join the output of ``find_members_to_link`` to each version's identity and current flag (``actual``)."""
    versions = satellite.select(
        entity.key, *entity.satellite_identity, is_current().alias("actual")
    )
    return lookup_join(versions, members, [entity.key], "inner")


def choose_masters(
    versions: DataFrame, holders: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Return (member, master) pairs from ``get_member_versions`` and each identity's earliest holders.

    1. An unlinked hub key is assigned the key of the earliest row that matches any of its rows,
       including self-matches. It stays unlinked if it has no matchable row.
    2. A member whose identity changed is assigned the earliest *other* key that matches one of its
       current rows, falling back to its own key.

    All versions are considered, regardless of their flags. Links are single-hop: masters are not
    resolved transitively, and cycles are not removed.
    """
    key = entity.key
    earliest_holder_sql = "min(struct(since, holder)) FILTER (WHERE {})"
    matches = lookup_join(versions, holders, entity.satellite_identity)
    candidates = matches.groupBy(key, "linked", "changed").agg(
        F.expr(earliest_holder_sql.format("holder IS NOT NULL")).alias("anyone"),
        F.expr(earliest_holder_sql.format(f"actual AND holder != {key}")).alias(
            "other"
        ),
    )
    return candidates.filter("linked OR anyone IS NOT NULL").selectExpr(
        f"{key} AS {entity.member}",
        f"if(changed, coalesce(other.holder, {key}), anyone.holder) AS {key}",
    )


def compute_link_updates(
    masters: DataFrame, link: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Return the (member, ``new_master_rk``) pairs missing from the link, with the ``old_master_rk`` if any."""
    existing = link.select(entity.member, F.col(entity.key).alias("old_master_rk"))
    joined = existing.join(
        masters.toDF(entity.member, "new_master_rk"), entity.member, "right"
    )
    return joined.filter("NOT old_master_rk <=> new_master_rk")


def build_new_links(updates: DataFrame, run: Run, entity: Entity = CLIENT) -> DataFrame:
    """Build link rows for the previously unlinked members in the output of ``compute_link_updates``."""
    values = {
        **audit_columns(run),
        entity.key: F.col("new_master_rk"),
        CHANGE_TYPE: F.lit("insert"),
    }
    return (
        updates.filter("old_master_rk IS NULL")
        .withColumns(values)
        .select(*entity.same_as.columns, CHANGE_TYPE)
    )


def relink(link: DataFrame, updates: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    """Apply the output of ``compute_link_updates`` to existing links, preserving their audit columns."""
    master_changed = F.col("new_master_rk").isNotNull()
    values = {
        entity.key: F.coalesce("new_master_rk", entity.key),
        CHANGE_TYPE: F.when(master_changed, "relink"),
    }
    return (
        link.join(updates, entity.member, "left")
        .withColumns(values)
        .select(*link.columns, CHANGE_TYPE)
    )


def find_earliest_match(
    rows: DataFrame, key: str, identity_columns: Sequence[str], time_column: str
) -> DataFrame:
    """For each key, return as ``master`` the earliest key that shares an identity with it, breaking ties by key."""
    holders = rows.groupBy(*identity_columns).agg(
        F.min(F.struct(time_column, key)).alias("first")
    )
    matches = lookup_join(
        rows.select(key, *identity_columns), holders, identity_columns, "inner"
    )
    return matches.groupBy(key).agg(F.min("first")[key].alias("master"))
