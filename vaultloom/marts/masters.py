"""Current-state views of master records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_literal
from vaultloom.functions.rows import is_live
from vaultloom.model import CLIENT, HUB_KEY, OPEN_END, SOURCE, VALID_FROM, Entity
from vaultloom.operators.relational import lookup_join
from vaultloom.operators.same_as import with_master


def build_golden_records(
    satellite: DataFrame, link: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Build one record per master with live members, using the most recent non-null value of each attribute.

    Ties between members go to the smallest key, and ties within a member to the greatest value.
    """
    attributes = entity.satellite_attributes
    members = (
        satellite.filter(is_live())
        .groupBy(F.col(entity.key).alias(entity.member))
        .agg(
            *[
                F.expr(
                    f"max(struct({VALID_FROM}, {n} AS value)) FILTER (WHERE {n} IS NOT NULL) AS {n}"
                )
                for n in attributes
            ],
            F.collect_set(SOURCE).alias("sources"),
        )
    )
    survivorship_exprs = []
    for satellite_col, dimension_col in entity.satellite_to_dimension.items():
        candidate = F.col(satellite_col)
        sort_key = F.struct(
            timestamp_literal(OPEN_END) - candidate[VALID_FROM],
            entity.member,
            candidate["value"].alias("value"),
        )
        survivorship_exprs.append(
            F.min(F.when(candidate.isNotNull(), sort_key))["value"].alias(dimension_col)
        )
    return (
        members.join(link, entity.member)
        .groupBy(entity.key)
        .agg(
            *survivorship_exprs,
            F.count("*").alias("member_count"),
            F.expr(
                "bigint(size(array_distinct(flatten(collect_set(sources))))) AS source_count"
            ),
        )
    )


def build_key_crosswalk(
    hub: DataFrame, link: DataFrame, catalog: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Map each hub key to its source table and id, its master's source table and id, and the master's group size."""
    records = (
        hub.selectExpr(HUB_KEY, f"{SOURCE} AS oid", f"{entity.key} AS id")
        .distinct()
        .join(catalog, "oid", "left")
        .select(HUB_KEY, "source_table", "id")
    )
    links = link.selectExpr(
        f"{entity.member} AS {HUB_KEY}", f"{entity.key} AS master_rk"
    )
    master_records = records.toDF("master_rk", "master_source_table", "master_id")
    groups = (
        links.groupBy("master_rk")
        .agg(F.count("*").alias("group_size"))
        .join(master_records, "master_rk", "left")
    )
    return records.join(
        lookup_join(links, groups, ["master_rk"]), HUB_KEY, "left"
    ).select(*records.columns, *master_records.columns, "group_size")


def compute_source_overlap(
    satellite: DataFrame, link: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Compute the shared master count and Jaccard similarity for each pair of sources with masters in common.

    Masters are first aggregated by their distinct sets of sources. Pairs are generated only within
    those sets, whose size is bounded by the source catalog.
    """
    live_members = with_master(
        satellite.filter(is_live()).select(entity.key, SOURCE), link, entity
    )
    sources_per_master = live_members.groupBy(entity.key).agg(
        F.array_sort(F.collect_set(SOURCE)).alias("sources")
    )
    pairs = (
        sources_per_master.groupBy("sources")
        .count()
        .selectExpr("count", "sources", "explode(sources) AS left_source")
        .selectExpr("count", "left_source", "explode(sources) AS right_source")
        .groupBy("left_source", "right_source")
        .agg(F.sum("count").alias("shared_masters"))
    )
    # A source's self-pair holds its total master count.
    for side in ("left", "right"):
        source_total = F.when(
            F.col("left_source") == F.col("right_source"), F.col("shared_masters")
        )
        pairs = pairs.withColumn(
            f"{side}_masters",
            F.max(source_total).over(Window.partitionBy(f"{side}_source")),
        )
    jaccard = F.expr("shared_masters / (left_masters + right_masters - shared_masters)")
    return pairs.filter("left_source < right_source").withColumn(
        "overlap_share", jaccard
    )
