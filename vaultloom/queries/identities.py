"""Entity resolution queries that use different matching rules from the standard load."""

from pyspark.sql import DataFrame, SparkSession

from vaultloom.matching import components, relink
from vaultloom.matching.near_names import count_names_by_phone, find_similar_names
from vaultloom.matching.similar import get_live_identities, find_similar_texts
from vaultloom.model import CLIENT
from vaultloom.plans import repairs
from vaultloom.queries.common import NEXT_RUN
from vaultloom.sources.table_folder import (
    read_table,
    create_scratch_warehouse,
    create_folder_view,
)

MIN_SIMILARITY = 0.7

# Typos can give one client two or three birthdays; this many for one name and phone indicate different people.
BIRTHDAY = CLIENT.source_to_satellite["birthday"]
PLACEHOLDER_BIRTHDAYS = 5


def same_as_rematch_current(spark: SparkSession, folder: str) -> DataFrame:
    """Rematch on current names and phones only and return the relinked members."""
    return repairs.merge_current_masters(
        create_scratch_warehouse(spark, folder, CLIENT.satellite, CLIENT.same_as),
        NEXT_RUN,
    )


def same_as_split_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Split false matches caused by placeholder names and phones and return the relinked members."""
    warehouse = create_scratch_warehouse(
        spark, folder, CLIENT.satellite, CLIENT.same_as
    )
    placeholders = relink.find_placeholders(
        warehouse.read(CLIENT.satellite), BIRTHDAY, PLACEHOLDER_BIRTHDAYS
    )
    return repairs.split_placeholders(warehouse, NEXT_RUN, placeholders)


def same_as_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's master after normalizing case, whitespace, Unicode form and phone formatting."""
    return relink.build_normalized_links(read_table(spark, folder, CLIENT.satellite))


def same_as_resolve_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each member to its root master by following link chains and breaking cycles."""
    return relink.resolve_roots(read_table(spark, folder, CLIENT.same_as))


def identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group clients into connected components by the name and phone pairs they have ever shared."""
    return components.compute_identity_components(
        read_table(spark, folder, CLIENT.satellite)
    )


def identity_merge_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the client components that would be merged by loading the latest snapshot."""
    view = create_folder_view(spark, folder, CLIENT.satellite, CLIENT.staging)
    latest_snapshot = view.read(CLIENT.staging, view.partitions(CLIENT.staging)[-1:])
    return components.preview_component_merges(
        view.read(CLIENT.satellite), latest_snapshot
    )


def fuzzy_match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find names that share a phone and have an edit distance of one or two, for data steward review."""
    return find_similar_names(
        count_names_by_phone(read_table(spark, folder, CLIENT.satellite))
    )


def approx_similar_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicates by fuzzy matching on both name and phone."""
    pairs = find_similar_texts(
        get_live_identities(read_table(spark, folder, CLIENT.satellite)), MIN_SIMILARITY
    )
    return pairs.toDF("left_identity", "right_identity", "similarity")
