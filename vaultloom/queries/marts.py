"""Data mart queries: as-of lookups, current master records, change feeds and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vaultloom.marts import as_of, masters, timelines
from vaultloom.marts.facts import FactJoin
from vaultloom.model import CLIENT, SOURCE_TABLES
from vaultloom.operators.staging import source_key
from vaultloom.plans import publishing
from vaultloom.plans.vault_run import VaultLoader
from vaultloom.queries.common import (
    CITY,
    EVENT_SOURCE,
    EVENTS,
    AS_OF_TIME,
    format_valid_to,
    get_last_vault_run,
)
from vaultloom.sources.table_folder import (
    read_table,
    read_tables,
    create_scratch_warehouse,
    create_folder_view,
)

FIRST_MONTH = date(2023, 11, 1)
LAST_MONTH = date(2024, 10, 1)


def dim_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the client dimension as of ``AS_OF_TIME``."""
    return format_valid_to(
        as_of.dimension_as_of(read_table(spark, folder, CLIENT.dimension), AS_OF_TIME)
    )


def sat_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the source tables as of ``AS_OF_TIME`` from the raw vault."""
    return as_of.source_as_of(
        *read_tables(spark, folder, CLIENT.satellite, CLIENT.hub), AS_OF_TIME
    )


def pit_sat_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Join each point-in-time row to the member satellite versions that opened its interval."""
    return format_valid_to(
        as_of.join_pit_versions(
            *read_tables(spark, folder, CLIENT.pit, CLIENT.same_as, CLIENT.satellite)
        )
    )


def _build_events_by_city_join(spark: SparkSession, folder: str) -> FactJoin:
    return FactJoin(
        "user_id",
        source_key(read_table(spark, folder, SOURCE_TABLES), EVENT_SOURCE),
        "ts",
        [CITY],
    )


def events_dim_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each event with its user's master client and that master's city at event time."""
    view = create_folder_view(spark, folder, CLIENT.same_as, CLIENT.dimension)
    return _build_events_by_city_join(spark, folder).describe(
        read_table(spark, folder, EVENTS), view
    )


def events_restated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events whose master or version changes when the dimension catches up with the raw vault."""
    warehouse = create_scratch_warehouse(spark, folder, *CLIENT.vault)
    previous_view = warehouse.view()
    VaultLoader(warehouse).catch_up(get_last_vault_run(spark, folder))
    return _build_events_by_city_join(spark, folder).restate(
        read_table(spark, folder, EVENTS), previous_view, warehouse.view()
    )


def dim_condensed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each client's adjacent dimension intervals that have identical attributes."""
    return format_valid_to(
        timelines.merge_adjacent_intervals(read_table(spark, folder, CLIENT.dimension))
    )


def client_golden_record(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the current golden record for each master client."""
    return publishing.publish_golden_records(
        create_scratch_warehouse(spark, folder, CLIENT.satellite, CLIENT.same_as)
    )


def client_key_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the crosswalk from source business keys to master clients."""
    return publishing.publish_crosswalk(
        create_scratch_warehouse(
            spark, folder, CLIENT.hub, CLIENT.same_as, SOURCE_TABLES
        )
    )


def client_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return every attribute change with its old and new value."""
    return timelines.build_change_feed(read_table(spark, folder, CLIENT.satellite))


def client_active_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods during which each client existed in its source system."""
    return timelines.compute_active_periods(
        read_table(spark, folder, CLIENT.effectivity)
    )


def client_daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, reactivated, deleted and active clients per source and day."""
    return timelines.compute_daily_record_counts(
        read_table(spark, folder, CLIENT.effectivity)
    )


def dim_monthly_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the master client count and mean age at the start of each month, by city and in total."""
    dimension_df = read_table(spark, folder, CLIENT.dimension)
    monthly_stats_df = timelines.compute_monthly_master_stats(
        dimension_df, FIRST_MONTH, LAST_MONTH, by=CITY, mean_of="client_age_cnt"
    )
    return monthly_stats_df.withColumnsRenamed(
        {"masters": "client_count", "mean": "mean_age"}
    )


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the master clients shared by each pair of sources."""
    return masters.compute_source_overlap(
        *read_tables(spark, folder, CLIENT.satellite, CLIENT.same_as)
    )
