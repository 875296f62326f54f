"""Approximate queries based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from vaultloom.model import CLIENT
from vaultloom.plans.publishing import sketch_snapshots
from vaultloom.quality import sketches
from vaultloom.sources.table_folder import read_table, create_scratch_warehouse

PLACEHOLDER_SHARE = 0.001


def approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct client and identity counts per snapshot and source, with all subtotals."""
    return sketches.estimate_distinct_counts(
        sketch_snapshots(create_scratch_warehouse(spark, folder, CLIENT.staging))
    )


def approx_hot_match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find name and phone pairs frequent enough to be placeholders, which cause false matches."""
    return sketches.find_frequent_values(
        read_table(spark, folder, CLIENT.staging), CLIENT.identity, PLACEHOLDER_SHARE
    )


def approx_version_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of client version lifetimes per source."""
    return sketches.estimate_version_lifetimes(
        read_table(spark, folder, CLIENT.satellite)
    )
