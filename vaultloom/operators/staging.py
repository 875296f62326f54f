"""Transform source rows into the hashed snapshot that is loaded into the raw vault."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import record_key, vault_hash
from vaultloom.functions.instants import timestamp_literal
from vaultloom.model import CLIENT, HASHDIFF, Entity
from vaultloom.operators.relational import max_row_per_group
from vaultloom.operators.windows import Timeline, apply_with_skew_handling

# Composite key of a staged record: source key and business id.
RECORD_KEY = ("oid", "id")


def select_registered_rows(
    source: DataFrame, catalog: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Select the rows of source tables registered in the catalog, adding each table's source key."""
    return source.join(catalog, "source_table").select(
        "oid", "id", *entity.source_attributes
    )


def select_unregistered_rows(source: DataFrame, catalog: DataFrame) -> DataFrame:
    return source.join(catalog, "source_table", "left_anti")


def source_key(catalog: DataFrame, source_table: str) -> int | None:
    """Return the catalog key of a source table, or None if it is not registered."""
    row = catalog.filter(F.col("source_table") == source_table).first()
    return row and row["oid"]


def with_run_timestamp(
    rows: DataFrame, run_time: datetime, column: str = "execution_date"
) -> DataFrame:
    """Add the run timestamp as the first column."""
    return rows.select(timestamp_literal(run_time).alias(column), "*")


def with_hashes(staged: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    """Add the hash key (null if the id is null) and the hashdiff of the attributes."""
    hashdiff = vault_hash(*entity.source_attributes, null_token=entity.null_token)
    return staged.withColumns({entity.key: record_key(), HASHDIFF: hashdiff})


def drop_null_ids(staged: DataFrame) -> DataFrame:
    """Drop rows with a null business id, which cannot be loaded into the vault."""
    return staged.filter("id IS NOT NULL")


def dedupe_records(staged: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    """Deduplicate to one row per record and snapshot, keeping the row whose attributes sort highest."""
    return max_row_per_group(
        drop_null_ids(staged), [*RECORD_KEY, "execution_date"], entity.source_attributes
    )


def dedupe_with_counts(staged: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    """Deduplicate like ``dedupe_records``, adding each record's row count and distinct variant count."""
    dedupe_key = [*RECORD_KEY, "execution_date"]
    attributes = entity.source_attributes
    counts = F.sum("count").alias("row_count"), F.count("*").alias("variant_count")

    def dedupe(rows: DataFrame, _: Timeline) -> DataFrame:
        return max_row_per_group(
            rows.groupBy(*dedupe_key, *attributes).count(),
            dedupe_key,
            attributes,
            *counts
        )

    records = apply_with_skew_handling(
        drop_null_ids(staged), RECORD_KEY, "execution_date", dedupe
    )
    return records.select(*entity.staging.columns, "row_count", "variant_count")
