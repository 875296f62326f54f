"""Hub operators. A hub stores every business key ever received."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import record_key, vault_hash
from vaultloom.functions.rows import all_not_null
from vaultloom.model import (
    CHANGE_TYPE,
    CLIENT,
    HUB_KEY,
    RUN_ID,
    RUN_TIME,
    SOURCE,
    Entity,
)
from vaultloom.operators.relational import lookup_join
from vaultloom.operators.staging import drop_null_ids


def to_hub_rows(staged: DataFrame, run_id: str, entity: Entity = CLIENT) -> DataFrame:
    """Map staged rows to the hub schema, using each row's snapshot time as its run time."""
    return staged.select(
        F.lit(run_id).alias(RUN_ID),
        F.col("execution_date").alias(RUN_TIME),
        F.col("oid").alias(SOURCE),
        F.col("id").alias(entity.key),
        record_key().alias(HUB_KEY),
        F.lit("insert").alias(CHANGE_TYPE),
    )


def build_new_hub_rows(
    hub: DataFrame, staged: DataFrame, run_id: str, entity: Entity = CLIENT
) -> DataFrame:
    """Build a hub row for each staged row whose source and id are not yet in the hub.

    Rows are not deduplicated: an id repeated in its first snapshot produces duplicate hub rows.
    """
    existing_keys = hub.select(
        F.col(SOURCE).alias("oid"), F.col(entity.key).alias("id")
    ).distinct()
    return to_hub_rows(
        lookup_join(drop_null_ids(staged), existing_keys, ["oid", "id"], "left_anti"),
        run_id,
        entity,
    )


def get_earliest_records(staged: DataFrame) -> DataFrame:
    """Return each record key with its earliest snapshot time, for loading a hub without duplicates."""
    return (
        drop_null_ids(staged)
        .groupBy("oid", "id")
        .agg(F.min("execution_date").alias("execution_date"))
    )


def build_hub(
    rows: DataFrame, business_key: Sequence[str], source_key: int, seen_at: str
) -> DataFrame:
    """Build a hub from all rows of any entity with a single-column or composite business key."""
    keys = (
        rows.filter(all_not_null(business_key))
        .groupBy(*business_key)
        .agg(F.min(seen_at).alias(RUN_TIME))
    )
    keys_with_source = keys.withColumn(SOURCE, F.lit(source_key).cast("bigint"))
    return keys_with_source.select(
        *business_key,
        SOURCE,
        vault_hash(*business_key, SOURCE).alias(HUB_KEY),
        RUN_TIME
    )
