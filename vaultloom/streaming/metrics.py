"""Streaming jobs that maintain aggregate counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.rows import all_not_null
from vaultloom.marts.facts import FactJoin
from vaultloom.model import CLIENT, SOURCE_TABLES, VALID_FROM, Entity, Table
from vaultloom.operators.relational import union_by_name
from vaultloom.operators.staging import source_key
from vaultloom.sources.warehouse import Transaction, Warehouse
from vaultloom.streaming.job import StreamJob
from vaultloom.streaming.keyed_table import KeyedTable


def landing_metrics_table(entity: Entity = CLIENT) -> Table:
    counts_ddl = "row_count bigint, null_id_rows bigint, unmatchable_rows bigint, null_hashdiff_rows bigint"
    return entity.table(
        "landing_metrics", f"window_start timestamp_ntz, oid bigint, {counts_ddl}"
    )


def match_index_table(entity: Entity = CLIENT) -> KeyedTable:
    identity_cols = entity.satellite_identity

    def merge_entries(entries_df: DataFrame) -> DataFrame:
        earliest_entry = F.expr(
            "min(struct(first_valid_from_dttm, master_rk)) AS first"
        )
        merged_df = entries_df.groupBy(*identity_cols).agg(
            earliest_entry, F.expr("sum(version_count) AS version_count")
        )
        return merged_df.select(
            *identity_cols,
            "first.master_rk",
            "first.first_valid_from_dttm",
            "version_count",
        )

    identity_ddl = ", ".join(
        f"{name} {entity.satellite.types[name]}" for name in identity_cols
    )
    schema = f"{identity_ddl}, master_rk string, first_valid_from_dttm timestamp_ntz, version_count bigint"
    return KeyedTable(entity.table("match_index", schema), merge_entries)


def daily_events_table(attribute: str, entity: Entity = CLIENT) -> Table:
    schema = f"event_date date, {attribute} {entity.dimension.types[attribute]}, event_count bigint"
    return Table(f"events_by_{attribute}", schema)


def landing_monitor(
    warehouse: Warehouse,
    staged: DataFrame,
    entity: Entity = CLIENT,
    width: str = "3 minutes",
) -> StreamJob:
    """Build a job that counts incoming rows and data quality issues per source and snapshot-time window."""
    table = landing_metrics_table(entity)
    counts_df = staged.groupBy(F.window("execution_date", width), "oid").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("id").isNull()).alias("null_id_rows"),
        F.count_if(~all_not_null(entity.identity)).alias("unmatchable_rows"),
        F.count_if(~all_not_null(entity.source_attributes)).alias("null_hashdiff_rows"),
    )
    metrics_df = counts_df.withColumn("window_start", F.col("window.start")).select(
        *table.columns
    )

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        # Counts never decrease, so the max of the stored and incoming values is the latest.
        grouped = union_by_name(tx.read(table), batch_df).groupBy("window_start", "oid")
        tx.replace(
            table, grouped.agg(*[F.max(name).alias(name) for name in table.columns[2:]])
        )

    return StreamJob(
        table.name, warehouse, metrics_df, (table,), process_batch, output_mode="update"
    )


def match_index(
    warehouse: Warehouse, versions: DataFrame, entity: Entity = CLIENT
) -> StreamJob:
    """Build a job that maps each identity to its master key as satellite versions arrive.

    The earliest version determines the master, even if it arrives late.
    """
    index = match_index_table(entity)
    identity_cols = entity.satellite_identity
    entries_df = versions.filter(all_not_null(identity_cols)).selectExpr(
        *identity_cols,
        f"{entity.key} AS master_rk",
        f"{VALID_FROM} AS first_valid_from_dttm",
        "1L AS version_count",
    )
    return StreamJob(
        index.table.name, warehouse, entries_df, (index.table,), index.append
    )


def build_daily_events_job(
    warehouse: Warehouse,
    events_df: DataFrame,
    source_table: str,
    attribute: str,
    entity: Entity = CLIENT,
) -> StreamJob:
    """Build a job that counts daily events by an attribute of the user's master record as of event time.

    ``user_id`` is a business key in ``source_table``. Events with no valid version are grouped under null.
    """
    table = daily_events_table(attribute, entity)
    fact_join = FactJoin(
        "user_id",
        source_key(warehouse.read(SOURCE_TABLES), source_table),
        "ts",
        [attribute],
        entity,
    )

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        enriched_df = fact_join.describe(batch_df, tx, few=True)
        increments_df = enriched_df.selectExpr(
            "date(ts) AS event_date", attribute, "1L AS event_count"
        )
        grouped = union_by_name(tx.read(table), increments_df).groupBy(
            "event_date", attribute
        )
        tx.replace(table, grouped.agg(F.sum("event_count").alias("event_count")))

    return StreamJob(
        table.name,
        warehouse,
        events_df.filter("ts IS NOT NULL").select("user_id", "ts"),
        (table,),
        process_batch,
    )
