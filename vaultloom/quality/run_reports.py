"""Row count reports for vault tables and load runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import packed_key
from vaultloom.functions.rows import is_current, is_deletion
from vaultloom.model import (
    CHANGE_TYPE,
    CLIENT,
    HUB_KEY,
    LOAD_RUNS,
    RUN_ID,
    RUN_TIME,
    SOURCE,
    VAULT_FLOW,
    Entity,
)
from vaultloom.operators.intervals import is_open
from vaultloom.operators.relational import union_by_name
from vaultloom.operators.run_log import filter_runs_by_flow
from vaultloom.sources.warehouse import View


def compute_table_stats(view: View, run_id: str, entity: Entity = CLIENT) -> DataFrame:
    """Count total rows, rows written by ``run_id``, distinct keys and current rows per vault table."""
    current_filters = {
        entity.satellite: is_current(),
        entity.effectivity: is_current(),
        entity.pit: is_open(),
        entity.dimension: is_open(),
    }
    counts = [
        view.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(RUN_ID) == run_id).alias("run_rows"),
            F.count_distinct(
                packed_key(HUB_KEY if table == entity.hub else entity.key)
            ).alias("key_count"),
            F.count_if(current_filters.get(table, F.lit(True))).alias("current_rows"),
        )
        for table in entity.vault
    ]
    return union_by_name(*counts)


def count_rows_per_key(view: View, entity: Entity = CLIENT) -> DataFrame:
    """Count rows per vault table, hash key and source, including the master key for the same-as link."""
    key_columns = {entity.hub: HUB_KEY, entity.same_as: entity.member}
    key_alias = f"{entity.name}_key"
    key_dfs = [
        view.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{key_columns.get(table, entity.key)} AS {key_alias}",
            SOURCE if SOURCE in table.columns else f"NULL AS {SOURCE}",
            f"{entity.key if table == entity.same_as else 'NULL'} AS master_rk",
        )
        for table in entity.vault
    ]
    return (
        union_by_name(*key_dfs)
        .groupBy("table_name", key_alias, SOURCE, "master_rk")
        .agg(F.count("*").alias("row_count"))
    )


def count_last_load_changes(view: View, entity: Entity = CLIENT) -> DataFrame:
    """Count the rows written by each vault table's last load, by change type."""
    changes = [
        view.changes(table).select(F.lit(table.name).alias("table_name"), CHANGE_TYPE)
        for table in entity.vault
    ]
    return union_by_name(*changes).groupBy("table_name", CHANGE_TYPE).count()


def count_rows_per_run(view: View, entity: Entity = CLIENT) -> DataFrame:
    """For each logged vault run, count its staged rows and the rows in each vault table with its run ID and time."""
    dfs_by_metric = {
        "hub_rows": view.read(entity.hub),
        "sat_rows": view.read(entity.satellite),
        "sat_deletions": view.read(entity.satellite).filter(is_deletion()),
        "eff_sat_rows": view.read(entity.effectivity),
        "same_as_rows": view.read(entity.same_as),
        "pit_rows": view.read(entity.pit),
        "dim_rows": view.read(entity.dimension),
    }
    audit_dfs = [
        df.selectExpr(
            f"{RUN_ID} AS run_id",
            f"{RUN_TIME} AS execution_date",
            f"'{name}' AS counts_as",
        )
        for name, df in dfs_by_metric.items()
    ]
    vault_counts = (
        union_by_name(*audit_dfs)
        .groupBy("run_id", "execution_date")
        .agg(
            *[
                F.count_if(F.col("counts_as") == name).alias(name)
                for name in dfs_by_metric
            ]
        )
    )
    staged_counts = (
        view.read(entity.staging)
        .groupBy("execution_date")
        .agg(F.count("*").alias("ods_rows"))
    )
    return (
        filter_runs_by_flow(view.read(LOAD_RUNS), VAULT_FLOW)
        .join(staged_counts, "execution_date", "left")
        .join(vault_counts, ["run_id", "execution_date"], "left")
        .select("run_id", "execution_date", "ods_rows", *dfs_by_metric)
        .fillna(0)
    )
