"""Migrate a recreated source table to its new source key while preserving record history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import record_key, vault_hash
from vaultloom.functions.rows import update_where
from vaultloom.model import CLIENT, HUB_KEY, SOURCE, SOURCE_TABLES, Entity, Table
from vaultloom.operators.relational import lookup_join, union_by_name
from vaultloom.operators.staging import drop_null_ids, source_key
from vaultloom.plans.housekeeping import archived_rows_table
from vaultloom.plans.steps import invalidate_snapshot
from vaultloom.session import materialize
from vaultloom.sources.warehouse import Warehouse


def unmapped_keys_table(entity: Entity = CLIENT) -> Table:
    """Return the table of satellite keys that the last rekey skipped because their business id was not found."""
    return entity.table("rekey_stranded", f"{SOURCE} bigint, {entity.key} string")


def rekey_source(
    warehouse: Warehouse, source_table: str, new_oid: int, entity: Entity = CLIENT
) -> None:
    """Atomically update a source key in the catalog, staging, the staging archive and all vault tables.

    Hash keys are derived from the source key, so member and master keys are recomputed for each record
    whose id is in staging or the hub. Other values are unchanged. The operation is idempotent.
    """
    with warehouse.transaction() as tx:
        catalog = tx.read(SOURCE_TABLES)
        if (old_oid := source_key(catalog, source_table)) is None:
            raise LookupError(f"The catalog has no source table {source_table!r}.")
        if old_oid == new_oid:
            return
        if not catalog.filter(F.col("oid") == new_oid).isEmpty():
            raise ValueError(f"Another source table has the key {new_oid}.")

        has_old_oid = F.col("oid") == old_oid
        new_oid_col = F.lit(new_oid).cast("bigint")
        staging_tables = list(
            filter(tx.has, (entity.staging, archived_rows_table(entity)))
        )
        hub_ids = tx.read(entity.hub).selectExpr(
            f"{SOURCE} AS oid", f"{entity.key} AS id"
        )
        known_ids = drop_null_ids(
            union_by_name(
                hub_ids,
                *[tx.read(table).select("oid", "id") for table in staging_tables],
            )
        ).filter(has_old_oid)
        key_mapping = (
            known_ids.distinct()
            .withColumn("new_oid", new_oid_col)
            .select(record_key(), vault_hash("id", "new_oid"))
        )
        key_mapping = materialize(key_mapping.toDF("old_key", "new_key"), "keys")

        def rekey_table(table: Table) -> DataFrame:
            df = tx.read(table)
            for column in (
                [HUB_KEY]
                if table == entity.hub
                else {entity.key, entity.member} & set(table.columns)
            ):
                updates = {column: F.col("new_key")} | (
                    {SOURCE: new_oid_col} if SOURCE in table.columns else {}
                )
                df = lookup_join(
                    df, key_mapping.withColumnRenamed("old_key", column), [column]
                )
                df = df.withColumns(
                    update_where(F.col("new_key").isNotNull(), updates)
                ).drop("new_key")
            return df

        satellite_keys = (
            tx.read(entity.satellite)
            .filter(F.col(SOURCE) == old_oid)
            .select(SOURCE, entity.key)
        )
        unmapped_keys = satellite_keys.join(
            key_mapping.withColumnRenamed("old_key", entity.key),
            entity.key,
            "left_anti",
        ).distinct()
        oid_update = update_where(has_old_oid, {"oid": new_oid_col})
        tx.replace_all(
            {
                table: tx.read(table).withColumns(oid_update)
                for table in (SOURCE_TABLES, *staging_tables)
            }
            | {table: rekey_table(table) for table in entity.vault}
            | {unmapped_keys_table(entity): unmapped_keys}
        )
        invalidate_snapshot(tx, entity)
