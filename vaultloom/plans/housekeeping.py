"""Maintenance jobs that limit warehouse growth: archiving, small-file compaction and purging."""

from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import record_key
from vaultloom.model import CLIENT, HUB_KEY, Entity, Table
from vaultloom.operators import history, retention
from vaultloom.operators.relational import union_by_name
from vaultloom.plans.business_vault import identity_holders
from vaultloom.plans.steps import superseded_rows_table
from vaultloom.plans.vault_run import VaultLoader
from vaultloom.session import (
    collect_bounded,
    run_in_parallel,
    create_literal_df,
    materialize,
)
from vaultloom.sources.warehouse import Part, Transaction, View, Warehouse

# Folders below this size are eligible for compaction; larger ones are never rewritten by it.
SMALL_FOLDER_BYTES = 1 << 30


def archived_rows_table(entity: Entity = CLIENT) -> Table:
    interval_fields = "first_execution_date timestamp_ntz, last_execution_date timestamp_ntz, copies bigint"
    return entity.table("ods_compact", f"{entity.record_schema}, {interval_fields}")


def archived_snapshots_table(entity: Entity = CLIENT) -> Table:
    return entity.table("ods_snapshots", "execution_date timestamp_ntz")


def purged_keys_table(entity: Entity = CLIENT) -> Table:
    return entity.table("purged", f"{entity.key} string, deleted_at timestamp_ntz")


def get_archived_times(view: View, entity: Entity = CLIENT) -> list[datetime]:
    table = archived_snapshots_table(entity)
    return (
        sorted(time for (time,) in collect_bounded(view.read(table), "snapshots"))
        if view.has(table)
        else []
    )


def archive_snapshots(
    warehouse: Warehouse, before: datetime = datetime.max, entity: Entity = CLIENT
) -> None:
    """Move snapshots older than ``before`` from staging to the archive, collapsing unchanged rows into intervals.

    Archiving is lossless: ``read_full_history`` reconstructs the snapshots. Snapshots not yet loaded
    stay in staging, as do late-arriving rows dated at or before the latest archived snapshot.
    """
    with warehouse.transaction() as tx:
        unloaded_times = (
            VaultLoader(warehouse, entity).unloaded_snapshots()
            if tx.has(entity.satellite)
            else []
        )
        watermark = max(get_archived_times(tx, entity), default=datetime.min)
        cutoff = min([before, *unloaded_times])
        snapshot_times = [
            time for time in tx.partitions(entity.staging) if watermark < time < cutoff
        ]
        compacted = history.compact_history(
            tx.read(entity.staging, snapshot_times), snapshot_times, entity
        )
        snapshot_times_df = create_literal_df(
            tx.spark, zip(snapshot_times), archived_snapshots_table(entity).schema
        )
        run_in_parallel(
            tx.spark,
            partial(tx.append, archived_rows_table(entity), compacted),
            partial(tx.append, archived_snapshots_table(entity), snapshot_times_df),
        )
        tx.drop(entity.staging, snapshot_times)


def read_full_history(
    view: View, entity: Entity = CLIENT
) -> tuple[DataFrame, list[datetime]]:
    """Return the rows of all archived and staged snapshots, and the sorted snapshot timestamps."""
    rows = view.read(entity.staging)
    archived_times = get_archived_times(view, entity)
    if archived_times:
        rows = union_by_name(
            rows,
            history.expand_history(
                view.read(archived_rows_table(entity)), archived_times, entity
            ),
        )
    return rows, sorted({*archived_times, *view.partitions(entity.staging)})


def compact_small_files(
    warehouse: Warehouse, tables: Iterable[Table], small_bytes: int = SMALL_FOLDER_BYTES
) -> None:
    """Compact the small folders created by frequent appends, within each partition.

    Each table's latest write is excluded so that its changes can still be read.
    """

    def compact_table(table: Table) -> None:
        with warehouse.transaction() as tx:
            latest_parts = tx.last_written(table)
            small_parts_by_partition = defaultdict[str | None, list[Part]](list)
            for part in tx.parts(table):
                if (
                    not part.attached
                    and part not in latest_parts
                    and warehouse.files.size(part.path) < small_bytes
                ):
                    small_parts_by_partition[part.partition].append(part)
            for parts in small_parts_by_partition.values():
                if len(parts) > 1:
                    tx.merge(table, parts)

    run_in_parallel(
        warehouse.spark,
        *[
            partial(compact_table, table)
            for table in filter(warehouse.view().has, tables)
        ],
    )


def purge_deleted(
    warehouse: Warehouse, cutoff: datetime, entity: Entity = CLIENT
) -> DataFrame:
    """Atomically purge records deleted before ``cutoff`` from staging, its archive and the vault.

    A purged key's intervals are retained while any remaining member references it as its master.
    Returns the number of rows removed and kept per table.
    """
    key = F.col(entity.key)
    archive_table = archived_rows_table(entity)
    record_key_by_table = {
        entity.hub: F.col(HUB_KEY),
        entity.satellite: key,
        entity.effectivity: key,
        entity.same_as: F.col(entity.member),
    }
    master_key_by_table = {entity.pit: key, entity.dimension: key}
    with warehouse.transaction() as tx:
        before, snapshot_rows = warehouse.view(tx.manifest.version), tx.read(
            entity.staging
        )
        if tx.has(archive_table):
            record_key_by_table[archive_table] = record_key()
            snapshot_rows = union_by_name(
                snapshot_rows,
                tx.read(archive_table).withColumnRenamed(
                    "last_execution_date", "execution_date"
                ),
            )
        expired_keys = materialize(
            retention.find_expired_keys(
                tx.read(entity.satellite), snapshot_rows, cutoff, entity
            ),
            "purged",
        )
        # Snapshots at or after the cutoff cannot contain a purged key, so they are not rewritten.
        partitions_to_rewrite = [
            time for time in tx.partitions(entity.staging) if time < cutoff
        ]
        retained_rows = retention.exclude_keys(
            tx.read(entity.staging, partitions_to_rewrite),
            record_key(),
            expired_keys,
            entity,
        )
        tx.replace(entity.staging, retained_rows, partitions_to_rewrite)
        _delete_keys(tx, expired_keys, record_key_by_table, entity)
        unreferenced_masters = materialize(
            retention.find_unreferenced_masters(
                expired_keys, tx.read(entity.same_as), entity
            ),
            "purged",
        )
        _delete_keys(tx, unreferenced_masters, master_key_by_table, entity)
        tx.append(purged_keys_table(entity), expired_keys)
        # Intermediate tables also contain attribute values. The next link load rebuilds the holder ranking.
        tx.truncate(identity_holders(entity))
        if tx.has(superseded_rows_table(entity)):
            _delete_keys(
                tx, expired_keys, {superseded_rows_table(entity): record_key()}, entity
            )
    return _count_removed(
        before, tx, [entity.staging, *record_key_by_table, *master_key_by_table]
    )


def _delete_keys(
    tx: Transaction, keys: DataFrame, key_by_table: dict[Table, Column], entity: Entity
) -> None:
    tx.replace_all(
        {
            table: retention.exclude_keys(tx.read(table), key, keys, entity)
            for table, key in key_by_table.items()
        }
    )


def _count_removed(before: View, after: View, tables: Collection[Table]) -> DataFrame:
    counts = [
        union_by_name(
            before.read(table).selectExpr("1 AS stored"),
            after.read(table).selectExpr("1 AS kept"),
        ).selectExpr(
            f"'{table.name}' AS table_name",
            "count(stored) - count(kept) AS rows_removed",
            "count(kept) AS rows_kept",
        )
        for table in tables
    ]
    return union_by_name(*counts)
