"""Jobs that derive tables for downstream consumers from staging or the vault."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from vaultloom.marts.masters import build_golden_records, build_key_crosswalk
from vaultloom.model import CLIENT, HUB_KEY, SOURCE_TABLES, Entity, Table
from vaultloom.plans.steps import ACTUAL_ROWS
from vaultloom.quality.sketches import build_distinct_sketches
from vaultloom.quality.snapshots import with_rejection_reason, repeated_records
from vaultloom.session import run_in_parallel, materialize
from vaultloom.sources.warehouse import Warehouse


def publish(
    warehouse: Warehouse,
    table_name: str,
    rows: DataFrame,
    partition_by: str | None = None,
) -> DataFrame:
    """Create or overwrite a table with the data and schema of ``rows``, and return the written table."""
    table = Table(
        table_name,
        ", ".join(f"{column} {dtype}" for column, dtype in rows.dtypes),
        partition_by,
    )
    with warehouse.transaction() as tx:
        tx.replace(table, rows)
    return tx.read(table)


def accepted_rows_table(entity: Entity = CLIENT) -> Table:
    return entity.table(
        "ods_accepted", entity.staging.schema, partition_by="execution_date"
    )


def staging_quarantine_table(entity: Entity = CLIENT) -> Table:
    return entity.table(
        "ods_quarantine",
        f"{entity.staging.schema}, reason string",
        partition_by="execution_date",
    )


def validate_staging(warehouse: Warehouse, entity: Entity = CLIENT) -> None:
    """Validate the staging history, writing valid rows to the accepted table and quarantining the rest."""
    with warehouse.transaction() as tx:
        staged = tx.read(entity.staging)
        validated = with_rejection_reason(
            staged, materialize(repeated_records(staged), "repeated-records"), entity
        )
        run_in_parallel(
            tx.spark,
            partial(
                tx.replace,
                accepted_rows_table(entity),
                validated.filter("reason IS NULL"),
            ),
            partial(
                tx.replace,
                staging_quarantine_table(entity),
                validated.filter("reason IS NOT NULL"),
            ),
        )


def publish_golden_records(warehouse: Warehouse, entity: Entity = CLIENT) -> DataFrame:
    view = warehouse.view()
    records = build_golden_records(
        view.read(entity.satellite, ACTUAL_ROWS), view.read(entity.same_as), entity
    )
    return publish(warehouse, f"{entity.name}_current", records)


def crosswalk_table(entity: Entity = CLIENT) -> Table:
    """Return the key crosswalk table, partitioned so that each source reads only its own rows."""
    schema = (
        f"{HUB_KEY} string, source_table string, id {entity.id_type}, master_rk string, "
        f"master_source_table string, master_id {entity.id_type}, group_size bigint"
    )
    return entity.table("crosswalk", schema, partition_by="source_table")


def publish_crosswalk(warehouse: Warehouse, entity: Entity = CLIENT) -> DataFrame:
    with warehouse.transaction() as tx:
        inputs = map(tx.read, (entity.hub, entity.same_as, SOURCE_TABLES))
        tx.replace(crosswalk_table(entity), build_key_crosswalk(*inputs, entity))
    return tx.read(crosswalk_table(entity))


def sketches_table(entity: Entity = CLIENT) -> Table:
    return entity.table(
        "ods_sketches",
        "execution_date timestamp_ntz, oid bigint, records binary, identities binary",
    )


def sketch_snapshots(
    warehouse: Warehouse,
    snapshot_times: Collection[datetime] | None = None,
    entity: Entity = CLIENT,
) -> DataFrame:
    """Append distinct-count sketches for the given snapshots (all by default), and return all stored sketches.

    Reprocessing a snapshot is safe, since a union of sketches counts each value once.
    """
    with warehouse.transaction() as tx:
        tx.append(
            sketches_table(entity),
            build_distinct_sketches(tx.read(entity.staging, snapshot_times), entity),
        )
    return tx.read(sketches_table(entity))
