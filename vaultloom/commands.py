"""Warehouse jobs started by a scheduler or an operator, one function per CLI subcommand.

Each function takes the warehouse and the parsed arguments. Its docstring is used as the help text.
"""

from argparse import Namespace

from pyspark.sql import DataFrame

from vaultloom.marts import as_of
from vaultloom.model import LOAD_RUNS, SOURCE_TABLES, Run
from vaultloom.plans import housekeeping, publishing, raw_vault_variants, repairs
from vaultloom.plans.csv_run import CsvLoader, export_source, csv_export_table
from vaultloom.plans.journal import get_started_runs
from vaultloom.plans.rekey import rekey_source, unmapped_keys_table
from vaultloom.plans.steps import rejected_rows_table
from vaultloom.plans.vault_run import Safeguards, VaultLoader, journal_flow_name
from vaultloom.quality.health import count_problems
from vaultloom.quality.run_reports import count_last_load_changes
from vaultloom.session import collect_bounded, create_literal_df
from vaultloom.sources.csv_files import read_numbered_lines, stream_lines
from vaultloom.sources.warehouse import Warehouse
from vaultloom.streaming import loads, metrics, records
from vaultloom.streaming.job import stream_table

# Streaming jobs that consume a landing folder of staged rows, keyed by the output they maintain.
STREAMING_JOBS = {
    "hub-keys": records.hub_keys,
    "current-state": records.current_state,
    "changes": records.change_events,
    "absent": records.absent_records,
    "landing-metrics": metrics.landing_monitor,
}


def _run(args: Namespace) -> Run:
    return Run(args.run_id, args.run_time)


def _build_loader(warehouse: Warehouse, args: Namespace) -> VaultLoader:
    safeguards = Safeguards(
        args.dedupe,
        args.null_token,
        args.guard_sources,
        args.end_deleted,
        args.placeholder,
    )
    return VaultLoader(warehouse, args.entity, safeguards)


def write_or_show(rows: DataFrame, output_path: str | None) -> None:
    """Write the rows to a new Parquet folder, or show the first rows if no path is given."""
    if output_path:
        rows.write.parquet(output_path)
    else:
        rows.show()


def init(warehouse: Warehouse, args: Namespace) -> None:
    """Attach existing Parquet tables and create any missing vault tables."""
    entity = args.entity
    tables = {
        table.name: table
        for table in (
            entity.source,
            SOURCE_TABLES,
            LOAD_RUNS,
            entity.staging,
            *entity.vault,
        )
    }
    with warehouse.transaction() as tx:
        for name, path in args.attach:
            if name not in tables:
                raise SystemExit(
                    f"Cannot attach {name}; choose from {', '.join(tables)}."
                )
            tx.attach(tables[name], path)
    VaultLoader(warehouse, entity).create_tables()


def run(warehouse: Warehouse, args: Namespace) -> None:
    """Load the source tables through every layer; resubmit to resume an interrupted run."""
    sources = {name: warehouse.spark.read.parquet(path) for name, path in args.source}
    _build_loader(warehouse, args).run(
        _run(args), sources=sources, landed=args.landed, stop_after=args.stop_after
    )


def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Load every snapshot that has landed but was never loaded."""
    for loaded_run in _build_loader(warehouse, args).backfill():
        print(loaded_run.run_id)


def catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Bring the link, point-in-time table and dimension up to date with the raw vault."""
    _build_loader(warehouse, args).catch_up(_run(args))


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Load snapshots from a landing folder of Parquet files as they become complete."""
    landing_stream = stream_table(
        warehouse.spark, args.folder, loads.landing_table(args.entity)
    )
    loads.build_vault_load_job(_build_loader(warehouse, args), landing_stream).start(
        args.every
    ).awaitTermination()


def announce(warehouse: Warehouse, args: Namespace) -> None:
    """Declare a snapshot's expected row count, so the stream loads it once all rows have landed."""
    loads.announce_snapshot(warehouse.spark, args.folder, args.time, args.rows)


def follow(warehouse: Warehouse, args: Namespace) -> None:
    """Continuously update one table from a landing folder of staged rows, which may arrive out of order."""
    staging_stream = stream_table(
        warehouse.spark, args.folder, args.entity.staging, args.files_per_batch
    )
    STREAMING_JOBS[args.keep](warehouse, staging_stream, args.entity).start(
        args.every
    ).awaitTermination()


def ingest_csv(warehouse: Warehouse, args: Namespace) -> None:
    """Add load metadata to one run's CSV files and stage them."""
    CsvLoader(warehouse, args.entity, args.keep_plus_signs).run(args.folder, _run(args))


def stream_csv(warehouse: Warehouse, args: Namespace) -> None:
    """Stage CSV files from a landing folder as they arrive."""
    lines = stream_lines(warehouse.spark, args.folder)
    loads.build_csv_ingest_job(
        warehouse, lines, args.entity, args.keep_plus_signs
    ).start(args.every).awaitTermination()


def upsert_csv(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert one run's CSV files into the hub and satellite; missing records are not deleted."""
    lines = read_numbered_lines(warehouse.spark, args.folder, args.run_time)
    raw_vault_variants.load_csv_delta(warehouse, lines, _run(args), args.entity)


def export_csv(warehouse: Warehouse, args: Namespace) -> None:
    """Export the source tables as CSV files with load metadata, and print the output folder."""
    export_source(warehouse, args.time, args.entity)
    print(
        *[part.path for part in warehouse.view().parts(csv_export_table(args.entity))]
    )


def publish(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the golden records and the crosswalk from business IDs to master keys."""
    publishing.publish_golden_records(warehouse, args.entity)
    publishing.publish_crosswalk(warehouse, args.entity)


def dimension(warehouse: Warehouse, args: Namespace) -> None:
    """Read the dimension as of the given time."""
    write_or_show(
        as_of.dimension_as_of(
            warehouse.read(args.entity.dimension), args.time, args.entity
        ),
        args.output,
    )


def status(warehouse: Warehouse, args: Namespace) -> None:
    """Show whether the last run has finished, and what the last load of each table changed."""
    view = warehouse.view()
    if runs := get_started_runs(view, journal_flow_name(args.entity)):
        print(
            f"The run at {max(runs)} is {'finished' if runs[max(runs)] else 'not finished'}."
        )
    for table, change, count in sorted(
        collect_bounded(count_last_load_changes(view, args.entity), "kinds of changes")
    ):
        print(f"{table:20} {change:16} {count:>15,}")


def validate(warehouse: Warehouse, args: Namespace) -> None:
    """Quarantine and count the staged rows that a load would drop, duplicate or misinterpret."""
    publishing.validate_staging(warehouse, args.entity)
    warehouse.read(publishing.staging_quarantine_table(args.entity)).groupBy(
        "reason"
    ).count().show()


def audit(warehouse: Warehouse, args: Namespace) -> None:
    """Count the findings of all audits, and fail if any of the specified audits has findings."""
    findings = sorted(
        collect_bounded(
            count_problems(warehouse.view(), args.entity), "kinds of problems"
        )
    )
    for row in findings:
        print(f"{row.audit:16} {row.problem:20} {row.findings:>15,}")
    if failed_audits := sorted(
        {row.audit for row in findings}.intersection(args.fail_on)
    ):
        raise SystemExit(f"Findings in: {', '.join(failed_audits)}")


def fit_late(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the late-arriving snapshot for the given time into the satellite's history."""
    raw_vault_variants.load_late_snapshots(
        warehouse, _run(args), [args.time], args.entity
    )


def repair(warehouse: Warehouse, args: Namespace) -> None:
    """Repair the satellite, then rebuild the point-in-time table and dimension from it."""
    repairs.repair_satellite(warehouse, args.entity)
    repairs.rebuild_dimension(warehouse, _run(args), args.entity)


def unlink(warehouse: Warehouse, args: Namespace) -> None:
    """Remove links caused by placeholder values; the next run builds intervals for the unlinked members."""
    schema = ", ".join(f"{name} string" for name in args.entity.satellite_identity)
    placeholders = create_literal_df(warehouse.spark, args.placeholder, schema)
    reassigned_members = repairs.split_placeholders(
        warehouse, _run(args), placeholders, args.entity
    )
    print(f"{reassigned_members.count():,} members have a new master.")


def rollback(warehouse: Warehouse, args: Namespace) -> None:
    """Roll back all loads after the given time, so their runs can be resubmitted."""
    if not repairs.roll_back(warehouse, args.time, args.entity):
        print(
            "Some runs could be undone in the raw vault only; repair rebuilds the intervals from it."
        )


def withdraw(warehouse: Warehouse, args: Namespace) -> None:
    """Remove the last run from staging and every layer, so it can be rerun on corrected source data."""
    repairs.withdraw_run(warehouse, args.run_id, args.entity)


def rekey(warehouse: Warehouse, args: Namespace) -> None:
    """Migrate a recreated source table to its new source key in every layer."""
    rekey_source(warehouse, args.source_table, args.oid, args.entity)
    print(
        f"{warehouse.read(unmapped_keys_table(args.entity)).count():,} keys have no known id and stay as they are."
    )


def archive(warehouse: Warehouse, args: Namespace) -> None:
    """Archive loaded snapshots before the given time by collapsing unchanged rows into intervals."""
    housekeeping.archive_snapshots(warehouse, args.time, args.entity)


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the small files appended by frequent runs."""
    housekeeping.compact_small_files(
        warehouse, [*args.entity.vault, rejected_rows_table(args.entity)]
    )


def purge(warehouse: Warehouse, args: Namespace) -> None:
    """Purge records that were soft-deleted before the given time."""
    housekeeping.purge_deleted(warehouse, args.time, args.entity).show(truncate=False)


def obsolete(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders that no current table references, so they can be cleaned up."""
    for folder in warehouse.obsolete_folders():
        print(folder)
