"""Health check that runs all vault audits and summarizes their findings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.model import CLIENT, Entity
from vaultloom.operators.relational import explode_labels, union_by_name
from vaultloom.plans.ledger import with_stored_null_token
from vaultloom.quality import audits, reconcile
from vaultloom.session import estimate_size_in_bytes, collect_bounded, create_literal_df
from vaultloom.sources.warehouse import View

LINK_PROBLEMS = ("is_stale", "is_chained", "is_mutual", "master_deleted")

# Target shuffle bytes per task. A task holds several aggregation and sort buffers at once, each a few times this size.
TASK_BYTES = 8 << 20


def _audit_hashdiffs(view: View, entity: Entity) -> DataFrame:
    mismatches = audits.find_hashdiff_mismatches(
        view.read(entity.satellite), with_stored_null_token(view, entity)
    )
    return mismatches.selectExpr("'edited' AS problem")


def _audit_satellites(view: View, entity: Entity) -> DataFrame:
    mismatches = reconcile.reconcile_satellite_with_effectivity(
        *map(view.read, (entity.satellite, entity.effectivity)), entity
    )
    return mismatches.selectExpr(
        "if(sat_rows > eff_sat_rows, 'more_in_sat', 'more_in_eff_sat') AS problem"
    )


def _links(view: View, entity: Entity) -> DataFrame:
    suspect_links = audits.find_suspect_links(
        view.read(entity.same_as), view.read(entity.satellite), entity
    )
    return explode_labels(
        suspect_links, "problem", {flag: F.col(flag) for flag in LINK_PROBLEMS}
    )


def _audit_dimension(view: View, entity: Entity) -> DataFrame:
    tables = entity.dimension, entity.pit, entity.same_as, entity.satellite
    return reconcile.reconcile_dimension_with_pit(*map(view.read, tables), entity)


# Each audit returns one row per finding, with its type in the ``problem`` column.
AUDITS: dict[str, Callable[[View, Entity], DataFrame]] = {
    "orphans": audits.orphaned_keys,
    "sat_flags": lambda view, entity: audits.wrong_flags(
        view.read(entity.satellite), entity
    ),
    "eff_sat_flags": lambda view, entity: audits.wrong_flags(
        view.read(entity.effectivity), entity
    ),
    "hashdiffs": _audit_hashdiffs,
    "satellites": _audit_satellites,
    "links": _links,
    "pit_intervals": lambda view, entity: audits.wrong_intervals(
        view.read(entity.pit), entity
    ),
    "dim_intervals": lambda view, entity: audits.wrong_intervals(
        view.read(entity.dimension), entity
    ),
    "dim_against_pit": _audit_dimension,
}


def _with_scaled_partitions(view: View, entity: Entity) -> View:
    """Return the view in a separate session whose partition count scales with the vault to keep task size bounded."""
    session = view.spark.newSession()
    for name, value in view.spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    vault_bytes = sum(
        estimate_size_in_bytes(view.read(table)) for table in entity.vault
    )
    num_partitions = max(
        int(session.conf.get("spark.sql.shuffle.partitions")), vault_bytes // TASK_BYTES
    )
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", num_partitions
    )
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", TASK_BYTES // 8
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
    session.conf.set("spark.sql.files.maxPartitionBytes", 2 * TASK_BYTES)
    return View(session, view.manifest)


def count_problems(view: View, entity: Entity = CLIENT) -> DataFrame:
    """Count findings by audit and problem type. The result is empty for a healthy vault."""
    audit_view = _with_scaled_partitions(view, entity)
    findings = [
        audit(audit_view, entity).selectExpr(f"'{name}' AS audit", "problem")
        for name, audit in AUDITS.items()
    ]
    counts = collect_bounded(
        union_by_name(*findings).groupBy("audit", "problem").count(),
        "kinds of problems",
    )
    return create_literal_df(
        view.spark, counts, "audit string, problem string, findings bigint"
    )
