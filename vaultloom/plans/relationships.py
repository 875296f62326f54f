"""Load related entities into one hub each, and their relationships into a link table."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import vault_hash
from vaultloom.functions.rows import all_not_null, audit_columns
from vaultloom.model import HUB_KEY, SOURCE, AUDIT_COLUMNS_SCHEMA, Entity, Run, Table
from vaultloom.plans.journal import Journal, get_finished_run_times
from vaultloom.session import run_in_parallel, materialize
from vaultloom.sources.warehouse import Transaction, Warehouse

LINK_KEY = "link_key"

COPIES = "_copies"
COPIES_AT_ONCE = 10_000


@dataclass(frozen=True)
class RelationshipLoader:
    """Append-only loader for the link ``name`` and its hubs from a single source.

    ``entities`` maps each entity's name to the input column with its business id, in hashing order.
    """

    warehouse: Warehouse
    name: str
    entities: Mapping[str, str]
    source_key: int
    id_type: str = "bigint"

    @property
    def link(self) -> Table:
        key_schema = ", ".join(f"{entity.key} string" for entity in self._id_columns)
        return Table(
            f"{self.name}_link",
            f"{AUDIT_COLUMNS_SCHEMA}, {LINK_KEY} string, {key_schema}",
        )

    @property
    def hubs(self) -> list[Table]:
        return [entity.hub for entity in self._id_columns]

    @property
    def set_aside(self) -> Table:
        """Quarantine table for the ids of input rows with at least one null business id."""
        id_schema = ", ".join(
            f"{column} {self.id_type}" for column in self.entities.values()
        )
        return Table(
            f"{self.name}_link_set_aside", f"{AUDIT_COLUMNS_SCHEMA}, {id_schema}"
        )

    @property
    def _id_columns(self) -> dict[Entity, str]:
        return {
            Entity(name, (), (), self.id_type): column
            for name, column in self.entities.items()
        }

    def run(self, rows: DataFrame, run: Run) -> None:
        """Atomically insert distinct new keys and relationships. Resubmitting a finished run is a no-op."""
        if not get_finished_run_times(
            self.warehouse.view(), self.link.name, [run.execution_date]
        ):
            journal = Journal(self.warehouse, self.link.name, run)
            journal.perform(
                "load",
                partial(self._load, rows=rows.select(*self.entities.values()), run=run),
            )
            journal.finish()

    def _load(self, tx: Transaction, rows: DataFrame, run: Run) -> None:
        tx.create(self.link, *self.hubs)
        has_all_ids = all_not_null(rows.columns)
        metadata_columns = {**audit_columns(run), SOURCE: F.lit(self.source_key)}
        # Deduplicate before hashing, because the ids are much smaller than their hashes.
        id_counts = materialize(
            rows.groupBy(*rows.columns).agg(F.count("*").alias(COPIES)), "relationships"
        )
        valid_ids = id_counts.filter(has_all_ids).drop(COPIES)
        hash_keys = {
            entity.key: vault_hash(column, SOURCE)
            for entity, column in self._id_columns.items()
        }

        def to_link_rows(ids: DataFrame) -> DataFrame:
            return (
                ids.withColumns(metadata_columns)
                .withColumns(hash_keys)
                .withColumn(LINK_KEY, vault_hash(*hash_keys))
            )

        def append_new_links() -> None:
            new_ids = valid_ids
            if tx.parts(self.link):
                # Shuffle only the ids and the 16-byte link key; recompute the hashes for new rows after the join.
                binary_key = F.unhex(LINK_KEY).alias(LINK_KEY)
                existing_keys = tx.read(self.link).select(binary_key)
                new_ids = (
                    to_link_rows(new_ids)
                    .select(*new_ids.columns, binary_key)
                    .join(existing_keys, LINK_KEY, "left_anti")
                    .drop(LINK_KEY)
                )
            tx.append(self.link, to_link_rows(new_ids))

        def append_new_hub_keys(entity: Entity, column: str) -> None:
            existing_ids = (
                tx.read(entity.hub)
                .filter(F.col(SOURCE) == self.source_key)
                .select(F.col(entity.key).alias(column))
            )
            new_rows = (
                valid_ids.select(column)
                .distinct()
                .join(existing_ids, column, "left_anti")
                .withColumns(metadata_columns)
            )
            tx.append(
                entity.hub,
                new_rows.withColumn(HUB_KEY, hash_keys[entity.key]).withColumnRenamed(
                    column, entity.key
                ),
            )

        quarantine_rows = partial(
            tx.append,
            self.set_aside,
            _replicate_rows(id_counts.filter(~has_all_ids)).withColumns(
                metadata_columns
            ),
        )
        run_in_parallel(
            tx.spark,
            append_new_links,
            quarantine_rows,
            *[partial(append_new_hub_keys, *item) for item in self._id_columns.items()],
        )


def _replicate_rows(row_counts: DataFrame) -> DataFrame:
    """Repeat each row by its ``COPIES`` count, exploding in batches to keep array sizes bounded."""
    batches = row_counts.withColumn(
        COPIES, F.expr(f"explode(sequence({COPIES}, 1, -{COPIES_AT_ONCE}))")
    )
    return batches.withColumn(
        COPIES, F.expr(f"explode(sequence(1, least({COPIES}, {COPIES_AT_ONCE})))")
    ).drop(COPIES)
