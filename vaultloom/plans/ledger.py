"""Per-table load metadata that supports incremental loads and run rollback.

A table's *fingerprint* is a hash of its folder list. Any job that modifies the table changes the
fingerprint, so metadata that no longer matches it is treated as stale.
"""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from hashlib import md5

from vaultloom.model import Entity, Run, Table
from vaultloom.sources.warehouse import Transaction, View, Warehouse


class CannotUndoError(RuntimeError):
    """Raised when rolling back a load would also revert other writes, or the pre-load data no longer exists."""


def _table_fingerprint(view: View, table_name: str) -> str:
    return md5(
        json.dumps(view.manifest.parts.get(table_name)).encode(), usedforsecurity=False
    ).hexdigest()


@contextmanager
def loading(tx: Transaction, table: Table, run: Run) -> Iterator[None]:
    """Record the enclosed block as a table load. It must make at most one write, fully described by ``changes``."""
    marker = f"loaded/{table.name}"
    run_time = run.execution_date.isoformat()
    fingerprint_before = _table_fingerprint(tx, table.name)
    previous_load = tx.marks.get(marker)
    version = tx.manifest.version
    if previous_load and previous_load["run"] == run_time:
        version = (
            previous_load["version"]
            if previous_load["after"] == fingerprint_before
            else None
        )
    tx.manifest.last_writes.pop(table.name, None)
    yield
    tx.marks[marker] = {
        "run": run_time,
        "version": version,
        "before": fingerprint_before,
        "after": _table_fingerprint(tx, table.name),
    }


def undo_load(
    warehouse: Warehouse, tx: Transaction, table: Table, execution_date: datetime
) -> None:
    """Roll the table back to the folders it had before the run at ``execution_date`` loaded it."""
    marker = f"loaded/{table.name}"
    last_load = tx.marks.get(marker)
    if (
        not last_load
        or last_load["version"] is None
        or (last_load["run"], last_load["after"])
        != (execution_date.isoformat(), _table_fingerprint(tx, table.name))
    ):
        raise CannotUndoError(f"Another job has changed {table.name} since the run.")
    previous_view = warehouse.view(last_load["version"])
    if not all(
        warehouse.files.exists(part.path)
        for part in set(previous_view.parts(table)) - set(tx.parts(table))
    ):
        raise CannotUndoError(
            f"The files that the run replaced in {table.name} have been cleaned up."
        )
    tx.manifest.parts[table.name] = previous_view.parts(table)
    del tx.marks[marker]
    if marker in previous_view.marks:
        tx.marks[marker] = previous_view.marks[marker]
    invalidate_layer(tx, table)


def mark_up_to_date(
    tx: Transaction, layer: Table, inputs: Iterable[Table] = (), options: object = None
) -> None:
    """Record a checkpoint showing that the layer has processed its current inputs with the given options."""
    fingerprints = {
        table.name: _table_fingerprint(tx, table.name) for table in (layer, *inputs)
    }
    tx.marks[f"settled/{layer.name}"] = {"states": fingerprints, "rules": options}


def invalidate_layer(tx: Transaction, layer: Table) -> None:
    """Clear the layer's checkpoint so that its next load is a full load."""
    tx.marks.pop(f"settled/{layer.name}", None)


def is_up_to_date(view: View, layer: Table) -> bool:
    """Return whether the layer and all of its inputs are unchanged since its last load."""
    checkpoint = view.marks.get(f"settled/{layer.name}")
    return bool(checkpoint) and all(
        _table_fingerprint(view, name) == fingerprint
        for name, fingerprint in checkpoint["states"].items()
    )


def get_changed_inputs(
    view: View, layer: Table, options: object = None
) -> set[str] | None:
    """Return the names of inputs changed by exactly one load since the layer's checkpoint.

    Return None if a full load is needed: there is no checkpoint, or anything else has changed.
    """
    checkpoint = view.marks.get(f"settled/{layer.name}")
    if not checkpoint or checkpoint["rules"] != options:
        return None
    changed_tables = {
        name: fingerprint
        for name, fingerprint in checkpoint["states"].items()
        if _table_fingerprint(view, name) != fingerprint
    }
    for name, fingerprint in changed_tables.items():
        last_load = view.marks.get(f"loaded/{name}", {})
        if name == layer.name or (last_load.get("before"), last_load.get("after")) != (
            fingerprint,
            _table_fingerprint(view, name),
        ):
            return None
    return set(changed_tables)


def with_stored_null_token(view: View, entity: Entity) -> Entity:
    """Return the entity with the null token that the warehouse used to hash it, if one is stored."""
    stored_token = view.marks.get(f"null_token/{entity.name}", entity.null_token)
    if entity.null_token not in (None, stored_token):
        raise ValueError(
            f"The warehouse hashes nulls of {entity.name} as {stored_token!r}, not as {entity.null_token!r}."
        )
    return replace(entity, null_token=stored_token)


def ensure_null_token(tx: Transaction, entity: Entity) -> Entity:
    """Like ``with_stored_null_token``, but persist the entity's token if none is stored. For jobs that write hashes."""
    entity = with_stored_null_token(tx, entity)
    if entity.null_token is not None:
        tx.marks[f"null_token/{entity.name}"] = entity.null_token
    return entity
