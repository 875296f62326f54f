"""Incremental load steps for the same-as link, point-in-time (PIT) table and dimension.

A layer runs a full load only when it cannot determine what changed upstream: on its first load, and
after a job other than the standard loads has modified it or its inputs. Otherwise it materializes the
keys that may be affected. Other rows are filtered out on read, so very few of them are shuffled.
A layer whose inputs have not changed reads and writes nothing.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.model import CLIENT, HUB_KEY, VALID_FROM, Entity, Run, Table
from vaultloom.operators import dimension, intervals, pit, same_as
from vaultloom.operators.relational import among, split_by_bloom_filter, union_by_name
from vaultloom.plans import ledger
from vaultloom.plans.steps import ACTUAL_ROWS, OPEN_ROWS
from vaultloom.session import collect_bounded, run_in_parallel, materialize
from vaultloom.sources.warehouse import Part, Transaction, View


def identity_holders(entity: Entity = CLIENT) -> Table:
    """Return the table of each identity's two earliest holders, including any that previously ranked among them."""
    identity_fields = [
        f"{a.in_satellite} {a.type}"
        for a in entity.attributes
        if a.name in entity.identity
    ]
    return entity.table(
        "identity_holders",
        ", ".join([*identity_fields, "holder string", "since timestamp_ntz"]),
    )


def link_updates_table(entity: Entity = CLIENT) -> Table:
    """Return the table of members linked or relinked by the latest link load."""
    return entity.table(
        "same_as_moves",
        f"{entity.member} string, old_master_rk string, new_master_rk string",
    )


def pending_masters_table(entity: Entity = CLIENT) -> Table:
    """Return the table of masters whose intervals the next load updates even if their members are unchanged."""
    return entity.table("pit_unsettled", f"{entity.key} string")


def touched_masters(entity: Entity = CLIENT) -> Table:
    """Return the table of masters awaiting a dimension load, along with their members, if any."""
    return entity.table(
        "touched_masters", f"{entity.key} string, {entity.member} string"
    )


def write_same_as(
    tx: Transaction,
    run: Run,
    entity: Entity = CLIENT,
    placeholders: Collection[Sequence[str]] = (),
) -> None:
    """Load the same-as link. Append new links; rewrite the table (without a shuffle) only if a member is relinked."""
    link = entity.same_as
    options = sorted(map(list, placeholders))
    changed_inputs = ledger.get_changed_inputs(tx, link, options)
    with ledger.loading(tx, link, run):
        if changed_inputs is None:
            _link(tx, _prepare_full_link_load(tx, entity, placeholders), run, entity)
        elif changed_inputs:
            _link(
                tx,
                _prepare_incremental_link_load(
                    tx, changed_inputs, entity, placeholders
                ),
                run,
                entity,
            )
    ledger.mark_up_to_date(
        tx, link, (entity.hub, entity.satellite, identity_holders(entity)), options
    )


def write_pit(
    tx: Transaction, run: Run, entity: Entity = CLIENT, end_deleted: bool = False
) -> None:
    """Load the PIT table. With ``end_deleted``, also end-date masters whose members are all deleted."""
    changed_inputs = ledger.get_changed_inputs(tx, entity.pit, end_deleted)
    with ledger.loading(tx, entity.pit, run):
        if changed_inputs is None:
            ledger.invalidate_layer(tx, entity.dimension)
            _load_pit(tx, None, run, entity, end_deleted)
        elif changed_inputs or tx.parts(pending_masters_table(entity)):
            _load_pit(
                tx,
                _record_affected_masters(tx, changed_inputs, entity),
                run,
                entity,
                end_deleted,
            )
    ledger.mark_up_to_date(
        tx, entity.pit, (entity.same_as, entity.satellite), end_deleted
    )


def write_dimension(tx: Transaction, run: Run, entity: Entity = CLIENT) -> None:
    affected_masters_table = touched_masters(entity)
    is_incremental = ledger.is_up_to_date(
        tx, entity.dimension
    ) and ledger.is_up_to_date(tx, entity.pit)
    with ledger.loading(tx, entity.dimension, run):
        if not is_incremental or tx.parts(affected_masters_table):
            _load_dimension(
                tx,
                tx.read(affected_masters_table) if is_incremental else None,
                run,
                entity,
            )
    tx.truncate(affected_masters_table)
    ledger.mark_up_to_date(tx, entity.dimension)


def apply_link_updates(
    tx: Transaction, moves: DataFrame, run: Run, entity: Entity = CLIENT
) -> None:
    """Apply the materialized output of ``same_as.compute_link_updates`` to the link."""
    update_count, relink_count = moves.selectExpr(
        "count(*)", "count(old_master_rk)"
    ).first()
    new_links = same_as.build_new_links(moves, run, entity)
    if relink_count:
        candidates, *unaffected = split_by_bloom_filter(
            tx.read(entity.same_as), moves, [entity.member]
        )
        tx.replace(
            entity.same_as,
            union_by_name(
                same_as.relink(candidates, moves, entity), *unaffected, new_links
            ),
        )
    elif update_count:
        tx.append(entity.same_as, new_links)


def change_intervals(
    tx: Transaction,
    table: Table,
    moves: DataFrame,
    run: Run,
    entity: Entity,
    *added: DataFrame,
    closed_too: bool,
) -> None:
    """Update end dates and insert new rows. For closed rows, rewrite only the folders containing an updated row."""
    affected_parts = (
        _find_affected_closed_parts(tx, table, moves, entity) if closed_too else []
    )
    closed_rows = [tx.read_parts(table, affected_parts)] if affected_parts else []
    tx.discard(table, affected_parts)
    candidates, *unaffected = split_by_bloom_filter(
        union_by_name(tx.read(table, OPEN_ROWS), *closed_rows),
        moves,
        [entity.key, VALID_FROM],
    )
    tx.replace(
        table,
        union_by_name(
            intervals.apply_end_date_updates(candidates, moves, run, entity),
            *unaffected,
            *added,
        ),
        OPEN_ROWS,
    )


def _find_affected_closed_parts(
    view: View, table: Table, moves: DataFrame, entity: Entity
) -> list[Part]:
    closed_rows = view.read(table, [False]).select(
        entity.key, VALID_FROM, F.input_file_name().alias("file")
    )
    affected_writes = among(closed_rows, moves, [entity.key, VALID_FROM]).select(
        F.regexp_extract("file", "/(\\w+)/part=false/", 1)
    )
    write_ids = {
        write_id
        for (write_id,) in collect_bounded(
            affected_writes.distinct(), f"folders of {table.name}"
        )
    }
    managed_parts = {
        part.path.split("/")[-2]: part
        for part in view.parts(table)
        if part.partition == "false"
    }
    attached_parts = (
        [part for part in view.parts(table) if part.attached]
        if write_ids - managed_parts.keys()
        else []
    )
    return [
        managed_parts[write_id] for write_id in write_ids & managed_parts.keys()
    ] + attached_parts


def _prepare_full_link_load(
    tx: Transaction, entity: Entity, placeholders: Collection[Sequence[str]]
) -> DataFrame:
    """Rank the holders of all identities, and return the versions of all members that need a master."""
    satellite = same_as.mask_placeholders(
        tx.read(entity.satellite), placeholders, entity
    )

    def materialize_versions() -> DataFrame:
        members_to_link = same_as.find_members_to_link(
            tx.read(entity.hub), satellite, tx.read(entity.same_as), entity
        )
        members = materialize(members_to_link, "members")
        return materialize(
            same_as.get_member_versions(
                members,
                split_by_bloom_filter(satellite, members, [entity.key])[0],
                entity,
            ),
            "versions",
        )

    rank_holders = partial(
        tx.replace,
        identity_holders(entity),
        same_as.find_two_earliest_holders(satellite, entity),
    )
    return run_in_parallel(tx.spark, materialize_versions, rank_holders)[0]


def _prepare_incremental_link_load(
    tx: Transaction,
    changed_inputs: set[str],
    entity: Entity,
    placeholders: Collection[Sequence[str]],
) -> DataFrame:
    """Rank new identity holders, and return the versions of members that changed or may be affected by the ranking."""
    key = entity.key
    identity_cols = entity.satellite_identity
    holders_table = identity_holders(entity)
    apply_mask = partial(
        same_as.mask_placeholders, placeholders=placeholders, entity=entity
    )
    new_versions = apply_mask(
        _read_changes(tx, entity.satellite, changed_inputs)
    ).select(key, *identity_cols, VALID_FROM)
    incoming = materialize(
        union_by_name(
            new_versions,
            _read_changes(tx, entity.hub, changed_inputs).selectExpr(
                f"{HUB_KEY} AS {key}"
            ),
        ),
        "news",
    )
    tx.append(
        holders_table,
        same_as.find_new_earliest_holders(
            among(tx.read(holders_table), incoming, identity_cols), incoming, entity
        ),
    )
    # An unchanged member may still be relinked when its identity's earliest holders change.
    new_holders = tx.read_parts(holders_table, tx.last_written(holders_table))
    indirectly_affected = among(
        apply_mask(tx.read(entity.satellite, ACTUAL_ROWS)), new_holders, identity_cols
    )
    affected_keys = materialize(
        union_by_name(incoming.select(key), indirectly_affected.select(key)), "keys"
    )

    hub = among(tx.read(entity.hub), affected_keys.toDF(HUB_KEY), [HUB_KEY])
    link = among(
        tx.read(entity.same_as), affected_keys.toDF(entity.member), [entity.member]
    )
    satellite = among(apply_mask(tx.read(entity.satellite)), affected_keys, [key])
    members_to_link = same_as.find_members_to_link(hub, satellite, link, entity)
    return materialize(
        same_as.get_member_versions(members_to_link, satellite, entity), "versions"
    )


def _link(tx: Transaction, versions: DataFrame, run: Run, entity: Entity) -> None:
    holders = among(
        tx.read(identity_holders(entity)), versions, entity.satellite_identity
    )
    stored_links = among(
        tx.read(entity.same_as),
        versions.withColumnRenamed(entity.key, entity.member),
        [entity.member],
    )
    masters = same_as.choose_masters(versions, holders, entity)
    tx.replace(
        link_updates_table(entity),
        same_as.compute_link_updates(masters, stored_links, entity),
    )
    apply_link_updates(tx, tx.read(link_updates_table(entity)), run, entity)


def _read_changes(view: View, table: Table, changed_inputs: set[str]) -> DataFrame:
    return view.changes(table).filter(F.lit(table.name in changed_inputs))


def _record_affected_masters(
    tx: Transaction, changed_inputs: set[str], entity: Entity
) -> DataFrame:
    """Queue masters that are pending or had a member added, removed or changed for the dimension; return the queue."""
    key = entity.key
    member = entity.member
    link = tx.read(entity.same_as)
    changed_members = materialize(
        _read_changes(tx, entity.satellite, changed_inputs).selectExpr(
            f"{key} AS {member}"
        ),
        "keys",
    )
    master_key_dfs = [
        among(link, changed_members, [member]).select(key),
        tx.read(pending_masters_table(entity)),
    ]
    if entity.same_as.name in changed_inputs:
        old_and_new_masters = F.explode(
            F.array_compact(F.array("old_master_rk", "new_master_rk"))
        )
        master_key_dfs.append(
            tx.read(link_updates_table(entity)).select(old_and_new_masters.alias(key))
        )
    masters = materialize(union_by_name(*master_key_dfs), "masters")
    tx.append(
        touched_masters(entity), union_by_name(among(link, masters, [key]), masters)
    )
    return tx.read(touched_masters(entity))


def _filter_by_masters(
    rows: DataFrame, affected_masters: DataFrame | None, entity: Entity
) -> DataFrame:
    return (
        rows
        if affected_masters is None
        else among(rows, affected_masters, [entity.key])
    )


def _filter_by_members(
    satellite: DataFrame, affected_masters: DataFrame | None, entity: Entity
) -> DataFrame:
    if affected_masters is None:
        return satellite
    return among(
        satellite,
        affected_masters.selectExpr(f"{entity.member} AS {entity.key}"),
        [entity.key],
    )


def _load_pit(
    tx: Transaction,
    affected_masters: DataFrame | None,
    run: Run,
    entity: Entity,
    end_deleted: bool,
) -> None:
    stored_pit, link = (
        _filter_by_masters(tx.read(table), affected_masters, entity)
        for table in (entity.pit, entity.same_as)
    )
    satellite = _filter_by_members(tx.read(entity.satellite), affected_masters, entity)
    changes = materialize(
        pit.compute_pit_changes(stored_pit, link, satellite, run, entity), "changes"
    )
    if end_deleted:
        changes = materialize(
            pit.with_deleted_masters_closed(
                changes, stored_pit, link, satellite, run, entity
            ),
            "changes",
        )
    change_count, affects_closed = changes.selectExpr(
        "count(*)", "bool_or(was_closed)"
    ).first()
    pending_table = pending_masters_table(entity)
    tx.truncate(pending_table)
    if change_count:
        new_rows = pit.new_rows(changes, run, entity)
        run_in_parallel(
            tx.spark,
            partial(
                change_intervals,
                tx,
                entity.pit,
                pit.moves(changes),
                run,
                entity,
                new_rows,
                closed_too=affects_closed,
            ),
            partial(
                tx.append_any,
                pending_table,
                pit.find_pending_masters(changes, stored_pit, run, entity),
            ),
        )


def _load_dimension(
    tx: Transaction, affected_masters: DataFrame | None, run: Run, entity: Entity
) -> None:
    inputs = [
        _filter_by_masters(tx.read(table), affected_masters, entity)
        for table in (entity.dimension, entity.pit, entity.same_as)
    ]
    current_versions = tx.read(entity.satellite, ACTUAL_ROWS)
    differences = dimension.diff_against_pit(
        *inputs, _filter_by_members(current_versions, affected_masters, entity), entity
    )
    changes = materialize(
        differences.filter("problem IN ('end_differs', 'pending')"), "changes"
    )
    change_count, affects_closed = changes.selectExpr(
        "count(*)", "bool_or(was_closed)"
    ).first()
    if change_count:
        changes_by_member = changes.withColumn(entity.key, F.col(entity.member))
        new_rows = dimension.build_new_rows(
            changes,
            split_by_bloom_filter(current_versions, changes_by_member, [entity.key])[0],
            run,
            entity,
        )
        change_intervals(
            tx,
            entity.dimension,
            dimension.get_end_date_updates(changes),
            run,
            entity,
            new_rows,
            closed_too=affects_closed,
        )
