"""Streaming jobs that maintain per-record state from staged rows, which may arrive out of order."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_literal
from vaultloom.model import CLIENT, SOURCE, Entity, Table
from vaultloom.operators.hub import get_earliest_records, build_new_hub_rows
from vaultloom.operators.relational import among, max_row_per_group, union_by_name
from vaultloom.operators.staging import RECORD_KEY, drop_null_ids, dedupe_records
from vaultloom.operators.windows import Timeline, apply_with_skew_handling, lag
from vaultloom.session import collect_bounded, run_in_parallel, materialize
from vaultloom.sources.warehouse import Transaction, View, Warehouse
from vaultloom.streaming.job import StreamJob
from vaultloom.streaming.keyed_table import KeyedTable

# Run ID assigned to hub rows inserted by the stream.
HUB_STREAM_RUN_ID = "stream__hub_keys"

# Two intervals of the three-minute schedule.
INACTIVITY_TIMEOUT = timedelta(minutes=6)


def current_state_table(entity: Entity = CLIENT) -> KeyedTable:
    def get_latest_records(df: DataFrame) -> DataFrame:
        return max_row_per_group(
            df, RECORD_KEY, ["execution_date", *entity.source_attributes]
        ).select(*df.columns)

    return KeyedTable(
        entity.table("current_state", entity.staging.schema), get_latest_records
    )


def observations_table(entity: Entity = CLIENT) -> Table:
    return entity.table(
        "sightings", entity.staging.schema, partition_by="execution_date"
    )


def change_events_table(entity: Entity = CLIENT) -> Table:
    return entity.table(
        "changes",
        f"{entity.staging.schema}, change_kind string",
        partition_by="execution_date",
    )


def last_seen_table(entity: Entity = CLIENT) -> KeyedTable:
    table = entity.table(
        "last_seen", f"oid bigint, id {entity.id_type}, last_seen timestamp_ntz"
    )
    return KeyedTable(
        table,
        lambda df: df.groupBy(*RECORD_KEY).agg(F.max("last_seen").alias("last_seen")),
    )


def read_absent(view: View, entity: Entity = CLIENT) -> DataFrame:
    """Return inactive records and their last-seen times as of the latest ``absent_records`` batch."""
    return (
        last_seen_table(entity)
        .read(view)
        .filter(
            F.col("last_seen") < timestamp_literal(_get_inactivity_cutoff(view, entity))
        )
    )


def _get_inactivity_cutoff(view: View, entity: Entity) -> datetime:
    return datetime.fromisoformat(
        view.marks.get(f"silent_before/{entity.name}", datetime.min.isoformat())
    )


def hub_keys(
    warehouse: Warehouse, staged: DataFrame, entity: Entity = CLIENT
) -> StreamJob:
    """Build a job that inserts each business key into the hub once, when it first arrives."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        incoming_df = materialize(get_earliest_records(batch_df), "records")
        join_keys = [SOURCE, entity.key]
        existing_df = among(
            tx.read(entity.hub),
            incoming_df.select(*RECORD_KEY).toDF(*join_keys),
            join_keys,
        )
        tx.append_any(
            entity.hub,
            build_new_hub_rows(existing_df, incoming_df, HUB_STREAM_RUN_ID, entity),
        )

    return StreamJob(
        f"{entity.name}_hub_keys", warehouse, staged, (entity.hub,), process_batch
    )


def current_state(
    warehouse: Warehouse, staged: DataFrame, entity: Entity = CLIENT
) -> StreamJob:
    """Build a job that maintains the latest row for each record.

    A late-arriving row never replaces a newer one, and records are never deleted.
    """
    state = current_state_table(entity)
    return StreamJob(
        state.table.name, warehouse, drop_null_ids(staged), (state.table,), state.append
    )


def change_events(
    warehouse: Warehouse, staged: DataFrame, entity: Entity = CLIENT
) -> StreamJob:
    """Build a job that emits an event when a record is first observed or its attributes change.

    A late-arriving row can create, shift or retract the next event, so all observations are retained and
    events for the batch's records are recomputed from the earliest snapshot in the batch. New events are
    appended, and only partitions with retracted events are rewritten.
    """
    observations = observations_table(entity)
    events_table = change_events_table(entity)
    current_attrs = F.struct(*entity.source_attributes)
    previous_attrs = F.col("before")

    def with_change_kind(df: DataFrame, timeline: Timeline) -> DataFrame:
        lagged_df = timeline.read(dedupe_records(df, entity), before=lag(current_attrs))
        return lagged_df.withColumn(
            "change_kind",
            F.when(previous_attrs.isNull(), "first").when(
                previous_attrs != current_attrs, "changed"
            ),
        )

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        tx.append(observations, drop_null_ids(batch_df))
        batch_partitions = tx.last_written_partitions(observations)
        if not batch_partitions:
            return
        affected_partitions = [
            ts for ts in tx.partitions(observations) if ts >= batch_partitions[0]
        ]
        prior_partitions = [
            ts for ts in tx.partitions(events_table) if ts < batch_partitions[0]
        ]
        filter_to_batch_keys = partial(
            among,
            keys=materialize(
                drop_null_ids(batch_df).select(*RECORD_KEY).distinct(), "records"
            ),
            on=RECORD_KEY,
        )
        # Prior events suffice as a baseline: a record's last event has the attributes of its last observation.
        history_df = filter_to_batch_keys(
            union_by_name(
                tx.read(events_table, prior_partitions).drop("change_kind"),
                tx.read(observations, affected_partitions),
            )
        )
        is_event = F.col("change_kind").isNotNull() & (
            F.col("execution_date") >= timestamp_literal(batch_partitions[0])
        )
        recomputed_df = (
            apply_with_skew_handling(
                history_df, RECORD_KEY, "execution_date", with_change_kind
            )
            .filter(is_event)
            .select(*events_table.columns)
        )
        if prior_partitions == tx.partitions(events_table):
            tx.append(events_table, recomputed_df)
        else:
            _reconcile_change_events(
                tx,
                events_table,
                filter_to_batch_keys(tx.read(events_table, affected_partitions)),
                recomputed_df,
            )

    return StreamJob(
        events_table.name,
        warehouse,
        staged,
        (observations, events_table),
        process_batch,
    )


def _reconcile_change_events(
    tx: Transaction,
    events_table: Table,
    existing_df: DataFrame,
    recomputed_df: DataFrame,
) -> None:
    signed_df = union_by_name(
        recomputed_df.withColumn("sign", F.lit(1)),
        existing_df.withColumn("sign", F.lit(-1)),
    )
    diff_df = materialize(
        signed_df.groupBy(*events_table.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0"),
        "events",
    )
    retracted_df = diff_df.filter("sign < 0")
    partitions_to_rewrite = [
        ts
        for (ts,) in collect_bounded(
            retracted_df.select("execution_date").distinct(), "snapshots"
        )
    ]
    retained_df = tx.read(events_table, partitions_to_rewrite).join(
        retracted_df, [*RECORD_KEY, "execution_date"], "left_anti"
    )
    tx.replace(
        events_table,
        union_by_name(retained_df, diff_df.filter("sign > 0")),
        partitions_to_rewrite,
    )


def absent_records(
    warehouse: Warehouse,
    staged: DataFrame,
    entity: Entity = CLIENT,
    max_silence: timedelta = INACTIVITY_TIMEOUT,
) -> StreamJob:
    """Build a job that tracks records last seen more than ``max_silence`` before the latest event time.

    Each batch only appends last-seen times for its own records and advances the inactivity cutoff.
    ``read_absent`` compares the two at read time.
    """
    last_seen = last_seen_table(entity)

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        # Rows with a null ID are not tracked as records, but they still advance event time.
        max_event_time: datetime | None = batch_df.agg(F.max("execution_date")).first()[
            0
        ]
        if not max_event_time:
            return
        tx.marks[f"silent_before/{entity.name}"] = max(
            _get_inactivity_cutoff(tx, entity), max_event_time - max_silence
        ).isoformat()
        last_seen.append(
            tx,
            drop_null_ids(batch_df).select(
                *RECORD_KEY, F.col("execution_date").alias("last_seen")
            ),
        )

    return StreamJob(
        f"{entity.name}_absent", warehouse, staged, (last_seen.table,), process_batch
    )
