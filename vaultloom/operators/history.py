"""Operators over the full staging history.

Snapshot times must be passed in ascending order; the warehouse can list them without scanning any data.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import fingerprint, hash_input
from vaultloom.functions.instants import timestamp_literal
from vaultloom.functions.rows import first_matching_label, audit_columns
from vaultloom.model import (
    ACTUAL,
    CLIENT,
    DELETED,
    RUN_TIME,
    SOURCE,
    VALID_FROM,
    Entity,
    Run,
)
from vaultloom.operators.relational import union_by_name
from vaultloom.operators.staging import (
    RECORD_KEY,
    drop_null_ids,
    dedupe_records,
    with_hashes,
)
from vaultloom.operators.windows import (
    Timeline,
    lead,
    apply_with_skew_handling,
    lag,
    running_max,
)
from vaultloom.session import create_literal_df

COPIES_PER_CHUNK = 100_000


def _compare_adjacent_snapshots(
    rows: DataFrame,
    timeline: Timeline,
    snapshot_times: Sequence[datetime],
    *extra_keys: str,
) -> DataFrame:
    """Compare each row's ``content`` with the previous and next snapshots.

    Adds four flags: ``stayed`` (record is in the previous snapshot), ``unchanged`` (same content there),
    ``goes_on`` (same content in the next snapshot) and ``leaves`` (a next snapshot exists but lacks the record).
    """
    schema = "execution_date timestamp_ntz, next_snapshot timestamp_ntz"
    with_next_snapshot = rows.join(
        create_literal_df(
            rows.sparkSession, zip_longest(snapshot_times, snapshot_times[1:]), schema
        ),
        "execution_date",
    )
    before = F.struct("next_snapshot", "content")
    after = F.struct("execution_date", "content")
    return timeline.read(
        with_next_snapshot, *extra_keys, before=lag(before), after=lead(after)
    ).selectExpr(
        *with_next_snapshot.columns,
        "before.next_snapshot <=> execution_date AS stayed",
        "stayed AND before.content <=> content AS unchanged",
        "NOT after.execution_date <=> next_snapshot AS leaves",
        "after IS NOT NULL AND NOT leaves AND after.content <=> content AS goes_on",
    )


def compact_history(
    staged: DataFrame, snapshot_times: Sequence[datetime], entity: Entity = CLIENT
) -> DataFrame:
    """Run-length encode each distinct row into ranges of consecutive snapshots with the same duplicate count."""
    attributes = entity.source_attributes

    def build_ranges(rows: DataFrame, timeline: Timeline) -> DataFrame:
        row_counts = rows.groupBy(*RECORD_KEY, *attributes, "execution_date").agg(
            F.count("*").alias("content")
        )
        boundaries = _compare_adjacent_snapshots(
            row_counts, timeline, snapshot_times, *attributes
        ).filter("NOT (unchanged AND goes_on)")
        return timeline.read(
            boundaries, *attributes, began=lag("execution_date")
        ).filter("NOT goes_on")

    return apply_with_skew_handling(
        staged, RECORD_KEY, "execution_date", build_ranges
    ).selectExpr(
        *RECORD_KEY,
        *attributes,
        "if(unchanged, began, execution_date) AS first_execution_date",
        "execution_date AS last_execution_date",
        "content AS copies",
    )


def expand_history(
    ranges: DataFrame, snapshot_times: Sequence[datetime], entity: Entity = CLIENT
) -> DataFrame:
    """Reconstruct the exact staged rows from the output of ``compact_history``."""
    spark = ranges.sparkSession
    snapshot_index = create_literal_df(
        spark, enumerate(snapshot_times), "number int, execution_date timestamp_ntz"
    )
    for bound in ("first", "last"):
        ranges = ranges.join(
            snapshot_index.toDF(f"{bound}_number", f"{bound}_execution_date"),
            f"{bound}_execution_date",
        )
    chunks = (
        ranges.withColumn(
            "number", F.expr("explode(sequence(first_number, last_number))")
        )
        .join(snapshot_index, "number")
        .withColumn(
            "done", F.expr(f"explode(sequence(0L, copies - 1, {COPIES_PER_CHUNK}))")
        )
    )
    # One row can expand to much of a snapshot, so repartition its chunks before exploding to avoid skew.
    is_skewed = F.col("copies") > COPIES_PER_CHUNK
    repartitioned = chunks.filter(is_skewed).repartition(
        spark.sparkContext.defaultParallelism, "number", "done"
    )
    copies = F.expr(f"explode(sequence(1L, least(copies - done, {COPIES_PER_CHUNK})))")
    return (
        union_by_name(chunks.filter(~is_skewed), repartitioned)
        .withColumn("copy", copies)
        .select(*entity.staging.columns)
    )


def count_changes(
    staged: DataFrame, snapshot_times: Sequence[datetime], entity: Entity = CLIENT
) -> DataFrame:
    """Count new, deleted, changed and unchanged records per source for every snapshot after the first.

    Records are compared by their set of distinct rows, so duplicates do not count as changes.
    """
    row_fingerprint = fingerprint(*entity.source_attributes).alias("variant")

    def compare_records(rows: DataFrame, timeline: Timeline) -> DataFrame:
        content_hashes = (
            rows.distinct()
            .groupBy(*RECORD_KEY, "execution_date")
            .agg(F.bit_xor("variant").alias("content"))
        )
        return _compare_adjacent_snapshots(content_hashes, timeline, snapshot_times)

    is_after_first = F.col("execution_date") > timestamp_literal(
        min(snapshot_times, default=datetime.min)
    )
    change_type = first_matching_label(
        {
            "unchanged": F.col("unchanged"),
            "changed": F.col("stayed"),
            "new": is_after_first,
        }
    )
    fingerprints = drop_null_ids(staged).select(
        *RECORD_KEY, "execution_date", row_fingerprint
    )
    classified = apply_with_skew_handling(
        fingerprints, RECORD_KEY, "execution_date", compare_records
    ).withColumns(
        {"arrival": change_type, "departure": F.when(F.col("leaves"), "gone")}
    )
    events = classified.selectExpr(
        "oid",
        "stack(2, execution_date, arrival, next_snapshot, departure) AS (at, kind)",
    )
    kinds = ("new", "gone", "changed", "unchanged")
    return (
        events.filter("kind IS NOT NULL")
        .groupBy(F.col("at").alias("execution_date"), "oid")
        .agg(
            *[
                F.count_if(F.col("kind") == kind).alias(f"{kind}_{entity.name}s")
                for kind in kinds
            ]
        )
    )


def rebuild_satellite(
    staged: DataFrame,
    snapshot_times: Sequence[datetime],
    run: Run,
    entity: Entity = CLIENT,
) -> DataFrame:
    """Rebuild the satellite from all snapshots, each deduplicated to one row per record.

    A version starts when a record appears or its hashdiff changes. When a record goes missing, its
    last version is repeated as a soft delete. Snapshots are processed together, not replayed one by one.
    """
    attributes = entity.source_attributes
    version = F.when(~F.col("unchanged"), F.struct("execution_date", *attributes))

    def find_change_points(rows: DataFrame, timeline: Timeline) -> DataFrame:
        # Comparing hash inputs is equivalent to comparing hashdiffs, so only rows that become versions need hashing.
        content = hash_input(*attributes, null_token=entity.null_token)
        deduped = dedupe_records(rows, entity).withColumn("content", content)
        change_points = _compare_adjacent_snapshots(
            deduped, timeline, snapshot_times
        ).filter("leaves OR NOT unchanged")
        return timeline.read(
            change_points,
            version=running_max(version),
            next_turn=lead("execution_date"),
        )

    stack_sql = f"""stack(2, NOT unchanged, execution_date, 0, int(next_turn IS NULL AND NOT leaves),
                        leaves, next_snapshot, 1, int(next_turn IS NULL))
               AS (happens, {VALID_FROM}, {DELETED}, {ACTUAL})"""
    change_points = apply_with_skew_handling(
        drop_null_ids(staged), RECORD_KEY, "execution_date", find_change_points
    )
    versions = with_hashes(
        change_points.selectExpr(*RECORD_KEY, "version.*", stack_sql).filter("happens"),
        entity,
    )
    renamed = versions.withColumnsRenamed({"oid": SOURCE, **entity.source_to_satellite})
    return renamed.withColumns(audit_columns(run)).select(*entity.satellite.columns)


def last_seen(
    hub: DataFrame, staged: DataFrame, latest: datetime, entity: Entity = CLIENT
) -> DataFrame:
    """Return each business key's hub load time and a summary of the snapshots it appears in."""

    def summarize_keys(rows: DataFrame, _: Timeline) -> DataFrame:
        return rows.groupBy(*RECORD_KEY).agg(
            F.min(RUN_TIME).alias("loaded_at"),
            F.min("execution_date").alias("first_seen"),
            F.max("execution_date").alias("last_seen"),
            F.count_distinct("execution_date").alias("snapshot_count"),
        )

    hub_keys = hub.selectExpr(f"{SOURCE} AS oid", f"{entity.key} AS id", RUN_TIME)
    occurrences = union_by_name(
        hub_keys, drop_null_ids(staged).select(*RECORD_KEY, "execution_date")
    )
    key_stats = apply_with_skew_handling(
        occurrences, RECORD_KEY, "execution_date", summarize_keys
    )
    return key_stats.withColumn(
        "in_latest", F.col("last_seen").eqNullSafe(timestamp_literal(latest))
    )
