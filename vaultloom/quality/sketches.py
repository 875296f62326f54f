"""Sketch-based estimates of aggregates that would need a full-table shuffle to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.instants import seconds_between
from vaultloom.functions.rows import all_not_null, is_present
from vaultloom.model import CLIENT, SOURCE, VALID_FROM, Entity
from vaultloom.operators.windows import Timeline, lead, apply_with_skew_handling

# 2^14 registers keep the standard error of a distinct count below 1%.
HLL_PRECISION = 14

# Number of intermediate groups that per-task sketches are merged into before the final merge.
MERGE_GROUPS = 64

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def build_distinct_sketches(staged_df: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    """Build HyperLogLog sketches of record keys and identities per snapshot and source."""
    sketch_columns = {"records": ["oid", "id"], "identities": entity.identity}
    return staged_df.groupBy("execution_date", "oid").agg(
        *[
            F.hll_sketch_agg(
                F.when(all_not_null(columns), F.xxhash64(*columns)), HLL_PRECISION
            ).alias(name)
            for name, columns in sketch_columns.items()
        ]
    )


def estimate_distinct_counts(sketches: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    """Estimate distinct counts from sketches per snapshot and source, with subtotals and a grand total."""
    return sketches.cube("execution_date", "oid").agg(
        F.hll_sketch_estimate(F.hll_union_agg("records")).alias(f"{entity.name}_count"),
        F.hll_sketch_estimate(F.hll_union_agg("identities")).alias("identity_count"),
    )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find value combinations that occur in at least a ``min_support`` fraction of rows, in one pass.

    Rows with a null in ``columns`` are ignored. The frequent-items sketch never underestimates, so
    there are no false negatives. It is sized to overestimate by less than a quarter of
    ``min_support``, which also gives a lower bound on the true frequency of any reported item.
    """
    max_items_tracked = round(10 / min_support)
    k = round(2 / min_support)
    values = rows.filter(all_not_null(columns)).select(*columns)
    items = values.select(
        F.to_json(F.struct(*columns)).alias("item"),
        F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("group"),
    )
    sketches = items.groupBy("group").agg(
        F.expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant because Spark cannot combine sketches over an empty input.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {k}))", "total_rows"
    )
    frequent_items = top_k.filter(
        F.col("count") >= F.col("total_rows") * min_support - 1e-6
    )
    return frequent_items.withColumn(
        "item", F.from_json("item", values.schema)
    ).selectExpr("item.*", "count AS estimated_rows", "total_rows")


def estimate_version_lifetimes(
    satellite: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Count superseded versions and estimate their lifetime quantiles per source."""
    record_key = [SOURCE, entity.key]

    def with_next_start(rows: DataFrame, timeline: Timeline) -> DataFrame:
        version_starts = rows.groupBy(*record_key, VALID_FROM).agg(
            F.bool_or(is_present()).alias("present")
        )
        return timeline.read(version_starts, next_start=lead(VALID_FROM))

    versions = apply_with_skew_handling(
        satellite, record_key, VALID_FROM, with_next_start
    )
    lifetimes = versions.withColumn(
        "seconds", seconds_between(F.col(VALID_FROM), F.col("next_start"))
    )
    summary = (
        lifetimes.filter("present AND seconds IS NOT NULL")
        .groupBy(SOURCE)
        .agg(
            F.count("*").alias("lifetime_count"),
            F.percentile_approx("seconds", list(QUANTILES.values())).alias("at"),
        )
    )
    return summary.select(
        SOURCE,
        "lifetime_count",
        *[F.col("at")[i].alias(name) for i, name in enumerate(QUANTILES)],
    )
