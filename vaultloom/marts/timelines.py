"""Record history: inserts, updates and deletes over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.functions.instants import exclusive_end
from vaultloom.functions.rows import is_present
from vaultloom.model import CLIENT, SOURCE, VALID_FROM, VALID_TO, Entity
from vaultloom.operators.relational import max_row_per_group
from vaultloom.operators.windows import (
    Timeline,
    apply_with_skew_handling,
    lag,
    running_count,
)


def build_change_feed(satellite: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    """Return one row per attribute that changed since the key's previous version, even across a deletion."""
    attributes = entity.satellite_attributes

    def with_previous_version(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated = max_row_per_group(df, [entity.key, VALID_FROM], attributes)
        return timeline.read(deduplicated, old=lag(F.struct(*attributes)))

    versions = apply_with_skew_handling(
        satellite.filter(is_present()), [entity.key], VALID_FROM, with_previous_version
    )
    stack_args = ", ".join(
        f"'{a.name}', string(old.{a.in_satellite}), string({a.in_satellite})"
        for a in entity.attributes
    )
    unpivoted = versions.filter("old IS NOT NULL").selectExpr(
        entity.key,
        VALID_FROM,
        f"stack({len(entity.attributes)}, {stack_args}) AS (attribute_name, old_value, new_value)",
    )
    return unpivoted.filter("NOT old_value <=> new_value")


def _build_presence_timeline(
    effectivity: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the presence flag, transition flags and running period number for each record and timestamp."""
    transitions = {
        "came": F.expr("present AND was_present IS NOT TRUE"),
        "left": F.expr("was_present AND NOT present"),
    }

    def compute_presence(df: DataFrame, timeline: Timeline) -> DataFrame:
        presence = df.groupBy(*key_cols, VALID_FROM).agg(
            F.bool_or(is_present()).alias("present")
        )
        with_transitions = timeline.read(
            presence, was_present=lag("present")
        ).withColumns(transitions)
        return timeline.read(with_transitions, period_no=running_count("came"))

    return apply_with_skew_handling(effectivity, key_cols, VALID_FROM, compute_presence)


def compute_active_periods(
    effectivity: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Return the periods during which each record existed in its source."""
    return (
        _build_presence_timeline(effectivity, [entity.key])
        .filter("period_no > 0")
        .groupBy(entity.key, F.col("period_no").cast("int"))
        .agg(
            F.min(VALID_FROM).alias("active_from"),
            F.min(F.when(F.col("left"), F.col(VALID_FROM))).alias("active_until"),
            F.count_if("present").alias("version_count"),
        )
    )


def compute_daily_record_counts(
    effectivity: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Count new, returned, deleted and active records per source and day, including days without events."""
    first_day, last_day = effectivity.selectExpr(
        f"date(min({VALID_FROM}))", f"date(max({VALID_FROM}))"
    ).first()
    transitions = {
        "new": "came AND period_no = 1",
        "returned": "came AND period_no > 1",
        "deleted": "left",
    }
    daily_counts = (
        _build_presence_timeline(effectivity, [SOURCE, entity.key])
        .groupBy(SOURCE, F.col(VALID_FROM).cast("date").alias("day"))
        .agg(
            *[
                F.count_if(F.expr(condition)).alias(transition)
                for transition, condition in transitions.items()
            ]
        )
    )
    # Fill date gaps: each day with events spans the empty days after it; the first also spans those before it.
    window = Window.partitionBy(SOURCE).orderBy("day")
    spans = daily_counts.withColumns(
        {
            "active": F.sum(F.expr("new + returned - deleted")).over(window),
            "since": F.when(
                F.lag("day").over(window).isNull(), F.lit(first_day)
            ).otherwise(F.col("day")),
            "until": F.coalesce(F.lead("day").over(window) - 1, F.lit(last_day)),
        }
    )
    return spans.withColumn(
        "flow_date", F.explode(F.sequence("since", "until"))
    ).selectExpr(
        SOURCE,
        "flow_date",
        *[
            f"if(flow_date = day, {transition}, 0) AS {transition}_{entity.name}s"
            for transition in transitions
        ],
        f"if(flow_date >= day, active, 0) AS active_{entity.name}s",
    )


def merge_adjacent_intervals(
    dimension: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Merge each master's contiguous intervals with identical attributes into a single row.

    A change to any member starts a new interval, even if the master's attributes are unchanged. Ties
    on start time are broken by the greatest attributes, then the latest end time.
    """
    attributes = entity.dimension_attributes
    start_state = F.struct(*attributes, F.col(VALID_FROM).alias("edge"))
    end_state = F.struct(*attributes, exclusive_end(F.col(VALID_TO)).alias("edge"))

    def assign_run_numbers(df: DataFrame, timeline: Timeline) -> DataFrame:
        intervals = max_row_per_group(
            df, [entity.key, VALID_FROM], [*attributes, VALID_TO]
        )
        with_previous = timeline.read(intervals, before=lag(end_state))
        return timeline.read(
            with_previous,
            number=running_count(~start_state.eqNullSafe(F.col("before"))),
        )

    return (
        apply_with_skew_handling(
            dimension, [entity.key], VALID_FROM, assign_run_numbers
        )
        .groupBy(entity.key, "number", *attributes)
        .agg(
            F.min(VALID_FROM).alias(VALID_FROM),
            F.max_by(VALID_TO, VALID_FROM).alias(VALID_TO),
            F.count("*").alias("interval_count"),
        )
        .select(entity.key, VALID_FROM, VALID_TO, *attributes, "interval_count")
    )


def compute_monthly_master_stats(
    dimension: DataFrame,
    first_month: date,
    last_month: date,
    by: str,
    mean_of: str,
    entity: Entity = CLIENT,
) -> DataFrame:
    """Count masters and average ``mean_of`` at the start of each month, per value of ``by`` and in total.

    Rows are exploded into months only after repartitioning by master, so the shuffles carry one row
    per interval rather than one per month.
    """
    microsecond = F.expr("INTERVAL 1 MICROSECOND")
    start_month = F.add_months(
        F.trunc((F.col(VALID_FROM) - microsecond).cast("date"), "month"), 1
    )
    end_month = F.trunc(
        (exclusive_end(F.col(VALID_TO)) - microsecond).cast("date"), "month"
    )
    spans = dimension.withColumns(
        {
            "since": F.greatest(start_month, F.lit(first_month)),
            "until": F.least(end_month, F.lit(last_month)),
        }
    ).filter("since <= until")
    order_cols = [VALID_FROM, *entity.dimension_attributes]
    months = (
        max_row_per_group(spans, [entity.key, "since", "until"], order_cols)
        .repartition(entity.key)
        .withColumn(
            "month_start", F.expr("explode(sequence(since, until, INTERVAL 1 MONTH))")
        )
    )
    return (
        max_row_per_group(months, [entity.key, "month_start"], order_cols)
        .groupingSets([["month_start", by], ["month_start"]], "month_start", by)
        .agg(
            (F.grouping(by) == 1).alias("is_total"),
            F.count("*").alias("masters"),
            F.avg(mean_of).alias("mean"),
        )
        .select("month_start", "is_total", by, "masters", "mean")
    )
