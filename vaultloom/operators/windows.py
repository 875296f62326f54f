"""Skew-tolerant window functions over each key's history.

A window puts all rows of a key into one task, so the few skewed keys are handled separately:

* Non-skewed keys are shuffled once, by key. All aggregations and windows then reuse that shuffle.
* Skewed keys are aggregated before the shuffle, and their histories are split into time buckets.
  Each bucket has its own window, whose results are combined with one-row summaries of the other buckets.

Skewed keys and bucket boundaries are estimated from a sample. Sampling only affects where rows are
processed: every row is included, and both paths produce the same result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_literal, seconds_between
from vaultloom.model import GHOST_START
from vaultloom.operators.relational import lookup_join, union_by_name
from vaultloom.session import materialize

# Approximate row count at which a key is considered skewed, and the equivalent count in the sample.
HEAVY_ROWS = 20_000
HEAVY_SAMPLED_ROWS = 20

# Caps both the number of skewed keys and the number of time buckets. Any key beyond the cap, like
# any bucket, holds at most 1/10,000 of all rows.
MAX_PIECES = 10_000


class WindowFunction(NamedTuple):
    """A window function that can be computed per time bucket and then merged across buckets."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[str], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag(value: Column | str) -> WindowFunction:
    """Return the previous row's value, or null on the first row. Wrap nullable values in a struct."""
    return WindowFunction(
        F.lag(value).over,
        partial(F.max_by, value),
        lambda last, w: F.lag(last).over(w),
        F.coalesce,
    )


def lead(value: Column | str) -> WindowFunction:
    """Return the next row's value, or null on the last row. Wrap nullable values in a struct."""
    return WindowFunction(
        F.lead(value).over,
        partial(F.min_by, value),
        lambda first, w: F.lead(first).over(w),
        F.coalesce,
    )


def running_count(condition: Column | str) -> WindowFunction:
    """Count the rows that match the condition, up to and including the current row."""
    return _running_aggregate(
        F.count_if(condition), F.sum, lambda count, offset: count + F.zeroifnull(offset)
    )


def running_max(value: Column | str) -> WindowFunction:
    """Return the maximum value up to and including the current row."""
    return _running_aggregate(F.max(value), F.max, F.greatest)


def _running_aggregate(
    agg_expr: Column,
    merge: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> WindowFunction:
    return WindowFunction(
        lambda window: agg_expr.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        lambda at: agg_expr,
        lambda partial_aggs, window: merge(partial_aggs).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine,
    )


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``key`` and ordered by ``at``, optionally split into time buckets at ``cuts``."""

    key: Sequence[str]
    at: str
    cuts: Sequence[float] = ()

    def read(
        self, rows: DataFrame, *extra_keys: str, **window_fns: WindowFunction
    ) -> DataFrame:
        """Add a column per window function. Rows must be unique by key, ``extra_keys`` and timestamp."""
        key = [*self.key, *extra_keys]
        if self.cuts:
            return self._read_in_stretches(rows, key, window_fns)
        window = Window.partitionBy(*key).orderBy(self.at)
        return rows.withColumns(
            {name: fn.within(window) for name, fn in window_fns.items()}
        )

    def with_stretch(self, rows: DataFrame) -> DataFrame:
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="_seconds",
            outputCol="_stretch",
        )
        return bucketizer.transform(
            rows.withColumn("_seconds", _seconds(self.at))
        ).drop("_seconds")

    def _read_in_stretches(
        self, rows: DataFrame, key: list[str], window_fns: dict[str, WindowFunction]
    ) -> DataFrame:
        bucketed = materialize(self.with_stretch(rows), "stretches")
        bucket_key = [*key, "_stretch"]
        bucket_window = Window.partitionBy(*bucket_key).orderBy(self.at)
        summary_window = Window.partitionBy(*key).orderBy("_stretch")

        summaries = bucketed.groupBy(*bucket_key).agg(
            *[fn.summary(self.at).alias(name) for name, fn in window_fns.items()]
        )
        cross_bucket = F.struct(
            *[
                fn.across(F.col(name), summary_window).alias(name)
                for name, fn in window_fns.items()
            ]
        )
        joined = lookup_join(
            bucketed,
            summaries.select(*bucket_key, cross_bucket.alias("_outside")),
            bucket_key,
            "inner",
        )
        result_cols = {
            name: fn.combine(fn.within(bucket_window), F.col("_outside")[name])
            for name, fn in window_fns.items()
        }
        return joined.withColumns(result_cols).drop("_stretch", "_outside")


class SkewedKeys(NamedTuple):
    """A predicate matching rows with skewed keys, and the bucketed timeline for those rows."""

    condition: Column
    timeline: Timeline


def detect_skewed_keys(
    rows: DataFrame, key: Sequence[str], at: str
) -> SkewedKeys | None:
    """Detect keys with too many rows for one task by sampling. Return None if there are none."""
    sample = rows.select(*key, at).sample(HEAVY_SAMPLED_ROWS / HEAVY_ROWS, seed=0)
    key_hash_sql = f"xxhash64({', '.join(key)})"
    skewed_counts = (
        sample.groupBy(F.expr(key_hash_sql))
        .count()
        .filter(F.col("count") >= HEAVY_SAMPLED_ROWS)
    )
    counts_by_hash = dict(skewed_counts.orderBy(F.desc("count")).take(MAX_PIECES))
    if not counts_by_hash:
        return None
    is_skewed = F.expr(
        f"{key_hash_sql} IN ({', '.join(f'{key_hash}L' for key_hash in counts_by_hash)})"
    )
    num_buckets = min(
        sum(counts_by_hash.values()) // HEAVY_SAMPLED_ROWS + 1, MAX_PIECES
    )
    sampled_times = sample.filter(is_skewed).select(_seconds(at).alias("seconds"))
    boundaries = sampled_times.approxQuantile(
        "seconds", [n / num_buckets for n in range(1, num_buckets)], 0.25 / num_buckets
    )
    return SkewedKeys(is_skewed, Timeline(key, at, sorted(set(boundaries))))


def apply_with_skew_handling(
    rows: DataFrame,
    key: Sequence[str],
    at: str,
    transform: Callable[[DataFrame, Timeline], DataFrame],
    bulk: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to skewed and non-skewed keys separately, and union the results.

    ``transform`` must process each key independently. It should aggregate to one row per key and
    timestamp, then evaluate its windows through the given timeline. If some rows are expensive to
    compute, pass the remaining rows as ``bulk`` so that only those are sampled.
    """
    skewed = detect_skewed_keys(rows if bulk is None else bulk, key, at)
    non_skewed = transform(
        (rows.filter(~skewed.condition) if skewed else rows).repartition(*key),
        Timeline(key, at),
    )
    return (
        union_by_name(
            non_skewed, transform(rows.filter(skewed.condition), skewed.timeline)
        )
        if skewed
        else non_skewed
    )


def _seconds(at: str) -> Column:
    return seconds_between(timestamp_literal(GHOST_START), F.col(at))
