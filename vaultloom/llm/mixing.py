"""Resample sources to target weights by entropy balancing, using only DataFrame operations.

Based on Hainmueller, "Entropy Balancing for Causal Effects" (2012). Of all capped document sampling
rates that give each source its target word count, those closest to 1 in relative entropy are
``min(max_copies, exp(tilt * size))``, with one tilt per source. The tilts minimize the convex dual, whose
gradient is each source's expected word count minus its target and whose Hessian is diagonal. Each Newton
step aggregates both in Spark, over a histogram of documents by source and size.

Rates are rounded to integer copy counts by order sampling: each document gets a random priority for its
fractional copy, and each source uses the priority cutoff that brings it closest to its target.

The fitted parameters are a few numbers per source, with at most ``MAX_FETCHED_ROWS`` sources. They are
broadcast, so documents are never shuffled or sorted by source, however skewed the sources are.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.llm.frames import attach, temp_column_name, materialize
from vaultloom.llm.texts import WORD_PATTERN
from vaultloom.session import collect_bounded, create_literal_df

TOLERANCE = 1e-7
MAX_STEPS = 200
DIGIT_BITS = 16
PRIORITY_BITS = 2 * DIGIT_BITS

# Either a mapping from source to weight (missing sources default to 0), or a function that returns one
# weight per source, given the source names sorted by code point with null last.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass
class _Source:
    source: str | None
    source_size: int
    target: float = 0.0
    tilt: float = 0.0
    least_tilt: float = 0.0
    greatest_tilt: float = 0.0
    cutoff: int = 0


SOURCE_SCHEMA = "source string, source_size long, target double, tilt double, least_tilt double, greatest_tilt double, cutoff long"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id, source, size, source_size, target, rate, copies`` and words ``taken``.

    The mix targets ``share`` times the corpus word count. Each source's target is capped at ``max_copies``
    times its size, and the excess is redistributed by weight. A source's sampled word count differs from
    its target by at most half the size of the last sampled document; duplicate rows count as one document
    here because they share a priority. Null sources and IDs are treated as ordinary values. Documents
    with no words get zero copies. The result is deterministic.
    """
    doc_sizes = _materialize_doc_sizes(docs, seed)
    joined, params_col = _with_sources(
        doc_sizes, _fit_sampling_params(doc_sizes, weights, share, max_copies)
    )
    size, params = F.col("size"), F.col(params_col)
    copies = _copies(size, F.col("draw"), params, max_copies)
    return joined.select(
        "doc_id",
        "source",
        "size",
        params["source_size"].alias("source_size"),
        params["target"].alias("target"),
        _sampling_rate(size, params, max_copies).alias("rate"),
        copies.alias("copies"),
        (copies * size).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, adding a 1-based ``copy`` index."""
    joined, params_col = _with_sources(
        docs,
        _fit_sampling_params(
            _materialize_doc_sizes(docs, seed), weights, share, max_copies
        ),
    )
    size_col = temp_column_name()
    copies = _copies(
        F.col(size_col), _deterministic_uniform(seed), F.col(params_col), max_copies
    ).cast("int")
    copy_indices = F.slice(F.sequence(F.lit(1), F.lit(max_copies)), 1, copies)
    return (
        joined.withColumn(size_col, _word_count())
        .withColumn("copy", F.explode(copy_indices))
        .drop(size_col, params_col)
    )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_copies: int
) -> list[float]:
    """Allocate ``total`` by weight, capping each source at ``max_copies`` times its size."""
    if any(not 0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative.")
    targets = [0.0] * len(sizes)
    remaining_weight = math.fsum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[i] = min(
            float(max_copies * sizes[i]),
            total * weights[i] / max(remaining_weight, weights[i]),
        )
        total -= targets[i]
        remaining_weight -= weights[i]
    return targets


def _word_count() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )


def _deterministic_uniform(seed: int) -> Column:
    """Return a uniform value in the open interval (0, 1), determined only by the seed and the row."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / float(1 << 52)


def _materialize_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    source = F.col("source").cast("string")
    return materialize(
        docs.select(
            "doc_id",
            source,
            _word_count().alias("size"),
            _deterministic_uniform(seed).alias("draw"),
        ),
        "sizes",
    )


def _with_sources(rows: DataFrame, sources: Sequence[_Source]) -> tuple[DataFrame, str]:
    params_df = create_literal_df(
        rows.sparkSession, map(astuple, sources), SOURCE_SCHEMA
    )
    return attach(
        rows, F.broadcast(params_df), {"source": F.col("source").cast("string")}
    )


def _sampling_rate(size: Column, params: Column, max_copies: int) -> Column:
    capped_rate = F.least(F.lit(float(max_copies)), F.exp(params["tilt"] * size))
    return F.when((size > 0) & (params["target"] > 0), capped_rate).otherwise(0.0)


def _pareto_priority(rate: Column, draw: Column) -> Column:
    """Return the Pareto sampling priority (Rosén, 1997).

    It falls in the lower half of its range with probability equal to the fractional part of ``rate``.
    """
    fraction = rate - F.floor(rate)
    numerator = draw * (1 - fraction)
    return F.floor(
        numerator / (numerator + fraction * (1 - draw)) * (1 << PRIORITY_BITS)
    )


def _copies(size: Column, draw: Column, params: Column, max_copies: int) -> Column:
    rate = _sampling_rate(size, params, max_copies)
    return F.floor(rate) + (_pareto_priority(rate, draw) < params["cutoff"]).cast(
        "long"
    )


def _fit_sampling_params(
    doc_sizes: DataFrame, weights: Weights, share: float, max_copies: int
) -> list[_Source]:
    if max_copies < 1 or share < 0:
        raise ValueError("max_copies must be at least 1, and share not negative.")
    histogram = materialize(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words")),
        "histogram",
    )
    totals = collect_bounded(histogram.groupBy("source").agg(F.sum("words")), "sources")
    sources = [
        _Source(*row)
        for row in sorted(totals, key=lambda row: (row.source is None, row.source))
    ]
    names = [source.source for source in sources]
    sizes = [source.source_size for source in sources]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    for source, target in zip(
        sources,
        capped_targets(sizes, source_weights, share * sum(sizes), max_copies),
        strict=True,
    ):
        source.target = target
    _solve_tilts(
        histogram, [source for source in sources if source.target > 0], max_copies
    )
    _choose_cutoffs(doc_sizes, sources, max_copies)
    return sources


def _solve_tilts(histogram: DataFrame, sources: list[_Source], max_copies: int) -> None:
    """Solve all tilts at once with Newton's method, falling back to bisection when a step leaves the bracket."""
    unconverged = {}
    for source in sources:
        # Sizes are at least 1, so the lower bound puts every rate below the source's target mean rate
        # and the upper bound puts every rate at the cap.
        source.least_tilt = min(0.0, math.log(source.target / source.source_size)) - 1
        source.greatest_tilt = math.log(max_copies) + 1
        if source.target >= max_copies * source.source_size:
            source.tilt = source.greatest_tilt
        else:
            unconverged[source.source] = source
    for _ in range(MAX_STEPS):
        if not unconverged:
            return
        for name, expected_words, curvature in _dual_derivatives(
            histogram, list(unconverged.values()), max_copies
        ):
            source = unconverged[name]
            residual = expected_words - source.target
            if abs(residual) <= TOLERANCE * source.target:
                del unconverged[name]
                continue
            if residual > 0:
                source.greatest_tilt = source.tilt
            else:
                source.least_tilt = source.tilt
            source.tilt -= residual / curvature if curvature else 0
            if not source.least_tilt < source.tilt < source.greatest_tilt:
                source.tilt = (source.least_tilt + source.greatest_tilt) / 2
    raise ArithmeticError(f"The rates of {len(unconverged)} sources did not converge.")


def _dual_derivatives(
    histogram: DataFrame, sources: list[_Source], max_copies: int
) -> list:
    """Return each source's expected word count at its current tilt, and the derivative with respect to the tilt."""
    joined, params_col = _with_sources(histogram, sources)
    rate = _sampling_rate(F.col("size"), F.col(params_col), max_copies)
    expected_words = rate * F.col("words")
    derivative = F.when(rate < max_copies, expected_words * F.col("size"))
    return (
        joined.filter(F.col(params_col).isNotNull())
        .groupBy("source")
        .agg(F.sum(expected_words), F.sum(derivative))
        .collect()
    )


def _choose_cutoffs(
    doc_sizes: DataFrame, sources: list[_Source], max_copies: int
) -> None:
    """Set each source's exclusive priority cutoff by radix selection over histograms of the priorities."""
    sources_by_name = {source.source: source for source in sources}
    for shift in range(PRIORITY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        joined, params_col = _with_sources(doc_sizes, sources)
        size = F.col("size")
        draw = F.col("draw")
        params = F.col(params_col)
        priority = _pareto_priority(_sampling_rate(size, params, max_copies), draw)
        digit = F.shiftright(priority - params["cutoff"], shift)
        digit = F.when(digit.between(0, (1 << DIGIT_BITS) - 1), digit)
        histogram = joined.groupBy(
            "source", params["target"].alias("target"), digit.alias("digit")
        ).agg(
            F.sum(_copies(size, draw, params, max_copies) * size).alias("taken"),
            F.sum(size).alias("words"),
        )
        source_window = Window.partitionBy("source")
        cumulative_words = F.sum(
            F.when(F.col("digit").isNotNull(), F.col("words"))
        ).over(source_window.orderBy("digit"))
        surpluses = histogram.withColumn(
            "surplus",
            F.sum("taken").over(source_window) + cumulative_words - F.col("target"),
        )
        # Pick the first bucket that reaches the target, or the last bucket if none does.
        sort_key = F.struct(F.col("surplus") < 0, F.abs("surplus"))
        candidates = surpluses.filter("digit IS NOT NULL").groupBy("source")
        for source, bucket in candidates.agg(
            F.min_by(F.struct("digit", "words", "surplus"), sort_key)
        ).collect():
            include_bucket = shift == 0 and bucket.surplus <= bucket.words / 2
            sources_by_name[source].cutoff += (bucket.digit << shift) + include_bucket
