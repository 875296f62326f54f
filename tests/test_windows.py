"""Tests that window functions return the same results whether or not skewed keys are split into time buckets."""

import random
from collections import Counter
from itertools import groupby

import pytest

from tests.support import at, get_executed_plan, row_multiset
from vaultloom.operators import windows
from vaultloom.operators.windows import (
    lead,
    detect_skewed_keys,
    apply_with_skew_handling,
    lag,
    running_count,
    running_max,
)
from vaultloom.session import create_literal_df

SCHEMA = "key string, at timestamp_ntz, value int, flag boolean, rare int"


@pytest.fixture(scope="module")
def histories() -> list[tuple]:
    """Return rows for two skewed keys (one with clustered timestamps, one null) and many small keys."""
    rng = random.Random(7)
    minutes_by_key = {
        "burst": [-9e6, *(n / 1e6 for n in range(300)), 9e6],
        None: rng.sample(range(-500, 500), 120),
    }
    minutes_by_key |= {
        f"short {n}": rng.sample(range(9), rng.randint(1, 3)) for n in range(40)
    }
    return [
        (
            key,
            at(minute),
            rng.randrange(99),
            rng.choice([True, False, None]),
            rng.choice([n, *[None] * 30]),
        )
        for key, minutes in minutes_by_key.items()
        for n, minute in enumerate(sorted(minutes))
    ]


def read_all(rows, timeline):
    return timeline.read(
        rows,
        before=lag("value"),
        after=lead("value"),
        flags=running_count("flag"),
        top=running_max("rare"),
    )


def compute_expected_rows(histories: list[tuple]) -> Counter:
    expected = Counter()
    for _, group in groupby(histories, lambda row: row[0]):
        rows = list(group)
        padded_values = [None, *(row[2] for row in rows), None]
        for i, row in enumerate(rows):
            flag_count = sum(frame_row[3] is True for frame_row in rows[: i + 1])
            max_value = max(
                (
                    frame_row[4]
                    for frame_row in rows[: i + 1]
                    if frame_row[4] is not None
                ),
                default=None,
            )
            expected[
                (*row, padded_values[i], padded_values[i + 2], flag_count, max_value)
            ] += 1
    return expected


@pytest.mark.parametrize(
    ("heavy_rows", "max_pieces"), [(10_000, 10), (10, 1000), (10, 3), (1, 2)]
)
def test_window_results_match_python_reference(
    spark, monkeypatch, histories, heavy_rows, max_pieces
):
    monkeypatch.setattr(windows, "HEAVY_ROWS", heavy_rows)
    monkeypatch.setattr(windows, "HEAVY_SAMPLED_ROWS", heavy_rows)
    monkeypatch.setattr(windows, "MAX_PIECES", max_pieces)
    result_df = apply_with_skew_handling(
        create_literal_df(spark, histories, SCHEMA), ["key"], "at", read_all
    )
    assert row_multiset(result_df) == compute_expected_rows(histories)


def test_skewed_key_is_split_into_balanced_time_buckets(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id div 30) AS key",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, pow(id / 9000, 4)) AS at",
    )
    skewed_keys = detect_skewed_keys(df, ["key"], "at")
    assert row_multiset(
        df.filter(skewed_keys.condition).select("key").distinct()
    ) == Counter([(-1,)])
    bucket_counts_df = (
        skewed_keys.timeline.with_stretch(df.filter(skewed_keys.condition))
        .groupBy("_stretch")
        .count()
    )
    assert (
        max(count for (count,) in row_multiset(bucket_counts_df, "count"))
        < 3 * windows.HEAVY_ROWS
    )


def test_non_skewed_keys_are_shuffled_once_for_aggregation_and_windows(
    spark, histories
):
    def apply_chained_windows(rows, timeline):
        lagged_df = timeline.read(rows.groupBy("key", "at").count(), before=lag("at"))
        return timeline.read(lagged_df.filter("before IS NOT NULL"), after=lead("at"))

    plan = get_executed_plan(
        apply_with_skew_handling(
            create_literal_df(spark, histories, SCHEMA),
            ["key"],
            "at",
            apply_chained_windows,
        )
    )
    assert plan.count("Exchange") == 1
