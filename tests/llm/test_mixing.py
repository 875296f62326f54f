import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import preserves_extra_columns, table
from vaultloom.llm.mixing import capped_targets, mix_sources, plan_mix

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"hot": 1, "mid": 2, "tiny": 3, None: 1, "wordless": 5}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    sources = (
        ["hot"] * 600 + ["mid"] * 250 + ["tiny"] * 8 + [None] * 150 + ["unwanted"] * 30
    )
    rows = [
        (i, "w " * int(rng.lognormvariate(3.5, 1) + 1), source)
        for i, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, "wordless"),
        (-2, " ", "hot"),
        (None, "a b", "mid"),
        (-3, "w " * 20_000, "hot"),
        *rows[:2],
    ]
    return table(spark, rows + edge_cases, SCHEMA)


@pytest.fixture(scope="module")
def plan(docs):
    by_source = defaultdict(list)
    for row in plan_mix(docs, WEIGHTS).collect():
        by_source[row.source].append(row)
    return by_source


def test_redistributes_excess_until_no_target_exceeds_cap():
    assert capped_targets([10, 100, 890, 0], [1, 1, 1, 1], 1000, 3) == [30, 300, 670, 0]
    assert capped_targets([10, 10], [1, 0], 100, 3) == [30, 0]


def test_sampling_rates_meet_targets_and_are_exponential_in_document_size(plan):
    corpus_size = sum(row.size for rows in plan.values() for row in rows)
    assert sum(rows[0].target for rows in plan.values()) == pytest.approx(corpus_size)
    assert plan["mid"][0].target == pytest.approx(2 * plan["hot"][0].target)
    for rows in plan.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(rows[0].target)
        log_rate_slopes = [
            math.log(row.rate) / row.size for row in rows if 1e-200 < row.rate < 3
        ]
        assert log_rate_slopes == pytest.approx(
            log_rate_slopes[:1] * len(log_rate_slopes)
        )


def test_copy_counts_round_rates_and_meet_target_within_half_a_document(plan):
    for rows in plan.values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        max_doc_size = max((row.size for row in rows if row.rate % 1 > 1e-6), default=0)
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max_doc_size / 2
    assert {row.copies for row in plan["tiny"]} == {3}
    assert {row.copies for row in plan["unwanted"] + plan["wordless"]} == {0}


def test_mix_matches_plan_after_repartitioning(docs, plan):
    result = mix_sources(docs.repartition(3), WEIGHTS).collect()
    expected = Counter(
        (row.doc_id, copy + 1)
        for rows in plan.values()
        for row in rows
        for copy in range(row.copies)
    )
    assert Counter((row.doc_id, row["copy"]) for row in result) == expected
    assert preserves_extra_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], SCHEMA), WEIGHTS).collect() == []
