import random
from collections import Counter
from itertools import combinations, zip_longest

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    preserves_extra_columns,
    edge_case_rows,
    random_words,
    table,
    split_words,
)
from vaultloom.llm.simhash import (
    with_near_duplicate_stats,
    find_near_fingerprint_pairs,
    simhash,
)
from vaultloom.session import create_literal_df


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % (1 << 64)).bit_count()


def clustered_fingerprints() -> list[int]:
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    flippable_bits = [0, 5, 6, 17, 30, 31, 44, 58, 63]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
        for _ in range(300)
    ]
    return [(rng.choice(centres) ^ mask) - (1 << 63) for mask in flip_masks]


def test_fingerprints_match_reference_weighted_simhash(spark):
    rows = [row for row in edge_case_rows() if row[0] != 9011]
    bigrams = {
        text: set(zip_longest(words := split_words((text or "").lower()), words[1:]))
        for _, text in rows
    }
    weights = {
        pair: min(15, len("".join(filter(None, pair)).encode()))
        for pairs in bigrams.values()
        for pair in pairs
    }
    terms_df = create_literal_df(
        spark,
        [(*pair, weight) for pair, weight in weights.items()],
        "a string, b string, w long",
    )
    hashes = {
        (a, b): hash_
        for a, b, hash_ in terms_df.selectExpr(
            "a", "b", "xxhash64(xxhash64(a, b) & ~15 | w)"
        ).collect()
    }

    def expected_fingerprint(text: str | None) -> int:
        bit_sums = [
            sum(
                weights[pair] * (2 * (hashes[pair] >> bit & 1) - 1)
                for pair in bigrams[text]
            )
            for bit in range(64)
        ]
        return sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)

    actual = simhash(
        table(spark, rows), "doc_id", *[f"`{name}`" for name in CONFLICTING_COLUMNS]
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % (1 << 64)) for row in actual
    ) == Counter((doc_id, expected_fingerprint(text)) for doc_id, text in set(rows))
    assert preserves_extra_columns(actual)


def test_distance_grows_with_edit_size_at_end_of_long_text(spark):
    base = random_words(1, 60_000)
    texts = [
        base,
        base[:-60] + random_words(2, 60),
        base[:20_000] + random_words(3, 40_000),
        random_words(4, 60_000),
    ]
    actual = (
        simhash(table(spark, list(enumerate(map(" ".join, texts)))), "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    small_edit, large_edit, unrelated = (
        hamming_distance(actual[0].fingerprint, row.fingerprint) for row in actual[1:]
    )
    assert small_edit <= 3 < 12 < large_edit and unrelated > 20


@pytest.mark.parametrize(("radius", "max_bucket"), [(3, 2048), (2, 20)])
def test_near_duplicate_search_matches_brute_force(spark, radius, max_bucket):
    values = clustered_fingerprints()
    fingerprints_df = table(
        spark, [*enumerate(values), (1000, None)], "doc_id long, fingerprint long"
    )
    neighbour_ids = [
        [
            i
            for i, other in enumerate(values)
            if hamming_distance(value, other) <= radius
        ]
        for value in values
    ]
    actual = (
        with_near_duplicate_stats(fingerprints_df, radius, max_bucket)
        .orderBy("doc_id")
        .collect()
    )
    expected = [(len(ids) - 1, ids[0]) for ids in neighbour_ids]
    assert [(row.n_near, row.first_near_id) for row in actual] == [
        *expected,
        (None, None),
    ]
    expected_pairs = [
        pair
        for pair in combinations(sorted(set(values)), 2)
        if hamming_distance(*pair) <= radius
    ]
    assert (
        sorted(
            map(
                tuple,
                find_near_fingerprint_pairs(
                    fingerprints_df, radius, max_bucket
                ).collect(),
            )
        )
        == expected_pairs
        != []
    )


def test_uses_no_python_udfs_and_handles_empty_input(spark):
    fingerprints_df = simhash(
        spark.range(0).select(F.col("id").alias("doc_id"), F.lit("x").alias("text")),
        "doc_id",
    )
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )
    assert with_near_duplicate_stats(fingerprints_df).collect() == []
