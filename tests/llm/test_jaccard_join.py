import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    Rows,
    preserves_extra_columns,
    edge_case_rows,
    random_words,
    table,
    split_words,
)
from vaultloom.llm.jaccard_join import JaccardJoin
from vaultloom.llm.prefix_tree import DisjointSets, PrefixTree, TokenSet

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text: str | None, length: int) -> frozenset:
    words = tuple(split_words((text or "").translate(ASCII_LOWER)))
    return frozenset(
        words[start : start + length]
        for start in range(max(len(words) - length + 1, bool(words)))
    )


def brute_force_links(
    rows: Rows, length: int, threshold: float
) -> set[tuple[int, int]]:
    doc_shingles = [
        (doc_id, shingles)
        for doc_id, text in rows
        if doc_id is not None and (shingles := shingle_set(text, length))
    ]
    min_similarity = Fraction(str(threshold))
    pairs = combinations(sorted(doc_shingles, key=lambda entry: entry[0]), 2)
    return {
        (a, b)
        for (a, x), (b, y) in pairs
        if a != b
        and (overlap := len(x & y)) >= min_similarity * (len(x) + len(y) - overlap)
    }


def components(rows: Rows, length: int, threshold: float) -> list[tuple]:
    """Compute each row's ID, shingle count and connected component by brute force."""
    labels = {doc_id: doc_id for doc_id, _ in rows}
    edges = brute_force_links(rows, length, threshold)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [
        (doc_id, len(shingle_set(text, length)), labels[doc_id])
        for doc_id, text in rows
    ]


def near_duplicate_rows(seed: int) -> Rows:
    """Generate near-duplicates by repeatedly mutating a few base texts, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [random_words(seed + i, rng.randrange(40, 120)) for i in range(4)]
    for _ in range(160):
        words = list(rng.choice(texts))
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(3)] = random_words(
            rng.randrange(10**6), rng.randrange(3), 6
        )
        texts.append(words)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 1023), max_size=20),
    st.integers(1, 1023),
    st.integers(1, 10),
)
def test_prefix_tree_search_matches_brute_force(bitsets, probe, threshold_tenths):
    tree = PrefixTree(Fraction(threshold_tenths, 10), DisjointSets())
    for label, bits in enumerate(bitsets):
        tree.add(TokenSet(label, bits, bits.bit_count()))
    similarities = [
        Fraction((bits & probe).bit_count(), (bits | probe).bit_count())
        for bits in bitsets
    ]
    expected = [
        i
        for i, similarity in enumerate(similarities)
        if 10 * similarity >= threshold_tenths
    ]
    assert sorted(tree.similar(TokenSet(-1, probe, probe.bit_count()))) == expected


@pytest.mark.parametrize(
    ("length", "threshold", "tile_places"), [(5, 0.8, 256), (3, 0.9, 2)]
)
def test_join_matches_brute_force_across_tile_sizes(
    spark, length, threshold, tile_places
):
    rows = near_duplicate_rows(length) + edge_case_rows()
    join = JaccardJoin(
        table(spark, rows), length, threshold, cell_bits=12, tile_places=tile_places
    )
    expected = components(rows, length, threshold)
    assert Counter(map(tuple, join.components().collect())) == Counter(expected)

    members_df, pairs_df = join.links()
    representatives = {}
    for doc_id, text in sorted(
        row for row in rows if row[0] is not None and split_words(row[1])
    ):
        representatives.setdefault(shingle_set(text, length), (doc_id, text))
    doc_shingles = [
        (doc_id, shingle_set(text, length))
        for doc_id, text in rows
        if doc_id is not None
    ]
    expected_members = Counter(
        (doc_id, len(shingles), representatives[shingles][0] if shingles else doc_id)
        for doc_id, shingles in doc_shingles
    )
    assert Counter(map(tuple, members_df.dropna().collect())) == expected_members
    expected_pairs = brute_force_links(
        list(representatives.values()), length, threshold
    )
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected_pairs)
    assert len(expected_pairs) > 50


def test_threshold_is_inclusive_and_one_row_per_component_is_retained(spark):
    rows = [(3, "a b c d e"), (1, "A B C D"), (2, "b c d e f g")]
    rows += [(4, "x y"), (4, "x y"), (None, "x y"), (5, None), (6, "")]
    result = JaccardJoin(table(spark, rows), 1, 0.8, cell_bits=8).survivors().collect()
    assert Counter(row.doc_id for row in result) == Counter([1, 2, 4, None, 5, 6])
    assert preserves_extra_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(table(spark, []), cell_bits=8).survivors().collect() == []
