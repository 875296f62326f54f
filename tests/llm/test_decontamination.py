from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    preserves_extra_columns,
    edge_case_rows,
    overlapping_text_rows,
    random_words,
    table,
    split_words,
)
from vaultloom.llm import frames
from vaultloom.llm.arrays import mix64
from vaultloom.llm.decontamination import (
    drop_leaks,
    find_leaks,
    flag_leaks,
    greedy_tiles,
)

BENCHMARK_SCHEMA = "item_id long, text string"
SYMBOLS = st.lists(st.integers(1, 3), max_size=24)


def brute_force_tiles(item: list, doc: list, min_tile: int) -> list[tuple]:
    """Compute greedy string tiling by checking every pair of start offsets."""
    item, doc, tiles = [*item, None], [*doc, False], []

    def match_length(item_start: int, doc_start: int) -> int:
        return next(
            offset
            for offset in range(len(item))
            if item[item_start + offset] != doc[doc_start + offset]
        )

    while True:
        neg_length, item_start, doc_start = min(
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(doc))
        )
        if -neg_length < min_tile:
            return tiles
        tiles.append((item_start, doc_start, -neg_length))
        (
            item[item_start : item_start - neg_length],
            doc[doc_start : doc_start - neg_length],
        ) = [None] * -neg_length, [False] * -neg_length


@settings(deadline=None, database=None)
@given(SYMBOLS, SYMBOLS, st.integers(1, 4))
def test_greedy_tiling_matches_brute_force(item, doc, min_tile):
    hashed = [mix64(np.array(tokens, np.uint64)) for tokens in (item, doc)]
    assert greedy_tiles(*hashed, min_tile) == brute_force_tiles(item, doc, min_tile)


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_find_leaks_matches_brute_force_across_block_sizes(spark, block_bytes):
    rows = overlapping_text_rows(4, 80)
    items = [(i, " ".join(random_words(400 + i, 40)[5:30])) for i in range(5)]
    expected = []
    for doc_id, text in rows:
        for item_id, item in items:
            tiles = brute_force_tiles(split_words(item), split_words(text), 3)
            if (coverage := sum(length for *_, length in tiles) / 25) >= 0.4:
                expected.append((doc_id, item_id, coverage, tiles))
    result = find_leaks(
        table(spark, rows), table(spark, items, BENCHMARK_SCHEMA), 3, 0.4, block_bytes
    ).collect()
    actual = [
        (row.doc_id, row.item_id, row.coverage, list(map(tuple, row.tiles)))
        for row in result
    ]
    assert sorted(actual) == sorted(expected)
    assert len(expected) > 10


@pytest.mark.parametrize("broadcast_ids", [100, 0])
def test_detects_reordered_and_reformatted_items_and_preserves_clean_rows(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", broadcast_ids)
    item = random_words(50, 30)
    filler = random_words(51, 80_000, 10**6)
    reordered = item[20:] + filler[:9] + item[:10] + filler[9:15] + item[10:20]
    contaminated_rows = [
        (1, " ".join(reordered)),
        (None, ", ".join(item).upper()),
        (2, " ".join(filler + item[:15])),
    ]
    clean_rows = [
        (1, "same id, other text"),
        (3, " ".join(item[:14] * 3)),
        *edge_case_rows(),
    ]
    docs = table(spark, contaminated_rows + contaminated_rows[:1] + clean_rows)
    items = [
        (8, " ".join(item)),
        (7, " ".join(item)),
        (7, " ".join(item)),
        (None, None),
        (9, "solo"),
    ]
    leaks_df = find_leaks(docs, table(spark, items, BENCHMARK_SCHEMA))
    flagged = (
        flag_leaks(docs, leaks_df)
        .filter("contaminated")
        .select("doc_id", "n_items", "item_id", "coverage")
        .collect()
    )
    assert Counter(map(tuple, flagged)) == {
        (1, 2, 7, 1.0): 2,
        (None, 2, 7, 1.0): 1,
        (2, 2, 7, 0.5): 1,
    }
    result = drop_leaks(docs, leaks_df).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        clean_rows
    ) and preserves_extra_columns(result)


def test_empty_tables_have_no_leaks(spark):
    rows = [(1, "a b c d e f")]
    assert find_leaks(table(spark, []), table(spark, rows, BENCHMARK_SCHEMA)).isEmpty()
    assert find_leaks(table(spark, rows), table(spark, [], BENCHMARK_SCHEMA)).isEmpty()
