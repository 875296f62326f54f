import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    Rows,
    preserves_extra_columns,
    edge_case_rows,
    overlapping_text_rows,
    table,
    split_words,
)
from vaultloom.llm.pieces import WindowConfig, find_recurring_pieces
from vaultloom.llm.repeated_passages import remove_repeated_passages


def brute_force_passage_dedup(rows: Rows, window: int) -> list[tuple]:
    """Compute each row's ID, word count and retained words by brute force."""
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, tuple(split_words(text)))
        for doc_id, text in rows
    ]
    min_ranks = {}
    for rank, words in sorted(ranked_docs):
        for start in range(len(words) - window + 1):
            min_ranks.setdefault(words[start : start + window], rank)
    result = []
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        starts = [
            start
            for start in range(len(words) - window + 1)
            if min_ranks[words[start : start + window]] < rank
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        result.append(
            (
                doc_id,
                len(words),
                tuple(word for i, word in enumerate(words) if i not in removed_indices),
            )
        )
    return result


@pytest.mark.parametrize(("window", "max_group"), [(6, 512), (20, 2)])
def test_passage_dedup_matches_brute_force_across_anchor_group_sizes(
    spark, window, max_group
):
    rows = overlapping_text_rows(1, 150) + edge_case_rows()
    result = remove_repeated_passages(table(spark, rows), window, max_group).collect()
    expected = brute_force_passage_dedup(rows, window)
    assert Counter(
        (row.doc_id, row.n_words, tuple(split_words(row.text))) for row in result
    ) == Counter(expected)
    assert all(
        row.n_removed == row.n_words - len(split_words(row.text)) for row in result
    )
    assert sum(row.n_removed > 0 for row in result) > 20
    assert {row.text for row in result if not row.removed} <= {text for _, text in rows}
    assert preserves_extra_columns(result)


def test_keeps_passage_in_lowest_id_document_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d a b c"), (2, "x\ny  a\tb c\nz"), (3, "b c d e"), (4, "c d e")]
    result = (
        remove_repeated_passages(table(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == ["a b c d a b c", "x\ny  z", "e", ""]
    assert [list(map(tuple, row.removed)) for row in result] == [
        [],
        [(2, 5)],
        [(0, 3)],
        [(0, 3)],
    ]


def test_anchor_group_size_is_bounded_when_all_documents_share_a_line(spark):
    shared_line = " ".join(f"common{i}" for i in range(24))
    rows = [(n, f"a{n} b{n} c{n} {shared_line} x{n} y{n} z{n}") for n in range(300)]
    duplicate_rows = [(1000 + n, rows[0][1]) for n in range(100)]
    window_config = WindowConfig(20, of_words=True, within_documents=False)
    result = find_recurring_pieces(
        table(spark, rows + duplicate_rows), window_config, 8
    )
    pieces = result.to_search.collect()
    assert (
        max(
            Counter(
                anchor for anchor, _ in {(row.anchor, row.digest) for row in pieces}
            ).values()
        )
        <= 8
    )
    duplicate_ids = {
        row.doc_id for ranges_df in result.copies for row in ranges_df.collect()
    }
    assert {row.doc_id for row in pieces} | duplicate_ids == dict(
        rows + duplicate_rows
    ).keys()
    assert duplicate_ids >= dict(duplicate_rows).keys() and 0 not in duplicate_ids


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
