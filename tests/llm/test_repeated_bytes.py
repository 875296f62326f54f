import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    Rows,
    preserves_extra_columns,
    edge_case_rows,
    overlapping_text_rows,
    table,
)
from vaultloom.llm import collection_bwt
from vaultloom.llm.repeated_bytes import remove_repeated_bytes
from vaultloom.llm.texts import flatten_to_bytes


def brute_force_byte_dedup(rows: Rows, length: int) -> list[tuple]:
    """Compute each row's ID, byte count, removed byte and span counts, and retained bytes by brute force."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, flag in zip(text, removal_mask) if not flag
        )
        result.append(
            (
                doc_id,
                len(text),
                sum(removal_mask),
                sum(flag for flag, _ in groupby(removal_mask)),
                retained_bytes,
            )
        )
    return result


@pytest.mark.parametrize("chunk", [1, 5, 1000])
@pytest.mark.parametrize("max_lcp", [3, 300])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, monkeypatch, chunk, max_lcp):
    monkeypatch.setattr(collection_bwt, "RECORDS_AT_ONCE", chunk)
    rng = random.Random(chunk)
    for _ in range(25):
        strings = [
            bytes(rng.choices(b"\x00a\xff", k=rng.randrange(10)))
            for _ in range(rng.randrange(7))
        ]
        index = collection_bwt.index_suffixes(
            *flatten_to_bytes(pa.array(strings, pa.binary())),
            max_lcp,
            tmp_path.as_uri()
        )
        suffixes = [
            string[start:] for string in strings for start in range(len(string))
        ]
        sorted_suffixes = sorted(suffixes)
        assert sorted(index.suffixes) == list(range(len(suffixes)))
        assert [suffixes[position] for position in index.suffixes] == sorted_suffixes
        assert list(index.lcp) == [
            min(max_lcp, len(commonprefix(pair)))
            for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
        ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(("length", "max_group"), [(200, 512), (40, 2)])
def test_byte_dedup_matches_brute_force_across_anchor_group_sizes(
    spark, length, max_group
):
    rows = (
        overlapping_text_rows(2, 100)
        + edge_case_rows()
        + [(8000, "z" * length), (8001, "y" * (length + 1))]
    )
    result = remove_repeated_bytes(table(spark, rows), length, max_group).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, row.n_removed, len(row.removed), bytes(row.kept))
        for row in result
    )
    assert actual == Counter(brute_force_byte_dedup(rows, length))
    assert {
        row.doc_id: row.n_removed for row in result if row.doc_id in (8000, 8001)
    } == {8000: 0, 8001: length + 1}
    assert preserves_extra_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(table(spark, [])).collect() == []
