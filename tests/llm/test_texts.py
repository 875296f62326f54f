import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from vaultloom.llm.arrays import merge_ranges
from vaultloom.llm.frames import rebatch_by_key
from vaultloom.llm.texts import Tokens, tokenize_terms, words

TEXTS = st.lists(
    st.none() | st.text("aB1 \t\n\x0b\x00.É ’。日", max_size=12), max_size=6
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


def decode_tokens(tokens: Tokens) -> list[list[str]]:
    flat_tokens = [
        tokens.data[start:end].tobytes().decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ]
    return [flat_tokens[start:end] for start, end in pairwise(tokens.bounds)]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_bytes(texts):
    tokens = words(pa.array(["cut off", *texts], pa.string())[1:])
    assert decode_tokens(tokens) == [split_words(text) for text in texts]
    flat_tokens = sum(decode_tokens(tokens), [])
    hashes = tokens.hashes().tolist()
    assert (
        len(set(flat_tokens)) == len(set(hashes)) == len(set(zip(flat_tokens, hashes)))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_terms_ignore_case_and_punctuation(texts):
    assert decode_tokens(tokenize_terms(pa.array(texts, pa.string()))) == [
        re.findall(r"\w+", (text or "").lower()) for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5))))
def test_merged_ranges_preserve_coverage_and_are_not_adjacent(ranges):
    starts, lengths = np.array(ranges, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_ranges(starts, starts + lengths)
    covered = {pos for start, length in ranges for pos in range(start, start + length)}
    assert [
        pos
        for start, end in zip(merged_starts, merged_ends)
        for pos in range(start, end)
    ] == sorted(covered)
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 7), st.integers(1, 100))
def test_rebatch_preserves_rows_and_keeps_each_key_in_one_batch(
    keys, batch_rows, target_bytes
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    groups = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(iter(batches), "key", target_bytes)
    ]
    assert sum(groups, []) == sorted(keys)
    assert all(previous[-1] != current[0] for previous, current in pairwise(groups))
    assert all(8 * group.index(group[-1]) < target_bytes for group in groups)
