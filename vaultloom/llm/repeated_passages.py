"""Remove passages that appear in an earlier document, using sharded Aho-Corasick automata.

Documents are streamed through ``pieces``, which routes each candidate piece to the only shard that can
contain its passages, so a document is matched only against the relevant shards. Each shard verifies
recurring passages word for word, compiles them into an automaton, and scans its text to locate every
occurrence. Identical pieces are deduplicated and searched only once.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.arrays import lengths_to_offsets, expand_ranges, merge_ranges
from vaultloom.llm.frames import (
    Batches,
    with_batch_columns,
    map_batches,
    temp_column_name,
    materialize,
    rebatch_by_key,
)
from vaultloom.llm.pieces import (
    MAX_DOC_ID,
    WindowConfig,
    map_matches_to_texts,
    find_recurring_pieces,
    with_match_ranges,
)
from vaultloom.llm.texts import words

SHARD_BYTES = 1 << 18
# The automaton scans a state's transitions linearly, so encode each word as two symbols from a small alphabet.
RADIX = 128


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, max_group: int = 512
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a smaller ID.

    Matching uses the original input and compares words exactly, ignoring the whitespace between them.
    Every row is retained and gains ``n_words``, ``n_removed`` and the ``removed`` spans as 0-based word
    offsets. The remaining text keeps its whitespace, and null or unmatched texts are unchanged.
    Rows with the same ID are not deduplicated against each other, and null IDs sort last.
    ``max_group`` bounds per-task memory and does not affect the result.
    """
    return _apply_passage_removal(
        docs, window, max_group, "n_words", "n_removed", "removed"
    )


def deduplicate_passages(
    docs: DataFrame, window: int = 50, max_group: int = 512
) -> DataFrame:
    """Like ``remove_repeated_passages``, but add no columns and drop rows whose words are all removed."""
    n_words_col, n_removed_col, removed_col = temp_cols = [
        temp_column_name() for _ in range(3)
    ]
    deduplicated = _apply_passage_removal(
        docs, window, max_group, n_words_col, n_removed_col, removed_col
    )
    return deduplicated.filter(
        f"{n_removed_col} = 0 OR {n_removed_col} < {n_words_col}"
    ).drop(*temp_cols)


def _apply_passage_removal(
    docs: DataFrame,
    window: int,
    max_group: int,
    n_words_col: str,
    n_removed_col: str,
    removed_col: str,
) -> DataFrame:
    pieces, duplicate_ranges = find_recurring_pieces(
        docs, WindowConfig(window, of_words=True, within_documents=False), max_group
    )
    joined, ranges_col = with_match_ranges(
        docs, _later_occurrences(pieces, window), *duplicate_ranges
    )
    schema = f"text string, {n_words_col} long, {n_removed_col} long, {removed_col} array<struct<start: int, end: int>>"
    return with_batch_columns(
        joined,
        _cut,
        schema,
        "text",
        F.col(ranges_col)["begins"],
        F.col(ranges_col)["ends"],
    ).drop(ranges_col)


def _later_occurrences(pieces: DataFrame, window: int) -> DataFrame:
    distinct_pieces = pieces.groupBy("anchor", "digest", "content").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )

    def find_matches(batches: Batches) -> Iterator[Sequence]:
        for shard in rebatch_by_key(batches, "anchor", SHARD_BYTES):
            if shard_matches := list(_occurrences(shard, window)):
                rows, *columns = map(list, zip(*shard_matches))
                yield shard["anchor"].take(rows), shard["digest"].take(rows), *columns

    shards = distinct_pieces.repartition("anchor").sortWithinPartitions("anchor")
    matches = materialize(
        map_batches(
            shards,
            find_matches,
            "anchor long, digest long, begin int, end int, owner long",
        ),
        "passages",
    )
    return map_matches_to_texts(pieces, matches).filter("doc_id > owner")


def _occurrences(
    shard: pa.RecordBatch, window: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the piece index, start and end word offsets, and owner ID of each duplicate passage occurrence.

    The owner is the earliest document with the passage. Only pieces found in a later document are reported.
    """
    tokenized = pc.split_pattern(shard["content"], " ")
    token_ids = tokenized.flatten().dictionary_encode().indices.to_numpy()
    bounds = lengths_to_offsets(tokenized.value_lengths().to_numpy())
    last_ids = shard["last_id"].to_numpy()
    symbols = np.stack([1 + token_ids % RADIX, 1 + RADIX + token_ids // RADIX], axis=1)
    encoded_text = symbols.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")

    automaton = ahocorasick.Automaton()
    for start, end, owner_id in _recurring_passages(
        token_ids, bounds, shard["first_id"].to_numpy(), last_ids, window
    ):
        automaton.add_word(encoded_text[2 * start : 2 * end], (end - start, owner_id))
    if not len(automaton):
        return
    automaton.make_automaton()
    for piece_index, ((start, end), last_id) in enumerate(
        zip(pairwise(bounds.tolist()), last_ids.tolist())
    ):
        for end_index, (length, owner_id) in automaton.iter(
            encoded_text[2 * start : 2 * end]
        ):
            if owner_id < last_id:
                yield piece_index, end_index // 2 + 1 - length, end_index // 2 + 1, owner_id


def _recurring_passages(
    token_ids: np.ndarray,
    bounds: np.ndarray,
    first_ids: np.ndarray,
    last_ids: np.ndarray,
    window: int,
) -> Iterator[tuple[int, int, int]]:
    """For each passage shared by multiple documents, return one occurrence's start and end, and the minimum ID.

    A passage is a maximal chain of windows that always occur together. Any occurrence of one of its
    windows is part of the full passage, so searching for passages finds every window.
    """
    window_counts = np.diff(bounds) - window + 1
    starts = expand_ranges(bounds[:-1], window_counts)
    window_buffer = pa.py_buffer(
        sliding_window_view(token_ids, window)[starts].tobytes()
    )
    # Dictionary-encode the windows: identical windows share an ID, assigned in order of first appearance.
    window_ids = pa.Array.from_buffers(
        pa.binary(token_ids.itemsize * window), len(starts), [None, window_buffer]
    )
    window_ids = window_ids.dictionary_encode().indices.to_numpy()
    _, first_indices, frequencies = np.unique(
        window_ids, return_index=True, return_counts=True
    )
    min_doc_ids = np.full(len(frequencies), MAX_DOC_ID)
    max_doc_ids = np.full(len(frequencies), ~MAX_DOC_ID)
    np.minimum.at(min_doc_ids, window_ids, np.repeat(first_ids, window_counts))
    np.maximum.at(max_doc_ids, window_ids, np.repeat(last_ids, window_counts))

    is_consecutive = (np.diff(window_ids) == 1) & (
        np.diff(np.repeat(bounds[:-1], window_counts)) == 0
    )
    successor_counts = np.bincount(
        window_ids[:-1][is_consecutive], minlength=len(frequencies)
    )
    is_chained = (successor_counts[:-1] == frequencies[:-1]) & (
        successor_counts[:-1] == frequencies[1:]
    )
    is_recurring = min_doc_ids < max_doc_ids
    is_head = is_recurring & np.append(True, ~is_chained)
    is_tail = is_recurring & np.append(~is_chained, True)
    return zip(
        starts[first_indices[is_head]].tolist(),
        (starts[first_indices[is_tail]] + window).tolist(),
        min_doc_ids[is_head].tolist(),
    )


def _cut(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> Sequence:
    tokens = words(texts)
    text_bounds = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    cleaned = texts.to_pylist()
    removed_spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(begins.is_valid()):
        starts, stops = merge_ranges(
            begins[row].values.to_numpy(), ends[row].values.to_numpy()
        )
        byte_offsets = np.append(
            tokens.starts[tokens.bounds[row] : tokens.bounds[row + 1]],
            text_bounds[row + 1],
        )
        retained_ranges = zip(
            [text_bounds[row], *byte_offsets[stops]],
            [*byte_offsets[starts], text_bounds[row + 1]],
        )
        cleaned[row] = b"".join(
            tokens.data[start:end] for start, end in retained_ranges
        ).decode()
        removed_spans[row] = list(zip(starts.tolist(), stops.tolist()))
    return (
        cleaned,
        np.diff(tokens.bounds),
        [sum(end - start for start, end in spans) for spans in removed_spans],
        removed_spans,
    )
