"""Build a suffix array for a collection of byte strings, one column of symbols at a time.

Based on Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing
Datasets" (2012). Each pass inserts the next longer suffix of every string into the collection's
Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array. Both are stored in one file. A pass
reads that file sequentially while writing the next, so it keeps only a few integers per string in memory.
Each record packs a suffix's LCP with the previous suffix into the high bits and its BWT symbol (the byte
that precedes it in its string) into the low byte.

Every string has a unique end marker, so common prefixes never cross string boundaries. Strings are
left-aligned: shorter ones are added in later passes, and all finish in the same pass.
"""

from contextlib import ExitStack
from typing import BinaryIO, NamedTuple
from uuid import uuid4

import numpy as np
from pyarrow import fs

from vaultloom.llm.arrays import lengths_to_offsets

RECORDS_AT_ONCE = 1 << 18
SYMBOLS = np.arange(256, dtype=np.uint8)


class SuffixIndex(NamedTuple):
    """Sorted non-empty suffixes: their positions in the data and their LCPs with the previous suffix."""

    suffixes: np.ndarray
    lcp: np.ndarray


class _Insertions(NamedTuple):
    """One new suffix per string, sorted by row, with its LCPs with the previous and next rows."""

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


def index_suffixes(
    data: np.ndarray, offsets: np.ndarray, max_lcp: int, folder: str
) -> SuffixIndex:
    """Build the suffix array of the strings ``data[offsets[i]:offsets[i + 1]]``, capping LCPs at ``max_lcp``.

    Intermediate files are written to a temporary subdirectory of the URI ``folder`` and deleted afterwards.
    """
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    # For each offset, the number of strings at least that long.
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0) + 1), side="right"
    )
    filesystem, parent_dir = fs.FileSystem.from_uri(folder)
    temp_dir = f"{parent_dir}/columns-{uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        records, last_insertions = _build_bwt(
            data,
            starts,
            active_counts,
            max_lcp,
            fs.SubTreeFileSystem(temp_dir, filesystem),
        )
    finally:
        filesystem.delete_dir(temp_dir)

    # LF mapping: the k-th occurrence of a symbol in the BWT maps to the k-th suffix that starts with it.
    proper_suffix_rows = np.delete(
        np.arange(len(records), dtype=np.int32), last_insertions.rows
    )
    next_suffix_rows = proper_suffix_rows[
        np.argsort(records[proper_suffix_rows].astype(np.uint8), kind="stable")
    ] - len(starts)
    suffixes = np.empty(len(data), np.int32)
    rows = last_insertions.rows[np.argsort(last_insertions.strings)] - len(starts)
    for offset, count in enumerate(active_counts[1:]):
        suffixes[rows[:count]] = starts[:count] + offset
        rows = next_suffix_rows[rows[:count]]
    return SuffixIndex(suffixes, records[len(starts) :] >> 8)


def _build_bwt(
    data: np.ndarray,
    starts: np.ndarray,
    active_counts: np.ndarray,
    max_lcp: int,
    filesystem: fs.FileSystem,
) -> tuple[np.ndarray, _Insertions]:
    """Run all passes. Return the final records and the last insertions, which locate the full strings."""
    record_dtype = np.min_scalar_type(max_lcp << 8 | 0xFF)
    pending = _Insertions(*np.empty((4, 0), np.int64))
    size = 0
    filesystem.open_output_stream(str(len(active_counts))).close()
    for offset in reversed(range(len(active_counts))):
        # End markers sort first, in the order their strings are added.
        new_strings = np.arange(len(pending.strings), active_counts[offset])
        end_markers = (new_strings, new_strings, 0 * new_strings, 0 * new_strings)
        insertions = _Insertions(
            *map(
                np.append,
                end_markers,
                pending._replace(rows=pending.rows + active_counts[offset]),
            )
        )
        symbols = (
            data[starts[insertions.strings] + offset - 1]
            if offset
            else np.zeros(len(insertions.strings), np.uint8)
        )
        size += len(symbols)
        with ExitStack() as stack:
            source = stack.enter_context(filesystem.open_input_stream(str(offset + 1)))
            sink = stack.enter_context(filesystem.open_output_stream(str(offset)))
            pending = _merge_insertions(
                source, sink, insertions, symbols, size, record_dtype
            ).next_insertions(insertions.strings, symbols, max_lcp)
        filesystem.delete_file(str(offset + 1))
    with filesystem.open_input_stream("0") as source:
        return np.frombuffer(source.read(), record_dtype), insertions


def _merge_insertions(
    source: BinaryIO,
    sink: BinaryIO,
    new: _Insertions,
    symbols: np.ndarray,
    size: int,
    record: np.dtype,
) -> "_Scan":
    """Stream records from ``source`` to ``sink``, inserting the new ones at their rows and scanning each chunk."""
    scan = _Scan(len(symbols), record)
    for chunk_start in range(0, size, RECORDS_AT_ONCE):
        chunk = np.empty(min(RECORDS_AT_ONCE, size - chunk_start), record)
        chunk_bounds = np.array([chunk_start, chunk_start + len(chunk)])
        in_chunk = slice(*np.searchsorted(new.rows, chunk_bounds))
        successor_in_chunk = slice(*np.searchsorted(new.rows, chunk_bounds - 1))
        rows = new.rows[in_chunk] - chunk_start
        successor_rows = new.rows[successor_in_chunk] - chunk_start + 1
        is_existing = np.ones(len(chunk), bool)
        is_existing[rows] = False
        chunk[is_existing] = np.frombuffer(
            source.read((len(chunk) - len(rows)) * record.itemsize), record
        )
        chunk[successor_rows] = (
            new.below[successor_in_chunk] << 8 | chunk[successor_rows] & 0xFF
        )
        chunk[rows] = new.above[in_chunk] << 8 | symbols[in_chunk]
        sink.write(chunk)
        scan.read(chunk, rows, np.arange(in_chunk.start, in_chunk.stop))
    return scan


class _Scan:
    """Compute each new record's rank among same-symbol records, and its LCPs with the previous and next of them.

    The state between chunks is a digest of at most 256 records: the last occurrence of each symbol, with the
    minimum LCP since the previous digest entry. Prepended to the next chunk, it summarizes all earlier records.
    """

    def __init__(self, count: int, record: np.dtype) -> None:
        self._ranks = np.zeros(count, np.int64)
        self._above, self._below = np.full((2, count), -1)
        self._dropped = np.zeros(len(SYMBOLS), np.int64)
        self._digest = np.empty(0, record)
        self._digest_rows = self._digest_numbers = np.empty(0, np.int64)

    def read(
        self, chunk: np.ndarray, rows: np.ndarray, insertion_ids: np.ndarray
    ) -> None:
        """Process the next chunk, in which the new records with ``insertion_ids`` are located at ``rows``."""
        records = np.concatenate([self._digest, chunk, np.zeros(1, chunk.dtype)])
        rows = np.append(self._digest_rows, rows + len(self._digest))
        insertion_ids = np.append(self._digest_numbers, insertion_ids)
        symbols = records[:-1].astype(np.uint8)
        symbol_order = np.argsort(symbols, kind="stable")
        bucket_offsets = np.append(
            np.searchsorted(symbols, SYMBOLS, sorter=symbol_order), len(symbols)
        )

        is_new = np.zeros(len(symbols), bool)
        is_new[rows] = True
        new_symbols = symbols[rows]
        sorted_positions = np.empty(len(rows), np.int64)
        sorted_positions[np.argsort(new_symbols, kind="stable")] = np.flatnonzero(
            is_new.take(symbol_order, mode="wrap")
        )
        self._ranks[insertion_ids] = (
            self._dropped[new_symbols]
            + sorted_positions
            - bucket_offsets[:-1][new_symbols]
        )
        has_neighbor = sorted_positions > bucket_offsets[:-1][new_symbols]
        self._above[insertion_ids[has_neighbor]] = _range_min_lcps(
            records,
            symbol_order[sorted_positions[has_neighbor] - 1],
            rows[has_neighbor],
        )
        has_neighbor = sorted_positions + 1 < bucket_offsets[1:][new_symbols]
        self._below[insertion_ids[has_neighbor]] = _range_min_lcps(
            records,
            rows[has_neighbor],
            symbol_order[sorted_positions[has_neighbor] + 1],
        )

        counts = np.diff(bucket_offsets)
        last_rows = np.sort(symbol_order[bucket_offsets[1:][counts > 0] - 1])
        self._dropped += counts - (counts > 0)
        self._digest = (
            _range_min_lcps(records, np.append(-1, last_rows[:-1]), last_rows) << 8
            | symbols[last_rows]
        )
        self._digest_rows = np.flatnonzero(is_new[last_rows])
        self._digest_numbers = insertion_ids[
            np.searchsorted(rows, last_rows[self._digest_rows])
        ]

    def next_insertions(
        self, string_ids: np.ndarray, symbols: np.ndarray, max_lcp: int
    ) -> _Insertions:
        """Return the insertions for the suffixes one symbol longer. Their row indices exclude the end markers."""
        symbol_counts = self._dropped + np.bincount(
            self._digest.astype(np.uint8), minlength=len(SYMBOLS)
        )
        order = np.argsort(symbols, kind="stable")
        rows = lengths_to_offsets(symbol_counts)[symbols] + self._ranks
        lcp_above, lcp_below = (
            np.minimum(lcp[order] + 1, max_lcp) for lcp in (self._above, self._below)
        )
        return _Insertions(string_ids[order], rows[order], lcp_above, lcp_below)


def _range_min_lcps(
    records: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of the suffixes at each pair of rows, computed as the minimum LCP over ``(start, end]``."""
    return (
        np.minimum.reduceat(
            records, np.stack([start_rows, end_rows], axis=1).ravel() + 1
        )[::2]
        >> 8
    )
