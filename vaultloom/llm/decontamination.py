"""Detect benchmark contamination in documents using greedy string tiling.

Based on Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993). The
longest run of terms shared by a benchmark item and a document becomes a tile, and the process repeats on
the remaining terms. Tiles can appear in any order, so an item is detected even if its sentences were
reordered or text was inserted between them. Matching ignores case and punctuation.

A pair is tiled only if it shares enough *seeds* (n-grams of the minimum tile length) to reach the threshold.
Seeds are matched with a map-side join: the benchmark is broadcast in blocks of bounded size, and the
corpus is scanned once per block.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.arrays import (
    KarpRabin,
    lengths_to_offsets,
    expand_ranges,
    merge_ranges,
    find_segments,
    run_starts,
    top_bits,
)
from vaultloom.llm.frames import (
    Batches,
    attach,
    attach_sparse,
    map_batches,
    split_batches,
    materialize,
)
from vaultloom.llm.texts import tokenize_terms

FILTER_BITS = 22


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_length: int = 5,
    min_coverage: float = 0.5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per document row and benchmark item where tiles cover at least ``min_coverage`` of the item.

    The columns are ``doc_id``, ``text_hash`` (``xxhash64`` of the text, to distinguish rows with the same
    id), ``item_id``, ``coverage`` and ``tiles``, whose starts are zero-based term offsets. Ties between
    equally long matches are broken by earliest position in the item, then in the document. Null texts
    and texts with fewer than ``min_tile_length`` terms never match. Ids may be null or duplicated;
    benchmark rows are deduplicated.
    """
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    num_blocks = (
        items.select(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    block_leaks = [
        _search_benchmark_block(
            texts, items.filter(block_col == block_id), min_tile_length, min_coverage
        )
        for block_id in range(num_blocks)
    ]
    return reduce(DataFrame.unionByName, block_leaks)


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Summarize the ``find_leaks`` results for each row of ``docs``.

    The columns are ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id`` (smallest on ties,
    null if no match) and ``coverage`` (0 if no match) of the item with the highest coverage.
    """
    best_item_id = F.min(F.struct((-F.col("coverage")).alias("rank"), "item_id"))[
        "item_id"
    ]
    pairs = leaks.select("doc_id", "text_hash", "item_id", "coverage").distinct()
    summary = pairs.groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    df = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    df, leak_col_name = attach(
        df, summary, {"doc_id": F.col("doc_id"), "text_hash": F.col("text_hash")}
    )
    leak = F.col(leak_col_name)
    return df.select(
        "doc_id",
        leak.isNotNull().alias("contaminated"),
        F.coalesce(leak["n_items"], F.lit(0)).alias("n_items"),
        leak["item_id"].alias("item_id"),
        F.coalesce(leak["coverage"], F.lit(0.0)).alias("coverage"),
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` matched by ``find_leaks`` and return the rest unchanged."""
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    joined_df, leak_col_name = attach_sparse(
        docs, leaks.select(*join_keys).distinct(), join_keys
    )
    return joined_df.filter(F.col(leak_col_name).isNull()).drop(leak_col_name)


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_tile_length: int) -> list[Tile]:
    """Tile two sequences of term hashes, longest matches first."""
    states = [
        (KarpRabin(sequence), np.zeros(len(sequence), bool)) for sequence in (item, doc)
    ]
    (_, item_marks), (_, doc_marks) = states

    def iter_unmarked_ngrams(length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rolling_hash, marks in states:
            cumulative_marks = lengths_to_offsets(marks)
            starts = np.flatnonzero(
                cumulative_marks[length:] == cumulative_marks[:-length]
            )
            yield starts, rolling_hash.ranges(starts, starts + length)

    def find_max_match_length(high: int) -> int:
        low, length = min_tile_length - 1, high
        while low < high:
            (_, item_ngrams), (_, doc_ngrams) = iter_unmarked_ngrams(length)
            if set(item_ngrams.tolist()).isdisjoint(doc_ngrams.tolist()):
                high = length - 1
            else:
                low = length
            length = (low + high + 1) // 2
        return low

    tiles, max_length = [], min(len(item), len(doc))
    while (length := find_max_match_length(max_length)) >= min_tile_length:
        (item_starts, item_ngrams), (doc_starts, doc_ngrams) = iter_unmarked_ngrams(
            length
        )
        for item_start, ngram in zip(item_starts.tolist(), item_ngrams):
            item_span = slice(item_start, item_start + length)
            if item_marks[item_span].any():
                continue
            for doc_start in doc_starts[doc_ngrams == ngram].tolist():
                doc_span = slice(doc_start, doc_start + length)
                if not doc_marks[doc_span].any() and np.array_equal(
                    item[item_span], doc[doc_span]
                ):
                    item_marks[item_span] = doc_marks[doc_span] = True
                    tiles.append(Tile(item_start, doc_start, length))
                    break
        max_length = min(length - 1, len(item) - int(item_marks.sum()))
    return tiles


class _SeedIndex(NamedTuple):
    """Inverted index of a benchmark block: concatenated term hashes, sorted seeds with their items, and a prefilter."""

    item_ids: pa.Array
    hashes: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    seed_items: np.ndarray
    occupied: np.ndarray


def _build_seed_index(items: pa.Table, min_tile_length: int) -> _SeedIndex:
    tokens = tokenize_terms(items["text"].combine_chunks())
    hashes = tokens.hashes()
    seed_counts = (np.diff(tokens.bounds) - min_tile_length + 1).clip(0)
    seeds = KarpRabin(hashes).grams(min_tile_length)[
        expand_ranges(tokens.bounds[:-1], seed_counts)
    ]
    order = np.argsort(seeds)
    prefilter = np.zeros(1 << FILTER_BITS, bool)
    prefilter[top_bits(seeds, FILTER_BITS)] = True
    item_indices = np.repeat(np.arange(len(items), dtype=np.int32), seed_counts)
    return _SeedIndex(
        items["item_id"].combine_chunks(),
        hashes,
        tokens.bounds,
        seeds[order],
        item_indices[order],
        prefilter,
    )


def _search_benchmark_block(
    texts: DataFrame, items: DataFrame, min_tile_length: int, min_coverage: float
) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        tuple(_build_seed_index(items.toArrow(), min_tile_length))
    )

    def search_partition(batches: Batches) -> Iterator[Sequence]:
        index = _SeedIndex(*broadcast_index.value)
        for chunk in split_batches(batches):
            if matches := list(
                _find_chunk_leaks(chunk["text"], index, min_tile_length, min_coverage)
            ):
                rows, item_indices, coverages, tiles = map(list, zip(*matches))
                doc_keys = chunk.select(["doc_id", "text_hash"]).take(rows)
                yield *doc_keys.columns, index.item_ids.take(
                    item_indices
                ), coverages, tiles

    schema = (
        f"doc_id long, text_hash long, item_id {items.schema['item_id'].dataType.simpleString()}, coverage double, "
        "tiles array<struct<item_start: int, doc_start: int, length: int>>"
    )
    leaks = materialize(map_batches(texts, search_partition, schema), "leaks")
    broadcast_index.destroy()
    return leaks


def _find_chunk_leaks(
    texts: pa.Array, index: _SeedIndex, min_tile_length: int, min_coverage: float
) -> Iterator[tuple]:
    """Yield the row index, item index, coverage and tiles of each leak in a chunk of texts."""
    tokens = tokenize_terms(texts)
    hashes = tokens.hashes()
    ngrams = KarpRabin(hashes).grams(min_tile_length)
    hits = np.flatnonzero(index.occupied[top_bits(ngrams, FILTER_BITS)])
    hits = hits[
        index.seeds.take(np.searchsorted(index.seeds, ngrams[hits]), mode="clip")
        == ngrams[hits]
    ]
    rows = find_segments(tokens.bounds, hits)
    within_doc = hits + min_tile_length <= tokens.bounds[rows + 1]
    hits, rows = hits[within_doc], rows[within_doc]
    group_starts = run_starts(rows)
    for row, doc_hits in zip(
        rows[group_starts].tolist(), np.split(hits, group_starts[1:])
    ):
        # Tiles consist of seeds, so collapse each gap between seeds into one sentinel term that never matches.
        starts, ends = merge_ranges(doc_hits, doc_hits + min_tile_length)
        positions = expand_ranges(starts, ends - starts + 1)
        doc = hashes.take(positions, mode="clip")
        doc[lengths_to_offsets(ends - starts + 1)[1:] - 1] = 0
        for item_index in _find_candidate_items(
            np.unique(ngrams[doc_hits]), index, min_tile_length, min_coverage
        ):
            item = index.hashes[index.bounds[item_index] : index.bounds[item_index + 1]]
            tiles = greedy_tiles(item, doc, min_tile_length)
            if (
                coverage := sum(tile.length for tile in tiles) / len(item)
            ) >= min_coverage:
                remapped_tiles = [
                    (item_start, positions[doc_start] - tokens.bounds[row], length)
                    for item_start, doc_start, length in tiles
                ]
                yield row, item_index, coverage, remapped_tiles


def _find_candidate_items(
    seeds: np.ndarray, index: _SeedIndex, min_tile_length: int, min_coverage: float
) -> list[int]:
    """Return the indices of items that would reach ``min_coverage`` if every matching seed became a tile."""
    posting_starts = np.searchsorted(index.seeds, seeds)
    postings = expand_ranges(
        posting_starts,
        np.searchsorted(index.seeds, seeds, side="right") - posting_starts,
    )
    item_indices, match_counts = np.unique(
        index.seed_items[postings], return_counts=True
    )
    return item_indices[
        match_counts
        * min_tile_length
        / (index.bounds[item_indices + 1] - index.bounds[item_indices])
        >= min_coverage
    ].tolist()
