"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A suffix array of the whole corpus would not fit on one machine. However, two suffixes can share a long
prefix only if ``pieces`` assigns them the same anchor, so the corpus can be partitioned into independent
collections of short strings. Each task builds the suffix and LCP arrays of its collections column by
column (``collection_bwt``) and finds repeats from adjacent suffixes. Duplicate pieces are counted before
the shuffle and indexed once. Indexing is skipped for anchors with no unique piece to compare against.
"""

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.llm.arrays import lengths_to_offsets, merge_ranges, find_segments
from vaultloom.llm.collection_bwt import index_suffixes
from vaultloom.llm.frames import (
    Batches,
    with_batch_columns,
    map_batches,
    materialize,
    rebatch_by_key,
)
from vaultloom.llm.pieces import (
    WindowConfig,
    map_matches_to_texts,
    find_recurring_pieces,
    with_match_ranges,
)
from vaultloom.llm.texts import flatten_to_bytes
from vaultloom.session import new_scratch_path
from vaultloom.sources.files import HadoopFileSystem

COLLECTION_BYTES = 2 << 20


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, max_group: int = 512
) -> DataFrame:
    """Remove every ``length``-byte substring of UTF-8 ``text`` that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one text. Matching uses the
    original input. Every row is retained and gains ``n_bytes``, ``n_removed``, the maximal ``removed`` spans
    and the ``kept`` bytes. ``kept`` is binary because a span may end mid-character. IDs do not affect the
    result, so they may be null or non-unique, and duplicate rows match each other. ``max_group`` bounds
    per-task memory and does not affect the result.
    """
    folder = _shared_folder_uri(docs.sparkSession)
    config = WindowConfig(
        length, of_words=False, within_documents=True, anchor_share=1 / 2
    )
    pieces, duplicate_ranges = find_recurring_pieces(docs, config, max_group)
    distinct_pieces = pieces.groupBy("anchor", "digest", "content").agg(
        F.count("*").alias("copies")
    )

    def find_matches(batches: Batches) -> Iterator[Sequence]:
        for collection in rebatch_by_key(batches, "anchor", COLLECTION_BYTES):
            rows, begins, ends = _find_repeated_spans(collection, length, folder)
            yield collection["anchor"].take(rows), collection["digest"].take(
                rows
            ), begins, ends

    collections = distinct_pieces.repartition("anchor").sortWithinPartitions("anchor")
    matches = materialize(
        map_batches(
            collections, find_matches, "anchor long, digest long, begin int, end int"
        ),
        "repeats",
    )
    joined, ranges_col = with_match_ranges(
        docs, map_matches_to_texts(pieces, matches), *duplicate_ranges
    )
    schema = "kept binary, n_bytes long, n_removed long, removed array<struct<start: int, end: int>>"
    inputs = (
        F.col("text").cast("binary"),
        F.col(ranges_col)["begins"],
        F.col(ranges_col)["ends"],
    )
    return with_batch_columns(joined, _cut, schema, *inputs).drop(ranges_col)


def _shared_folder_uri(spark: SparkSession) -> str:
    """Return a ``pyarrow.fs``-compatible URI for a new scratch directory."""
    folder = new_scratch_path(spark, "suffixes")
    return quote(HadoopFileSystem(spark, folder).qualified(folder), safe=":/@").replace(
        "s3a://", "s3://", 1
    )


def _find_repeated_spans(
    collection: pa.RecordBatch, length: int, folder: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece index, begin and end of each maximal span covered by repeated substrings."""
    anchors = collection["anchor"].to_numpy()
    is_duplicate = collection["copies"].to_numpy() > 1
    indexed_rows = np.flatnonzero(np.isin(anchors, anchors[~is_duplicate]))
    data, bounds = flatten_to_bytes(collection["content"].take(indexed_rows))
    suffixes, lcp = index_suffixes(data, bounds, length, folder)
    match_ranks = np.flatnonzero(lcp >= length)
    match_offsets = np.sort(suffixes[np.append(match_ranks, match_ranks - 1)])

    # Lay out all pieces with one position of padding between them, so spans never merge across pieces.
    padded_bounds = lengths_to_offsets(
        pc.binary_length(collection["content"]).to_numpy() + 1
    )
    starts = (
        match_offsets
        + (padded_bounds[indexed_rows] - bounds[:-1])[
            find_segments(bounds, match_offsets)
        ]
    )
    begins, ends = merge_ranges(
        np.append(starts, padded_bounds[:-1][is_duplicate]),
        np.append(starts + length, padded_bounds[1:][is_duplicate] - 1),
    )
    rows = find_segments(padded_bounds, begins)
    return rows, begins - padded_bounds[rows], ends - padded_bounds[rows]


def _cut(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> Sequence:
    cleaned = texts.fill_null(b"").to_pylist()
    removed_spans = [[] for _ in range(len(texts))]
    original_sizes = np.array([len(text) for text in cleaned])
    for row in np.flatnonzero(begins.is_valid()):
        starts, stops = merge_ranges(
            begins[row].values.to_numpy(), ends[row].values.to_numpy()
        )
        cleaned[row] = b"".join(
            cleaned[row][start:end] for start, end in zip([0, *stops], [*starts, None])
        )
        removed_spans[row] = list(zip(starts.tolist(), stops.tolist()))
    return (
        cleaned,
        original_sizes,
        original_sizes - [len(text) for text in cleaned],
        removed_spans,
    )
