"""Partition text so that identical windows share a bounded-size group, without emitting a row per window.

A *window* is a fixed number of consecutive words or bytes. Its *anchor* is the minimum hash of its
shorter n-grams (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows have the same
anchor, and adjacent windows usually do, so a text splits into overlapping *pieces*: runs of windows with
one anchor. The first pass shuffles only hashes, and only pieces with a recurring anchor are extracted.

Boilerplate, such as a line shared by a third of the corpus, turns its anchor into a hot key with many
distinct pieces. The first document's copy of each piece is split again using longer n-grams, up to the
full window; the other copies are marked as duplicates directly. No window is lost, and identical windows
always stay in the same group.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.arrays import KarpRabin, find_segments, run_starts
from vaultloom.llm.frames import (
    Batches,
    attach_sparse,
    map_batches,
    split_batches,
    split_by_fact_ids,
    materialize,
)
from vaultloom.llm.texts import flatten_to_bytes, words
from vaultloom.operators.relational import lookup_join, union_by_name

MAX_DOC_ID = (1 << 63) - 1
WINDOWS_PER_CHUNK = 1 << 15
# Each re-split divides the number of candidate anchor positions per window by this factor.
NARROWING = 4

PIECE_SCHEMA = "anchor long, doc_id long, text_hash long, start int, content binary"


@dataclass(frozen=True)
class WindowConfig:
    """Window length and unit, and whether repeats within a single document count as duplicates.

    ``anchor_share`` is the fraction of a window covered by its initial anchor. Higher values produce
    more pieces but fewer false-positive candidates.
    """

    length: int
    of_words: bool
    within_documents: bool
    anchor_share: float = 1 / 3

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("A window needs a length of at least 1.")

    @property
    def slacks(self) -> list[int]:
        """The number of candidate anchor positions per window for each splitting pass."""
        slacks = [self.length - int((self.length - 1) * self.anchor_share)]
        while slacks[-1] > 1:
            slacks.append(-(-slacks[-1] // NARROWING))
        return slacks


class Runs(NamedTuple):
    """The pieces in a batch, each spanning ``count`` windows from ``start``.

    ``echo`` flags pieces whose anchor may repeat within the piece.
    """

    row: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    count: np.ndarray
    echo: np.ndarray | None = None


class Pieces(NamedTuple):
    """Candidate pieces and known duplicates, which together cover every occurrence of every repeated window.

    Each candidate in ``to_search`` has an ``anchor``, its text's ``doc_id`` and ``text_hash``, a ``start``
    offset, its ``content`` (words are joined by a single space) and a content ``digest``. ``copies`` holds
    the text ranges, from ``begin`` to ``end``, that duplicate an entire piece with a hot anchor.
    """

    to_search: DataFrame
    copies: list[DataFrame]


def text_keys() -> dict[str, Column]:
    """Return the join keys for a text: its ID (null becomes the maximum) and a hash to distinguish duplicate IDs."""
    return {
        "doc_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)),
        "text_hash": F.xxhash64("text"),
    }


def find_recurring_pieces(
    docs: DataFrame, config: WindowConfig, max_group: int
) -> Pieces:
    """Find the pieces whose anchor recurs.

    Each anchor has at most ``max_group`` distinct contents to search, each with any number of copies.
    """
    texts = docs.select(
        *[value.alias(key) for key, value in text_keys().items()],
        F.col("text").cast("binary"),
    )
    positions = _find_recurring_positions(texts, config)
    candidate_texts, _ = split_by_fact_ids(texts, positions, F.col("doc_id"))
    pieces = _materialize_pieces(
        _extract_pieces(
            lookup_join(candidate_texts, positions, ["doc_id", "text_hash"], "inner"),
            config,
        )
    )
    bounded_pieces, duplicate_ranges = [], []
    for slack in config.slacks[1:]:
        distinct_counts = pieces.groupBy("anchor").agg(
            F.count_distinct("digest").alias("contents")
        )
        hot_anchors = materialize(
            distinct_counts.filter(F.col("contents") > max_group).select("anchor"),
            "crowded",
        )
        if hot_anchors.isEmpty():
            break
        bounded_pieces.append(pieces.join(hot_anchors, "anchor", "left_anti"))
        hot_pieces = pieces.join(hot_anchors, "anchor", "left_semi")
        digest_stats = hot_pieces.groupBy("anchor", "digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        hot_pieces = lookup_join(
            hot_pieces, digest_stats, ["anchor", "digest"], "inner"
        )
        is_duplicate = "copies > 1" if config.within_documents else "doc_id > first_id"
        duplicate_ranges.append(_whole_ranges(hot_pieces.filter(is_duplicate), config))
        pieces = _materialize_pieces(
            _resplit_pieces(hot_pieces.filter("doc_id = first_id"), config, slack)
        )
    return Pieces(union_by_name(pieces, *bounded_pieces), duplicate_ranges)


def map_matches_to_texts(pieces: DataFrame, matches: DataFrame) -> DataFrame:
    """Join ``matches`` to every text containing the piece, converting ``begin`` and ``end`` to text offsets."""
    joined = lookup_join(pieces.drop("content"), matches, ["anchor", "digest"], "inner")
    return joined.withColumns(
        {name: F.col(name) + F.col("start") for name in ("begin", "end")}
    )


def with_match_ranges(docs: DataFrame, *matches: DataFrame) -> tuple[DataFrame, str]:
    """Add a struct column of match ``begins`` and ``ends`` to ``docs``; return the result and the column name."""
    ranges = (
        union_by_name(*matches)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    )
    offsets = ranges.selectExpr(
        "doc_id", "text_hash", "ranges.begin AS begins", "ranges.end AS ends"
    )
    return attach_sparse(docs, materialize(offsets, "ranges"), text_keys())


def anchor_runs(texts: pa.Array, config: WindowConfig, slack: int) -> Runs:
    """Group each text's windows into pieces: runs of consecutive windows with the same anchor."""
    if config.of_words:
        tokens = words(texts)
        symbols, bounds = tokens.hashes(), tokens.bounds
    else:
        symbols, bounds = flatten_to_bytes(texts)
    start_limits = np.maximum(bounds[1:] - config.length + 1, bounds[:-1])
    if not (start_limits > bounds[:-1]).any():
        return Runs(*np.empty((4, 0), np.int64), np.empty(0, bool))
    change_points, positions, anchors = map(
        np.concatenate, zip(*_iter_anchor_changes(symbols, config, slack))
    )
    change_points = change_points[run_starts(positions)]
    anchors = anchors[run_starts(positions)]
    splits = np.sort(np.concatenate([change_points, bounds, start_limits]))
    starts = splits[:-1][splits[1:] > splits[:-1]]
    ends = splits[1:][splits[1:] > splits[:-1]]
    rows = find_segments(bounds, starts)
    in_bounds = starts < start_limits[rows]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    anchors = anchors[find_segments(change_points, starts)]
    # In periodic text the anchor's position changes but its hash does not. Merge such runs, up to a bounded length.
    group_indices = run_starts(rows, anchors)
    group_starts = np.repeat(
        starts[group_indices], np.diff(group_indices, append=len(starts))
    )
    first = run_starts(group_starts, (starts - group_starts) // slack)
    last = np.append(first[1:], len(starts)) - 1
    rows, starts = rows[first], starts[first]
    return Runs(
        rows,
        anchors[first].view(np.int64),
        starts - bounds[rows],
        ends[last] - starts,
        last > first,
    )


def _iter_anchor_changes(
    symbols: np.ndarray, config: WindowConfig, slack: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per chunk, the window indices where the anchor position changes, with the new positions and hashes."""
    max_slack = config.slacks[0]
    for chunk_start in range(0, len(symbols) - config.length + 1, WINDOWS_PER_CHUNK):
        rolling_hash = KarpRabin(
            symbols[chunk_start : chunk_start + WINDOWS_PER_CHUNK + config.length - 1]
        )
        ngram_hashes = rolling_hash.grams(config.length - max_slack + 1)
        positions = _sliding_argmin(ngram_hashes, max_slack)
        if slack < max_slack:
            starts = np.arange(len(positions))
            positions = starts + (positions - starts) % slack
            ngram_hashes = rolling_hash.grams(config.length - slack + 1)
        change_points = run_starts(positions)
        yield chunk_start + change_points, chunk_start + positions[
            change_points
        ], ngram_hashes[positions[change_points]]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _find_recurring_positions(texts: DataFrame, config: WindowConfig) -> DataFrame:
    """Collect the positions of each text's pieces with a recurring anchor into ``places``.

    Recurrence within a single document counts only if ``config.within_documents`` is set.
    """

    def compute_anchors(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches(batches):
            rows, *columns = anchor_runs(batch["text"], config, config.slacks[0])
            yield batch["doc_id"].take(rows), batch["text_hash"].take(rows), *columns

    schema = (
        "doc_id long, text_hash long, anchor long, start int, count int, echo boolean"
    )
    positions = materialize(map_batches(texts, compute_anchors, schema), "anchors")
    is_recurring = (
        "count(*) > 1 OR bool_or(echo)"
        if config.within_documents
        else "min(doc_id) < max(doc_id)"
    )
    recurring_anchors = (
        positions.groupBy("anchor")
        .agg(F.expr(is_recurring).alias("recurs"))
        .filter("recurs")
        .select("anchor")
    )
    by_text = lookup_join(
        positions, recurring_anchors, ["anchor"], "left_semi"
    ).groupBy("doc_id", "text_hash")
    sorted_positions = F.sort_array(F.collect_set(F.struct("start", "count", "anchor")))
    return materialize(by_text.agg(sorted_positions.alias("places")), "places")


def _extract_pieces(texts: DataFrame, config: WindowConfig) -> DataFrame:
    def extract(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches(batches):
            positions = batch["places"].flatten()
            rows = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
            runs = Runs(
                rows,
                *[
                    positions.field(name).to_numpy()
                    for name in ("anchor", "start", "count")
                ],
            )
            yield _piece_columns(batch, "text", runs, config, 0)

    return map_batches(texts, extract, PIECE_SCHEMA)


def _resplit_pieces(pieces: DataFrame, config: WindowConfig, slack: int) -> DataFrame:
    def resplit(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches(batches, "content"):
            runs = anchor_runs(batch["content"], config, slack)
            yield _piece_columns(
                batch, "content", runs, config, batch["start"].to_numpy()[runs.row]
            )

    return map_batches(pieces, resplit, PIECE_SCHEMA)


def _piece_columns(
    batch: pa.RecordBatch,
    text_col: str,
    runs: Runs,
    config: WindowConfig,
    offsets: np.ndarray | int,
) -> Sequence:
    texts = batch[text_col].to_pylist()
    ranges = zip(
        runs.row.tolist(),
        runs.start.tolist(),
        (runs.start + runs.count + config.length - 1).tolist(),
    )
    if config.of_words:
        tokenized = [text.split() for text in texts]
        contents = [b" ".join(tokenized[row][start:end]) for row, start, end in ranges]
    else:
        contents = [texts[row][start:end] for row, start, end in ranges]
    keys = batch.select(["doc_id", "text_hash"]).take(runs.row)
    return runs.anchor, *keys.columns, runs.start + offsets, contents


def _whole_ranges(pieces: DataFrame, config: WindowConfig) -> DataFrame:
    length_expr = (
        "size(split(string(content), ' '))" if config.of_words else "length(content)"
    )
    return pieces.selectExpr(
        "doc_id", "text_hash", "start AS begin", f"start + {length_expr} AS end"
    )


def _materialize_pieces(pieces: DataFrame) -> DataFrame:
    return materialize(pieces.withColumn("digest", F.xxhash64("content")), "pieces")
