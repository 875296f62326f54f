"""Score documents by the cross-entropy difference between a target and a background language model.

Based on Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). Both are bigram
models over a shared vocabulary, with a Dirichlet prior that backs off to their unigrams. Background
counts are scaled down to the target's size, so both models get the same amount of smoothing. Scoring is
leave-one-out: a document's own counts are excluded, so neither model benefits from having seen it.

Words and bigrams are 64-bit hashes. Their count tables grow with the corpus and stay sharded: each block
of documents sends its distinct words, and then its distinct bigrams, to their shards, which aggregate the
counts and return the totals. Each hash is therefore shuffled once per block, regardless of its frequency.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
    mix64,
    top_bits,
)
from vaultloom.llm.frames import Batches, map_batches, split_batches, materialize
from vaultloom.llm.texts import flatten_to_bytes, words
from vaultloom.operators.relational import lookup_join, union_by_name

# Reserved hashes. The boundary token ends each text and is the context of its first word.
BOUNDARY, UNKNOWN = range(2)
SIDES = ("target", "background")
COUNTS_SCHEMA = "block long, shard long, target binary, background binary"
COUNT_REQUEST_SCHEMA = f"{COUNTS_SCHEMA}, hashes binary"
# Bigram shards are processed in several passes, so only part of the largest shuffle is on disk at a time.
BIGRAM_PASSES = 3


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    *,
    prior_strength: float = 1000.0,
    block_tokens: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``in_target``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    The target corpus is the documents whose ``doc_id`` is in ``target_ids``; the background is all documents.
    Losses are in bits per token, and the score is their difference: lower means more similar to the target.
    Tokens are a text's words, preserving case and punctuation, plus a boundary token, so an empty or null
    text has one token. The vocabulary contains every word that occurs at least twice. Words that occur once
    are unseen by both models when their document is left out, so they map to a single unknown token.
    Duplicate rows are counted each time, and a null id is never in the target. If the target is empty, every
    score is 0. ``block_tokens`` limits memory use per task and does not affect the result.
    """
    blocks = materialize(_build_blocks(docs, target_ids, block_tokens), "tokens")
    num_block_words, *token_counts = _sums(
        blocks, "n_words", "n_target_tokens", "n_tokens"
    )
    unigrams = _word_totals(blocks, num_block_words // block_tokens + 1)
    num_repeated, *unknown_counts = _sums(
        unigrams, "repeated", "single_in_target", "single"
    )
    bigrams = _bigram_totals(blocks, unigrams, token_counts[1] // block_tokens + 1)
    stats = _CorpusStats(
        num_repeated + len((BOUNDARY, UNKNOWN)), token_counts, unknown_counts
    )

    def score_block(row: pa.Table, ngram_totals: pa.Table) -> pa.Table:
        block = _Block.of(row)
        target_loss, background_loss = _compute_losses(
            block, ngram_totals, stats, prior_strength
        )
        columns = {name: row[name][0].values for name in ("doc_id", "in_target")} | {
            "n_tokens": block.lengths
        }
        return pa.table(
            columns
            | {
                "target_loss": target_loss,
                "background_loss": background_loss,
                "score": target_loss - background_loss,
            }
        )

    ngram_totals = union_by_name(
        *[
            totals.withColumn("n", F.lit(n))
            for n, totals in enumerate((unigrams, bigrams), 1)
        ]
    )
    ngram_totals = ngram_totals.select("block", "shard", "n", *SIDES)
    schema = "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double, score double"
    return (
        blocks.groupBy("block")
        .cogroup(ngram_totals.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


class _CorpusStats(NamedTuple):
    """Vocabulary size, plus total and unknown token counts for the target and the background."""

    size: int
    tokens: list[int]
    unknown: list[int]


class _Block(NamedTuple):
    """Concatenated document tokens, dictionary-encoded against the sorted ``words``, with a per-token target mask."""

    number: int
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray
    in_target: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table) -> "_Block":
        lengths, in_target = (
            row[name][0].values.to_numpy(zero_copy_only=False)
            for name in ("lengths", "in_target")
        )
        hashes = np.frombuffer(row["words"][0].as_py(), np.uint64)
        tokens = _unpack(row["tokens"][0].as_py(), int(lengths.sum()))
        return cls(
            row["block"][0].as_py(),
            lengths,
            hashes,
            tokens,
            np.repeat(in_target, lengths),
        )

    def unknown(self, unigrams: pa.Table) -> np.ndarray:
        """Return a mask of the words that occur exactly once in the whole corpus."""
        return (_decode_block_totals(unigrams, "background") == 1) & (
            self.words != BOUNDARY
        )

    def bigrams(self, is_unknown: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct bigram hashes and the index of the bigram ending at each token."""
        hashes = np.where(is_unknown, np.uint64(UNKNOWN), self.words)[self.tokens]
        return np.unique(
            mix64(np.roll(hashes, 1) * np.uint64(HASH_BASE) + hashes),
            return_inverse=True,
        )


def _pack(indices: np.ndarray) -> bytes:
    return pa.compress(
        indices.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _unpack(packed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(pa.decompress(packed, 4 * count, "zstd"), np.uint8)
    return byte_planes.reshape(4, -1).T.copy().view(np.uint32).ravel().astype(np.int64)


def _sums(rows: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in rows.agg(*map(F.sum, columns)).first()]


def _build_blocks(
    docs: DataFrame, target_ids: DataFrame, block_tokens: int
) -> DataFrame:
    """Group each partition's documents into blocks, one row per block. The result must be materialized."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    targets = (
        target_ids.select("doc_id", F.lit(True).alias("in_target")).dropna().distinct()
    )

    def assign_block_ids(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        base_block_id = TaskContext.get().partitionId() << 32
        token_offset = 0
        for chunk in split_batches(batches):
            tokenized = words(chunk["text"])
            offsets = tokenized.bounds + np.arange(len(tokenized.bounds))
            tokens = pa.LargeListArray.from_arrays(
                offsets, np.insert(tokenized.hashes(), tokenized.bounds[1:], BOUNDARY)
            )
            columns = {
                "doc_id": chunk["doc_id"],
                "in_target": chunk["in_target"].is_valid(),
                "tokens": tokens,
            }
            block_ids = base_block_id + (token_offset + offsets[:-1]) // block_tokens
            token_offset += offsets[-1]
            for start, end in pairwise([*run_starts(block_ids), len(block_ids)]):
                yield block_ids[start], pa.record_batch(columns).slice(
                    start, end - start
                )

    def encode_blocks(batches: Batches) -> Iterator[Sequence]:
        for block_id, parts in groupby(assign_block_ids(batches), itemgetter(0)):
            doc_ids, in_target, tokens = pa.concat_batches(
                [part for _, part in parts]
            ).columns
            hashes, indices = np.unique(
                tokens.flatten().to_numpy(), return_inverse=True
            )
            lengths = tokens.value_lengths().to_numpy()
            list_columns = [
                pa.ListArray.from_arrays([0, len(doc_ids)], column)
                for column in (doc_ids, in_target, lengths)
            ]
            count_columns = (
                [len(hashes)],
                [lengths[in_target.to_numpy(zero_copy_only=False)].sum()],
                [len(indices)],
            )
            yield [block_id], *list_columns, [hashes.tobytes()], [
                _pack(indices)
            ], *count_columns

    schema = (
        "block long, doc_id array<long>, in_target array<boolean>, lengths array<long>, words binary, tokens binary, "
        "n_words long, n_target_tokens long, n_tokens long"
    )
    return map_batches(lookup_join(texts, targets, ["doc_id"]), encode_blocks, schema)


def _word_totals(blocks: DataFrame, num_shards: int) -> DataFrame:
    def build_requests(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for i in range(len(batch)):
                block = _Block.of(batch.slice(i, 1))
                yield _build_count_requests(
                    block, block.words, block.tokens, num_shards
                ).columns

    return materialize(
        _aggregate_counts(map_batches(blocks, build_requests, COUNT_REQUEST_SCHEMA)),
        "words",
    )


def _bigram_totals(
    blocks: DataFrame, unigrams: DataFrame, num_shards: int
) -> DataFrame:
    def build_requests(row: pa.Table, unigram_totals: pa.Table) -> pa.Table:
        block = _Block.of(row)
        return pa.table(
            _build_count_requests(
                block, *block.bigrams(block.unknown(unigram_totals)), num_shards
            )
        )

    unigrams_by_block = unigrams.select("block", "shard", "background").groupBy("block")
    requests = (
        blocks.groupBy("block")
        .cogroup(unigrams_by_block)
        .applyInArrow(build_requests, COUNT_REQUEST_SCHEMA)
    )
    num_passes = min(BIGRAM_PASSES, num_shards)
    return union_by_name(
        *[
            materialize(
                _aggregate_counts(requests.filter(F.col("shard") % num_passes == i)),
                "bigrams",
            )
            for i in range(num_passes)
        ]
    )


def _build_count_requests(
    block: _Block, hashes: np.ndarray, indices: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Range-partition the sorted ``hashes`` into one row per shard, with local counts from the token ``indices``."""
    shard_ids = top_bits(hashes, 32) * num_shards >> 32
    offsets = np.append(run_starts(shard_ids), len(shard_ids))
    columns = {
        "block": np.full(len(offsets) - 1, block.number),
        "shard": shard_ids[offsets[:-1]],
    }
    for side, side_indices in zip(SIDES, (indices[block.in_target], indices)):
        columns[side] = _encode_varint_counts(
            np.bincount(side_indices, minlength=len(hashes)), offsets
        )
    return pa.record_batch(columns | {"hashes": _cut(hashes, offsets)})


def _aggregate_counts(requests: DataFrame) -> DataFrame:
    """Return the global ``target`` and ``background`` counts of the requested hashes for each block and shard.

    One row per shard also holds the shard's number of repeated and singleton hashes, excluding the boundary token.
    """

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        hashes, offsets = _decode_values(rows, "hashes", np.uint64)
        distinct_hashes, inverse = np.unique(hashes, return_inverse=True)
        totals = {
            side: np.bincount(inverse, _decode_varint_counts(rows, side)).astype(
                np.int64
            )
            for side in SIDES
        }
        target_counts, background_counts = (
            totals[side][distinct_hashes != BOUNDARY] for side in SIDES
        )
        vocab_stats = {
            "repeated": background_counts > 1,
            "single_in_target": target_counts[background_counts == 1],
            "single": background_counts == 1,
        }
        return pa.table(
            {"block": rows["block"], "shard": rows["shard"]}
            | {
                side: _encode_varint_counts(counts[inverse], offsets)
                for side, counts in totals.items()
            }
            | {
                name: np.pad([values.sum()], (0, len(rows) - 1))
                for name, values in vocab_stats.items()
            }
        )

    schema = f"{COUNTS_SCHEMA}, repeated long, single_in_target long, single long"
    return requests.groupBy("shard").applyInArrow(aggregate_shard, schema)


def _cut(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into a binary array holding the raw bytes of each slice."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _decode_values(
    rows: pa.Table, column: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by ``_cut`` into its values and offsets."""
    data, offsets = flatten_to_bytes(rows[column].combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _encode_varint_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode counts as base-128 varints and split them like ``_cut``. The high bit marks a count's last byte."""
    widths = np.searchsorted(128 ** np.arange(1, 9), counts, side="right") + 1
    byte_offsets = lengths_to_offsets(widths)
    encoded = (np.repeat(counts, widths) >> 7 * expand_ranges(0, widths) & 127).astype(
        np.uint8
    )
    encoded[byte_offsets[1:] - 1] |= 128
    return _cut(encoded, byte_offsets[offsets])


def _decode_varint_counts(rows: pa.Table, column: str) -> np.ndarray:
    """Decode a column produced by ``_encode_varint_counts``."""
    encoded, _ = _decode_values(rows, column, np.uint8)
    byte_offsets = np.append(0, np.flatnonzero(encoded >= 128) + 1)
    return np.add.reduceat(
        (encoded & 127).astype(np.int64) << 7 * expand_ranges(0, np.diff(byte_offsets)),
        byte_offsets[:-1],
    )


def _decode_block_totals(totals: pa.Table, side: str) -> np.ndarray:
    """Decode the global counts for a block, in the order of its sorted hashes."""
    return _decode_varint_counts(totals.select(["shard", side]).sort_by("shard"), side)


def _compute_losses(
    block: _Block, ngram_totals: pa.Table, stats: _CorpusStats, prior_strength: float
) -> Iterator[np.ndarray]:
    """Yield per-document losses in bits per token, first for the target model and then for the background model."""
    unigrams, bigrams = (
        ngram_totals.filter(pc.equal(ngram_totals["n"], n)) for n in (1, 2)
    )
    offsets = lengths_to_offsets(block.lengths)
    is_unknown = block.unknown(unigrams)
    distinct_bigrams, bigram_indices = block.bigrams(is_unknown)
    doc_indices = np.repeat(np.arange(len(block.lengths)), block.lengths)
    # Assign the unknown token the first index after the block's words.
    tokens = np.where(is_unknown[block.tokens], len(block.words), block.tokens)
    doc_bigram_counts = _occurrence_counts(
        doc_indices * len(distinct_bigrams) + bigram_indices
    )
    doc_unigram_counts = _occurrence_counts(
        doc_indices * (len(block.words) + 1) + tokens
    )
    doc_lengths = block.lengths[doc_indices]
    target_size = stats.tokens[0] - block.in_target * doc_lengths
    for side, num_tokens, num_unknown, in_corpus in zip(
        SIDES, stats.tokens, stats.unknown, (block.in_target, True)
    ):
        scale = target_size / np.maximum(num_tokens - in_corpus * doc_lengths, 1)
        unigram_counts = (
            np.append(_decode_block_totals(unigrams, side), num_unknown)[tokens]
            - in_corpus * doc_unigram_counts
        )
        context_counts = np.roll(unigram_counts, 1)
        context_counts[offsets[:-1]] = unigram_counts[offsets[1:] - 1]
        bigram_counts = (
            _decode_block_totals(bigrams, side)[bigram_indices]
            - in_corpus * doc_bigram_counts
        )
        backoff = (scale * unigram_counts + 1) / (target_size + stats.size)
        probabilities = (scale * bigram_counts + prior_strength * backoff) / (
            scale * context_counts + prior_strength
        )
        yield np.add.reduceat(-np.log2(probabilities), offsets[:-1]) / block.lengths


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
