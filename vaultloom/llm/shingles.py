"""Sets of word n-grams (shingles) sorted in a global order, rarest first.

A similarity join is exact under any ordering, but faster when rare shingles come first. Frequencies are
therefore only estimated, using fixed-size hash tables of corpus-wide counts: shingles whose counts exceed
the table's noise floor sort last, and the rest are ordered by the frequency of their words, rarest first.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vaultloom.llm.arrays import (
    KarpRabin,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
    top_bits,
)
from vaultloom.llm.frames import count_buckets
from vaultloom.llm.texts import words

LEVEL_BITS = 4
TOP_LEVEL = (1 << LEVEL_BITS) - 1


class ShingleOrder(NamedTuple):
    """Log-scaled frequency levels for each shingle hash bucket and each word hash bucket."""

    shingle_words: int
    cell_bits: int
    shingle_levels: np.ndarray
    word_levels: np.ndarray

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingles as tokens that pack both levels and a 56-bit hash."""
        word_hashes, shingle_hashes, starts, ends, offsets = _hash_shingles(
            texts, self.shingle_words
        )
        prefix_sums = lengths_to_offsets(
            self.word_levels[top_bits(word_hashes, self.cell_bits)]
        )
        mean_word_levels = (
            prefix_sums[ends] - prefix_sums[starts]
        ) // self.shingle_words
        levels = (
            self.shingle_levels[top_bits(shingle_hashes, self.cell_bits)] << LEVEL_BITS
            | mean_word_levels
        )
        tokens = levels.view(np.uint64) << (64 - 2 * LEVEL_BITS) | shingle_hashes >> (
            2 * LEVEL_BITS
        )
        for start, end in pairwise(offsets.tolist()):
            sorted_tokens = np.sort(tokens[start:end])
            yield sorted_tokens[run_starts(sorted_tokens)]


def fit_shingle_order(
    docs: DataFrame, shingle_words: int, cell_bits: int
) -> ShingleOrder:
    def get_bucket_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        word_hashes, shingle_hashes, *_ = _hash_shingles(batch["text"], shingle_words)
        yield top_bits(shingle_hashes, cell_bits)
        yield top_bits(word_hashes, cell_bits) + (1 << cell_bits)

    shingle_counts, word_counts = count_buckets(
        docs.select("text"), get_bucket_indices, 2 << cell_bits
    ).reshape(2, -1)
    noise_floor = shingle_counts.mean() + 3 * np.sqrt(shingle_counts.mean()) + 2
    return ShingleOrder(
        shingle_words,
        cell_bits,
        _frequency_levels(shingle_counts, noise_floor),
        _frequency_levels(word_counts, np.median(word_counts) + 1),
    )


def _frequency_levels(counts: np.ndarray, noise_floor: float) -> np.ndarray:
    return np.searchsorted(noise_floor * 2 ** np.arange(TOP_LEVEL), counts).astype(
        np.uint8
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, ...]:
    """Return word hashes, shingle hashes, each shingle's start and end word index, and per-text shingle offsets."""
    tokens = words(pc.ascii_lower(texts))
    word_hashes = tokens.hashes()
    lengths = np.diff(tokens.bounds)
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    starts = expand_ranges(tokens.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, shingle_words), counts)
    return (
        word_hashes,
        KarpRabin(word_hashes).ranges(starts, ends),
        starts,
        ends,
        lengths_to_offsets(counts),
    )
