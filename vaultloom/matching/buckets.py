"""Generate candidate pairs of similar texts from the buckets assigned to one Spark task.

A bucket is keyed by the rarest trigrams that a pair shares. Oversized buckets are split on the next shared
trigram (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). Pairs whose bit signatures differ
too much are then pruned (Sandes, Teodoro and Melo, "Bitmap Filter", 2017). Neither step drops a similar pair.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize these functions with the task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A bucket keyed by this many trigrams is not split further, regardless of its size.
MAX_COMBINED = 4

# Assigning a text to a bucket costs about as much as this many signature comparisons.
MEMBER_COST = 16

PAIRS_AT_ONCE = 1 << 16
ROUNDING = 1e-9


class BucketMembers(NamedTuple):
    """Row-to-bucket assignments, each with the number of rarer trigrams ``skipped`` to reach that bucket.

    Each member is compared with the rows in ``hosts[first:first + partners]``.
    """

    row: np.ndarray
    skipped: np.ndarray
    bucket: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    partners: np.ndarray
    hosts: np.ndarray


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) + np.repeat(
        starts - (counts.cumsum() - counts), counts
    )


def _iter_leaf_bucket_members(
    trigrams: np.ndarray,
    lengths: np.ndarray,
    skipped: np.ndarray,
    threshold: float,
    crowd: int,
) -> Iterator[BucketMembers]:
    """Yield the members of buckets that are not worth splitting, by increasing number of shared trigrams."""
    starts = lengths.cumsum() - lengths
    vocab_size = int(trigrams.max()) + 1
    length_radix = lengths.max() + 1
    min_overlap = np.ceil(lengths * threshold - ROUNDING).astype(np.int64)

    def assign_buckets(
        row: np.ndarray, skipped: np.ndarray, parent: np.ndarray, depth: int
    ) -> BucketMembers:
        key = (
            parent * vocab_size + trigrams[starts[row] + depth + skipped]
        ) * length_radix + lengths[row]
        order = key.argsort()
        key = key[order]
        row = row[order]
        skipped = skipped[order]
        length = lengths[row]
        bucket_key = key - length
        # The more trigrams a text skips, the shorter its match must be. A pair's shorter text is indexed in ``hosts``.
        max_length = (
            (length - skipped) * (1 + 1 / threshold) - length + ROUNDING
        ).astype(np.int64)
        is_indexed = max_length >= length
        start = key[is_indexed].searchsorted(bucket_key + min_overlap[row])
        end = key[is_indexed].searchsorted(
            bucket_key + np.minimum(max_length, length), "right"
        )
        candidate_counts = np.maximum(
            np.minimum(end, is_indexed.cumsum() - is_indexed) - start, 0
        )
        bucket = (np.diff(bucket_key, prepend=bucket_key[0]) > 0).cumsum()
        return BucketMembers(
            row,
            skipped,
            bucket,
            parent[order],
            start,
            candidate_counts,
            row[is_indexed],
        )

    members = assign_buckets(
        np.arange(len(lengths)), skipped, np.zeros_like(lengths), 0
    )
    for depth in range(1, MAX_COMBINED):
        row, bucket = members.row, members.bucket
        fanout = lengths[row] - min_overlap[row] - members.skipped + 1
        pair_counts = np.bincount(bucket, members.partners)
        should_split = (np.bincount(bucket) > crowd) & (
            pair_counts > MEMBER_COST * np.bincount(bucket, fanout)
        )
        # A bucket cannot be split if it has texts so short that a similar pair may share no further trigram.
        should_split[bucket[min_overlap[row] <= depth]] = False
        if not should_split.any():
            break
        fanout *= should_split[bucket]
        children = assign_buckets(
            row.repeat(fanout),
            _concat_ranges(members.skipped, fanout),
            bucket.repeat(fanout),
            depth,
        )
        # Near-duplicates collide again in every child bucket, so split only if it reduces the pair count.
        should_split &= (
            np.bincount(children.parent, children.partners, len(pair_counts))
            < pair_counts
        )
        yield members._replace(partners=members.partners * ~should_split[bucket])
        members = children._replace(
            partners=children.partners * should_split[children.parent]
        )
    yield members


def generate_candidate_batches(
    shard: pa.Table, threshold: float, crowd: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of candidate pairs from rows with an ``id`` and ranked ``trigrams``.

    Each row is bucketed by its first trigram that is not ``skipped``. All rows must have the same
    ``words`` value, which is the signature length in 64-bit words.
    """
    ids = shard["id"].to_numpy()
    trigram_lists = shard["trigrams"].combine_chunks()
    trigrams = trigram_lists.flatten().to_numpy()
    lengths = trigram_lists.value_lengths().to_numpy().astype(np.int64)
    bits = np.zeros((len(ids), 64 * shard["words"][0].as_py()), bool)
    bits[
        np.arange(len(ids)).repeat(lengths), trigrams.astype(np.int32) % bits.shape[1]
    ] = True
    signatures = np.ascontiguousarray(np.packbits(bits, axis=1).view(np.uint64).T)
    coarse_signatures = np.bitwise_or.reduce(signatures)
    max_distance = lengths * (1 - threshold) / (1 + threshold) + ROUNDING

    for members in _iter_leaf_bucket_members(
        trigrams, lengths, shard["skipped"].to_numpy(), threshold, crowd
    ):
        probes = np.flatnonzero(members.partners)
        indexed_signatures = coarse_signatures[members.hosts]
        batch_offsets = (
            np.flatnonzero(np.diff(members.partners[probes].cumsum() // PAIRS_AT_ONCE))
            + 1
        )
        for batch in np.split(probes, batch_offsets):
            row = members.row[batch]
            candidate_counts = members.partners[batch]
            index_positions = _concat_ranges(members.first[batch], candidate_counts)
            distances = np.bitwise_count(
                coarse_signatures[row].repeat(candidate_counts)
                ^ indexed_signatures[index_positions]
            )
            coarse_matches = np.flatnonzero(
                distances
                <= (2 * max_distance[row]).astype(np.int32).repeat(candidate_counts)
            )
            if not len(coarse_matches):
                continue
            left = row[candidate_counts.cumsum().searchsorted(coarse_matches, "right")]
            right = members.hosts[index_positions[coarse_matches]]
            distance_budget = max_distance[left] + max_distance[right]
            for word in signatures:
                distance_budget -= np.bitwise_count(word[left] ^ word[right])
            is_candidate = (distance_budget >= 0) & (ids[left] != ids[right])
            left = ids[left[is_candidate]]
            right = ids[right[is_candidate]]
            if len(left):
                yield pa.record_batch(
                    {
                        "left_id": np.minimum(left, right),
                        "right_id": np.maximum(left, right),
                    }
                )
