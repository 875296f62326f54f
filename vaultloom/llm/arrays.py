"""Hashing and range operations on flat NumPy arrays of concatenated texts."""

import numpy as np

# Any odd number has an inverse modulo 2^64; this one is 2^64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the high bits of 64-bit hashes as indices into a table of ``2 ** bits`` buckets."""
    return (hashes >> (64 - bits)).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    def geometric_sequence(ratio: int, length: int) -> np.ndarray:
        factors = np.full(length, ratio, np.uint64)
        factors[0] = 1
        return factors.cumprod()

    return np.multiply.outer(
        geometric_sequence(pow(base, 512, 1 << 64), count // 512 + 1),
        geometric_sequence(base, 512),
    ).ravel()[:count]


class KarpRabin:
    """Polynomial rolling hash of unsigned symbols. After one pass, any range can be hashed in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * _powers(HASH_BASE, len(symbols) + 1)[1:], out=self._sums[1:]
        )
        self._unshift = _powers(HASH_BASE_INVERSE, len(symbols) + 1)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64)
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._unshift[starts] + lengths
        )

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of every n-gram of the given length, in order."""
        return mix64(
            (self._sums[length:] - self._sums[:-length]) * self._unshift[:-length]
            + length
        )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segments(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges into one flat array of their positions."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)], ends[np.append(gaps, True)]
