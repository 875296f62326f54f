"""Tokenize and hash batches of texts without creating a Python object per token.

A *word* is a run of characters other than ASCII whitespace. A *term* is a lowercased run of letters
and digits, so terms ignore case and punctuation.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vaultloom.llm.arrays import KarpRabin

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# UTF-8 encodings of non-ASCII punctuation, as (lead byte, min second byte, max second byte, length):
# U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F.
MULTIBYTE_PUNCTUATION_RANGES = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)

TOKEN_HASH_BATCH_SIZE = 8192


class Tokens(NamedTuple):
    """Token ``i`` is ``data[starts[i]:ends[i]]``, and text ``j`` has tokens ``bounds[j]`` up to ``bounds[j + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        hashes = np.empty(len(self.starts), np.uint64)
        for offset in range(0, len(hashes), TOKEN_HASH_BATCH_SIZE):
            batch = slice(offset, offset + TOKEN_HASH_BATCH_SIZE)
            starts = self.starts[batch]
            ends = self.ends[batch]
            hashes[batch] = KarpRabin(self.data[starts[0] : ends[-1]]).ranges(
                starts - starts[0], ends - starts[0]
            )
        return hashes


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offsets. Nulls are treated as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_texts.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, binary_texts.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def words(texts: pa.Array) -> Tokens:
    data, bounds = flatten_to_bytes(texts)
    return _tokens_from_mask(
        data, bounds, (data != 0x20) & ~_in_char_range(data, "\t", "\r")
    )


def tokenize_terms(texts: pa.Array) -> Tokens:
    data, bounds = flatten_to_bytes(pc.utf8_lower(texts))
    token_mask = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    for (
        lead_byte,
        min_second_byte,
        max_second_byte,
        length,
    ) in MULTIBYTE_PUNCTUATION_RANGES:
        positions = np.flatnonzero(data == lead_byte)
        positions = positions[
            (data[positions + 1] >= min_second_byte)
            & (data[positions + 1] <= max_second_byte)
        ]
        token_mask[positions[:, None] + np.arange(length)] = False
    return _tokens_from_mask(data, bounds, token_mask)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _tokens_from_mask(
    data: np.ndarray, bounds: np.ndarray, token_mask: np.ndarray
) -> Tokens:
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = token_mask[1:] & token_mask[:-1]
    continues_token[bounds] = False
    starts = np.flatnonzero(token_mask & ~continues_token[:-1])
    ends = np.flatnonzero(token_mask & ~continues_token[1:]) + 1
    return Tokens(data, starts, ends, np.searchsorted(starts, bounds))
