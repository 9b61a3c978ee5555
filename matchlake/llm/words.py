"""Vectorized word tokenization and hashing for batches of texts."""

import numpy as np
import pyarrow as pa

from matchlake.llm.arrays import (
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Odd multipliers for two independent rolling hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WordIndex:
    """An index of the words in a text column, numbered consecutively across all texts.

    Words are delimited by ASCII whitespace. Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t``
    starts at byte ``offsets[t]`` and has ``counts[t]`` words, starting at word ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.offsets = get_bytes_and_offsets(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_word_ids = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, tail_counts)
        chunk_offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = uint64_view[self.starts[word_ids] + chunk_offsets]
        tail_chunks &= _PREFIX_BYTE_MASKS[
            np.minimum(lengths[word_ids] - chunk_offsets, 8)
        ]
        tail_chunks = mix64(mix64(tail_chunks) + chunk_offsets.astype(np.uint64))
        hashes[long_word_ids] += np.add.reduceat(
            tail_chunks, lengths_to_offsets(tail_counts)[:-1]
        )
        return mix64(hashes + lengths.astype(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's text index and hash. A text under ``width`` words is one shingle."""
        counts = np.maximum(self.counts - width + 1, 1)
        text_ids = np.repeat(np.arange(len(counts)), counts)
        starts = concat_ranges(self.bounds[:-1], counts)
        return text_ids, rolling_hashes(
            self.hashes(), starts, np.minimum(self.counts, width)[text_ids]
        )


def rolling_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int | np.ndarray,
    base: int = HASH_BASES[0],
) -> np.ndarray:
    """Hash the ``width``-word window at each index in ``starts``, using prefix sum differences."""
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverses = np.cumprod(np.full(len(hashes) + 1, pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[starts + width] - prefix_sums[starts]) * inverses[starts])
