"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

The probability that two weighted sets produce the same sample equals their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

import numpy as np

from matchlake.llm.arrays import mix64, concat_ranges, find_run_offsets

_TABLE_BITS = 12
# Process elements in chunks of this size to bound memory use on very long texts.
_STEP = 1_024


class WeightedMinHashSampler:
    """Draws ``bands * rows`` samples from a weighted set and hashes them into LSH bands.

    Each element needs three random numbers per sample. They are looked up in seeded tables, indexed
    by different bits of the element's hash, so they are deterministic across tasks.
    """

    def __init__(self, bands: int, rows: int, seed: int = 0):
        self.bands, self.rows = bands, rows
        rng = np.random.default_rng(seed)
        shape = (2**_TABLE_BITS, bands * rows)
        self._widths = rng.standard_gamma(2, shape, np.float32)
        self._shifts = rng.random(shape, np.float32)
        self._halves = rng.standard_exponential((2, *shape), np.float32) + np.float32(
            1e-30
        )

    def samples(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of the selected element and its quantized log weight for each sample."""
        sample_ids = np.arange(self.bands * self.rows)
        min_scores = np.full(len(sample_ids), np.inf)
        signature = np.zeros(len(sample_ids), np.uint64)
        for start in range(0, len(hashes), _STEP):
            elements = hashes[start : start + _STEP]
            table_rows = (
                elements
                >> (np.arange(4, dtype=np.uint64) * np.uint64(_TABLE_BITS))[:, None]
            )
            table_rows = (table_rows % np.uint64(2**_TABLE_BITS)).astype(np.intp)
            width = self._widths[table_rows[0]]
            shift = self._shifts[table_rows[1]]
            # The sum of two exponential variables is Gamma(2, 1) distributed, like the width.
            gamma = self._halves[0, table_rows[2]] + self._halves[1, table_rows[3]]

            log_weights = np.log(weights[start : start + _STEP], dtype=np.float32)[
                :, None
            ]
            level = np.floor(log_weights / width + shift)
            scores = np.log(gamma) - width * (level - shift + 1)
            min_idx = scores.argmin(axis=0)
            is_lower = scores[min_idx, sample_ids] < min_scores
            candidates = elements[min_idx] + mix64(
                level[min_idx, sample_ids].astype(np.int64).view(np.uint64)
            )
            min_scores[is_lower], signature[is_lower] = (
                scores[min_idx, sample_ids][is_lower],
                candidates[is_lower],
            )
        return mix64(mix64(signature) + sample_ids.astype(np.uint64))

    def band_hashes(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        samples = self.samples(hashes, weights).reshape(self.bands, self.rows)
        return samples.sum(axis=1).view(np.int64)


def overlap(
    hashes: np.ndarray,
    weights: np.ndarray,
    other_hashes: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the element-wise minimum weights of two sets. Hashes must be sorted and non-empty."""
    indices = np.minimum(np.searchsorted(other_hashes, hashes), len(other_hashes) - 1)
    min_weights = np.minimum(weights, other_weights[indices])
    return min_weights[other_hashes[indices] == hashes].sum(dtype=np.float64)


def compute_overlap_matrix(
    sizes: np.ndarray, hashes: np.ndarray, weights: np.ndarray, is_left: np.ndarray
) -> np.ndarray:
    """Compute the ``overlap`` of every left set with every right set, given concatenated sets.

    Each element's weight is split into layers at every distinct weight it has across the sets. The
    overlap of two sets is the total weight of their shared layers, so computing all overlaps
    reduces to a matrix product.
    """
    order = np.lexsort((weights, hashes))
    hashes = hashes[order]
    weights = weights[order].astype(np.float64)
    layer_offsets = find_run_offsets(hashes, weights)
    element_offsets = find_run_offsets(hashes)
    last_layer = np.repeat(np.arange(len(layer_offsets) - 1), np.diff(layer_offsets))
    first_layer = np.repeat(last_layer[element_offsets[:-1]], np.diff(element_offsets))
    layer_weights = np.diff(weights[layer_offsets[:-1]], prepend=0)
    layer_weights[first_layer] = weights[layer_offsets[first_layer]]

    set_ids = np.repeat(
        np.repeat(np.arange(len(sizes)), sizes)[order], last_layer - first_layer + 1
    )
    layer_ids = concat_ranges(first_layer, last_layer - first_layer + 1)
    left_counts = np.bincount(layer_ids, is_left[set_ids])
    is_shared = (left_counts > 0) & (left_counts < np.bincount(layer_ids))
    set_ids = set_ids[is_shared[layer_ids]]
    columns = (np.cumsum(is_shared) - 1)[layer_ids[is_shared[layer_ids]]]
    layer_weights = layer_weights[is_shared]

    overlaps = np.zeros((is_left.sum(), (~is_left).sum()))
    for start in range(0, len(layer_weights), _STEP):
        chunk_weights = layer_weights[start : start + _STEP]
        in_chunk = columns // _STEP == start // _STEP
        membership = np.zeros((len(sizes), len(chunk_weights)))
        membership[set_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (membership[is_left] * chunk_weights) @ membership[~is_left].T
    return overlaps
