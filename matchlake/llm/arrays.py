"""NumPy views of Arrow columns, and the few array idioms that the tasks share."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A task works on about this much text at a time, which bounds its scratch arrays.
SLICE_BYTES = 4 * 1024 * 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Like ``offsets_of``, for the runs in which none of the keys changes."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(changes)


def count_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each offset and the next."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column and the offsets of its values, nulls being empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column that holds the bytes of the values between each offset and the next."""
    width = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [None, pa.py_buffer(offsets * width), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A column of lists that holds the values between each offset and the next."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole texts with about ``SLICE_BYTES`` in each."""
    starts = get_bytes_and_offsets(texts)[1][:-1]
    return (
        slice(*ends)
        for ends in pairwise(find_run_offsets(starts // SLICE_BYTES).tolist())
    )


def apply_text_udf(
    text: Column | str, function: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply a function to texts slice by slice. Bytes that are no UTF-8 become U+FFFD."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            function(texts[part]) for texts in batches for part in iter_slices(texts)
        )

    return F.arrow_udf(apply, data_type)(F.make_valid_utf8(text))
