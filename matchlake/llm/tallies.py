"""Find word sequences that recur anywhere in a corpus, shuffling only a few bytes per sequence.

A corpus has about as many windows as words. As Spark rows they would be several times the size of
the text, so they are shuffled as packed hashes instead:

1. ``materialize_shards`` splits the texts into shards of a few megabytes.
2. ``pack_key_counts`` pre-aggregates a shard's keys and partitions them into one packet per bucket.
3. ``find_recurring_keys`` aggregates each bucket and returns only the keys that recur.
4. ``lookup_key_counts`` looks up those results once they are cogrouped with their shard.

However frequent a key is, its bucket gets one entry per shard, and occurrences are never joined
pairwise.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    get_bytes_and_offsets,
    find_run_offsets,
)
from matchlake.llm.storage import store

NO_OWNER = np.iinfo(np.int64).max
PACKET_SCHEMA = "bucket long, shard long, keys binary, counts binary, owners binary"
# A key concatenates the upper 48 bits of each of its hashes.
_BYTES_PER_HASH = 6
# Per-row overhead added to the text size, so a shard cannot accumulate unlimited empty texts.
_ROW_BYTES = 64


def materialize_shards(
    df: DataFrame, shard_bytes: int = SLICE_BYTES
) -> tuple[DataFrame, int]:
    """Materialize ``df`` with a ``shard`` column; return it and the bucket count its keys need.

    Shards are runs of consecutive rows with about ``shard_bytes`` of ``text``. Assigning them needs
    no shuffle, and their size is unaffected by skew in ids or texts.
    """

    @F.arrow_udf("long")
    def assign_shard_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        base_shard_id = TaskContext.get().partitionId() << 32
        byte_offset = 0
        for sizes in (batch.to_numpy() for batch in batches):
            yield pa.array(
                base_shard_id + (byte_offset + np.cumsum(sizes) - sizes) // shard_bytes
            )
            byte_offset += int(sizes.sum())

    row_size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
    sharded = store(
        df.withColumn("size", row_size).withColumn("shard", assign_shard_ids("size"))
    )
    total_bytes = sharded.agg(F.sum("size")).first()[0] or 0
    return sharded.drop("size"), total_bytes // shard_bytes + 1


def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split scanned record batches at shard boundaries."""
    for batch in batches:
        for start, end in pairwise(find_run_offsets(batch["shard"].to_numpy())):
            yield batch[start:end]


def _to_key_bytes(hashes: np.ndarray) -> np.ndarray:
    num_keys, hashes_per_key = hashes.shape
    hash_bytes = (
        np.ascontiguousarray(hashes, "<u8")
        .view(np.uint8)
        .reshape(num_keys, hashes_per_key, 8)
    )
    return hash_bytes[:, :, -_BYTES_PER_HASH:].reshape(
        num_keys, hashes_per_key * _BYTES_PER_HASH
    )


def _to_key_column(keys: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(keys.ravel())]
    return pa.Array.from_buffers(pa.binary(keys.shape[1]), len(keys), buffers)


def _unpack_int64(packets: pa.Table, column_name: str) -> np.ndarray:
    return np.frombuffer(
        get_bytes_and_offsets(packets[column_name])[0].tobytes(), np.int64
    )


def _build_packets(
    bucket_ids: np.ndarray, shard_ids: np.ndarray, **payloads: np.ndarray
) -> pa.RecordBatch:
    offsets = find_run_offsets(bucket_ids, shard_ids)
    grouping_columns = {
        "bucket": bucket_ids[offsets[:-1]],
        "shard": shard_ids[offsets[:-1]],
    }
    return pa.record_batch(
        grouping_columns
        | {name: to_binary_array(values, offsets) for name, values in payloads.items()}
    )


def pack_key_counts(
    shard_id: int,
    hashes: np.ndarray,
    owners: np.ndarray,
    buckets: int,
    counts: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Aggregate a shard's key occurrences and pack them into one packet per bucket.

    Each occurrence has a row in ``hashes`` and an entry in ``owners``. It counts once unless
    weighted by ``counts``.
    """
    order = np.argsort(hashes[:, 0])
    hashes = hashes[order]
    offsets = find_run_offsets(*hashes.T)
    hashes = hashes[offsets[:-1]]
    bucket_ids = (hashes[:, 0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return _build_packets(
        bucket_ids.astype(np.int64),
        np.full(len(hashes), shard_id),
        keys=_to_key_bytes(hashes),
        counts=(
            np.diff(offsets)
            if counts is None
            else np.add.reduceat(counts[order], offsets[:-1])
        ),
        owners=np.minimum.reduceat(owners[order], offsets[:-1]),
    )


def _aggregate_packets(packets: pa.Table) -> pa.Table:
    counts = _unpack_int64(packets, "counts")
    owners = _unpack_int64(packets, "owners")
    keys = get_bytes_and_offsets(packets["keys"])[0].reshape(len(counts), -1)
    codes = _to_key_column(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, counts).astype(np.int64)
    min_owners = np.full(len(totals), NO_OWNER)
    np.minimum.at(min_owners, codes, owners)

    recurring_idx = np.flatnonzero(((totals > 1) & (min_owners != NO_OWNER))[codes])
    packet_ends = np.cumsum(
        pc.binary_length(packets["counts"]).to_numpy() // counts.itemsize
    )
    packet_idx = np.searchsorted(packet_ends, recurring_idx, side="right")
    aggregated_packets = _build_packets(
        packets["bucket"].to_numpy()[packet_idx],
        packets["shard"].to_numpy()[packet_idx],
        keys=keys[recurring_idx],
        counts=totals[codes[recurring_idx]],
        owners=min_owners[codes[recurring_idx]],
    )
    return pa.table(aggregated_packets)


def find_recurring_keys(packets: DataFrame) -> DataFrame:
    """Return packets with the total count and minimum owner id of each shard's recurring keys.

    Keys that occur only once, or whose owners are all ``NO_OWNER``, are omitted.
    """
    return store(
        packets.groupBy("bucket")
        .applyInArrow(_aggregate_packets, PACKET_SCHEMA)
        .drop("bucket")
    )


def lookup_key_counts(
    hashes: np.ndarray, aggregated_packets: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's count and minimum owner id, or 1 and ``NO_OWNER`` if it is not found."""
    keys = _to_key_bytes(hashes)
    known_keys = get_bytes_and_offsets(aggregated_packets["keys"])[0].reshape(
        -1, keys.shape[1]
    )
    key_idx = (
        pc.index_in(_to_key_column(keys), _to_key_column(known_keys))
        .fill_null(len(known_keys))
        .to_numpy()
    )
    counts = np.append(_unpack_int64(aggregated_packets, "counts"), 1)
    return (
        counts[key_idx],
        np.append(_unpack_int64(aggregated_packets, "owners"), NO_OWNER)[key_idx],
    )
