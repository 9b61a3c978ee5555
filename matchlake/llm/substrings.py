"""Deduplicate long substrings that occur in an earlier document, using fixed-block anchors.

Each document is split into non-overlapping blocks of half the minimum repeat length, so any
repeated passage contains at least one complete block of its source.

1. **Probe.** Index the blocks and look up every block-length rolling window.
2. **Extend.** Extend each hit, and the block it matched, left and right to the minimum repeat
   length, at every alignment where the block starts in the first half. Grouping equal extensions
   compares a hit with all documents containing that block at once. Pairwise comparison would be
   quadratic, and comparing with only one document would miss repeats.
3. **Merge.** Merge overlapping extensions shared with an earlier document into maximal repeats.

Extensions are compared by 96-bit hashes: among 10^13 of them, the probability of any collision is
less than one in a thousand.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    find_run_offsets,
)
from matchlake.llm.tallies import (
    NO_OWNER,
    PACKET_SCHEMA,
    split_by_shard,
    lookup_key_counts,
    pack_key_counts,
    find_recurring_keys,
    materialize_shards,
)
from matchlake.llm.words import HASH_BASES, WordIndex, rolling_hashes

_ADDED_COLUMNS = {
    "n_words": "long",
    "n_removed": "long",
    "repeats": "array<struct<start: long, length: long, source_id: long>>",
}


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any range. Starts and ends must both be sorted."""
    starts = np.maximum(starts, np.append(0, ends)[:-1])
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


class _Shard:
    """Word index for one shard of documents, with its blocks and rolling windows."""

    def __init__(self, documents: pa.Table | pa.RecordBatch, min_words: int):
        self.number = documents["shard"][0].as_py()
        self.words = WordIndex(documents["text"])
        self.min_words = min_words
        self.block_words = (min_words + 1) // 2
        self._hashes = self.words.hashes()
        self._ids = documents["doc_id"].fill_null(0).to_numpy()
        self._has_id = np.asarray(documents["doc_id"].is_valid())

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's text index, document id and start position, skipping null ids."""
        text_idx, starts = self.words.windows(width)
        text_idx, starts = (
            text_idx[self._has_id[text_idx]],
            starts[self._has_id[text_idx]],
        )
        return text_idx, self._ids[text_idx], starts

    def probes(self) -> tuple[np.ndarray, ...]:
        """Return each block-length window's document id, start, hash and block-alignment flag."""
        text_idx, doc_ids, starts = self.windows(self.block_words)
        hashes = rolling_hashes(self._hashes, starts, self.block_words)[:, None]
        return (
            doc_ids,
            starts,
            hashes,
            (starts - self.words.bounds[text_idx]) % self.block_words == 0,
        )

    def extension_hashes(self, starts: np.ndarray) -> np.ndarray:
        hashes = [
            rolling_hashes(self._hashes, starts, self.min_words, base)
            for base in HASH_BASES
        ]
        return np.column_stack(hashes)


def _emit_probes(
    min_words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit packets for all probes. Only blocks have an owner document, so they form the index."""
    for documents in split_by_shard(batches):
        shard = _Shard(documents, min_words)
        doc_ids, _, hashes, is_block = shard.probes()
        yield pack_key_counts(
            shard.number, hashes, np.where(is_block, doc_ids, NO_OWNER), buckets
        )


def _emit_extensions(
    min_words: int, buckets: int, documents: pa.Table, hits: pa.Table
) -> pa.Table:
    """Emit the extensions of probes that match an earlier block, and of the matched blocks."""
    shard = _Shard(documents, min_words)
    doc_ids, starts, hashes, is_block = shard.probes()
    counts, owners = lookup_key_counts(hashes, hits)
    anchors = starts[(owners < doc_ids) | (is_block & (counts > 1))]
    is_candidate = _build_coverage_mask(
        anchors - shard.block_words + 1, anchors + 1, len(shard.words.starts)
    )

    _, doc_ids, starts = shard.windows(min_words)
    doc_ids = doc_ids[is_candidate[starts]]
    starts = starts[is_candidate[starts]]
    return pa.table(
        pack_key_counts(shard.number, shard.extension_hashes(starts), doc_ids, buckets)
    )


def _remove_word_spans(
    words: WordIndex, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove each word span and its leading whitespace (trailing, if the span starts the text)."""
    is_prefix = starts == words.bounds[text_idx]
    is_suffix = ends == words.bounds[text_idx + 1]
    next_word_starts = np.where(
        is_suffix, words.offsets[text_idx + 1], np.append(words.starts, 0)[ends]
    )
    byte_starts = np.where(is_prefix, words.offsets[text_idx], words.ends[starts - 1])
    byte_ends = np.where(is_prefix, next_word_starts, words.ends[ends - 1])
    removed_sizes = np.bincount(
        text_idx, byte_ends - byte_starts, len(words.counts)
    ).astype(np.int64)
    retained_data = words.data[
        ~_build_coverage_mask(byte_starts, byte_ends, len(words.data))
    ]
    return to_binary_array(
        retained_data, lengths_to_offsets(np.diff(words.offsets) - removed_sizes)
    ).view(pa.string())


def _merge_and_remove_repeats(
    min_words: int, documents: pa.Table, matches: pa.Table
) -> pa.Table:
    """Merge extensions shared with an earlier document into maximal repeats and remove them."""
    shard = _Shard(documents, min_words)
    words = shard.words
    text_idx, doc_ids, window_starts = shard.windows(min_words)
    _, owners = lookup_key_counts(shard.extension_hashes(window_starts), matches)
    text_idx, window_starts, owners = [
        values[owners < doc_ids] for values in (text_idx, window_starts, owners)
    ]

    run_offsets = find_run_offsets(
        text_idx, np.cumsum(np.diff(window_starts, prepend=0) > min_words)
    )
    text_idx, starts, ends = (
        text_idx[run_offsets[:-1]],
        window_starts[run_offsets[:-1]],
        window_starts[run_offsets[1:] - 1] + min_words,
    )
    repeats = pa.StructArray.from_arrays(
        [
            starts - words.bounds[text_idx],
            ends - starts,
            np.minimum.reduceat(owners, run_offsets[:-1]),
        ],
        ["start", "length", "source_id"],
    )
    deduplicated_texts = _remove_word_spans(words, text_idx, starts, ends)
    return pa.table(
        {
            "others": documents["others"],
            "text": pc.if_else(
                documents["text"].is_valid().combine_chunks(), deduplicated_texts, None
            ),
            "n_words": words.counts,
            "n_removed": np.bincount(text_idx, ends - starts, len(documents)).astype(
                np.int64
            ),
            "repeats": to_list_array(
                repeats, np.searchsorted(text_idx, np.arange(len(documents) + 1))
            ),
        }
    )


def remove_repeats(
    documents: DataFrame, min_words: int = 50, shard_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Remove from ``text`` every span of ``min_words`` words also found under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Everything outside the removed spans
    is preserved, including whitespace and null texts, and a document is retained even if all of its
    words are removed. Adds ``n_words`` (the input word count), ``n_removed`` and ``repeats``, which
    gives each removed span's start position, length, and the smallest id containing part of it.

    Repeats within a single document are retained, and rows with the same id are not deduplicated
    against each other. Rows with a null id are neither modified nor used as a match source.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    documents = documents.drop(*_ADDED_COLUMNS)
    passthrough_struct = F.struct("*").dropFields("text").alias("others")
    df = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), passthrough_struct
    )
    df = df.toDF("doc_id", "text", "others")
    df, buckets = materialize_shards(df, shard_bytes)
    texts = df.drop("others")

    probes = texts.mapInArrow(partial(_emit_probes, min_words, buckets), PACKET_SCHEMA)
    shards_with_hits = texts.groupBy("shard").cogroup(
        find_recurring_keys(probes).groupBy("shard")
    )
    extensions = shards_with_hits.applyInArrow(
        lambda shard, shard_hits: _emit_extensions(
            min_words, buckets, shard, shard_hits
        ),
        PACKET_SCHEMA,
    )
    matches = find_recurring_keys(extensions)

    added_columns = (
        F.lit(None).cast(dtype).alias(name) for name, dtype in _ADDED_COLUMNS.items()
    )
    shards_with_matches = df.groupBy("shard").cogroup(matches.groupBy("shard"))
    deduplicated = shards_with_matches.applyInArrow(
        lambda shard, shard_matches: _merge_and_remove_repeats(
            min_words, shard, shard_matches
        ),
        df.select("others", "text", *added_columns).schema,
    )
    original_columns = (
        (deduplicated if name.lower() == "text" else deduplicated["others"])[
            name
        ].alias(name)
        for name in documents.columns
    )
    return deduplicated.select(*original_columns, *_ADDED_COLUMNS)
