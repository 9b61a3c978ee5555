"""Tokenize a text column, caching recurring words so each is encoded only once per worker."""

import json
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from matchlake.llm.arrays import to_binary_array, get_bytes_and_offsets

ID_TYPE = np.dtype("<u4")
# Maps text chunks to their packed token ids, both as bytes.
ChunkEncoder = Callable[[list[bytes]], list[bytes]]

# Per-worker cache limits: maximum entries and maximum bytes per chunk, about 70 MB in total.
_REMEMBERED_CHUNKS = 400_000
_REMEMBERED_BYTES = 32
# UTF-8 leading bytes of characters that are guaranteed not to be whitespace.
_IS_NON_WHITESPACE = np.zeros(256, bool)
_IS_NON_WHITESPACE[0x21:0x7F] = _IS_NON_WHITESPACE[0xC3:0xE1] = _IS_NON_WHITESPACE[
    0xE4:
] = True
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which texts can be split into chunks without splitting a token.

    Boundaries fall before a space that begins a word, between a letter and a period or comma, and
    after a newline between a period or comma and a word. Smaller chunks give more cache hits.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    # The first byte of a text must not be treated as a continuation of the previous text.
    is_non_whitespace = _IS_NON_WHITESPACE[data] & ~is_boundary[:-1]
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_non_whitespace[1:]
    before_punctuation_idx = np.flatnonzero(is_punctuation[1:])
    is_boundary[
        before_punctuation_idx[_IS_LETTER[data[before_punctuation_idx]]] + 1
    ] = True
    is_boundary[2:-1] |= (
        is_punctuation[:-2] & (data[1:-1] == ord("\n")) & is_non_whitespace[2:]
    )
    return np.flatnonzero(is_boundary)


def begins_word(chunk: bytes) -> bool:
    """Check whether a chunk begins a word, making its encoding independent of preceding text."""
    return len(chunk) > 1 and chunk[0] == ord(" ") and _IS_NON_WHITESPACE[chunk[1]]


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a byte-level BPE file in ``tokenizers`` format. Only the driver reads the file.

    A worker unpickles a broadcast once and reuses it across tasks, so tasks also use the broadcast
    dictionary to cache objects built from the ``definition``.
    """
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = definition["pre_tokenizer"] or {}
    steps = {
        step.get("type"): step
        for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    }
    if definition["model"]["type"] != "BPE" or "ByteLevel" not in steps:
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    added_tokens = definition["added_tokens"]
    data, offsets = get_bytes_and_offsets(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    strips_whitespace = any(
        token["lstrip"] or token["rstrip"] for token in added_tokens
    )
    spans_chunks = strips_whitespace or len(
        _find_chunk_boundaries(data, offsets)
    ) > len(offsets)
    splits_words = "Split" in steps or steps["ByteLevel"].get("use_regex", True)
    if spans_chunks or not splits_words or steps["ByteLevel"]["add_prefix_space"]:
        raise ValueError(f"{path} does not encode the words of a text independently")
    full_text_definition = definition | {"truncation": None, "padding": None}
    return spark.sparkContext.broadcast(
        {"definition": json.dumps(full_text_definition)}
    )


def _encode_with_cache(
    chunks: list[bytes], encoder: ChunkEncoder, cache: dict
) -> list[bytes]:
    """Return token ids for distinct chunks, encoding only those not in the worker's ``cache``.

    When the cache is full, the newest entries are evicted, since frequent words tend to come early.
    """
    encoded = list(map(cache.get, chunks))
    miss_idx = [idx for idx, token_ids in enumerate(encoded) if token_ids is None]
    uncached_chunks = [chunks[idx] for idx in miss_idx]
    for _ in range(
        min(len(cache), len(cache) + len(uncached_chunks) - _REMEMBERED_CHUNKS)
    ):
        cache.popitem()
    for idx, chunk, token_ids in zip(
        miss_idx, uncached_chunks, encoder(uncached_chunks)
    ):
        encoded[idx] = token_ids
        if len(chunk) <= _REMEMBERED_BYTES:
            cache[chunk] = token_ids
    return encoded


def encode_texts(
    texts: pa.Array, tokenizer: Broadcast, build_encoder: Callable[[str], ChunkEncoder]
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts in full and return the concatenated token ids and per-text offsets."""
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"], worker_state["memory"] = (
            build_encoder(worker_state["definition"]),
            {},
        )
    data, offsets = get_bytes_and_offsets(texts)
    boundaries = _find_chunk_boundaries(data, offsets)
    chunks = to_binary_array(data, boundaries).dictionary_encode()
    distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
    encoded = pa.array(
        _encode_with_cache(
            distinct_chunks, worker_state["encoder"], worker_state["memory"]
        ),
        pa.large_binary(),
    )
    token_id_bytes, chunk_offsets = get_bytes_and_offsets(encoded.take(chunks.indices))
    return (
        token_id_bytes.view(ID_TYPE),
        chunk_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
    )
