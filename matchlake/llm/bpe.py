"""Byte-pair encoding by dynamic programming over prefixes, producing the same ids as standard BPE.

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, 2023). Each prefix of a word therefore has exactly one possible
last token: the one that is compatible with the last token of the prefix preceding it. An
Aho-Corasick automaton finds the tokens that are suffixes of each prefix, and backtracking from the
end of the word yields the ids. No merges are applied, and runtime is linear in the word length.

Normalization and pre-tokenization are delegated to the ``tokenizers`` library.
"""

import json
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlake.llm.arrays import to_list_array, apply_text_udf
from matchlake.llm.tokens import encode_texts, broadcast_tokenizer

_NO_MERGE = 2**62
# Code point offset added to a word's last character to represent the end-of-word suffix.
_FINAL = 0x1000
# Byte-level BPE maps these bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_UNPRINTABLE_BYTE_MAP = dict(
    enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), 0x100)
)


class PrefixEncoder:
    """Encodes individual words using the ``model`` section of a tokenizer file."""

    def __init__(self, model: dict):
        if any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ):
            raise ValueError(
                "dropout, subword prefixes and ignored merges are not supported"
            )
        vocab = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        id_to_text = {
            token_id: self._marked(token[0]) if token[1:] else token
            for token, token_id in vocab.items()
            if token[1:] in ("", self._suffix)
        }
        # _ranks maps a token pair to its merge rank; _origins maps a token to (rank, left, right).
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = dict.fromkeys(id_to_text, (-1, 0, 0))
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = vocab[first]
            right = vocab[second]
            merged = vocab[first + second]
            # Skip unreachable merges, whose parts can never be adjacent.
            if (
                left in id_to_text
                and right in id_to_text
                and self._are_compatible(left, right)
            ):
                self._ranks[left, right] = rank
                self._origins[merged] = rank, left, right
                id_to_text[merged] = id_to_text[left] + id_to_text[right]

        self._suffixes = ahocorasick.Automaton()
        for token_id, token_text in id_to_text.items():
            self._suffixes.add_word(token_text, (token_id, len(token_text)))
        self._suffixes.make_automaton()
        self.are_compatible = lru_cache(2**17)(self._are_compatible)

    def _marked(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + _FINAL) if self._suffix else word

    def _are_compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Undoes their merges, latest first. At each step, the pair at the boundary must not have a
        merge that precedes the one that consumed either token. Ties go to the leftmost merge.
        """
        rank_limit = _NO_MERGE
        while self._ranks.get((left, right), _NO_MERGE) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        # The last token and its start offset, indexed by prefix length.
        backpointers = [None] * (len(word) + 1)
        for end, (token, length) in self._suffixes.iter(self._marked(word)):
            if backpointers[end + 1] is None:
                start = end + 1 - length
                if start == 0 or self.are_compatible(backpointers[start][0], token):
                    backpointers[end + 1] = token, start
        ids, end = [], len(word)
        while end:
            token, end = backpointers[end]
            ids.append(token)
        return ids[::-1]


class _ChunkEncoder:
    """Splits text chunks into added tokens and words, and encodes the words."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._encode_word = PrefixEncoder(config["model"]).encode
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        empty_model_config = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []}
        }
        preprocessor = Tokenizer.from_str(
            json.dumps(empty_model_config | {"added_tokens": []})
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._words = preprocessor.pre_tokenizer.pre_tokenize_str

    def _ids(self, chunk: bytes) -> bytes:
        ids = []
        for i, part in enumerate(self._split(chunk.decode())):
            if i % 2:
                ids.append(self._added[part])
                continue
            for word, _ in self._words(self._normalize(part)):
                ids += self._encode_word(word)
        return array("I", ids).tobytes()

    def __call__(self, chunks: list[bytes]) -> list[bytes]:
        return list(map(self._ids, chunks))


def _build_decode_table(definition: str) -> tuple[pa.Array, bytes]:
    """Return an id-to-bytes lookup table ending in a null sentinel, and the token separator."""
    config = json.loads(definition)
    decoder = (config["decoder"] or {}).get("type")
    if decoder not in (None, "ByteLevel"):
        raise ValueError(f"the decoder {decoder} is not supported")
    id_to_bytes = {
        token_id: (
            token.translate(_UNPRINTABLE_BYTE_MAP).encode("latin-1")
            if decoder
            else token.encode()
        )
        for token, token_id in config["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    table = pa.array(
        [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
        pa.binary(),
    )
    return table, b"" if decoder else b" "


def _encode(tokenizer: Broadcast, texts: pa.Array) -> pa.Array:
    ids, offsets = encode_texts(texts, tokenizer, _ChunkEncoder)
    return to_list_array(ids.view(np.int32), offsets)


def _decode(tokenizer: Broadcast, id_arrays: pa.Array) -> pa.Array:
    cache = tokenizer.value
    if "spellings" not in cache:
        cache["spellings"] = _build_decode_table(cache["definition"])
    table, separator = cache["spellings"]
    token_ids = id_arrays.flatten().fill_null(-1).to_numpy()
    tokens = table.take(np.minimum(token_ids.view(np.uint32), len(table) - 1))
    offsets = id_arrays.offsets.to_numpy() - id_arrays.offsets[0].as_py()
    offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets).astype(
        np.int32
    )
    valid_tokens = pa.ListArray.from_arrays(
        offsets, tokens.drop_null(), mask=id_arrays.is_null()
    )
    texts = pc.binary_join(valid_tokens, pa.scalar(separator)).to_pylist()
    return pa.array(
        [text and text.decode(errors="replace") for text in texts], pa.string()
    )


class BytePairCodec:
    """Column functions for a byte-level BPE tokenizer file in the ``tokenizers`` format.

    All functions operate row by row without a shuffle. Special tokens are neither added nor
    skipped, and no truncation or padding is applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tokenizer = broadcast_tokenizer(spark, path)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids. Null text yields an empty array."""
        return apply_text_udf(
            text, lambda texts: _encode(self._tokenizer, texts), "array<int>"
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text using the tokenizer file's decoder.

        If the file has no decoder, tokens are joined with spaces. Null and unknown ids are
        skipped, invalid UTF-8 becomes U+FFFD, and a null array yields null.
        """

        def decode(id_arrays: pa.Array) -> pa.Array:
            return _decode(self._tokenizer, id_arrays)

        return F.arrow_udf(decode, "string")(ids.try_cast("array<int>"))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = _encode(self._tokenizer, texts)
            decoded = _decode(self._tokenizer, ids)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return apply_text_udf(text, encode_and_decode, "ids array<int>, decoded string")
