"""Pack documents into fixed-length sequences by concatenating and then splitting their tokens.

The first pass tokenizes each partition and records each document's local offset. A prefix sum of
the partitions' token counts gives each partition's start offset. The second pass adds the two to
get global offsets and splits at multiples of the sequence length. Neither pass shuffles tokens, and
only the last sequence needs padding.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlake.llm.arrays import to_binary_array, lengths_to_offsets, iter_slices
from matchlake.llm.storage import store
from matchlake.llm.tokens import (
    ID_TYPE,
    ChunkEncoder,
    begins_word,
    encode_texts,
    broadcast_tokenizer,
)

_ID_BYTES = ID_TYPE.itemsize
_WORDS_PER_CALL = 256


def _build_library_encoder(definition: str) -> ChunkEncoder:
    tokenizer = Tokenizer.from_str(definition)
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    sizes = {token_id: len(token) for token, token_id in vocabulary.items()}
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    token_bytes = np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
    )

    def encode_text(text: bytes) -> np.ndarray:
        [encoding] = tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def encode_word_batch(words: list[bytes]) -> dict[bytes, bytes]:
        ids = encode_text(b"".join(words))
        word_offsets = np.searchsorted(
            lengths_to_offsets(token_bytes[ids]),
            lengths_to_offsets(list(map(len, words))),
        )
        return dict(
            zip(
                words, to_binary_array(ids, word_offsets).to_numpy(zero_copy_only=False)
            )
        )

    def encode(chunks: list[bytes]) -> list[bytes]:
        # Batching words into one call is twice as fast. Word boundaries can be recovered from the
        # token byte lengths, unless a normalizer changes the text.
        words = [] if tokenizer.normalizer else list(filter(begins_word, chunks))
        ids_by_word = {}
        for start in range(0, len(words), _WORDS_PER_CALL):
            ids_by_word |= encode_word_batch(words[start : start + _WORDS_PER_CALL])
        return [
            ids_by_word.get(chunk) or encode_text(chunk).tobytes() for chunk in chunks
        ]

    return encode


def _tokenize(
    tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids and its token offset within the partition (first pass)."""
    partition_id = TaskContext.get().partitionId()
    token_count = 0
    for documents in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        ids, offsets = encode_texts(
            documents["text"], tokenizer, _build_library_encoder
        )
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"],
                "ids": to_binary_array(ids, offsets),
                "part": np.full(len(documents), partition_id),
                "local_start": token_count + offsets[:-1],
                "doc_tokens": np.diff(offsets),
            }
        )
        token_count += len(ids)


def pack_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 1024
) -> DataFrame:
    """Concatenate the tokenized documents, each followed by ``end_id``, and split into sequences.

    Token ids match the output of the ``tokenizers`` library for a byte-level BPE file. Returns one
    row per piece of a document in a sequence: ``doc_id``, ``start`` in the document, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and the piece's ``ids`` as
    little-endian uint32. Documents are packed in partition order. Every row is packed, even if its
    id is null or duplicated; an empty text produces only the end id.

    The order is materialized to shared storage before offsets are derived from it, so task retries
    cannot change token positions. One token count per partition is collected and broadcast.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenize = partial(
        _tokenize, broadcast_tokenizer(documents.sparkSession, tokenizer_path), end_id
    )
    df = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    schema = "doc_id long, ids binary, part long, local_start long, doc_tokens long"
    df = store(df.mapInArrow(tokenize, schema))

    totals = df.groupBy("part").sum("doc_tokens").toArrow().sort_by("part")
    partition_offsets = pa.table(
        {"part": totals[0], "part_start": lengths_to_offsets(totals[1].to_numpy())[:-1]}
    )
    with_offsets = df.join(
        F.broadcast(df.sparkSession.createDataFrame(partition_offsets)), "part"
    )

    seq_len = F.lit(sequence_length)
    doc_start = F.col("part_start") + F.col("local_start")
    doc_end = doc_start + F.col("doc_tokens")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", offset, seq_len)
            for offset in (doc_start, doc_end - 1)
        )
    )
    pieces = with_offsets.withColumn("sequence_id", F.explode(sequence_ids))
    seq_start = F.col("sequence_id") * seq_len
    piece_start = F.greatest(doc_start, seq_start)
    start = piece_start - doc_start
    length = F.least(doc_end, seq_start + seq_len) - piece_start
    ids = F.substring(
        "ids", (start * _ID_BYTES + 1).cast("int"), (length * _ID_BYTES).cast("int")
    )
    return pieces.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - seq_start).alias("offset"),
        ids.alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and its pieces' ``boundaries``.

    The boundaries (``offset``, ``length``, ``doc_id``, ``start``) are needed for attention masks.
    """
    boundary = F.struct("offset", "length", "doc_id", "start").alias("boundary")
    sorted_pieces = F.sort_array(F.collect_list(F.struct(boundary, "ids"))).alias(
        "pieces"
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = F.rpad(concatenated, sequence_length * _ID_BYTES, padding)
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.boundary").alias("boundaries")
    )
