"""Row-level reports that run each operator on a full table with its production settings.

``data_dir`` holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html), each as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.bpe import BytePairCodec
from matchlake.llm.licenses import NAME_TEMPLATES, scan_licenses
from matchlake.llm.near_duplicates import cluster_near_duplicates
from matchlake.llm.neighbours import (
    build_index,
    fit_hash_tables,
    find_nearest_neighbours,
)
from matchlake.llm.packing import pack_into_pieces
from matchlake.llm.quality import QualityModel, fit_quality_model
from matchlake.llm.storage import compact, read_table, store
from matchlake.llm.substrings import remove_repeats
from matchlake.llm.toxicity import ToxicityModel, fit_toxicity_model
from matchlake.llm.warc import read_records, write_archives
from matchlake.operators.joins import join_skewed
from matchlake.sources.scratch import create_scratch_dir

# Scores at or above this threshold are predicted as 1.
DECISION_THRESHOLD = 0.7
# Per label, the (modulus, remainder) of the doc_id checksum that selects the holdout set.
_HOLDOUT_SPLITS = {"quality": (4, 2), "toxic": (3, 1)}


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out(label: str) -> Column:
    modulus, remainder = _HOLDOUT_SPLITS[label]
    return (F.crc32(F.col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def _load_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out(label))
    return labels.select("doc_id", F.col(label).alias("label"))


def _score_documents(
    documents: DataFrame, model: QualityModel | ToxicityModel, label: str
) -> DataFrame:
    scored = documents.select(
        "doc_id",
        _is_held_out(label).alias("held_out"),
        model.score("text").alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    documents = read_table(spark, data_dir, "documents")
    return fit_quality_model(
        documents, _load_training_labels(spark, data_dir, "quality")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    documents = read_table(spark, data_dir, "documents")
    return fit_toxicity_model(
        documents, _load_training_labels(spark, data_dir, "toxic")
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the pieces of 1,024-token sequences with their ids; each document ends in id 0."""
    path = _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return pack_into_pieces(documents, path, end_id=0, sequence_length=1024)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences that each document names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe name matches for the four
    most common licences. ``labels`` covers all templates, and ``score`` is the maximum template
    coverage, or 0 if nothing matches.
    """

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    name_spans = F.filter("spans", lambda span: span["template"] < len(NAME_TEMPLATES))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_spans).cast("long").alias("n_base"),
        F.array_min(name_spans["start"]).alias("first_word"),
        F.array_max(name_spans["start"]).alias("last_word"),
        format_labels(name_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the labels is held out for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    return _score_documents(documents, train_quality_model(spark, data_dir), "quality")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels is held out for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    return _score_documents(documents, train_toxicity_model(spark, data_dir), "toxic")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    hash_tables = fit_hash_tables(vectors)
    queries = vectors.where(F.col("vec_id") % 100 == 0)
    return find_nearest_neighbours(
        queries, build_index(vectors, hash_tables), hash_tables
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier documents, and hash the rest."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s\s+|[\x09-\x0D]", " ")
    )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position in the packed sequences and a checksum of its ids."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id among its exact and near duplicates, as ``class_id``."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "class_size"
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and their decoded text."""
    codec = BytePairCodec(
        spark, _resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    documents = read_table(spark, data_dir, "documents")
    tokenized = documents.select("doc_id", codec.round_trip("text").alias("coded"))
    return tokenized.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_report(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read the records back and report on each page.

    Size and digest describe the stored payload; for a revisit, that of the referenced response.
    Without ``archive_dir``, the archives are temporary and last until the application ends.
    """
    pages = read_table(spark, data_dir, "pages")
    records = read_records(
        write_archives(pages, archive_dir or create_scratch_dir(spark))
    )
    records = records.withColumnRenamed("payload_digest", "stated_digest")
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = store(
        compact(records.withColumns(payload_columns).drop("payload", "url"))
    )
    responses = records.where("record_type = 'response'")
    targets = responses.select(
        F.col("page_id").alias("refers_to"), "stated_digest", *payload_columns
    )
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    resolved = join_skewed(
        revisits, targets.distinct(), ["refers_to", "stated_digest"], "left"
    )
    return responses.unionByName(resolved).select(
        "page_id", *payload_columns, "record_type", "refers_to"
    )
