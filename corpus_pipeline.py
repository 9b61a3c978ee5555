"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the remaining documents, and the input table directory. The
two classifiers are trained on the matching ``documents`` and ``labels`` tables in that directory,
then score the documents passed to the stage. All stages but the last preserve their input columns,
regardless of column names. See each operator's docstring for how it handles edge cases.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from matchlake.llm.queries import (
    DECISION_THRESHOLD,
    pack_documents,
    train_quality_model,
    train_toxicity_model,
)
from matchlake.llm.storage import read_table, materialize_result
from matchlake.llm.substrings import remove_repeats


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return docs.where(
        train_quality_model(spark, sf_dir).score("text") >= DECISION_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier flags."""
    return docs.where(
        train_toxicity_model(spark, sf_dir).score("text") < DECISION_THRESHOLD
    )


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs, cluster_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document and update ``n_chars``."""
    row = F.struct("*").dropFields("text").alias("row")
    deduped = remove_repeats(docs.select("doc_id", "text", row))
    updates = {"text": deduped["text"]}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(deduped["n_removed"] > 0, length).otherwise(
            deduped["row"]["n_chars"]
        )
    return deduped.select(
        *(updates.get(name, deduped["row"][name]).alias(name) for name in docs.columns)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments packed into 1,024-token sequences."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("quality", keep_good_prose),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_first_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
