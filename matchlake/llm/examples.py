"""Helpers shared by both classifiers: training label sampling and the logistic function."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 200_000


def sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Sample up to ``max_labels`` rows of ``doc_id`` and ``label``, with a broadcast hint.

    Sampling is deterministic by id. Labels other than 0 and 1 are dropped, as are null ids and ids
    with conflicting labels.
    """
    valid_df = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    sample_df = consistent_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    return F.broadcast(sample_df.select("doc_id", F.col("label").cast("int")))


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic (sigmoid) function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
