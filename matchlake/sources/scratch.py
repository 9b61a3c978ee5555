"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchlake.sources.files import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Stored as a Spark local property so that concurrent steps inherit it.
_SCOPE_KEY = "matchlake.scratch.scope"


def _get_checkpoint_dir(spark: SparkSession) -> Location:
    path = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        path = tempfile.gettempdir()
    return Location(spark, path)


def create_scratch_dir(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It is kept until the enclosing ``scratch_scope`` ends, or else the application.
    """
    checkpoint_dir = _get_checkpoint_dir(spark)
    if scope_path := spark.sparkContext.getLocalProperty(_SCOPE_KEY):
        return f"{scope_path}/{uuid.uuid4().hex}"
    return checkpoint_dir.create_temporary_folder("matchlake").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized in this context on exit. It must not be used afterwards."""
    sc = spark.sparkContext
    parent_scope = sc.getLocalProperty(_SCOPE_KEY)
    with _get_checkpoint_dir(spark).working_folder("matchlake") as scope_dir:
        sc.setLocalProperty(_SCOPE_KEY, scope_dir.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_KEY, parent_scope)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, freezes nondeterministic results, and gives Spark accurate size
    statistics for choosing join strategies. Filters on ``partition_by`` use partition pruning.
    """
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column, partition_by: str | None = None
) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    metrics = {
        f"value_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    result_df = materialize(observed_df, partition_by)
    return result_df, [observation.get[name] for name in metrics]


def materialize_and_count(
    df: DataFrame, partition_by: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    result_df, (row_count,) = materialize_with_metrics(
        df, F.count("*"), partition_by=partition_by
    )
    return result_df, row_count
