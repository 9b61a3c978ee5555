"""Read corpus tables and materialize intermediate results on shared storage."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm.arrays import SLICE_BYTES
from matchlake.sources.scratch import create_scratch_dir, scratch_scope

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, unless a limit is already configured.

    Spark's default suits narrow rows. With documents, a task would hold several times 64 MB in
    memory at once.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(2 * SLICE_BYTES))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Compute rows once, under ``spark.checkpoint.dir``, and read them back.

    Later steps survive the loss of any executor without the shuffles behind these rows, so Spark is
    told to release them. A job then needs the disk of its largest step, not that of all steps.
    """
    spark = df.sparkSession
    limit_arrow_batch_size(spark)
    path = f"{output_dir or create_scratch_dir(spark)}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def compact(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core before writing a result much smaller than its input.

    Spark sizes tasks by their input, so the write would otherwise produce many small files.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate scratch data."""
    output_dir = create_scratch_dir(spark)
    with scratch_scope(spark):
        return store(compute(), output_dir)
